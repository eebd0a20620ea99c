"""Package graph: keys, registry records, edges, closure, cycles and reach."""

from __future__ import annotations

import collections
import random

import pytest
from conftest import assert_same, duck_rows

from pkgweave.operators import graph, packed
from pkgweave.plans import graph_jobs as gj
from pkgweave.sources import registry as reg


def test_graph_queries_match_duckdb(spark, sf001):
    for name, sql in [("canonical_packages", gj.CANONICAL_PACKAGES_SQL),
                      ("registry_records", gj.REGISTRY_RECORDS_SQL),
                      ("resource_edges", gj.RESOURCE_EDGES_SQL),
                      ("dependency_edges", gj.DEPENDENCY_EDGES_SQL),
                      ("strong_associations", gj.STRONG_ASSOCIATIONS_SQL),
                      ("validate_packages", gj.VALIDATE_PACKAGES_SQL),
                      ("registry_name_mismatches", gj.REGISTRY_NAME_MISMATCHES_SQL),
                      ("dependency_closure", gj.DEPENDENCY_CLOSURE_SQL),
                      ("reach_sizes", gj.REACH_SIZES_SQL),
                      ("reverse_dependents", gj.REVERSE_DEPENDENTS_SQL),
                      ("dependency_cycles", gj.DEPENDENCY_CYCLES_SQL)]:
        assert_same(getattr(gj, name)(spark, sf001), sf001, sql)


def test_only_parameter(spark, sf0001):
    deps = gj.dependency_edges(spark, sf0001, "deps").collect()
    assoc = gj.dependency_edges(spark, sf0001, "assoc").collect()
    assert all(r["via_deps"] and not r["via_assoc"] for r in deps)
    assert all(r["via_assoc"] and not r["via_deps"] for r in assoc)
    with pytest.raises(ValueError):
        gj.dependency_edges(spark, sf0001, "both")


def test_registry_records_odd_bodies(spark):
    # Registry documents made up for the test: truncated, numeric name, 404 and 502 rows.
    rows = [
        ("Foo_Bar", "2026-02-01 00:00:00", 200, '{"info": {"name": "Foo_Bar"}, "releases": {"1": [], "2": [{"f": 1}]}}'),
        ("foo-bar", "2026-02-02 00:00:00", 200, '{"info": {"name": "foo-bar"}, "releases": {"1": [{"f"'),
        ("num", "2026-02-01 00:00:00", 200, '{"info": {"name": 12}, "releases": {"1": [{"f": 1}]}}'),
        ("gone", "2026-02-01 00:00:00", 200, '{"info": {"name": "gone"}, "releases": {"1": [{"f": 1}]}}'),
        ("gone", "2026-02-03 00:00:00", 404, '{"message": "Not Found"}'),
        ("empty", "2026-02-01 00:00:00", 200, '{"info": {"name": "Empty"}, "releases": {"1": []}}'),
        ("down", "2026-02-01 00:00:00", 502, None),
    ]
    df = spark.createDataFrame(rows, "name string, fetched_at string, status int, body string") \
        .selectExpr("name", "cast(fetched_at as timestamp) fetched_at", "status", "body")
    got = {r["key"]: (r["found"], r["name"], r["has_release"])
           for r in reg.registry_records(df).collect()}
    assert got == {"foo-bar": (True, "Foo_Bar", True), "gone": (False, None, False),
                   "empty": (True, "Empty", False)}


def _bfs_pairs(edges):
    adj = collections.defaultdict(set)
    verts = set()
    for a, b, c, d in edges:
        adj[(a, b)].add((c, d))
        verts |= {(a, b), (c, d)}
    pairs = {}
    for s in verts:
        dist = {s: 0}
        q = collections.deque([s])
        while q:
            u = q.popleft()
            for w in adj[u]:
                if w not in dist:
                    dist[w] = dist[u] + 1
                    q.append(w)
        for t, d in dist.items():
            pairs[(s, t)] = d
    return adj, verts, pairs


def test_closure_family_against_brute_force(spark, sf001):
    _, rows = duck_rows(sf001, gj.DEPENDENCY_EDGES_SQL)
    adj, verts, pairs = _bfs_pairs([r[:4] for r in rows])
    got = {((r[0], r[1]), (r[2], r[3])): r[4] for r in gj.dependency_closure(spark, sf001).collect()}
    assert got == pairs
    reach = collections.defaultdict(set)
    for s, t in pairs:
        reach[s].add(t)
    sizes = {(r[0], r[1]): (r[2], r[3]) for r in gj.reach_sizes(spark, sf001).collect()}
    assert sizes == {v: (len(reach[v]), len(adj[v])) for v in verts}
    comps = {(r[0], r[1]): (r[2], r[3]) for r in gj.dependency_cycles(spark, sf001).collect()}
    expect = {}
    for v in verts:
        members = [w for w in reach[v] if v in reach[w]]
        if len(members) >= 2 or v in adj[v]:
            expect[v] = (min(f"{a}:{b}" for a, b in members), len(members))
    assert comps == expect
    approx = {(r[0], r[1]): r[2] for r in gj.approx_reach_sizes(spark, sf001).collect()}
    assert set(approx) == verts
    assert all(abs(approx[v] - len(reach[v])) <= max(1, 0.1 * len(reach[v])) for v in verts)


def test_closure_on_small_cycle(spark):
    e = spark.createDataFrame(
        [("pip", "a", "pip", "b"), ("pip", "b", "pip", "c"), ("pip", "c", "pip", "a"),
         ("pip", "c", "apt", "d"), ("apt", "d", "apt", "d")],
        "src_system string, src_key string, dst_system string, dst_key string")
    got = {(r[1], r[3]): r[4] for r in graph.closure(e).collect()}
    assert got[("a", "d")] == 3 and got[("a", "a")] == 0 and got[("d", "d")] == 0
    assert ("d", "a") not in got
    comps = {r[1]: (r[2], r[3]) for r in graph.cycles(e).collect()}
    assert comps == {"a": ("pip:a", 3), "b": ("pip:a", 3), "c": ("pip:a", 3), "d": ("apt:d", 1)}
    rev = {r[1]: (r[2], r[3]) for r in graph.reverse_dependents(e).collect()}
    assert rev["d"] == (3, 1) and rev["a"] == (2, 1)


def test_packed_search_keeps_runs_of_starts_and_not_pairs(spark):
    # 600 vertices lead to the head of a chain of four, whose last closes a cycle: three runs of starts.
    links = [(i, 600) for i in range(600)] + [(600, 601), (601, 602), (602, 603), (603, 600)]
    links = spark.createDataFrame(links, "vid long, next long")
    starts = spark.range(604).selectExpr("id as no", "id as vid")
    sets = packed.first_reached(starts, links, 5, "search").cache()
    got = {(r.no, r.vid): r.depth for r in packed.unpacked(sets).collect()}
    expected = {(i, i): 0 for i in range(604)}
    expected |= {(i, 600 + k): k + 1 for i in range(600) for k in range(4)}
    expected |= {(600 + i, 600 + k): (k - i) % 4 for i in range(4) for k in range(4)}
    assert got == expected
    assert sets.filter("vid >= 600").count() <= 4 * 3 * 5
    with pytest.raises(RuntimeError):
        packed.first_reached(starts, links, 3, "search")


def test_reach_sizes_of_some_packages(spark):
    e = spark.createDataFrame([("pip", "a", "pip", "b"), ("pip", "b", "pip", "c"), ("pip", "x", "pip", "a")],
                              "src_system string, src_key string, dst_system string, dst_key string")
    some = spark.createDataFrame([("pip", "a"), ("pip", "a"), ("pip", "alone")], "system string, key string")
    assert [tuple(r) for r in graph.reach_sizes(e, some).collect()] == [("pip", "a", 3, 1)]


def hub_graph(spark):
    """Edges around a hub, and what each package reaches by a plain search."""
    draw = random.Random(5)
    # Ten packages need the hub, which needs ten others; a few further edges run anywhere.
    pairs = {(f"a{i}", "hub") for i in range(10)} | {("hub", f"z{i}") for i in range(10)}
    names = sorted({end for pair in pairs for end in pair} | {f"m{i}" for i in range(6)})
    pairs |= {(draw.choice(names), draw.choice(names)) for _ in range(12)} | {("hub", "a0"), ("m0", "m1"), ("m1", "m0")}
    reach = {name: {name} for pair in pairs for name in pair}
    for _ in reach:
        for src, dst in pairs:
            reach[src] |= reach[dst]
    return spark.createDataFrame([("pip", a, "pip", b) for a, b in sorted(pairs)], graph.EDGE_COLS), pairs, reach


def count_pairs(monkeypatch) -> list[int]:
    """The number of pairs that each packed search finds from now on."""
    search, found = packed.reached, []

    def counted(*args):
        sets = search(*args)
        found.append(packed.unpacked(sets).count())
        return sets

    monkeypatch.setattr(packed, "reached", counted)
    return found


def test_reach_below_a_hub_is_counted_once(spark, monkeypatch):
    edges, _, reach = hub_graph(spark)
    found = count_pairs(monkeypatch)
    assert {r.key: r.reach_size for r in graph.reach_sizes(edges).collect()} == {k: len(v) for k, v in reach.items()}
    assert sum(found) < sum(len(v) for v in reach.values()) / 2


def test_cycles_are_searched_on_each_side_of_a_hub(spark, monkeypatch):
    edges, pairs, reach = hub_graph(spark)
    found = count_pairs(monkeypatch)
    groups = {k: sorted(o for o in v if k in reach[o]) for k, v in reach.items()}
    assert {r.key: (r.component, r.size) for r in graph.cycles(edges).collect()} == {
        k: (f"pip:{g[0]}", len(g)) for k, g in groups.items() if len(g) > 1 or (k, k) in pairs}
    assert sum(found) < sum(len(v) for v in reach.values()) / 2
