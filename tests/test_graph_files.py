"""Graph files and broken manifests on small made-up tables."""

from __future__ import annotations

import datetime as dt

from pkgweave.operators import graph, graph_files
from pkgweave.plans import corpus_jobs as cj
from pkgweave.sources.tables import SCHEMAS


def test_paths_through_the_graph_are_the_resource_edges(spark, tmp_path):
    def table(name, rows):
        return spark.createDataFrame([*rows, rows[0]], SCHEMAS[name])  # with a repeated row

    tables = {
        "packages": table("packages", [("pip", "A_b"), ("pip", "a-b"), ("apt", "x,\"y")]),
        "provides": table("provides", [("pip", "a-b", "1", "ab"), ("pip", "C", None, "ab"), ("apt", "x,\"y", "", "lib")]),
        "requires": table("requires", [("pip", "c", "2", "lib"), ("pip", "d", "1", "ab"), ("pip", "A-B", "1", "none")]),
        "associations": table("associations", [("pip", "A_b", "apt", "x,\"y", 0.5, 2.0), ("pip", "a-b", "apt", "x,\"y", None, 2.0)])}
    rows = graph_files.graph_rows(**tables)
    graph_files.write_graph(rows, str(tmp_path / "out"))
    found = rows.collect()
    nodes, links = {r.id: r for r in found if r.id}, [(r.label, r.from_id, r.to_id) for r in found if not r.id]
    assert len(nodes) + len(links) == len(found) == len({tuple(r) for r in found}) and len(links) == len(set(links))
    assert all(a in nodes and b in nodes for _, a, b in links)

    def steps(label, ends, back=False):
        return [b if not back else a for n in ends for kind, a, b in links if kind == label and (b if back else a) == n]

    edges = set()
    for r in nodes.values():
        if r.label == "package":
            needed = steps("resource_dependency", steps("version", [r.id]))
            for end in steps("version", steps("resource", needed, back=True), back=True):
                edges.add((r.system, r.name, nodes[end].system, nodes[end].name))
    assert edges == {tuple(r) for r in graph.resource_edges(tables["requires"], tables["provides"]).collect()}
    assert sum(r.label == "association" for r in nodes.values()) == 2
    written = spark.read.option("header", True).option("escape", '"').csv(str(tmp_path / "out/nodes"))
    assert {r.id: r["name"] for r in written.filter("label = 'package'").collect()} == {
        i: r.name for i, r in nodes.items() if r.label == "package"}
    assert written.count() == len(nodes)


def test_broken_manifests_name_what_is_to_blame(spark, tmp_path):
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    files = {"a.txt": ("Requirements", 1, "six==3\ngone\nunknown==1\nok>=1\n-r b.txt\n-r missing.txt"),
             "b.txt": ("Requirements", None, "ok<1"), "d": ("Dockerfile", 2, "RUN pip install ok==2 && apt-get install gone")}
    spark.createDataFrame([(i, f"h/{u}", "o/r", k, d, at, 200, t.encode()) for i, (u, (k, d, t)) in enumerate(files.items())],
                          SCHEMAS["manifests"]).write.parquet(f"{tmp_path}/manifests.parquet")
    body = '{"info": {"name": "x"}, "releases": {"1": [{"f": 1}], "2": [{"f": 1}]}}'
    spark.createDataFrame([("six", at, 200, body), ("ok", at, 200, body), ("gone", at, 404, "{}")], SCHEMAS["registry_docs"]) \
        .write.parquet(f"{tmp_path}/registry_docs.parquet")
    assert sorted(tuple(r) for r in cj.broken_manifests(spark, str(tmp_path)).collect()) == [
        ("h/a.txt", "include", "h/missing.txt"), ("h/a.txt", "package", "gone"), ("h/a.txt", "version", "ok"),
        ("h/a.txt", "version", "six")]
