"""Version pins, missing companions, rule drift, similar projects and whole-part import matches."""

from __future__ import annotations

import itertools
import random

from conftest import assert_same

from pkgweave.operators import dockerfile, mining, render, resolve
from pkgweave.operators.similarity import similar_sets
from pkgweave.plans import corpus_jobs, mining_jobs


def test_exact_versions_only(spark):
    cases = {"a_B[x,y]==1.0": ("a-b", "1.0"), "a==1.0.*": None, "a===1": None, "a>=1": None, "a==1,<2": None,
             "a==$V": None, "a": None, "a!=1": None}
    rows = [(t, "pip", t) for t in cases] + [("deb", "apt", "Lib_x=1:2.0~rc1-3"), ("any", "apt", "libx=2*")]
    found = {r.url: (r.key, r.version)
             for r in dockerfile.pins(spark.createDataFrame(rows, "url string, system string, target string")).collect()}
    assert found == {t: v for t, v in cases.items() if v} | {"deb": ("Lib_x", "1:2.0~rc1-3")}


def test_version_pins_of_files(spark, tmp_path):
    # Manifests made up for the test.
    files = [(1, "http://h/a/Dockerfile", "Dockerfile", "RUN pip install six==1.0 six==1.0 && apt-get install -y curl=7\n"),
             (2, "http://h/a/requirements.txt", "Requirements", "Six == 1.0  # why\n-r more.txt\nflask>=1\n"),
             (3, "http://h/a/more.txt", "Requirements", "six==1.0.0 ; python_version<'3'\n")]
    spark.createDataFrame([(i, u, "a/a", k, None if i == 3 else i, 200, bytearray(t.encode())) for i, u, k, t in files],
                          "fetch_id long, url string, repo string, kind string, dir_no long, status int, content binary") \
        .selectExpr("*", "timestamp'2026-03-01 00:00:00' AS fetched_at").write.parquet(f"{tmp_path}/manifests.parquet")
    found = {tuple(r) for r in corpus_jobs.version_pins(spark, str(tmp_path)).collect()}
    assert found == {("pip", "six", "1.0", 2), ("pip", "six", "1.0.0", 1), ("apt", "curl", "7", 1)}


def test_names_carry_pins(spark):
    ordered = spark.createDataFrame([(1, 1, "apt", "curl", "curl"), (1, 2, "pip", "six", "Six"), (1, 3, "pip", "a", "a")],
                                    "project_id long, step int, system string, key string, name string")
    pins = spark.createDataFrame([("apt", "curl", "7"), ("pip", "six", "1.0")], "system string, key string, version string")
    assert {r.key: r.name for r in render.pinned(ordered, pins).collect()} == {"curl": "curl=7", "six": "Six==1.0", "a": "a"}


def test_missing_items_and_rule_changes(spark):
    draw = random.Random(5)
    sides = [[sorted(draw.sample("abcdef", draw.randint(1, 5))) for _ in range(60)] for _ in range(2)]
    sides[1] = [b for b in sides[1] if "f" not in b]
    before, after = (spark.createDataFrame([(b,) for b in s], "items array<string>") for s in sides)
    rules = [(["a"], ["b"], 0.8), (["a", "c"], ["b"], 0.9), (["f"], ["a"], 0.7), (["d"], ["a", "b"], 0.7)]
    table = spark.createDataFrame(rules, "antecedent array<string>, consequent array<string>, confidence double")
    expected = {}
    for basket, (needs, gives, confidence) in itertools.product(sides[0], rules):
        if len(gives) == 1 and set(needs) <= set(basket) and gives[0] not in basket:
            expected.setdefault((tuple(basket), gives[0]), set()).add((tuple(needs), confidence))
    found = {(tuple(r["items"]), r["item"]): (r.confidence, r.n_rules) for r in mining.missing_items(before, table).collect()}
    assert found == {k: (max(c for _, c in v), len(v)) for k, v in expected.items()}

    def confidence(baskets, needs, gives):
        held = [b for b in baskets if set(needs) <= set(b)]
        return sum(set(gives) <= set(b) for b in held) / len(held) if held else None

    changes = {(tuple(r.antecedent), tuple(r.consequent)): r for r in mining.rule_changes(before, after, table).collect()}
    assert len(changes) == len(rules)
    for needs, gives, _ in rules:
        row = changes[tuple(needs), tuple(gives)]
        old, new = (confidence(s, needs, gives) for s in sides)
        assert (row.conf_before, row.conf_after) == (old, new)
        assert row.change == (None if new is None else new - old)


def test_similar_sets_against_all_pairs(spark):
    draw = random.Random(3)
    sets = {i: frozenset(draw.choices("abcdefghijklmnop", range(16, 0, -1), k=draw.randint(1, 12))) for i in range(70)}
    sets[70] = sets[1]
    expected = {(a, b): (len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
                for a, b in itertools.combinations(sets, 2)}
    rows = spark.createDataFrame([(i, x) for i, s in sets.items() for x in s], "project_id long, resource string")
    found = [tuple(r) for r in similar_sets(rows, 0.3).collect()]
    assert len(found) == len(set(found))
    assert {(a, b): (n, s) for a, b, n, s in found} == {k: v for k, v in expected.items() if v[1] >= 0.3}


def test_imports_match_whole_parts(spark):
    imports = spark.createDataFrame([("yamllint",), ("yaml.nodes",)], "resource string")
    provides = spark.createDataFrame([("pip", "PyYAML", "yaml")], "system string, package string, resource string")
    packages = spark.createDataFrame([("pip", "yamllint")], "system string, name string")
    def found(**options):
        return {(r.resource, r.key, r.via) for r in resolve.candidate_packages(imports, provides, packages, **options).collect()}
    whole = found(boundary=True)
    assert {(r, k) for r, k, _ in whole} == {("yamllint", "yamllint"), ("yaml.nodes", "pyyaml")}
    assert {(r, k) for r, k, _ in found() - whole} == {("yamllint", "pyyaml")}


def test_fp_growth_matches_reference(spark, sf001):
    assert_same(mining_jobs.fp_growth_itemsets(spark, sf001), sf001, mining_jobs.FREQUENT_ITEMSETS_SQL)
