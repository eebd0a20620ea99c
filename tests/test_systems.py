"""A third package system that works from a row of rules alone, on small made-up tables."""

from __future__ import annotations

from pkgweave.functions.systems import DEFAULT_RULES, SCHEMA, keyed_graph
from pkgweave.operators import graph, render
from pkgweave.plans.graph_jobs import validate

NPM = ("npm", True, True, True, "npm install --global", "npm cache verify", "@")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_further_system_needs_only_a_row(spark):
    tables = {
        "packages": spark.createDataFrame([("pip", "A_b"), ("npm", "Left_Pad"), ("apt", "Git"), ("gem", "rails")], "system string, name string"),
        "requires": spark.createDataFrame([("npm", "LEFT-PAD", "pad"), ("gem", "rails", "pad")], "system string, package string, resource string"),
        "provides": spark.createDataFrame([("npm", "Core_Js", "pad"), ("pip", "a-B", "pad")], "system string, package string, resource string"),
        "associations": spark.createDataFrame([("pip", "a_b", "npm", "CORE_JS"), ("gem", "rails", "pip", "x")],
                                              "src_system string, src string, dst_system string, dst string")}
    records = spark.createDataFrame([("a-b", True, "A_b", True), ("left-pad", True, "left-pad", True), ("core-js", False, None, False)],
                                    "key string, found boolean, name string, has_release boolean")
    rules = spark.createDataFrame([*DEFAULT_RULES, NPM], SCHEMA)
    keyed = keyed_graph(tables, rules)
    assert rows(graph.named_packages(**keyed)) == [("apt", "Git"), ("npm", "core-js"), ("npm", "left-pad"), ("pip", "a-b")]
    edges = graph.dependency_edges(keyed["requires"], keyed["provides"], keyed["associations"])
    assert rows(edges.select(*graph.EDGE_COLS)) == [("npm", "left-pad", "npm", "core-js"), ("npm", "left-pad", "pip", "a-b"),
                                                    ("pip", "a-b", "npm", "core-js")]
    valid = validate(graph.named_packages(**keyed), records, rules)
    assert rows(valid) == [("apt", "Git", "Git"), ("npm", "left-pad", "left-pad"), ("pip", "a-b", "A_b")]
    # Without the row, the other systems stay as they are.
    assert rows(validate(graph.named_packages(**keyed), records)) == [("apt", "Git", "Git"), ("pip", "a-b", "A_b")]


def test_update_commands_come_first_by_system(spark):
    ordered = spark.createDataFrame([(1, 1, "npm", "left-pad", "left-pad"), (1, 2, "apt", "git", "git"), (1, 3, "pip", "a", "A"),
                                     (2, 1, "pip", "a", "A")], "project_id long, step int, system string, key string, name string")
    rules = spark.createDataFrame([*DEFAULT_RULES, NPM], SCHEMA)
    steps = render.install_steps(ordered, rules)
    assert [(r.project_id, " ".join([r.command, *r.args])) for r in steps.orderBy("project_id", "step").collect()] == [
        (1, "apt-get update"), (1, "npm cache verify"), (1, "npm install --global left-pad"), (1, "apt-get install -y git"),
        (1, "pip install A"), (2, "pip install A")]
    default = [(r.step, r.command, r.args) for r in render.install_steps(ordered).orderBy("step").collect() if r.project_id == 1]
    assert default == [(0, "apt-get", ["update"]), (2, "apt-get", ["install", "-y", "git"]), (3, "pip", ["install", "A"])]
    pins = spark.createDataFrame([("npm", "left-pad", "1.3"), ("apt", "git", "2")], "system string, key string, version string")
    assert {r.name for r in render.pinned(ordered, pins, rules).collect()} == {"left-pad@1.3", "git=2", "A"}
