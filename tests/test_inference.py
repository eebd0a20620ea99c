"""Python source parsing, dependency resolution and rendering on small hand-built inputs."""

from __future__ import annotations

from pkgweave.operators import graph
from pkgweave.operators import pysource as ps
from pkgweave.operators import render
from pkgweave.operators import resolve as rs
from pkgweave.plans import inference_jobs as ij

STDLIB = frozenset({"os", "sys", "json"})


def test_parse_imports_and_calls():
    mods, calls = ps.parse_source("import os.path, numpy as np\nnp.zeros(3).sum()", STDLIB)
    assert mods == ["os.path", "numpy"]
    assert calls == ["numpy.zeros", "numpy.zeros.sum"]
    mods, calls = ps.parse_source("from sklearn.svm import SVC as S\nS()", STDLIB)
    assert (mods, calls) == (["sklearn.svm"], ["sklearn.svm.SVC"])
    mods, calls = ps.parse_source("from .util import f\nd[0].get(1)", STDLIB)
    assert (mods, calls) == ([], ["subscript.get"])
    assert ps.parse_source("import yaml\ndef (", STDLIB) is None
    assert ps.parse_source('print "legacy"', STDLIB) is None
    mods, calls = ps.parse_source(
        "from json import loads as L\nimport a.b as x\ny = x.c\nclass K:\n  def f(self):\n"
        "    import inner\n    self.m = x\n    y.d()\n    L('1')\n", STDLIB)
    assert mods == ["json", "a.b", "inner"]
    assert calls == ["a.b.c.d", "loads"]


def test_selection_imports_and_health(spark):
    projects = spark.createDataFrame([(1, "/p/app", "dir"), (2, "/p/tool.py", "file"), (3, "/p/none", "dir")],
                                     "project_id long, path string, layout string")
    sources = spark.createDataFrame([
        (1, "main.py", "import os\nimport requests\nfrom yaml import load"),
        (1, "main.py", "import os\nimport requests\nfrom yaml import load"),
        (1, "sub/x.py", "import hidden"), (1, "README.md", "import nothing"),
        (1, "old.py", 'import urllib2\nprint "x"  # legacy\nfrom . import y\nfrom six.moves import z'),
        (2, "tool.py", "import os.path\nimport Flask_Login.ext"), (3, "notes.txt", "x"),
        (3, "gone.py", None)], "project_id long, path string, content string")
    files = ps.read_sources(projects, sources)
    assert sorted((r[0], r[1]) for r in files.collect()) == [(1, "main.py"), (1, "old.py"), (2, "tool.py")]
    imports = ps.python_imports(ps.parse_files(files, STDLIB))
    stdlib = spark.createDataFrame([("os", False), ("urllib2", True)], "module string, py2_only boolean")
    res = sorted(tuple(r) for r in ps.imported_resources(imports, stdlib).collect())
    assert res == [(1, "requests"), (1, "yaml"), (2, "Flask_Login.ext")]
    health = {r[0]: (r[1], r[2], r[3]) for r in ps.parse_health(projects, files, imports).collect()}
    assert health == {1: (2, 1, ["old.py"]), 2: (1, 0, []), 3: (0, 0, [])}
    bad = imports.filter("error = 'syntax'").select("project_id", "path")
    lines = sorted(tuple(r) for r in ps.line_imports(files.join(bad, ["project_id", "path"])).collect())
    assert lines == [(1, "old.py", "six.moves"), (1, "old.py", "urllib2")]


def test_resolution_and_rendering(spark):
    resources = spark.createDataFrame([(1, "yamllint"), (1, "web.app"), (1, "Req_Lib"), (2, "nothing")],
                                      "project_id long, resource string")
    provides = spark.createDataFrame([("pip", "yaml_pkg", "1", "yaml"), ("pip", "webkit", None, "web")],
                                     "system string, package string, version string, resource string")
    packages = spark.createDataFrame([("pip", "yamllint")], "system string, name string")
    cand = rs.candidate_packages(resources, provides, packages)
    assert sorted(tuple(r) for r in cand.collect()) == [
        ("web.app", "pip", "webkit", "provides"), ("yamllint", "pip", "yaml-pkg", "provides"),
        ("yamllint", "pip", "yamllint", "name")]
    valid = spark.createDataFrame([("pip", "yaml-pkg", "Yaml_Pkg"), ("pip", "webkit", "WebKit"),
                                   ("apt", "libz", "libz"), ("pip", "base", "base")],
                                  "system string, key string, name string")
    registered = spark.createDataFrame([("req-lib", "Req_Lib"), ("yaml-pkg", "Yaml_Pkg")],
                                       "key string, name string")
    direct = rs.direct_dependencies(resources, cand, valid, registered)
    got = sorted((r[0], r[2], r[3], r[4], r[5]) for r in direct.collect())
    assert got == [(1, "req-lib", "Req_Lib", "registry", ["Req_Lib"]),
                   (1, "webkit", "WebKit", "graph", ["web.app"]),
                   (1, "yaml-pkg", "Yaml_Pkg", "graph", ["yamllint"])]
    edges = spark.createDataFrame([("pip", "webkit", "apt", "libz"), ("apt", "libz", "pip", "hidden"),
                                   ("pip", "hidden", "pip", "base"), ("pip", "base", "pip", "webkit")],
                                  "src_system string, src_key string, dst_system string, dst_key string")
    trans = rs.transitive_dependencies(direct, edges, valid)
    assert sorted((r[0], r[2], r[4]) for r in trans.collect()) == [(1, "base", 3), (1, "libz", 1)]
    reach = spark.createDataFrame([("pip", "webkit", 4), ("apt", "libz", 4), ("pip", "base", 4)],
                                  "system string, key string, reach_size long")
    ordered = rs.install_order(direct, trans, reach)
    steps = render.install_steps(ordered)
    projects = spark.createDataFrame(
        [(1, "/srv/app/", None, None, None), (2, "/srv/one.py", "img:1", "run", ["-x"])],
        "project_id long, path string, image string, cmd string, args array<string>")
    texts = {r[0]: r[1] for r in render.render_install_commands(projects, steps).collect()}
    assert texts[1] == ("apt-get update,pip install Req_Lib,pip install Yaml_Pkg,apt-get install -y libz,"
                        "pip install base,pip install WebKit")
    assert texts[2] == ""
    docker = {r[0]: r[1] for r in render.render_dockerfiles(projects, steps).collect()}
    assert docker[2] == 'FROM img:1\nCOPY /srv/one.py /one.py\nCMD ["run", "-x"]\n'
    assert docker[1].startswith("FROM python:2.7.13\nCOPY /srv/app/ /app\nRUN apt-get update\n")
    assert docker[1].endswith('RUN pip install WebKit\nCMD ["python", "/app"]\n')
    reqs = {r[0]: r[1] for r in render.render_requirements(projects, ordered).collect()}
    assert reqs == {1: "Req_Lib\nYaml_Pkg\nbase\nWebKit\n", 2: ""}
    summary = {r[0]: tuple(r[1:]) for r in rs.inference_summary(projects, resources, direct, trans).collect()}
    assert summary[1][:4] == (3, 3, 2, 2)
    assert summary[2] == (1, 0, 0, 0, ["nothing"], [], [])
    unknown = sorted(tuple(r) for r in rs.unknown_imports(resources, direct).collect())
    assert unknown == [("nothing", 1)]


def test_whole_inference_formats(spark, sf0001):
    docker = ij.infer_environments(spark, sf0001)
    meta = ij.infer_environments(spark, sf0001, fmt="metadata")
    n = spark.read.parquet(f"{sf0001}/projects.parquet").count()
    assert docker.count() == n and meta.count() == n
    assert all(r["output"].endswith("\n") and r["output"].startswith("FROM ") for r in docker.collect())
    import json

    doc = json.loads(meta.first()["output"])
    assert set(doc) == {"project_id", "n_resources", "n_direct", "n_transitive", "n_resolutions",
                        "resources", "direct", "transitive"}


def test_shared_packages_are_held_once(spark):
    """Packages p0 to p29 form a ring that most made-up projects reach; each has few of its own."""
    links = [(f"p{i}", f"p{(i + 1) % 30}") for i in range(30)] + [("p3", "tail"), ("p7", "tail"), ("tail", "end"), ("up", "p0"),
             ("top", "up"), ("top", "side"), ("side", "end"), ("lone", "far"), ("far", "end")]
    edges = spark.createDataFrame([("pip", a, "apt" if b == "end" else "pip", b) for a, b in links],
                                  "src_system string, src_key string, dst_system string, dst_key string")
    names = sorted({n for link in links for n in link} - {"p5", "up"})  # these two can't be installed, but lead on
    valid = spark.createDataFrame([("apt" if n == "end" else "pip", n, n.upper()) for n in names], "system string, key string, name string")
    starts = {1: ["top"], 2: ["p4", "tail"], 3: ["lone"], 4: ["side", "p9", "lone"], 5: ["unlinked"], 6: ["tail", "far"]}
    direct = spark.createDataFrame([(p, "pip", k, k.upper(), "graph") for p, ks in starts.items() for k in ks],
                                   "project_id long, system string, key string, name string, via string")
    g = graph.IndexedGraph(edges)
    reach = graph.reach_sizes(g)
    packages = rs.ProjectPackages.search(direct, g, valid)
    assert packages.own.count() < 25 and packages.users.count() == 3
    ordered = rs.install_order(direct, rs.transitive_dependencies(direct, edges, valid), reach)
    assert ordered.count() > 90
    sized = packages.each(lambda df: rs.with_reach(df, reach))
    lists = sized.lists("reach_size", "system", "key", "name")
    found = {(r.project_id, i + 1, p.system, p.key, p.name, p.reach_size) for r in lists.collect() for i, p in enumerate(r.packages)}
    assert found == {tuple(r) for r in ordered.collect()}
    projects = spark.createDataFrame([(p, f"/srv/{p}.py", None, None, None) for p in range(8)],
                                     "project_id long, path string, image string, cmd string, args array<string>")
    texts = render.render_dockerfiles(projects, render.step_lists(sized)).collect()
    assert sorted(texts) == sorted(render.render_dockerfiles(projects, render.install_steps(ordered)).collect())
