"""From fetched files to baskets, counts and rules, on a small crawl made up for the test."""

from __future__ import annotations

import glob
from itertools import combinations

import pytest

from pkgweave.operators.frontier import expand
from pkgweave.plans import corpus_jobs as cj
from pkgweave.sources.tables import SCHEMAS

HOST = "https://raw.codehost.test"
APP, TOOL, ROOT, BASE, LOST = (f"{HOST}/{p}" for p in (
    "r1/main/Dockerfile", "r1/main/tool/Dockerfile", "r2/main/requirements.txt", "r2/main/base.txt", "r3/main/Dockerfile"))
FILES = [
    (APP, "r1", "Dockerfile", 1, 200, "FROM x\nRUN apt-get install -y git && pip install Flask -r more.txt ./here"),
    (TOOL, "r1", "Dockerfile", None, 200, "FROM x\nRUN pip install flask six"),
    (ROOT, "r2", "Requirements", 3, 200, "six>=1\n-r base.txt\n-r gone.txt\n"),
    (BASE, "r2", "Requirements", None, 200, "flask\n"),
    (LOST, "r3", "Dockerfile", 4, 404, "404: Not Found"),
]
BASKETS = {("dockerfile", APP, 1, ("apt_git", "pip_Flask", "pip_req_more.txt")),
           ("dockerfile", TOOL, None, ("pip_flask", "pip_six")),
           ("requirements", ROOT, 3, ("pip_flask", "pip_six"))}


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    from datetime import datetime

    folder = str(tmp_path_factory.mktemp("crawl"))
    rows = [(n, url, repo, kind, dir_no, datetime(2026, 3, 1), status, bytearray(text.encode()))
            for n, (url, repo, kind, dir_no, status, text) in enumerate(FILES)]
    spark.createDataFrame(rows, SCHEMAS["manifests"]).coalesce(1).write.parquet(f"{folder}/manifests.parquet")
    return folder


def test_targets_are_classified_in_order(spark, crawl):
    found = {(r.url, r.target_no, r.corpus, r.kind) for r in cj.pip_targets(spark, crawl).collect()}
    assert found == {
        (APP, 1, "dockerfile", "package"), (APP, 2, "dockerfile", "include"), (APP, 3, "dockerfile", "local"),
        (TOOL, 1, "dockerfile", "package"), (TOOL, 2, "dockerfile", "package"),
        (ROOT, 1, "requirements", "package"), (ROOT, 2, "requirements", "include"),
        (ROOT, 3, "requirements", "include"), (BASE, 1, "requirements", "package")}


def test_baskets_and_their_text_lines(spark, crawl, tmp_path):
    merged = cj.merged_baskets(spark, crawl, str(tmp_path / "merged"))
    assert {(r.corpus, r.url, r.basket_id, tuple(r["items"])) for r in merged.collect()} == BASKETS
    for corpus, job in (("dockerfile", cj.dockerfile_baskets), ("requirements", cj.requirements_baskets)):
        found = job(spark, crawl, str(tmp_path / corpus)).collect()
        assert {(corpus, r.url, r.basket_id, tuple(r["items"])) for r in found} == {b for b in BASKETS if b[0] == corpus}
    lines = [line.split(" ") for part in glob.glob(f"{tmp_path}/merged/text/part-*")
             for line in open(part).read().splitlines()]
    assert sorted(tuple(items) for _, *items in lines) == sorted(items for *_, items in BASKETS)
    assert all(number.isdigit() for number, *_ in lines)


def test_counts_of_packages_and_repositories(spark, crawl):
    popular = {tuple(r) for r in cj.package_popularity(spark, crawl).collect()}
    assert popular == {("apt", "git", 1, 1, 0, 1), ("pip", "flask", 3, 2, 1, 2), ("pip", "six", 2, 1, 1, 2)}
    estimated = {tuple(r) for r in cj.approx_repo_counts(spark, crawl).collect()}
    assert estimated == {(system, key, repos) for system, key, *_, repos in popular}
    profiles = {(r.repo, r.n_files, tuple(r.packages)) for r in cj.repo_package_profile(spark, crawl).collect()}
    assert profiles == {("r1", 2, ("apt:git", "pip:flask", "pip:six")), ("r2", 1, ("pip:flask", "pip:six"))}


def test_rules_of_the_crawl(spark, crawl):
    baskets = [set(items) for *_, items in BASKETS]

    def freq(items):
        return sum(set(items) <= b for b in baskets)

    sets = {s for b in baskets for k in range(2, len(b) + 1) for s in combinations(sorted(b), k)}
    expected = {(a, tuple(i for i in s if i not in a), freq(s)) for s in sets for k in range(1, len(s))
                for a in combinations(s, k) if freq(s) / freq(a) >= 0.7}
    found = cj.manifest_association_rules(spark, crawl).collect()
    assert {(tuple(r.antecedent), tuple(r.consequent), r.freq) for r in found} == expected
    assert len(found) == len(expected)


def test_loops_end_at_their_limit(spark):
    """A chain of three steps is followed whole under a limit of three, and refused under two."""
    start = spark.createDataFrame([(0,)], "n int")

    def follow(limit):
        return expand(start, lambda ahead, _: ahead.selectExpr("n + 1 AS n").filter("n <= 3"), ["n"], limit, "chain")

    assert {r.n for r in follow(3).collect()} == {0, 1, 2, 3}
    with pytest.raises(RuntimeError, match="chain"):
        follow(2)
