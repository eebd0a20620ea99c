"""Joint versions, package history and daily statistics on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from pkgweave.functions import versions
from pkgweave.plans import corpus_jobs as cj
from pkgweave.sources.tables import SCHEMAS
from pkgweave.streaming import crawl_stats as cs


def numbers(version, size=6):
    own = [int(x) for x in version.split(".")]
    return own + [0] * (size - len(own))


def fits(version, condition):
    sign = condition[:2] if condition[1] == "=" else condition[0]
    other = condition[len(sign):]
    a = numbers(version)
    if other.endswith(".*"):
        lead = [int(x) for x in other[:-2].split(".")]
        return (a[:len(lead)] == lead) == (sign == "==")
    b = numbers(other)
    if sign == "~=":
        return a >= b and fits(version, f"=={other.rpartition('.')[0]}.*")
    return {"==": a == b, "!=": a != b, "<": a < b, "<=": a <= b, ">": a > b, ">=": a >= b}[sign]


def test_newest_version_matches_a_search(spark):
    rng = random.Random(2)
    texts = ["1", "1.0", "1.0.0", "1.2", "1.2.3", "1.10", "2.0.1", "02.1", "0.9", "0", "10.0", "99999999999999999999.1"]
    signs = ["==", "!=", "<", "<=", ">", ">="]
    known = [s + v for s in signs for v in texts] + ["==1.*", "!=1.2.*", "==1.0.*", "~=1.2", "~=1.2.3", "~=1.0.0", "==1.0.0.0.*"]
    rows = [([*rng.sample(texts, 6), "2.0rc1", "1.x"], rng.sample(known, rng.randint(0, 3))) for _ in range(300)]
    rows += [(texts, [c]) for c in known]
    df = spark.createDataFrame(rows, "versions array<string>, conditions array<string>")
    for r in df.withColumn("newest", versions.newest(F.col("versions"), F.col("conditions"))).collect():
        fitting = [v for v in r.versions if v in texts and all(fits(v, c) for c in r.conditions)]
        assert r.newest == max(fitting, key=lambda v: (numbers(v), v), default=None), r


def test_conditions_of_specifiers(spark):
    cases = {">= 1.0 , <2": [">=1.0", "<2"], "==1.*;python_version<'3'": ["==1.*"], "===1": [], "~=1": [], "~=1.0": ["~=1.0"],
             ">1.*": [], "==1.0rc1,!=2": ["!=2"], "": [], "==1 --hash=x": ["==1"], "==$V": []}
    df = spark.createDataFrame([(c,) for c in cases], "c string")
    assert {r.c: r.found for r in df.select("c", versions.conditions_of(F.col("c")).alias("found")).collect()} == cases


DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def fetches(spark, rows):
    """Made-up fetches: ``(fetch_id, url, kind, dir_no, hours, status, text)``."""
    return spark.createDataFrame([(i, f"h/{u}", "o/r", k, d, DAY + dt.timedelta(hours=h), s, None if t is None else t.encode())
                                  for i, u, k, d, h, s, t in rows], SCHEMAS["manifests"])


def test_history_equals_the_state_at_every_time(spark, tmp_path):
    req, doc = "Requirements", "Dockerfile"
    rows = [(1, "a.txt", req, 1, 0, 200, "Flask[x]>1\n-r base.txt"), (2, "base.txt", req, None, 2, 200, "six\n-r a.txt"),
            (3, "base.txt", req, None, 5, 200, "attrs"), (4, "a.txt", req, 1, 7, 200, "flask\n-r base.txt\nsix"),
            (5, "a.txt", req, 1, 9, 404, "404"), (6, "a.txt", req, 1, 11, 200, "flask"), (7, "d", doc, 2, 3, 200, "RUN pip install six"),
            (8, "d", doc, 2, 6, 200, "ENV P=six\nRUN pip install $P && apt-get install curl"), (9, "d", doc, 2, 6, 200, "RUN pip install yaml"),
            (10, "base.txt", req, None, 11, 503, None), (11, "d", doc, 2, 12, 200, "")]
    log = fetches(spark, [*rows[::-1], rows[3], rows[6]]).coalesce(1)
    log.write.parquet(f"{tmp_path}/manifests.parquet")
    found = cj.manifest_package_history(spark, str(tmp_path)).collect()
    assert len({(r.url, r.system, r.key, r.added_at) for r in found}) == len(found)
    for hours in (0, 2, 5, 6, 9, 11, 12):
        # collect() gives local times without a zone, so both sides are compared as seconds
        now = (DAY + dt.timedelta(hours=hours)).timestamp()
        state = {(r.url, r.system, r.key) for r in found
                 if r.added_at.timestamp() <= now and (r.dropped_at is None or r.dropped_at.timestamp() > now)}
        seen = fetches(spark, [r for r in rows if r[4] <= hours])
        assert state == {(r.url, r.system, r.key) for r in cj.Corpus(spark, "", fetches=seen).package_mentions.collect()}, hours
    flask = [r for r in found if r.key == "flask"]
    assert len(flask) == 2  # unchanged by the fetch after 7 hours, gone while the file was missing


def test_days_are_published_once_when_they_close(spark, tmp_path):
    live, state = tmp_path / "live", str(tmp_path / "state")
    batches = [[(1, 0), (2, 20), (2, 20)], [(3, 30), (4, 75)], [(5, 10), (6, 97)], [(7, 121), (8, 60)]]  # id, hours
    rows = [[(i, f"u{i % 3}", "Dockerfile", 1, h, 200, "x" * i) for i, h in batch] for batch in batches]
    closed = []
    for n, batch in enumerate(rows):
        fetches(spark, batch).coalesce(1).write.mode("append").parquet(str(live))
        found = cs.fetch_daily_stats(spark, str(live), state).collect()
        own = {i: h for b in batches[:n + 1] for i, h in b}
        days = sorted({h // 24 for h in own.values()})
        assert sorted((r.day - DAY.date()).days for r in found) == days
        assert {(r.day - DAY.date()).days: (r.n_fetches, r.n_bytes) for r in found} == {
            d: (sum(h // 24 == d for h in own.values()), sum(i for i, h in own.items() if h // 24 == d)) for d in days}
        stored = spark.read.parquet(f"{state}/stats").collect()
        closed.append(sorted((r.day - DAY.date()).days for r in stored))
    assert closed == [[], [], [0], [0, 1]]  # never twice, and not before three days after their end


def test_joint_versions_of_a_repository(spark, tmp_path):
    """Made-up manifests of one repository whose conditions fit, conflict or are missing."""
    rows = [(1, "a.txt", "Requirements", 1, 0, 200, "Flask>=1.0 , <2 # c\nsix==1\nnone\n-r b.txt"),
            (2, "b.txt", "Requirements", None, 0, 200, "attrs"), (3, "d", "Dockerfile", 2, 0, 200, "RUN pip install 'flask[x]!=1.5' six==2")]
    fetches(spark, rows).write.parquet(f"{tmp_path}/manifests.parquet")
    body = '{"info": {"name": "%s"}, "releases": {%s}}'
    docs = {"flask": ("1.0", "1.4", "1.5", "2.0"), "six": ("1", "2"), "attrs": ("1.0", "1.0.0", "3rc1")}
    spark.createDataFrame([(k, DAY, 200, body % (k, ", ".join(f'"{v}": [{{"f": 1}}]' for v in vs) + ', "9": []'))
                           for k, vs in docs.items()], SCHEMAS["registry_docs"]).write.parquet(f"{tmp_path}/registry_docs.parquet")
    found = {r.key: (r.repo, r.conditions, r.version) for r in cj.joint_versions(spark, str(tmp_path)).collect()}
    assert found == {"flask": ("o/r", ["!=1.5", "<2", ">=1.0"], "1.4"), "six": ("o/r", ["==1", "==2"], None),
                     "attrs": ("o/r", [], "1.0.0")}
