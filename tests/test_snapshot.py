"""The snapshot of fetched files: which fetch counts, and what is read for it."""

from __future__ import annotations

from pyspark.sql import functions as F

from pkgweave.sources import manifests as mf


def test_latest_fetch_decides_the_kind(spark):
    # Fetches made up for the test: a URL changes its kind, another is delivered twice.
    rows = [(1, "a", "Dockerfile", "2026-03-01", b"old"), (2, "a", "Requirements", "2026-03-02", b"new"),
            (3, "b", "Dockerfile", "2026-03-01", b"b"), (3, "b", "Dockerfile", "2026-03-01", b"b")]
    fetches = spark.createDataFrame([(i, u, "r", k, 1, t, 200, bytearray(c)) for i, u, k, t, c in rows],
                                    "fetch_id long, url string, repo string, kind string, dir_no long, "
                                    "fetched_at string, status int, content binary") \
        .withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
    found = {kind: {(r.url, r.text, r.n_fetches) for r in mf.current_files(fetches, kind).collect()}
             for kind in ("Dockerfile", "Requirements", None)}
    assert found == {"Dockerfile": {("b", "b", 1)}, "Requirements": {("a", "new", 2)},
                     None: {("b", "b", 1), ("a", "new", 2)}}
    assert mf.manifest_snapshot(fetches).count() == 2


def test_contents_are_read_only_when_asked_for(spark, sf0001):
    fetches = spark.read.parquet(f"{sf0001}/manifests.parquet")
    plan = mf.manifest_snapshot(fetches).select("url", "repo")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "content:binary" not in plan and "content#" not in plan
