"""Incremental jobs: several micro-batches, a restart midway, results equal to the batch jobs."""

from __future__ import annotations

import math

import pytest
from conftest import normalise

from pkgweave.plans import corpus_jobs as cj
from pkgweave.plans import mining_jobs as mj
from pkgweave.streaming import baskets as sb
from pkgweave.streaming import crawl_stats as cs
from pkgweave.streaming import manifests as sm


def split_table(spark, src: str, out: str, n_files: int, order: str) -> None:
    """Copy a table into ``n_files`` Parquet files in arrival order, one per micro-batch."""
    df = spark.read.parquet(src)
    rows = df.count()
    per = max(1, math.ceil(rows / n_files))
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    ranked = df.withColumn("_part", F.floor((F.row_number().over(Window.orderBy(order)) - 1) / per))
    for i in range(n_files):
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1) \
            .write.parquet(f"{out}/part-{i:03d}")


def staged(spark, tmp_path, sf, table, order, n_files=4):
    """Split a table into files in arrival order; returns the empty live folder and the files."""
    import glob

    all_dir = str(tmp_path / f"{table}-all")
    split_table(spark, f"{sf}/{table}.parquet", all_dir, n_files, order)
    live = tmp_path / f"{table}-live"
    live.mkdir()
    return live, sorted(glob.glob(f"{all_dir}/part-*/*.parquet"))


def run_twice(live, parts, run):
    """Deliver the first half of the files, run, deliver the rest, run again (a restart)."""
    import shutil

    half = len(parts) // 2
    for i, p in enumerate(parts[:half]):
        shutil.copy(p, live / f"{i:03d}.parquet")
    run()
    for i, p in enumerate(parts[half:], start=half):
        shutil.copy(p, live / f"{i:03d}.parquet")
    return run()


def rows(df, cols):
    return normalise(df.select(*cols).collect())


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


def test_manifest_upsert_and_mentions_with_restart(spark, sf, tmp_path):
    live, n = staged(spark, tmp_path, sf, "manifests", "fetch_id")
    state = str(tmp_path / "state")
    out = run_twice(live, n, lambda: sm.manifest_stream_upsert(spark, str(live), state))
    cols = ["url", "repo", "kind", "dir_no", "fetched_at", "status", "text", "error", "n_fetches"]
    assert rows(out, cols) == rows(cj.manifest_snapshot(spark, sf), cols)
    state2 = str(tmp_path / "state2")
    got = run_twice(live, n, lambda: sm.incremental_mentions(spark, str(live), state2))
    c = cj.Corpus(spark, sf)
    expect = c.apt.unionByName(c.pip).unionByName(c.requirement_mentions)
    mcols = ["url", "system", "pos", "kind", "name"]
    assert rows(got, mcols) == rows(expect, mcols)


def test_item_counts_and_itemsets_with_restart(spark, sf, tmp_path):
    live, n = staged(spark, tmp_path, sf, "basket_log", "line_no")
    counts = run_twice(live, n, lambda: sb.streaming_item_counts(spark, str(live), str(tmp_path / "c")))
    assert rows(counts, ["item", "freq"]) == rows(mj.frequent_items(spark, sf), ["item", "freq"])
    sets = run_twice(live, n, lambda: sb.streaming_frequent_itemsets(spark, str(live), str(tmp_path / "s")))
    cols = ["items", "freq", "support"]
    assert rows(sets, cols) == rows(mj.frequent_itemsets(spark, sf), cols)


def test_daily_stats_with_restart(spark, sf, tmp_path):
    live, n = staged(spark, tmp_path, sf, "manifests", "fetch_id")
    got = run_twice(live, n, lambda: cs.fetch_daily_stats(spark, str(live), str(tmp_path / "d")))
    from conftest import assert_same

    assert_same(got, sf, cs.FETCH_DAILY_STATS_SQL)


def test_dockerfiles_are_split_once_for_all_mentions(spark):
    files = spark.createDataFrame([("u", "Dockerfile", "FROM x\nENV V=six\nRUN apt-get install git && pip install $V")],
                                  "url string, kind string, text string")
    found = sm.file_mentions(files)
    assert "_instructions_batches" not in found._jdf.queryExecution().toString()
    assert {(r.system, r.pos, r.name) for r in found.collect()} == {("apt", 1, "git"), ("pip", 1, "six")}


def test_small_files_share_a_micro_batch(spark, tmp_path):
    table, state = str(tmp_path / "log"), tmp_path / "state"
    lines = spark.range(6).selectExpr("id as line_no", "'dockerfile' as log", "concat(id, ' pip_a pip_b', id % 2) as line")
    lines.repartition(6, "line_no").write.option("maxRecordsPerFile", 1).parquet(table)
    counts = sb.streaming_item_counts(spark, table, str(state))
    assert {r.item: r.freq for r in counts.collect()} == {"pip_a": 6, "pip_b0": 3, "pip_b1": 3}
    assert len(list((state / "checkpoint" / "commits").glob("[0-9]*"))) == 1


def test_a_day_is_stored_in_one_file_per_batch(spark, tmp_path):
    fetches = spark.range(400).selectExpr(
        "id as fetch_id", "concat('u', id) as url", "'r' as repo", "'Dockerfile' as kind", "id as dir_no",
        "timestamp '2026-01-01 00:00:00' + make_interval(0, 0, 0, cast(id % 4 as int)) as fetched_at",
        "200 as status", "cast('FROM x' as binary) as content")
    fetches.coalesce(1).write.parquet(str(tmp_path / "fetches"))
    stats = cs.fetch_daily_stats(spark, str(tmp_path / "fetches"), str(tmp_path / "state"))
    assert sorted((r.day.day, r.n_fetches, r.n_urls) for r in stats.collect()) == [(d, 100, 100) for d in (1, 2, 3, 4)]
    assert len(list((tmp_path / "state" / "facts").glob("batch_id=0/day=*/*.parquet"))) == 4
