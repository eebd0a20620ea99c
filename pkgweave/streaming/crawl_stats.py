"""Daily crawl statistics from the fetch log read as a stream.

Repeated deliveries are dropped by Spark's watermarked de-duplication on ``fetch_id``: rows
arrive at most three days after later-fetched rows, so a three-day watermark loses none and
bounds the de-duplication state. Each batch's fetches are pre-aggregated per (day, url) and stored
in day partitions under the batch's own folder.

A day closes when a fetch three days younger than its end has come in. The batch that closes it
computes its row from those facts, and writes it once; later batches read the open days only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import SCHEMAS
from . import common

LATENESS = "3 days"
FACTS = "url string, n long, ok long, bytes long, latest timestamp"
STATS = "day date, n_fetches long, n_ok long, n_urls long, n_bytes long"

# Reference answer in DuckDB SQL (each fetch counted once, days in UTC), used by the tests.
FETCH_DAILY_STATS_SQL = """
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(*) AS n_fetches,
       count_if(status = 200) AS n_ok, count(DISTINCT url) AS n_urls,
       sum(coalesce(octet_length(content), 0)) AS n_bytes
FROM (SELECT DISTINCT ON (fetch_id) * FROM manifests)
GROUP BY day
"""


def utc_day(ts) -> F.Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_facts(fetches: DataFrame) -> DataFrame:
    """Per (day, url): fetches, successful fetches and bytes."""
    return (fetches.select(utc_day(F.col("fetched_at")).alias("day"), "url", "status", "fetched_at",
                           F.coalesce(F.length("content"), F.lit(0)).alias("bytes"))
            .groupBy("day", "url")
            .agg(F.count(F.lit(1)).alias("n"), F.sum((F.col("status") == 200).cast("long")).alias("ok"),
                 F.sum("bytes").alias("bytes"), F.max("fetched_at").alias("latest")))


def day_stats(facts: DataFrame) -> DataFrame:
    return (facts.groupBy("day")
            .agg(F.sum("n").alias("n_fetches"), F.sum("ok").alias("n_ok"),
                 F.count_distinct("url").alias("n_urls"), F.sum("bytes").alias("n_bytes"))
            .select("day", *[F.col(c).cast("bigint") for c in ("n_fetches", "n_ok", "n_urls", "n_bytes")]))


def fetch_daily_stats(spark: SparkSession, source_path: str, state_dir: str,
                      lateness: str = LATENESS) -> DataFrame:
    """Run the daily statistics over everything available and return one row per day.

    Closed days are kept under ``state_dir/stats``, each written by one batch. The days still open
    when the stream ends are added to the result as they stand, and stay open for the next run.
    """
    stream = (common.stream_parquet(spark, source_path, SCHEMAS["manifests"])
              .withWatermark("fetched_at", lateness)
              .dropDuplicatesWithinWatermark(["fetch_id"]))

    def closed(before: int) -> DataFrame:
        return spark.read.schema(f"{STATS}, batch_id int").parquet(f"{state_dir}/stats").filter(F.col("batch_id") < before)

    def open_facts(before: int) -> DataFrame:
        """Facts of all days that no batch older than ``before`` has closed; days close in order."""
        last = closed(before).agg(F.max("day")).first()[0]
        facts = (spark.read.schema(f"{FACTS}, batch_id int, day date").parquet(f"{state_dir}/facts")
                 .filter(F.col("batch_id") <= before))
        return facts if last is None else facts.filter(F.col("day") > F.lit(last))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Days are brought together first; otherwise every task would write a file for every day.
        daily_facts(batch).repartition("day").write.mode("overwrite").partitionBy("day").parquet(
            f"{state_dir}/facts/batch_id={batch_id}")
        facts = open_facts(batch_id)
        first_open = facts.agg(utc_day(F.max("latest") - F.expr(f"INTERVAL {lateness}"))).first()[0]
        day_stats(facts.filter(F.col("day") < F.lit(first_open))).write.mode("overwrite").parquet(
            f"{state_dir}/stats/batch_id={batch_id}")

    spark.createDataFrame([], f"{FACTS}, day date").write.mode("ignore").partitionBy("day").parquet(f"{state_dir}/facts/batch_id=-1")
    spark.createDataFrame([], STATS).write.mode("ignore").parquet(f"{state_dir}/stats/batch_id=-1")
    common.run_available(stream, handle, f"{state_dir}/checkpoint")
    every = 1 << 30
    return closed(every).drop("batch_id").unionByName(day_stats(open_facts(every)))
