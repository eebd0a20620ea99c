"""Incremental manifest snapshot and mentions from the fetch log read as a stream.

Each micro-batch stores its fetches as narrow rows; only the latest of a URL within the batch also
keeps its text and, if wanted, the package mentions extracted from it. The latest fetch of all is
the latest of its own batch too, so the current snapshot is found among the stored rows: by
``fetched_at``, ties to the larger ``fetch_id``. Late and repeated rows change nothing, and a fetch
with an error stores no mentions, which removes the URL's old ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut, stored
from ..sources import manifests as mf
from ..sources.tables import SCHEMAS
from . import common

MENTION_TYPE = T.ArrayType(T.StructType([
    T.StructField("system", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("name", T.StringType()),
]))

STATE_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("repo", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("dir_no", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("mentions", MENTION_TYPE),
])

def file_mentions(files: DataFrame) -> DataFrame:
    """Mentions of decoded current files (``url, kind, text``), includes not resolved."""
    from ..operators import dockerfile as dk
    from ..operators import requirements as rq

    dock = files.filter(F.col("kind") == "Dockerfile")
    # Each step is read more than once, and splitting commands costs most, so all are done once.
    instr = stored(dk.instructions(dock))
    expanded = stored(dk.expand_variables(stored(dk.run_commands(instr)), dk.env_bindings(instr)).drop("dropped"))
    req = rq.requirement_mentions(files.filter(F.col("kind") == "Requirements"))
    return (dk.apt_mentions(expanded).unionByName(dk.pip_mentions(expanded)).unionByName(req)
            .select("url", "system", "pos", "kind", "name"))


class ManifestStream:
    """Keeps the snapshot (and optionally mentions) current from a fetch-log stream."""

    def __init__(self, spark: SparkSession, state_dir: str, with_mentions: bool = False):
        self.spark = spark
        self.state_dir = state_dir
        self.with_mentions = with_mentions

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        fetches = mf.decoded_fetches(cut(batch.dropDuplicates(["fetch_id"])))
        latest = fetches.groupBy("url").agg(F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("latest"))
        rows = fetches.join(latest, "url").withColumn(
            "text", F.when(F.col("fetch_id") == F.col("latest"), F.col("text")))
        if self.with_mentions:
            rows = stored(rows.drop("content"))
            found = (file_mentions(rows.filter(F.col("text").isNotNull())).groupBy("url")
                     .agg(F.collect_list(F.struct("system", "pos", "kind", "name")).alias("found")))
            rows = rows.join(found, "url", "left").withColumn(
                "mentions", F.when(F.col("text").isNotNull(), F.col("found")).cast(MENTION_TYPE))
        else:
            rows = rows.withColumn("mentions", F.lit(None).cast(MENTION_TYPE))
        common.write_batch(rows.select(*STATE_SCHEMA.fieldNames()), f"{self.state_dir}/fetches", batch_id)
        common.write_batch(fetches.filter(F.col("error").isNotNull()).drop("content"), f"{self.state_dir}/quarantine", batch_id)

    def run(self, source: DataFrame) -> None:
        common.run_available(source, self.handle, f"{self.state_dir}/checkpoint")

    def table(self) -> DataFrame:
        """The current row of each URL, with its number of fetches."""
        return mf.latest_fetches(common.read_batches(self.spark, f"{self.state_dir}/fetches", STATE_SCHEMA))


def manifest_source(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    return common.stream_parquet(spark, path, SCHEMAS["manifests"], files_per_batch)


def manifest_stream_upsert(spark: SparkSession, source_path: str, state_dir: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Run the snapshot upsert over everything available and return the snapshot table."""
    job = ManifestStream(spark, state_dir)
    job.run(manifest_source(spark, source_path, files_per_batch))
    return job.table().select(*mf.SNAPSHOT_COLUMNS)


def incremental_mentions(spark: SparkSession, source_path: str, state_dir: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Run the incremental mention job over everything available and return the mentions."""
    job = ManifestStream(spark, state_dir, with_mentions=True)
    job.run(manifest_source(spark, source_path, files_per_batch))
    return (job.table().select("url", F.explode("mentions").alias("m"))
            .select("url", "m.system", "m.pos", "m.kind", "m.name"))
