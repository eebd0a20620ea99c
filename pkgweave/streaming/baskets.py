"""Incremental item counts and frequent itemsets over a basket-log stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import mining
from ..sources import baskets as bk
from ..sources.tables import SCHEMAS
from . import common

COUNT_SCHEMA = T.StructType([T.StructField("item", T.StringType()), T.StructField("freq", T.LongType())])
ITEMSET_SCHEMA = T.StructType([T.StructField("items", T.ArrayType(T.StringType())),
                               T.StructField("freq", T.LongType()),
                               T.StructField("support", T.DoubleType())])


def basket_source(spark: SparkSession, path: str) -> DataFrame:
    return bk.read_basket_text(common.stream_parquet(spark, path, SCHEMAS["basket_log"]))


def streaming_item_counts(spark: SparkSession, source_path: str, state_dir: str) -> DataFrame:
    """Running basket counts per item; Spark's state store keeps the counts between batches.

    The aggregation runs in update mode: each micro-batch emits the new totals of the items it
    touched, and an item's newest total is its count.
    """
    items = basket_source(spark, source_path).select(F.explode("items").alias("item"))
    running = items.groupBy("item").agg(F.count(F.lit(1)).alias("freq"))
    common.run_available(running, lambda batch, batch_id: common.write_batch(batch, f"{state_dir}/counts", batch_id),
                         f"{state_dir}/checkpoint", output_mode="update")
    totals = common.read_batches(spark, f"{state_dir}/counts", COUNT_SCHEMA)
    return totals.groupBy("item").agg(F.max_by("freq", "batch_id").alias("freq"))


def streaming_frequent_itemsets(spark: SparkSession, source_path: str, state_dir: str,
                                min_fraction: float = 0.02) -> DataFrame:
    """Frequent itemsets over the baskets seen so far, refreshed after every micro-batch.

    Each batch stores its weighted baskets under its own batch folder (so a replay rewrites
    it); the result is then re-mined from all stored weighted baskets, with the threshold
    taken from the number of baskets seen so far, and written over the result table.
    """
    result_path = f"{state_dir}/itemsets"

    def handle(batch: DataFrame, batch_id: int) -> None:
        w = mining.weighted_baskets(batch.select("items")).select("items", F.col("weight").cast("bigint"))
        w.write.mode("overwrite").parquet(f"{state_dir}/weighted/batch_id={batch_id}")
        stored = spark.read.parquet(f"{state_dir}/weighted").filter(F.col("batch_id") <= batch_id)
        all_w = stored.groupBy("items").agg(F.sum("weight").alias("weight"))
        n = int(all_w.agg(F.sum("weight")).first()[0] or 0)
        if n == 0:
            return
        sets = mining.frequent_itemsets_weighted(all_w, n, max(mining.min_count_for(n, min_fraction), 1))
        sets.write.mode("overwrite").parquet(f"{result_path}/batch_id={batch_id}")

    common.run_available(basket_source(spark, source_path), handle, f"{state_dir}/checkpoint")
    latest = spark.read.parquet(result_path)
    # The last batch that brought baskets counts, even if it left no set frequent.
    last = spark.read.parquet(f"{state_dir}/weighted").agg(F.max("batch_id")).first()[0]
    return latest.filter(F.col("batch_id") == last).select("items", "freq", "support")
