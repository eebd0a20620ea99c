"""Global ranking without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row into a single partition. For
a global order we range-partition on the (unique) sort key instead, number the rows inside
each range, and add the sizes of all earlier ranges, which form a table with one row per
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut


def global_rank(df: DataFrame, order: list[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add a 1-based rank column following ``order``; the order must be total (unique keys)."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n_parts, *order)
              .withColumn("_pid", F.spark_partition_id()))
    local = cut(ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order))))
    sizes = local.groupBy("_pid").agg(F.max("_local").alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_pid", "_local", "_offset"))
