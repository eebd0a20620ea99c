"""Mixing of sources towards target weights by repeating or leaving out documents.

Every source has a target number of words. Target over size is the source's repetition rate: each
document is taken as often as the rate's whole part says, and once more with the fraction as
probability. That last copy is drawn from a hash of source and seed, so reruns agree. Documents of
similar size share one draw at evenly spaced places: each document's chance is exactly the fraction,
while the words taken together vary far less than with a draw for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pkgweave.llm.texts import WORD, table


def targets(sizes: DataFrame, most: float = 3.0) -> DataFrame:
    """``sizes(source, source_size, weight)`` plus ``target``: each source's share of all sizes.

    Shares follow the weights, but stop at ``most`` times the source's size; the excess goes to
    the other sources by weight. The sources that stop are those with the least room for their
    weight, so one running sum in that order finds the share of the rest.
    """
    room = most * F.col("source_size") / F.col("weight")
    order = Window.orderBy("room", "source")  # one row per source
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    share = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    level = F.min(F.when(F.col("share") <= F.col("room"), F.struct("room", "source", "share"))).over(everything)["share"]
    return (sizes.withColumn("room", room).withColumn("share", share).withColumn("level", level)
            .withColumn("target", F.least(most * F.col("source_size"),
                                          F.coalesce("level", "room") * F.col("weight")).cast("double"))
            .drop("room", "share", "level"))


def copies(docs: DataFrame, weights: list[float], most: float = 3.0, seed: int = 42, stratum: int = 10_000) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies``: one row per row of ``docs``.

    Size is the number of words, 0 for a null text. Sources are ordered by code point, null last,
    and get the ``weights`` in turn, again from the first when they run out. Draws are shared by
    strata of about ``stratum`` documents, so that a large source is spread over many tasks.
    """
    sized = docs.select("doc_id", F.col("source").cast("string"),
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int"))
    goals = targets(sources.withColumn("weight", weight), most).select(
        F.col("source").alias("of_source"), "source_size", "target", F.ceil(F.col("n_docs") / stratum).alias("strata"))
    rated = (sized.join(goals, sized["source"].eqNullSafe(goals["of_source"]))
             .withColumn("rate", F.least(F.lit(most), F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))))
             .withColumn("stratum", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), "strata")))
    members = Window.partitionBy("source", "stratum")
    fraction = F.col("rate") - F.floor("rate")
    draw = F.pmod(F.xxhash64(F.lit(seed), "source", "stratum"), F.lit(1 << 30)) / (1 << 30)
    extra = F.floor(draw + F.col("place") * fraction) - F.floor(draw + (F.col("place") - 1) * fraction)
    place = F.row_number().over(members.orderBy("size", F.xxhash64(F.lit(seed), "doc_id")))
    return rated.withColumn("place", place).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.floor("rate") + extra).cast("long").alias("copies"))


def mix(docs: DataFrame, weights: list[float], most: float = 3.0, seed: int = 42) -> DataFrame:
    """``docs`` with every document as often as its source's rate asks for.

    Rows that share a ``doc_id`` are taken as often as the first of them.
    """
    wanted = (copies(docs, weights, most, seed).filter("copies > 0")
              .groupBy("doc_id").agg(F.max("copies").alias("copies")))
    taken = docs.alias("d").join(wanted.alias("w"), F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")))
    return taken.select("d.*", F.explode(F.array_repeat(F.lit(0), F.col("w.copies").cast("int"))).alias("_copy")).drop("_copy")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document, with sources weighing 1, 2, 3 in turn."""
    return copies(table(spark, folder, "documents"), [1, 2, 3]).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
