"""Frequent sequences: packages that files install one command after another.

Patterns grow by one package at a time. For each file that holds a pattern only the earliest
command that can end it is kept, since any later package may follow from there. A pattern's
extensions end in a pair that is frequent itself, which rules out most of them before counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut


def frequent_sequences(installs: DataFrame, min_count: int) -> DataFrame:
    """``items, n_files`` for every sequence of two or more items in at least ``min_count`` files.

    ``installs`` has ``url, step, item``. An item must come from a later step than the item before
    it; those of one step have no order, and items may repeat.
    """
    installs = installs.select("url", "step", "item").distinct()
    frequent = installs.groupBy("item").agg(F.count_distinct("url").alias("n")).filter(F.col("n") >= min_count)
    installs = cut(installs.join(frequent.select("item"), "item", "left_semi"))
    later = installs.select("url", F.col("step").alias("next_step"), F.col("item").alias("next_item"))
    ends = installs.groupBy("url", "item").agg(F.min("step").alias("step")).select("url", F.array("item").alias("items"), "item", "step")
    pairs, found = None, []
    while True:
        grown = ends.join(later, "url").filter("next_step > step")
        if pairs is not None:
            grown = grown.join(pairs, ["item", "next_item"], "left_semi")
        grown = cut(grown.groupBy("url", F.concat("items", F.array("next_item")).alias("items"), F.col("next_item").alias("item"))
                    .agg(F.min("next_step").alias("step")))
        counts = cut(grown.groupBy("items").agg(F.count("*").alias("n_files")).filter(F.col("n_files") >= min_count))
        found.append(counts)
        if counts.isEmpty():
            break
        if pairs is None:
            pairs = counts.select(F.col("items")[0].alias("item"), F.col("items")[1].alias("next_item"))
        ends = grown.join(counts.select("items"), "items", "left_semi")
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result
