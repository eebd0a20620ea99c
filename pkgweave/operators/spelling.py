"""Names that differ by one typing slip, found without comparing all names.

Two names within one slip share a string: one of the names itself, or a name without one of its
characters. So both sides are joined on those strings, and only the pairs that meet are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _shortened(name: Column) -> Column:
    """``name`` and every string that leaves out one of its characters."""
    without = F.transform(F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1))),
                          lambda i: F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1)))
    return F.array_distinct(F.concat(F.array(name), without))


def one_slip(a: Column, b: Column) -> Column:
    """Whether inserting, deleting, replacing or swapping characters once turns ``a`` into ``b``."""
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda i: F.concat(
        F.substr(a, F.lit(1), i - 1), F.substr(a, i + 1, F.lit(1)), F.substr(a, i, F.lit(1)), F.substr(a, i + 2)) == b)
    return (a != b) & ((F.levenshtein(a, b) == 1) | ((F.length(a) == F.length(b)) & swapped))


def near_names(suspects: DataFrame, known: DataFrame) -> DataFrame:
    """``key, suggestion``: every ``known`` key that is one slip away from a suspect (both ``key``)."""
    left = suspects.select("key").distinct().select("key", F.explode(_shortened(F.col("key"))).alias("part"))
    right = known.select(F.col("key").alias("suggestion")).distinct().select(
        "suggestion", F.explode(_shortened(F.col("suggestion"))).alias("part"))
    return left.join(right, "part").filter(one_slip(F.col("key"), F.col("suggestion"))).select("key", "suggestion").distinct()
