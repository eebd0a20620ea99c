"""Connected components of a large undirected graph, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgweave.session import cut


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(src, dst)``; the component is its smallest node.

    Alternates two steps until nothing changes: each node hands its larger neighbours to its
    smallest neighbour, then does so with its smaller ones. Every step keeps the components and
    about halves the distances, so long chains end after a logarithmic number of rounds. Hot
    nodes are pre-aggregated and their rows join a table with one row per node.
    """
    now = cut(edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
              .filter("src <> dst").distinct())
    before = None
    while (state := _state(now)) != before:
        before = state
        both = now.union(now.select("dst", "src"))
        least = both.groupBy("src").agg(F.min("dst").alias("least"))
        larger = (both.join(least, "src").filter("dst > src")
                  .select(F.col("dst").alias("src"), F.least("src", "least").alias("dst")).distinct())
        least = larger.groupBy("src").agg(F.min("dst").alias("least"))
        smaller = larger.join(least, "src").select(F.explode(F.array(
            F.struct("src", F.col("least").alias("dst")),
            F.struct(F.col("dst").alias("src"), F.col("least").alias("dst")))).alias("e")).select("e.*")
        now = cut(smaller.filter("src <> dst").distinct())
    return now.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(
        now.select("dst", "dst").distinct())


def _state(edges: DataFrame) -> tuple:
    """Number and combined hash of the edges."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first())
