"""Pairs of similar sets, found through the rare elements they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut


def similar_sets(resources: DataFrame, least: float) -> DataFrame:
    """Pairs of projects by Jaccard similarity: ``project_a, project_b, n_shared, similarity``.

    ``resources`` has ``project_id, resource``. Of two sets with a similarity of ``least`` or more,
    those parts that remain when each leaves out its most common elements, short of the overlap
    they need, still share an element. So only these parts are joined, and common elements
    seldom count. Equal sets are compared once, then spelled out as pairs of projects.
    """
    sets = cut(resources.groupBy("project_id").agg(F.array_sort(F.collect_set("resource")).alias("items")))
    classes = cut(sets.groupBy("items").agg(F.min("project_id").alias("set_id")))
    members = cut(sets.join(classes, "items").select("set_id", "project_id", F.size("items").alias("n")))
    single = classes.select("set_id", F.explode("items").alias("item"))
    counts = single.groupBy("item").agg(F.count(F.lit(1)).alias("freq"))
    rare_first = (single.join(counts, "item").groupBy("set_id")
                  .agg(F.array_sort(F.collect_list(F.struct("freq", "item"))).alias("order")))
    needed = F.greatest(F.ceil(F.size("order") * F.lit(least) - F.lit(1e-9)), F.lit(1))
    heads = (rare_first.select("set_id", F.explode(F.slice("order", F.lit(1), (F.size("order") - needed + 1)
                                                           .cast("int"))).alias("o"))
             .select("set_id", F.col("o.item").alias("item")).join(classes, "set_id"))
    a = heads.select("item", F.col("set_id").alias("a"), F.col("items").alias("a_items"))
    b = heads.select("item", F.col("set_id").alias("b"), F.col("items").alias("b_items"))
    shared = F.size(F.array_intersect("a_items", "b_items"))
    pairs = (a.join(b, "item").filter("a < b").select("a", "b", shared.cast("long").alias("n_shared"),
                                                      (F.size("a_items") + F.size("b_items")).alias("total"))
             .withColumn("similarity", F.col("n_shared") / (F.col("total") - F.col("n_shared")))
             .filter(F.col("similarity") >= least).select("a", "b", "n_shared", "similarity").distinct())
    left = members.select(F.col("set_id").alias("a"), F.col("project_id").alias("p"))
    right = members.select(F.col("set_id").alias("b"), F.col("project_id").alias("q"))
    different = pairs.join(left, "a").join(right, "b").select("p", "q", "n_shared", "similarity")
    equal = (members.select("set_id", F.col("project_id").alias("p"), F.col("n").cast("long").alias("n_shared"))
             .join(members.select("set_id", F.col("project_id").alias("q")), "set_id").filter("p < q")
             .select("p", "q", "n_shared", F.lit(1.0).alias("similarity")))
    return different.union(equal).select(F.least("p", "q").alias("project_a"), F.greatest("p", "q").alias("project_b"),
                                         "n_shared", "similarity")
