"""Communities of packages that are installed together more often than chance explains.

Packages are linked by the baskets they share, and a division into communities is rated by its
modularity. Packages move between communities, then whole communities do, until no move helps.

All packages look for their best community at once. Moves that would get in each other's way are
told apart by role: in one round a community either gives packages away or takes some in, whichever
its best move asks for. The moves of a community are then weighed in order of their gain, each as
if all better ones had happened, so modularity rises with every round and the loops end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ranking import global_rank
from ..session import stored
from .mining import weighted_baskets

LEAST_GAIN = 5e-10
MAX_ROUNDS = 1000
UNITS = 1 << 60  # the weight of all links in whole units: their sums are exact and fit a long


def shared_basket_links(baskets: DataFrame) -> DataFrame:
    """``a, b, weight``: each pair of items in a common basket once, ``a < b``.

    A basket of k items adds 1 / (k - 1) to each of its pairs, so every item has the same say in
    large and small baskets. Equal baskets are counted together before pairs are made.
    """
    share = (F.col("weight") / (F.size("items") - 1)).cast("decimal(28,12)")
    return (weighted_baskets(baskets).filter(F.size("items") > 1)
            .select("items", share.alias("share"), F.posexplode("items").alias("place", "a"))
            .select("a", "share", F.explode(F.expr("slice(items, place + 2, size(items))")).alias("b"))
            .groupBy("a", "b").agg(F.sum("share").alias("weight")))


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b", "weight").union(links.select("b", "a", "weight"))


def _totals(nodes: DataFrame) -> DataFrame:
    """``home, name, total``: each community's smallest member and the link weights of all members."""
    return nodes.groupBy("home").agg(F.min("node").alias("name"), F.sum("degree").alias("total"))


def _settle(links: DataFrame, nodes: DataFrame, weight: float) -> tuple[DataFrame, bool]:
    """Move single nodes until no move helps: ``node, degree, home``, and whether any was moved.

    ``links`` has both directions of each link; ``weight`` is the sum of all links, each once.
    """
    def chance(degree: Column, total: Column) -> Column:
        return degree.cast("double") * total.cast("double") / (2 * weight * weight)

    for rounds in range(MAX_ROUNDS):
        placed = nodes.join(_totals(nodes), "home").select("node", "degree", F.col("name").alias("home"), "total")
        near = (links.join(placed.select(F.col("node").alias("b"), F.col("home").alias("near"), F.col("total").alias("near_total")), "b")
                .groupBy(F.col("a").alias("node"), "near", "near_total").agg(F.sum("weight").cast("double").alias("shared")))
        score = F.col("shared") / weight - chance(F.col("degree"), F.col("near_total"))
        away = F.col("near") != F.col("home")
        moves = (placed.join(near, "node").groupBy("node", "degree", "home", "total").agg(
            F.max(F.when(away, F.struct(score.alias("score"), (-F.col("near")).alias("near")))).alias("best"),
            F.coalesce(F.max(F.when(~away, F.col("shared"))), F.lit(0.0)).alias("own")))
        alone = F.coalesce(F.col("best.score"), F.lit(0.0)) <= 0  # a community of its own is at least as good
        stay = F.col("own") / weight - chance(F.col("degree"), F.col("total") - F.col("degree"))
        moves = stored(moves.select("node", "degree", "home", F.when(alone, -F.col("node") - 1).otherwise(-F.col("best.near")).alias("target"),
                                 (F.when(alone, 0.0).otherwise(F.col("best.score")) - stay).alias("gain"))
                    .filter(F.col("gain") > LEAST_GAIN))
        if moves.isEmpty():
            return nodes, rounds > 0
        rank = F.struct(F.col("gain"), (-F.col("node")).alias("first"))
        roles = (moves.select(F.explode(F.array(F.struct(F.col("home").alias("who"), F.lit(True).alias("gives")),
                                                F.struct(F.col("target").alias("who"), F.lit(False).alias("gives")))).alias("role"),
                              rank.alias("rank"))
                 .groupBy("role.who").agg(F.max_by("role.gives", "rank").alias("gives")))
        fitting = (moves.join(roles.filter("gives").select(F.col("who").alias("home")), "home", "left_semi")
                   .join(roles.filter("not gives").select(F.col("who").alias("target")), "target", "left_semi"))
        better = [Window.partitionBy(side).orderBy(F.desc("gain"), "node").rowsBetween(Window.unboundedPreceding, -1)
                  for side in ("home", "target")]
        others = sum(F.coalesce(F.sum("degree").over(w).cast("double"), F.lit(0.0)) for w in better)
        moved = (fitting.withColumn("others", others)
                 .filter(F.col("gain") - chance(F.col("degree"), F.col("others")) > 0).select("node", "target"))
        nodes = stored(placed.join(moved, "node", "left").select("node", "degree", F.coalesce("target", "home").alias("home")))
    raise RuntimeError(f"communities did not settle within {MAX_ROUNDS} rounds")


def _connected(links: DataFrame, nodes: DataFrame) -> tuple[DataFrame, bool]:
    """Split communities whose members are not all connected by links inside them.

    Also tells whether any was split. Each community is then named by its smallest member.
    """
    homes = nodes.select("node", "home")
    inside = stored(links.join(homes.toDF("a", "home"), "a").join(homes.toDF("b", "home"), ["b", "home"]).select("a", "b"))
    labels = stored(nodes.select("node", F.col("node").alias("label")))
    for _ in range(MAX_ROUNDS):
        heard = inside.join(labels.toDF("b", "heard"), "b").groupBy(F.col("a").alias("node")).agg(F.min("heard").alias("heard"))
        new = stored(labels.join(heard, "node", "left")
                  .select("node", F.least("label", "heard").alias("label"), (F.col("heard") < F.col("label")).alias("changed")))
        labels = new.select("node", "label")
        if new.filter("changed").isEmpty():
            named = stored(nodes.select("node", "degree", F.col("home").alias("former")).join(labels.toDF("node", "home"), "node"))
            return named.drop("former"), named.select("home").distinct().count() > named.select("former").distinct().count()
    raise RuntimeError(f"components did not settle within {MAX_ROUNDS} rounds")


def communities(items: DataFrame, links: DataFrame) -> DataFrame:
    """``item, community, size, modularity``: one row for each item of ``items``.

    ``links`` holds ``a, b, weight``, each pair once. A community is named by its smallest item.
    Moving an item elsewhere or merging two communities would not raise the modularity, and each
    community is connected. Items without links stay alone; without any link, modularity is null.
    """
    ids = stored(global_rank(items.select("item").distinct(), [F.col("item")], "node").withColumn("node", F.col("node").cast("long")))
    links = stored(_both_ways(links.join(ids.toDF("a", "a_node"), "a").join(ids.toDF("b", "b_node"), "b")
                           .select(F.col("a_node").alias("a"), F.col("b_node").alias("b"), "weight")))
    weight = float(links.agg(F.sum("weight")).first()[0] or 0) / 2
    if weight:
        links = stored(links.select("a", "b", F.round(F.col("weight").cast("double") * (UNITS / weight)).cast("long").alias("weight")))
        weight = links.agg(F.sum("weight")).first()[0] / 2
    degrees = links.groupBy(F.col("a").alias("node")).agg(F.sum("weight").alias("degree"))
    nodes = stored(ids.select("node").join(degrees, "node", "left")
                .select("node", F.coalesce("degree", F.lit(0)).cast("long").alias("degree"), F.col("node").alias("home")))
    changed = weight > 0
    while changed:
        nodes, split = _connected(links, _settle(links, nodes, weight)[0])
        homes = nodes.select("node", "home")
        between = stored(links.join(homes.toDF("a", "a_home"), "a").join(homes.toDF("b", "b_home"), "b").filter("a_home <> b_home")
                      .groupBy(F.col("a_home").alias("a"), F.col("b_home").alias("b")).agg(F.sum("weight").alias("weight")))
        groups = stored(_totals(nodes).select(F.col("home").alias("node"), F.col("total").alias("degree"), "home"))
        groups, merged = _settle(between, groups, weight)
        changed = merged or split
        nodes = stored(nodes.join(groups.select(F.col("node").alias("home"), F.col("home").alias("joined")), "home")
                    .select("node", "degree", F.col("joined").alias("home")))
    homes = nodes.select("node", "home")
    inside = (links.join(homes.toDF("a", "home"), "a").join(homes.toDF("b", "home"), ["b", "home"])
              .groupBy("home").agg((F.sum("weight").cast("double") / 2).alias("inside")))
    sizes = nodes.groupBy("home").agg(F.min("node").alias("first"), F.count("*").alias("size"), F.sum("degree").cast("double").alias("total"))
    sizes = stored(sizes.join(inside, "home", "left"))
    part = F.coalesce("inside", F.lit(0.0)) / weight - F.pow(F.col("total") / (2 * weight), 2) if weight else F.lit(None).cast("double")
    modularity = sizes.agg(F.sum(part.cast("decimal(38,18)")).cast("double")).first()[0]
    names = ids.select(F.col("node").alias("first"), F.col("item").alias("community"))
    return (nodes.join(sizes, "home").join(names, "first").join(ids, "node")
            .select("item", "community", "size", F.lit(modularity).cast("double").alias("modularity")))
