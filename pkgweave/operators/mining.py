"""Frequent package sets and association rules over basket tables.

Baskets are rows with an ``items`` array (distinct, sorted by code point). All miners work on
*weighted* baskets: baskets equal as sets are collapsed first and carry a count, which Spark
pre-aggregates map-side, so a basket repeated across forks costs one row.

Mining is level-wise (Agrawal and Srikant, 1994) and exact. Level ``k`` keeps, per weighted
basket, the frequent ``k``-sets the basket contains; level ``k + 1`` extends each by every
later item of the basket and sums the weights of each extension. Every frequent set's prefix
is frequent, so this counts each frequent set exactly, and the rows carried per basket are
bounded by the number of frequent sets it contains. Baskets are first pruned to frequent
items. Counting runs as a partial (map-side) aggregation, so a hot item found in a third of
all baskets never gathers its baskets in one task.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import global_rank
from ..session import cut


def min_count_for(n: int, fraction: float) -> int:
    """Absolute support threshold ``ceil(fraction * n)``."""
    return int(math.ceil(fraction * n))


def weighted_baskets(baskets: DataFrame) -> DataFrame:
    """Collapse baskets equal as sets: ``items, weight``."""
    return (baskets.select(F.array_sort(F.array_distinct("items")).alias("items"))
            .groupBy("items").agg(F.count(F.lit(1)).alias("weight")))


def _item_counts(weighted: DataFrame) -> DataFrame:
    return (weighted.select(F.explode("items").alias("item"), "weight")
            .groupBy("item").agg(F.sum("weight").alias("freq")))


def frequent_items(baskets: DataFrame, min_count: int = 1) -> DataFrame:
    """Items found in at least ``min_count`` baskets, ranked by count, then item, descending."""
    counts = _item_counts(weighted_baskets(baskets)).filter(F.col("freq") >= min_count)
    return global_rank(counts, [F.col("freq").desc(), F.col("item").desc()], "rank") \
        .select("item", F.col("freq").cast("bigint").alias("freq"), "rank")


def _prune_to_frequent(weighted: DataFrame, frequent: DataFrame) -> DataFrame:
    """Keep only frequent items in each weighted basket and collapse the results again."""
    keyed = weighted.withColumn("_bid", F.monotonically_increasing_id())
    kept = (keyed.select("_bid", "weight", F.explode("items").alias("item"))
            .join(frequent.select("item"), "item", "left_semi"))
    return (kept.groupBy("_bid", "weight").agg(F.array_sort(F.collect_list("item")).alias("items"))
            .groupBy("items").agg(F.sum("weight").alias("weight")))


def frequent_itemsets_weighted(weighted: DataFrame, n: int, min_count: int,
                               max_len: int | None = None) -> DataFrame:
    """Exact frequent itemsets of weighted baskets: ``items, freq, support``.

    ``n`` is the number of baskets the supports refer to; ``max_len`` caps the set length.
    """
    if min_count < 1:
        raise ValueError("min_count must be at least 1")
    weighted = cut(weighted)
    level = cut(_item_counts(weighted).filter(F.col("freq") >= min_count))
    results = [level.select(F.array("item").alias("items"), "freq")]
    if max_len == 1 or level.isEmpty():
        return _with_support(results, n)
    baskets = cut(_prune_to_frequent(weighted, level))
    # rows: a frequent set S, and the weight and later items of a basket that holds it
    rows = baskets.select(F.array().cast("array<string>").alias("s"), "weight", F.col("items").alias("rest"))
    k = 0
    while max_len is None or k < max_len:
        ext = rows.select("s", "weight", "rest", F.posexplode("rest").alias("_p", "_x")).select(
            F.concat("s", F.array("_x")).alias("s"), "weight", F.expr("slice(rest, _p + 2, size(rest))").alias("rest"))
        if k > 0:  # single items are counted above
            counts = cut(ext.groupBy("s").agg(F.sum("weight").alias("freq")).filter(F.col("freq") >= min_count))
            if counts.isEmpty():
                break
            results.append(counts.select(F.col("s").alias("items"), "freq"))
            ext = ext.join(counts.select("s"), "s", "left_semi")
        rows = cut(ext.filter(F.size("rest") > 0))
        k += 1
    return _with_support(results, n)


def _with_support(parts: list[DataFrame], n: int) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("items", F.col("freq").cast("bigint").alias("freq"),
                      (F.col("freq") / F.lit(float(n))).alias("support"))


def frequent_itemsets(baskets: DataFrame, min_fraction: float = 0.02,
                      max_len: int | None = None, min_count: int | None = None) -> DataFrame:
    """Every item set found in at least ``ceil(min_fraction * n)`` baskets."""
    n = baskets.count()
    threshold = min_count if min_count is not None else min_count_for(n, min_fraction)
    return frequent_itemsets_weighted(weighted_baskets(baskets), n, max(threshold, 1), max_len)


def _anchored(sets: DataFrame, counts: DataFrame) -> DataFrame:
    """Each distinct set of ``items`` with its rarest item as ``anchor``."""
    return (sets.select("items", F.explode("items").alias("item")).join(counts, "item")
            .groupBy("items").agg(F.min_by("item", F.struct("freq", "item")).alias("anchor")))


def containing_sets(queries: DataFrame, weighted: DataFrame) -> DataFrame:
    """``items, b_items, weight``: each query set with every weighted basket that contains it.

    Each query set is matched only against the baskets holding its rarest item, then
    containment is checked on the arrays. A hot item never anchors a set that also holds a
    rarer item, so the work per set is the frequency of its rarest item.
    """
    by_item = weighted.select(F.col("items").alias("b_items"), "weight",
                              F.explode("items").alias("anchor"))
    return (_anchored(queries, _item_counts(weighted)).join(by_item, "anchor")
            .filter(F.forall("items", lambda x: F.array_contains(F.col("b_items"), x))))


def itemset_support(baskets: DataFrame, query_sets: DataFrame) -> DataFrame:
    """Fraction of baskets containing each query set (``items``): ``items, freq, support``."""
    n = baskets.count()
    weighted = cut(weighted_baskets(baskets))
    queries = query_sets.select(F.array_sort(F.array_distinct("items")).alias("items")).distinct()
    matched = containing_sets(queries, weighted).groupBy("items").agg(F.sum("weight").alias("freq"))
    return (queries.join(matched, "items", "left")
            .select("items", F.coalesce(F.col("freq"), F.lit(0)).cast("bigint").alias("freq"))
            .withColumn("support", F.col("freq") / F.lit(float(n))))


def association_rules(itemsets: DataFrame, n: int, min_confidence: float = 0.7,
                      min_consequent: int = 1) -> DataFrame:
    """All rules ``A -> C`` with ``A + C`` a frequent set and confidence >= ``min_confidence``.

    Consequents may hold several items. They grow item by item, and only from those that passed:
    moving an item to the consequent never raises the confidence. So sets of any length are fine.
    ``itemsets`` needs ``items, freq`` and must be closed under subsets, as miners give, with
    items in ascending order.
    """
    sets = cut(itemsets.select("items", "freq"))
    a = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("freq_a"))
    c = sets.select(F.col("items").alias("consequent"), F.col("freq").alias("freq_c"))
    tried = sets.filter(F.size("items") >= 2).select(
        "items", "freq", F.explode(F.transform("items", lambda x: F.array(x))).alias("consequent"))
    passed = None
    while True:
        found = cut(tried.withColumn("antecedent", F.array_except("items", "consequent")).join(a, "antecedent")
                    .withColumn("confidence", F.col("freq") / F.col("freq_a"))
                    .filter(F.col("confidence") >= F.lit(min_confidence)))
        passed = found if passed is None else passed.unionByName(found)
        if found.filter(F.size("antecedent") > 1).isEmpty():
            break
        later = F.filter("antecedent", lambda x: x > F.element_at("consequent", -1))
        tried = (found.filter(F.size("antecedent") > 1).withColumn("item", F.explode(later))
                 .select("items", "freq", F.concat("consequent", F.array("item")).alias("consequent")))
    rules = passed.filter(F.size("consequent") >= min_consequent).join(c, "consequent")
    return rules.select(
        "antecedent", "consequent", F.col("freq").cast("bigint").alias("freq"),
        (F.col("freq") / F.lit(float(n))).alias("support"), "confidence",
        (F.col("confidence") / (F.col("freq_c") / F.lit(float(n)))).alias("lift"))


def missing_items(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """What baskets lack by one-item rules: ``items`` (the basket), ``item, confidence, n_rules``.

    A rule applies to a basket with all of its antecedent but not its consequent. Equal baskets
    are judged once, and rules meet only the baskets that hold their rarest item.
    """
    weighted = cut(weighted_baskets(baskets))
    single = rules.filter(F.size("consequent") == 1).select(
        F.col("antecedent").alias("needs"), F.col("consequent")[0].alias("item"), "confidence")
    anchors = _anchored(single.select(F.col("needs").alias("items")).distinct(), _item_counts(weighted))
    by_item = weighted.select("items", F.explode("items").alias("anchor"))
    return (single.join(anchors.withColumnRenamed("items", "needs"), "needs").join(by_item, "anchor")
            .filter(F.forall("needs", lambda x: F.array_contains("items", x)) & ~F.array_contains("items", F.col("item")))
            .groupBy("items", "item").agg(F.max("confidence").alias("confidence"),
                                          F.count(F.lit(1)).alias("n_rules")))


def rule_changes(before: DataFrame, after: DataFrame, rules: DataFrame) -> DataFrame:
    """Exact confidence of ``rules`` (``antecedent, consequent``) in two sets of baskets.

    A confidence is null where no basket holds the antecedent; ``change`` is then null as well.
    """
    pairs = cut(rules.select("antecedent", "consequent").distinct()
                .withColumn("both", F.array_sort(F.concat("antecedent", "consequent"))))
    sets = pairs.select(F.col("antecedent").alias("items")).union(pairs.select("both"))
    for name, baskets in (("conf_before", before), ("conf_after", after)):
        freq = cut(itemset_support(baskets, sets).select("items", "freq"))
        pairs = (pairs.join(freq.select(F.col("items").alias("antecedent"), F.col("freq").alias("_a")), "antecedent")
                 .join(freq.select(F.col("items").alias("both"), F.col("freq").alias("_b")), "both")
                 .withColumn(name, F.try_divide("_b", "_a")).drop("_a", "_b"))
    return pairs.select("antecedent", "consequent", "conf_before", "conf_after",
                        (F.col("conf_after") - F.col("conf_before")).alias("change"))


def grown_itemsets(baskets: DataFrame, min_fraction: float = 0.02) -> DataFrame:
    """Every item set in at least ``ceil(min_fraction * n)`` baskets, by Spark's parallel FP-growth."""
    n = baskets.count()
    # Half a basket below the count, so that rounding cannot move the threshold.
    share = (max(min_count_for(n, min_fraction), 1) - 0.5) / max(n, 1)
    sets = FPGrowth(itemsCol="items", minSupport=share).fit(
        baskets.select(F.array_distinct("items").alias("items"))).freqItemsets
    return _with_support([sets.select(F.array_sort("items").alias("items"), "freq")], n)


def one_to_one_edges(rules: DataFrame) -> DataFrame:
    """Package-to-package association edges from rules with one item on each side."""
    from ..functions.names import split_token

    single = rules.filter((F.size("antecedent") == 1) & (F.size("consequent") == 1)) \
        .select(F.col("antecedent")[0].alias("a"), F.col("consequent")[0].alias("c"),
                "confidence", "lift")
    single = single.filter(~F.col("a").startswith("pip_req_") & ~F.col("a").startswith("pip_vcs_")
                           & ~F.col("c").startswith("pip_req_") & ~F.col("c").startswith("pip_vcs_"))
    a_sys, a_name = split_token(F.col("a"))
    c_sys, c_name = split_token(F.col("c"))
    return single.select(a_sys.alias("src_system"), a_name.alias("src"),
                         c_sys.alias("dst_system"), c_name.alias("dst"), "confidence", "lift")


def heavy_hitters(baskets: DataFrame, fraction: float = 0.01) -> DataFrame:
    """Items in at least ``fraction`` of all baskets, with their counts: ``item, est_freq``.

    A frequent-items sketch, merged over all tasks, finds the candidates; only those are counted.
    The sketch is large enough for baskets of the average size found, however many items there are.
    """
    n, items = baskets.agg(F.count("*"), F.coalesce(F.sum(F.size("items")), F.lit(0))).first()
    most = int(items / (fraction * max(n, 1))) + 1  # so many items can be that frequent
    listed = baskets.select(F.explode(F.array_distinct("items")).alias("item"))
    top = listed.agg(F.expr(f"approx_top_k(item, {min(2 * most, 1_000_000)}, {min(8 * most + 1000, 1_000_000)})").alias("top"))
    candidates = top.select(F.explode("top.item").alias("item"))
    return (listed.join(candidates, "item", "left_semi").groupBy("item").agg(F.count("*").alias("est_freq"))
            .filter(F.col("est_freq") >= fraction * n))


def sampled_itemsets(baskets: DataFrame, min_fraction: float = 0.02, sample_size: int = 200_000,
                     margin: float = 0.9, seed: int = 17) -> DataFrame:
    """Frequent itemsets whose candidates come from a sample: ``items, est_support``.

    About ``sample_size`` baskets are mined, at a threshold lowered by ``margin``, which is six
    standard errors at that size, so sets close to the real threshold are not missed. One pass
    over all baskets then counts the candidates, which makes the supports exact.
    """
    share = min(1.0, sample_size / max(1, baskets.count()))
    sample = cut(weighted_baskets(baskets.sample(False, share, seed)))
    m = int(sample.agg(F.sum("weight")).first()[0] or 0)
    sets = frequent_itemsets_weighted(sample, m, max(min_count_for(m, margin * min_fraction), 1))
    return (itemset_support(baskets, sets.select("items")).filter(F.col("support") >= min_fraction)
            .select("items", F.col("support").alias("est_support")))
