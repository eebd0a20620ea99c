"""Mining queries over the merged package logs (``basket_log``).

Each query takes ``(spark, root)``, ``root`` being the folder of input tables, and returns a
DataFrame. Queries that must leave files behind write them under a fresh folder of the
session's shared checkpoint folder, read them back and return what was read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.names import package_key, split_token, strip_extras
from ..operators import communities, mining
from ..session import cut, work_dir
from ..sources import baskets as bk
from ..sources.tables import read_table

RULES_SCHEMA = T.StructType([
    T.StructField("antecedent", T.ArrayType(T.StringType())),
    T.StructField("consequent", T.ArrayType(T.StringType())),
    T.StructField("freq", T.LongType()),
    T.StructField("support", T.DoubleType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("lift", T.DoubleType()),
])

SUPPORT_FRACTION = 0.02
MIN_CONFIDENCE = 0.7

# Baskets of the package logs, as DuckDB SQL: the reference answer the tests compare with.
BASKETS_SQL = r"""
SELECT line_no, log, CAST(tok[1] AS BIGINT) AS basket_id,
       list_sort(list_distinct(tok[2:])) AS items
FROM (SELECT line_no, log,
             string_split_regex(regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g'), '[ \t]+') AS tok
      FROM basket_log)
WHERE regexp_full_match(tok[1], '[0-9]+') AND len(tok) >= 2
"""


def _rules_sql(baskets_sql: str) -> str:
    itemsets = FREQUENT_ITEMSETS_TEMPLATE.replace("{BASKETS}", baskets_sql)
    return RULES_TEMPLATE.replace("{ITEMSETS}", itemsets).replace("{BASKETS}", baskets_sql)


WEIGHTED_BASKETS_SQL = f"""
SELECT items, count(*) AS weight FROM ({BASKETS_SQL}) GROUP BY items
"""

FREQUENT_ITEMS_SQL = f"""
WITH e AS (SELECT DISTINCT line_no, unnest(items) AS item FROM ({BASKETS_SQL}))
SELECT item, count(*) AS freq,
       CAST(row_number() OVER (ORDER BY count(*) DESC, item DESC) AS INTEGER) AS rank
FROM e GROUP BY item
"""

# Frequent itemsets by brute force: grow sets one item at a time, counting containment.
FREQUENT_ITEMSETS_TEMPLATE = """
WITH RECURSIVE b AS ({BASKETS}),
par AS (SELECT count(*) AS n, ceil(0.02 * count(*)) AS mc FROM b),
f1 AS (SELECT item FROM (SELECT unnest(items) AS item FROM b) GROUP BY item
       HAVING count(*) >= (SELECT mc FROM par)),
lv(items) AS (
  SELECT [item] FROM f1
  UNION
  SELECT list_append(lv.items, f1.item) FROM lv JOIN f1 ON f1.item > lv.items[-1]
  WHERE (SELECT count(*) FROM b WHERE list_has_all(b.items, list_append(lv.items, f1.item)))
        >= (SELECT mc FROM par))
SELECT items, freq, freq / (SELECT n FROM par) AS support
FROM (SELECT items, (SELECT count(*) FROM b WHERE list_has_all(b.items, lv.items)) AS freq FROM lv)
"""

FREQUENT_ITEMSETS_SQL = FREQUENT_ITEMSETS_TEMPLATE.replace("{BASKETS}", BASKETS_SQL)

APRIORI_ITEMSETS_SQL = f"""
SELECT * FROM ({FREQUENT_ITEMSETS_SQL}) WHERE len(items) <= 3
"""

ITEMSET_SUPPORT_SQL = f"""
WITH b AS ({BASKETS_SQL}),
q AS (SELECT DISTINCT items FROM b WHERE len(items) BETWEEN 2 AND 5)
SELECT items, freq, freq / (SELECT count(*) FROM b) AS support
FROM (SELECT q.items, (SELECT count(*) FROM b WHERE list_has_all(b.items, q.items)) AS freq FROM q)
"""

RULES_TEMPLATE = """
WITH s AS ({ITEMSETS}),
par AS (SELECT count(*) AS n FROM ({BASKETS})),
m AS (SELECT items, freq, unnest(range(1, (1 << len(items)) - 1)) AS mask FROM s WHERE len(items) >= 2),
r AS (SELECT freq,
             list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 1) AS antecedent,
             list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 0) AS consequent
      FROM m)
SELECT r.antecedent, r.consequent, r.freq, r.freq / (SELECT n FROM par) AS support,
       r.freq / a.freq AS confidence,
       (r.freq / a.freq) / (c.freq / (SELECT n FROM par)) AS lift
FROM r JOIN s a ON a.items = r.antecedent JOIN s c ON c.items = r.consequent
WHERE r.freq / a.freq >= 0.7
"""

ASSOCIATION_RULES_SQL = _rules_sql(BASKETS_SQL)

RULES_BY_LOG_SQL = " UNION ALL ".join(
    f"SELECT '{lg}' AS log, * FROM ({_rules_sql(f'SELECT * FROM ({BASKETS_SQL}) WHERE log = {chr(39)}{lg}{chr(39)}')})"
    for lg in ("dockerfile", "requirements"))

STREAMING_ITEM_COUNTS_SQL = f"""
SELECT item, count(*) AS freq FROM (SELECT DISTINCT line_no, unnest(items) AS item FROM ({BASKETS_SQL}))
GROUP BY item
"""

ASSOCIATION_EDGES_SQL = f"""
SELECT split_part(antecedent[1], '_', 1) AS src_system,
       substr(antecedent[1], strpos(antecedent[1], '_') + 1) AS src,
       split_part(consequent[1], '_', 1) AS dst_system,
       substr(consequent[1], strpos(consequent[1], '_') + 1) AS dst, confidence, lift
FROM ({ASSOCIATION_RULES_SQL})
WHERE len(antecedent) = 1 AND len(consequent) = 1
  AND NOT starts_with(antecedent[1], 'pip_req_') AND NOT starts_with(antecedent[1], 'pip_vcs_')
  AND NOT starts_with(consequent[1], 'pip_req_') AND NOT starts_with(consequent[1], 'pip_vcs_')
"""

COMPANION_RECOMMENDATIONS_SQL = f"""
SELECT * FROM (
  SELECT antecedent[1] AS item,
         CAST(row_number() OVER (PARTITION BY antecedent[1]
              ORDER BY confidence DESC, lift DESC, consequent[1]) AS INTEGER) AS rank,
         consequent[1] AS companion, confidence, lift
  FROM ({ASSOCIATION_RULES_SQL}) WHERE len(antecedent) = 1 AND len(consequent) = 1)
WHERE rank <= 5
"""

APPROX_ITEM_FREQUENCIES_SQL = f"""
WITH b AS ({BASKETS_SQL}), e AS (SELECT DISTINCT line_no, unnest(items) AS item FROM b)
SELECT item, count(*) AS est_freq FROM e GROUP BY item
HAVING count(*) >= 0.01 * (SELECT count(*) FROM b)
"""

BASKET_TEXT_EXPORT_SQL = f"""
SELECT line_no, CAST(basket_id AS VARCHAR) || ' ' || array_to_string(items, ' ') AS line
FROM ({BASKETS_SQL})
"""

BASKET_CSV_EXPORT_SQL = f"""
SELECT line_no, CAST(basket_id AS VARCHAR) || ',' || array_to_string(list_transform(items,
         lambda x: CASE WHEN contains(x, ',') OR contains(x, '"')
                   THEN '"' || replace(x, '"', '""') || '"' ELSE x END), ',') AS csv_line
FROM ({BASKETS_SQL})
"""


def baskets(spark: SparkSession, root: str) -> DataFrame:
    """The baskets of the package logs (``line_no, log, basket_id, items``)."""
    return bk.read_basket_text(read_table(spark, root, "basket_log"))


def read_basket_text(spark: SparkSession, root: str) -> DataFrame:
    """Parse the merged package logs into baskets of distinct items, one per log line."""
    return baskets(spark, root)


def _check_same(expected: DataFrame, actual: DataFrame, what: str) -> None:
    missing = expected.exceptAll(actual)
    extra = actual.exceptAll(expected)
    if not (missing.isEmpty() and extra.isEmpty()):
        raise AssertionError(f"{what}: round trip changed the baskets")


def basket_text_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the baskets as ``id item item ...`` text lines, read them back and verify them."""
    b = baskets(spark, root)
    path = out_dir or work_dir(spark, "basket-text")
    bk.write_basket_text(b, path)
    _check_same(b.select("basket_id", "items"),
                bk.read_basket_text_folder(spark, path).select("basket_id", "items"),
                "basket text export")
    return bk.basket_text_lines(b)


def basket_csv_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the baskets as ragged CSV, read them back and verify the round trip."""
    b = baskets(spark, root)
    path = out_dir or work_dir(spark, "basket-csv")
    bk.write_basket_csv(b, path)
    _check_same(b.select("basket_id", "items"),
                bk.read_basket_csv_folder(spark, path), "basket CSV export")
    return bk.basket_csv_lines(b)


def weighted_baskets(spark: SparkSession, root: str) -> DataFrame:
    """Distinct basket sets with the number of baskets holding exactly each set."""
    return mining.weighted_baskets(baskets(spark, root)) \
        .select("items", F.col("weight").cast("bigint"))


def frequent_items(spark: SparkSession, root: str, min_count: int = 1) -> DataFrame:
    """Per item, the number of baskets containing it, ranked by that count."""
    return mining.frequent_items(baskets(spark, root), min_count)


def frequent_itemsets(spark: SparkSession, root: str,
                      min_fraction: float = SUPPORT_FRACTION) -> DataFrame:
    """All item sets found in at least ceil(min_fraction * n) baskets, of any length."""
    return mining.frequent_itemsets(baskets(spark, root), min_fraction)


def apriori_itemsets(spark: SparkSession, root: str, max_len: int = 3,
                     min_fraction: float = SUPPORT_FRACTION) -> DataFrame:
    """Frequent item sets of at most ``max_len`` items, mined level by level."""
    return mining.frequent_itemsets(baskets(spark, root), min_fraction, max_len=max_len)


def fp_growth_itemsets(spark: SparkSession, root: str,
                       min_fraction: float = SUPPORT_FRACTION) -> DataFrame:
    """The frequent item sets once more, by FP-growth, to hold against the level-wise miner."""
    return mining.grown_itemsets(baskets(spark, root), min_fraction)


def itemset_support(spark: SparkSession, root: str, min_len: int = 2,
                    max_len: int = 5) -> DataFrame:
    """Support of every distinct basket set of ``min_len`` to ``max_len`` items."""
    b = baskets(spark, root)
    queries = mining.weighted_baskets(b).filter(F.size("items").between(min_len, max_len))
    return mining.itemset_support(b, queries)


def mine_rules(b: DataFrame, min_fraction: float = SUPPORT_FRACTION,
               min_confidence: float = MIN_CONFIDENCE, least: int = 1) -> DataFrame:
    """Association rules of a basket table, all splits, thresholds relative to its size.

    Rules hold in at least ``least`` baskets, however few there are.
    """
    n = b.count()
    weighted = mining.weighted_baskets(b)
    sets = mining.frequent_itemsets_weighted(weighted, n, max(mining.min_count_for(n, min_fraction), least))
    return mining.association_rules(sets, n, min_confidence)


def write_rules_json(rules: DataFrame, path: str) -> None:
    """Write rules as JSON lines (arrays of strings, counts and ratios)."""
    rules.select(*RULES_SCHEMA.fieldNames()).write.mode("errorifexists").json(path)


def read_rules_json(spark: SparkSession, path: str) -> DataFrame:
    """Read rules written by :func:`write_rules_json` under the explicit rule schema."""
    return spark.read.schema(RULES_SCHEMA).json(path)


def association_rules(spark: SparkSession, root: str, out_dir: str | None = None,
                      min_fraction: float = SUPPORT_FRACTION,
                      min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Whole mining stage: package logs to confident rules, written as JSON and read back."""
    rules = mine_rules(baskets(spark, root), min_fraction, min_confidence)
    path = out_dir or work_dir(spark, "rules-json")
    write_rules_json(rules, path)
    return read_rules_json(spark, path)


def rules_json_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Export the mined rules as JSON lines, read them back and check nothing changed."""
    rules = mine_rules(baskets(spark, root))
    path = out_dir or work_dir(spark, "rules-export")
    write_rules_json(rules, path)
    back = read_rules_json(spark, path)
    keys = ["antecedent", "consequent", "freq"]
    if not (rules.select(*keys).exceptAll(back.select(*keys)).isEmpty()
            and back.select(*keys).exceptAll(rules.select(*keys)).isEmpty()):
        raise AssertionError("rules JSON export: rules lost, added or changed")
    return back


def association_edges(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One-to-one mined rules as package-to-package association edges, written as a table."""
    edges = mining.one_to_one_edges(mine_rules(baskets(spark, root)))
    path = out_dir or work_dir(spark, "association-edges")
    edges.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def rules_by_log(spark: SparkSession, root: str) -> DataFrame:
    """Rules mined separately per package log, with thresholds relative to each log's size."""
    b = baskets(spark, root)
    logs = [r[0] for r in b.select("log").distinct().orderBy("log").collect()]
    parts = [mine_rules(b.filter(F.col("log") == lg)).select(F.lit(lg).alias("log"), "*")
             for lg in logs]
    if not parts:
        return spark.createDataFrame([], T.StructType(
            [T.StructField("log", T.StringType())] + RULES_SCHEMA.fields))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def companion_recommendations(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """For each item, the ``top`` companions most confidently installed with it."""
    rules = mine_rules(baskets(spark, root))
    single = rules.filter((F.size("antecedent") == 1) & (F.size("consequent") == 1)) \
        .select(F.col("antecedent")[0].alias("item"), F.col("consequent")[0].alias("companion"),
                "confidence", "lift")
    w = Window.partitionBy("item").orderBy(F.col("confidence").desc(), F.col("lift").desc(),
                                           F.col("companion").asc())
    return (single.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= top)
            .select("item", "rank", "companion", "confidence", "lift"))


def approx_item_frequencies(spark: SparkSession, root: str, fraction: float = 0.01) -> DataFrame:
    """Heavy-hitter items of the package logs with their counts, in bounded memory."""
    return mining.heavy_hitters(baskets(spark, root), fraction)


def approx_frequent_itemsets(spark: SparkSession, root: str,
                             min_fraction: float = SUPPORT_FRACTION) -> DataFrame:
    """Frequent package sets and supports estimated from a bounded sample of baskets."""
    return mining.sampled_itemsets(baskets(spark, root), min_fraction)


def package_communities(spark: SparkSession, root: str) -> DataFrame:
    """The packages of the logs in communities that are installed together more than by chance.

    A community is named by its smallest package, ``<system>:<key>``. Modularity rates the whole
    division.
    """
    def named(item: Column) -> Column:
        system, name = split_token(item)
        return F.concat_ws(":", system, package_key(system, strip_extras(name)))

    kept = F.filter("items", lambda item: item.rlike("^(pip|apt)_") & ~item.rlike("^pip_(req|vcs)_"))
    b = cut(baskets(spark, root).select(F.array_distinct(F.transform(kept, named)).alias("items")))
    packages, links = b.select(F.explode("items").alias("item")), communities.shared_basket_links(b)
    return communities.communities(packages, links).select(
        F.substring_index("item", ":", 1).alias("system"), F.expr("substring(item, instr(item, ':') + 1)").alias("key"),
        "community", "size", "modularity")
