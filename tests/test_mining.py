"""Basket parsing, exchange formats, itemset mining and rules."""

from __future__ import annotations

import itertools

from conftest import assert_same

from pkgweave.operators import mining
from pkgweave.plans import mining_jobs as mj
from pkgweave.sources import baskets as bk

SAMPLE = [
    (1, "r z h j p"),
    (2, "z y x w v u t s"),
    (3, "z"),
    (4, "r x n o s"),
    (5, "y r x z q t p"),
    (6, "y z x e q s t m"),
]


def sample_baskets(spark):
    rows = [(i, "log", f"{i} {items}") for i, items in SAMPLE]
    return bk.read_basket_text(spark.createDataFrame(rows, "line_no long, log string, line string"))


def brute_force_itemsets(baskets: list[set], min_count: int) -> dict:
    items = sorted(set().union(*baskets))
    out = {}
    for k in range(1, len(items) + 1):
        found = False
        for combo in itertools.combinations(items, k):
            c = sum(1 for b in baskets if set(combo) <= b)
            if c >= min_count:
                out[combo] = c
                found = True
        if not found:
            break
    return out


def test_sample_itemsets_and_rules(spark):
    b = sample_baskets(spark)
    sets = mining.frequent_itemsets(b, min_count=3)
    got = {tuple(r["items"]): r["freq"] for r in sets.collect()}
    assert got == brute_force_itemsets([set(s.split()) for _, s in SAMPLE], 3)
    assert len(got) == 18
    rules = mining.association_rules(sets, 6, 0.7).collect()
    assert len(rules) == 45
    assert sum(1 for r in rules if len(r["consequent"]) == 1) == 27
    one_to_one = {(r["antecedent"][0], r["consequent"][0], round(r["confidence"], 2))
                  for r in rules if len(r["antecedent"]) == 1 and len(r["consequent"]) == 1}
    assert len(one_to_one) == 11
    assert ("x", "s", 0.75) in one_to_one and ("s", "x", 1.0) in one_to_one


def test_length_cap_matches_unrestricted(spark):
    b = sample_baskets(spark)
    full = {tuple(r["items"]): r["freq"] for r in mining.frequent_itemsets(b, min_count=2).collect()}
    capped = {tuple(r["items"]): r["freq"]
              for r in mining.frequent_itemsets(b, min_count=2, max_len=3).collect()}
    assert capped == {k: v for k, v in full.items() if len(k) <= 3}


def test_parse_odd_lines(spark):
    rows = [(1, "a", "  7\tpip_b  pip_a pip_b "), (2, "a", ""), (3, "a", "9"),
            (4, "a", "x pip_a"), (5, "a", "7 pip_b pip_a pip_b")]
    b = bk.read_basket_text(spark.createDataFrame(rows, "line_no long, log string, line string"))
    got = sorted((r["line_no"], r["basket_id"], r["items"]) for r in b.collect())
    assert got == [(1, 7, ["pip_a", "pip_b"]), (5, 7, ["pip_a", "pip_b"])]


def test_csv_round_trip_with_quotes_and_commas(spark, tmp_path):
    # Items with commas and quotes are made up for the test; real tokens never hold them.
    rows = [(1, "a", "5 plain with,comma say\"hi\" both,\"x\"")]
    b = bk.read_basket_text(spark.createDataFrame(rows, "line_no long, log string, line string"))
    path = str(tmp_path / "csv")
    bk.write_basket_csv(b, path)
    back = bk.read_basket_csv_folder(spark, path).collect()
    assert [(r["basket_id"], r["items"]) for r in back] == [(5, b.first()["items"])]
    line = bk.basket_csv_lines(b).first()["csv_line"]
    assert line == '5,"both,""x""",plain,"say""hi""","with,comma"'


def test_mining_queries_match_duckdb(spark, sf001):
    for name, sql in [("read_basket_text", mj.BASKETS_SQL), ("weighted_baskets", mj.WEIGHTED_BASKETS_SQL),
                      ("frequent_items", mj.FREQUENT_ITEMS_SQL),
                      ("frequent_itemsets", mj.FREQUENT_ITEMSETS_SQL),
                      ("apriori_itemsets", mj.APRIORI_ITEMSETS_SQL),
                      ("itemset_support", mj.ITEMSET_SUPPORT_SQL),
                      ("association_rules", mj.ASSOCIATION_RULES_SQL),
                      ("association_edges", mj.ASSOCIATION_EDGES_SQL),
                      ("companion_recommendations", mj.COMPANION_RECOMMENDATIONS_SQL),
                      ("basket_text_export", mj.BASKET_TEXT_EXPORT_SQL),
                      ("basket_csv_export", mj.BASKET_CSV_EXPORT_SQL),
                      ("rules_json_export", mj.ASSOCIATION_RULES_SQL),
                      ("approx_item_frequencies", mj.APPROX_ITEM_FREQUENCIES_SQL)]:
        assert_same(getattr(mj, name)(spark, sf001), sf001, sql)


def test_rules_by_log_match_duckdb(spark, sf001):
    assert_same(mj.rules_by_log(spark, sf001), sf001, mj.RULES_BY_LOG_SQL)


def test_rules_by_log_equals_per_log_mining(spark, sf001):
    by_log = mj.rules_by_log(spark, sf001)
    b = mj.baskets(spark, sf001)
    for lg in ["dockerfile", "requirements"]:
        expect = {(tuple(r["antecedent"]), tuple(r["consequent"]))
                  for r in mj.mine_rules(b.filter(b.log == lg)).collect()}
        got = {(tuple(r["antecedent"]), tuple(r["consequent"]))
               for r in by_log.filter(by_log.log == lg).collect()}
        assert got == expect


def test_approximate_miners_within_bounds(spark, sf001):
    b = mj.baskets(spark, sf001)
    n = b.count()
    exact = {r["item"]: r["freq"] for r in mining.frequent_items(b).collect()}
    approx = {r["item"]: r["est_freq"] for r in mj.approx_item_frequencies(spark, sf001).collect()}
    for item, f in exact.items():
        if f >= 0.011 * n:
            assert item in approx
    for item, est in approx.items():
        assert exact[item] >= 0.009 * n and abs(est - exact[item]) <= 0.001 * n
    sets = {tuple(r["items"]): r["support"] for r in mj.frequent_itemsets(spark, sf001).collect()}
    est = {tuple(r["items"]): r["est_support"] for r in mj.approx_frequent_itemsets(spark, sf001).collect()}
    for k, s in sets.items():
        if s >= 0.025:
            assert k in est
    for k, e in est.items():
        assert k in sets and abs(e - sets[k]) <= 0.005
