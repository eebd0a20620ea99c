"""Package communities: planted groups, and no better division one step away."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from pkgweave.operators.communities import communities, shared_basket_links


def pair_weights(baskets):
    weights = Counter()
    for basket in map(set, baskets):
        for pair in itertools.combinations(sorted(basket), 2):
            weights[pair] += 1 / (len(basket) - 1)
    return weights


def modularity(weights, home):
    inside, degree, total = Counter(), Counter(), sum(weights.values())
    for (a, b), weight in weights.items():
        inside[home[a]] += weight * (home[a] == home[b])
        degree[home[a]] += weight
        degree[home[b]] += weight
    return sum(inside[c] / total - (degree[c] / (2 * total)) ** 2 for c in degree)


def connected(weights, members):
    seen, left = set(), [min(members)]
    while left:
        at = left.pop()
        if at not in seen:
            seen.add(at)
            left += [b for pair in weights for a, b in (pair, pair[::-1]) if a == at and b in members]
    return seen == members


def divide(spark, baskets):
    rows = spark.createDataFrame([(sorted(b),) for b in baskets], "items array<string>")
    return communities(rows.selectExpr("explode(items) item"), shared_basket_links(rows)).collect()


def test_no_single_change_is_better(spark):
    rng = random.Random(1)
    names = [f"p{i:02}" for i in range(24)]
    baskets = [rng.sample(names, rng.randint(1, 4)) for _ in range(30)] + [names[:2]] * 6 + [["alone"], ["alone"]]
    found = divide(spark, baskets)
    home, weights = {r["item"]: r["community"] for r in found}, pair_weights(baskets)
    assert len(found) == len(home) == len({n for b in baskets for n in b})
    value = modularity(weights, home)
    groups = {c: {n for n in home if home[n] == c} for c in home.values()}
    for r in found:
        assert r["size"] == len(groups[r["community"]]) and r["community"] == min(groups[r["community"]])
        assert abs(r["modularity"] - value) < 1e-9
    moves = [home | {n: c} for n in home for c in [*groups, "new"]]
    merges = [{n: a if c == b else c for n, c in home.items()} for a, b in itertools.combinations(groups, 2)]
    assert max(modularity(weights, other) for other in moves + merges) <= value + 1e-9
    assert all(connected(weights, members) for members in groups.values())
    assert sorted(divide(spark, baskets)) == sorted(found)


def test_planted_groups_are_found(spark):
    rng = random.Random(5)
    groups = [[f"{g}{i}" for i in range(8)] for g in "abc"]
    baskets = [rng.sample(group, 4) for group in groups for _ in range(25)] + [["a0", "b0"], ["b1", "c1"]]
    assert {r["item"]: r["community"] for r in divide(spark, baskets)} == {n: group[0] for group in groups for n in group}


def test_without_links_everything_is_alone(spark):
    assert [tuple(r) for r in divide(spark, [["a"]])] == [("a", "a", 1, None)]
    assert divide(spark, []) == []
