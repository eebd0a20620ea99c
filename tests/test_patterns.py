"""Typing slips, install sequences and base images against plain searches on small made-up data."""

from __future__ import annotations

import itertools
import random

from pkgweave.operators import images, sequences, spelling


def slips(name, letters):
    parts = [(name[:i], name[i:]) for i in range(len(name) + 1)]
    return ({a + b[1:] for a, b in parts if b} | {a + c + b for a, b in parts for c in letters}
            | {a + c + b[1:] for a, b in parts if b for c in letters}
            | {a + b[1] + b[0] + b[2:] for a, b in parts if len(b) > 1}) - {name}


def test_all_names_within_one_slip_are_found(spark):
    rng = random.Random(1)
    letters = "abé-"
    names = {"".join(rng.choices(letters, k=rng.randint(1, 5))) for _ in range(260)} | {"", "a", "ab", "ba"}
    suspects, known = sorted(names)[::2], sorted(names)[1::2]
    found = spelling.near_names(*(spark.createDataFrame([(n,) for n in x], "key string") for x in (suspects, known))).collect()
    expected = {(s, k) for s in suspects for k in slips(s, letters) & set(known)}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def holds(file, pattern):
    at = 0
    for item in pattern:
        at = next((i + 1 for i in range(at, len(file)) if item in file[i]), None)
        if at is None:
            return False
    return True


def test_sequences_match_a_plain_count(spark):
    rng = random.Random(3)
    files = [[set(rng.sample("abcd", rng.randint(1, 2))) for _ in range(rng.randint(1, 4))] for _ in range(30)]
    rows = [(f"u{u}", step, item) for u, file in enumerate(files) for step, items in enumerate(file) for item in items]
    installs = spark.createDataFrame([*rows, rows[0]], "url string, step int, item string")
    found = {tuple(r["items"]): r.n_files for r in sequences.frequent_sequences(installs, 4).collect()}
    counts = {p: sum(holds(f, p) for f in files) for n in (2, 3, 4) for p in itertools.product("abcd", repeat=n)}
    assert found == {p: n for p, n in counts.items() if n >= 4} and any(len(p) > 2 for p in found)
    assert sequences.frequent_sequences(installs.limit(0), 2).count() == 0


def test_each_image_is_the_best_next_one(spark):
    rng = random.Random(7)
    sets = [sorted(rng.sample("abcdefg", rng.randint(1, 6))) for _ in range(40)] + [["a", "b"]] * 5 + [["rare"]]
    found = images.shared_images(spark.createDataFrame([(s,) for s in sets], "packages array<string>"), 50, 0.05, 4).collect()
    common = {p for p in "abcdefg" if sum(p in s for s in sets) >= 2.5}
    left = [frozenset(s) & common for s in sets]
    spared, expected = [0] * len(sets), []
    for number in range(1, 5):
        gains = [(-sum(max(0, len(c) - x) for s, x in zip(left, spared) if c <= s), sorted(c)) for c in set(left) if c]
        gain, best = min(gains)
        if not gain:
            break
        expected.append((number, best, sum(set(best) <= s for s in left), -gain))
        spared = [max(x, len(best)) if set(best) <= s else x for s, x in zip(left, spared)]
    assert [tuple(r) for r in found] == expected and len(found) == 4
    assert images.shared_images(spark.createDataFrame([], "packages array<string>"), 0).count() == 0
