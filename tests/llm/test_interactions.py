"""The filter interaction audit against filters applied one after another, on small made-up texts."""

from __future__ import annotations

import re
from itertools import permutations

import pytest

from pkgweave.llm import interactions

SCHEMA = "doc_id long, text string, source string, part string, mask int"


@pytest.fixture(scope="module")
def rows():
    long = " ".join(f"word{i}" for i in range(220))
    texts = [long, long, long + " #", long + "!", "same " * 250, "SHOUT " * 300, "tiny", "", None, "", long.upper(),
             long + " a|b", "tiny", "tiny &", " \n\t ", long]
    found = [(i, text, [None, "", "web", "books"][i % 4], "x", 9) for i, text in enumerate(texts)]
    return [*found, found[1], found[6], (None, long, "web", "x", 9)]  # repeated rows, and one without an id


def expected(rows, labels):
    first = {}
    for i, text, *_ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    docs = []
    for i, text, source, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = [len(words) < 200, 100 * len(set(words)) < 50 * len(words),
                  100 * len(re.findall("[A-Z]", text)) > 2 * len(text), re.search(r"[#$%&*|]", text),
                  i is None or first[text] < i]
        docs.append((source or "", {f for f, x in zip("ABCDE", failed) if x}, *labels.get(i, (0, 0))))
    found = []
    for part in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == part]
        steps, total = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[1]], [d for d in left if f not in d[1]]
                total[f] += len(gone)
                steps.append((f, part, "".join(order), step, len(left), len(gone), sum(f in d[1] for d in own) - len(gone),
                              sum(d[1] == {f} for d in own), sum(d[2] == 1 for d in gone), sum(d[3] == 1 for d in gone)))
        found += [(*row, total[f]) for f, *row in steps]
    return sorted(found)


def test_every_order_matches_filters_run_in_turn(spark, rows):
    labels = {0: (1, 0), 1: (1, 1), 2: (0, 1), 5: (None, 1), 7: (1, None), 15: (1, 1), 99: (1, 1)}
    known = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = interactions.interactions(interactions.failure_counts(docs, known), "ABCDE").collect()
    assert sorted(map(tuple, found)) == expected(rows, labels)
    bare = interactions.interactions(interactions.failure_counts(docs, known.limit(0)), "ABCDE").collect()
    assert sorted(map(tuple, bare)) == expected(rows, {})
    assert interactions.interactions(interactions.failure_counts(docs.limit(0), known), "ABCDE").count() == 0
