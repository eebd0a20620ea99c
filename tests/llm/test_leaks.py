"""Benchmark passages in documents against a plain search, on small made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from pkgweave.llm import leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SYLLABLES = "ba ce di fo gu Ha é ne".split()


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def prose(rng, n):
    return "".join("".join(rng.choices(SYLLABLES, k=2)) + rng.choice([" ", ", ", ".\n", "--"]) for _ in range(n))


@pytest.fixture(scope="module")
def items():
    rng = random.Random(3)
    return [(i, prose(rng, n)) for i, n in enumerate([30, 12, 10, 9, 3, 40])] + [(6, ""), (7, None), (8, "?!")]


@pytest.fixture(scope="module")
def docs(items):
    rng = random.Random(4)
    rows = [prose(rng, rng.randint(1, 80)) for _ in range(30)]
    said = [text for _, text in items[:6]]
    rows += [prose(rng, 20) + text.upper().replace("É", "é") + prose(rng, 20) for text in said]
    rows += [said[0] + said[1], said[5][:60], said[3] * 3, "", None, "...", prose(rng, 400) + said[0] + prose(rng, 400)]
    return [(i, text, "x", 5, ["y"]) for i, text in enumerate(rows)]


def expected(docs, items, window=10):
    """Hit words and items of each document."""
    found = {}
    for doc_id, text, *_ in docs:
        own, hit, which = words(text), set(), set()
        for item, said in items:
            said = words(said)
            size = min(window, len(said))
            windows = {tuple(said[i:i + size]) for i in range(len(said) - size + 1)} if size else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    which.add(item)
        found[doc_id] = len(own), sorted(hit), sorted(which)
    return found


@pytest.mark.parametrize("block, part_bytes", [(1 << 19, 1 << 23), (100, 300)])  # at once; in pieces and passes
def test_hits_match_a_plain_search(spark, docs, items, monkeypatch, block, part_bytes):
    monkeypatch.setattr(leaks, "BLOCK", block)
    texts = spark.createDataFrame(docs, "doc_id long, text string, spans string, n_words int, tags array<string>").repartition(3)
    known = spark.createDataFrame(items, "item_id long, text string")
    found = leaks.find_leaks(texts, known, part_bytes=part_bytes).collect()
    whole = {doc_id: text for doc_id, text, *_ in docs}
    assert {r.doc_id: (r.n_words, [w for s in r.spans for w in range(s.word, s.word + s.n_words)], sorted(r["items"]))
            for r in found} == expected(docs, items)
    for r in found:
        assert r.n_hit == sum(s.n_words for s in r.spans) and r.tags == ["y"]
        for s in r.spans:
            own = (whole[r.doc_id] or "").encode()[s.first:s.stop].decode()
            assert words(own) == words(whole[r.doc_id])[s.word:s.word + s.n_words] and words(own[0]) and words(own[-1])


def test_passages_or_documents_go(spark, docs, items):
    texts = spark.createDataFrame(docs, "doc_id long, text string, source string, n_chars int, tags array<string>")
    known = spark.createDataFrame(items, "item_id long, text string")
    hits = expected(docs, items)
    cut = {r.doc_id: r for r in leaks.without_leaks(texts, known).collect()}
    assert cut[0].asDict().keys() == {"doc_id", "text", "source", "n_chars", "tags"}
    for doc_id, text, *_ in docs:
        _, hit, _ = hits[doc_id]
        assert words(cut[doc_id].text) == [w for i, w in enumerate(words(text)) if i not in hit]
        assert hit or cut[doc_id].text == text
    kept = leaks.without_leaks(texts, known, whole_documents=True).collect()
    assert sorted(r.doc_id for r in kept) == [i for i, (_, hit, _) in hits.items() if not hit]
    assert all(r.text == docs[r.doc_id][1] for r in kept)


def test_empty_tables(spark, docs, items):
    texts = spark.createDataFrame(docs, "doc_id long, text string, source string, n_chars int, tags array<string>")
    known = spark.createDataFrame(items, "item_id long, text string")
    assert leaks.find_leaks(texts.limit(0), known).count() == 0
    assert leaks.find_leaks(texts, known.limit(0)).filter("n_hit = 0 and size(items) = 0").count() == len(docs)
