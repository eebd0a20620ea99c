"""Training-data operators against brute-force answers, on small made-up rows with odd cases."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from pkgweave.llm import chat, mixing, neighbours, packing, quality, repeats, rules, sharding, simhash, suffixes, urls

WORDS = "the of and a tion ing er river stone light glass winter paper green quiet road".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tag string, kept string, shard int"


def prose(rng, n):
    return " ".join("".join(rng.choices(WORDS, k=2)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: prose, copies, a shared passage, symbols, stutter, a long text, empty and null."""
    rng = random.Random(1)
    plain = [prose(rng, rng.randint(25, 120)) for _ in range(60)]
    shared = prose(rng, 60)
    long = prose(rng, 30_000)
    return [*plain, plain[0], plain[1] + " end", plain[2] + shared, shared + plain[3], shared, "é" * 300,
            " ".join(w + "%%%" for w in plain[4].split()), "word " * 200, long, "", None, " \n\t", "short"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with nulls in other columns, one repeated row and columns named like results."""
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 11 == 0 else f"s{i % 3}", None, "x", "y", 1)
            for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_suffix_arrays_match_sorted_suffixes():
    rng = np.random.default_rng(3)
    for size in range(1, 80):
        text = np.append(rng.integers(1, 2 + size % 3, size), 0).astype(np.uint8)
        text[:size // 2] = text[size // 2:size // 2 * 2]
        array = suffixes.suffix_array(text)
        assert array.tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
        before, prefix = suffixes.common_prefixes(text, array)
        for a, b in zip(array[:-1], array[1:]):
            assert before[b] == a and prefix[b] == len(os.path.commonprefix([text[a:].tolist(), text[b:].tolist()]))


@pytest.mark.parametrize("length, shard_bytes", [(100, 1 << 20), (100, 300), (400, 1 << 20)])  # 300: every anchor crowded
def test_repeated_strings_go(docs, length, shard_bytes):
    rows = [((r.doc_id, r.text), (r.text or "").encode()) for r in docs.collect()]
    windows = Counter(b[i:i + length] for _, b in rows for i in range(len(b) - length + 1))
    expected = Counter()
    for (doc_id, _), b in rows:
        covered = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if windows[b[i:i + length]] > 1:
                covered[i:i + length] = b"\1" * length
        kept = bytes(x for x, c in zip(b, covered) if not c)
        expected[doc_id, kept, len(b), len(b) - len(kept), len(re.findall(b"\1+", covered))] += 1
    found = repeats.remove_repeats(docs, length, shard_bytes).collect()
    assert Counter((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found) == expected
    assert repeats.without_repeats(docs, 100).count() == len(rows)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 300])
def test_repeated_passages_of_51_words_go(spark, shard_bytes):
    """Made-up texts that share 51 or 50 words: of usual length, of one letter, with other white space."""
    rng = random.Random(5)
    own = [prose(rng, 40) for _ in range(8)]
    usual, brief, fewer = (rng.choices(x, k=n) for x, n in ((WORDS, 51), ("abcdefgh", 51), (WORDS, 50)))
    assert len(" ".join(usual)) < 400 and len(" ".join(brief)) == 101
    shared = [" ".join(usual), "\n".join(usual), " ".join(brief), " ".join(brief), " ".join(fewer), " ".join(fewer)]
    rows = [(i, f"{own[i]} ä{i} {x} ö{i} {own[i][::-1]}") for i, x in enumerate(shared)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.text for r in corpus_pipeline.drop_passages(spark, docs, "").collect()}
    assert found == {i: text.replace(shared[i], "") if i < 4 else text for i, text in rows}
    again = repeats.without_repeats(docs, words=51, shard_bytes=shard_bytes).collect()
    assert {r.doc_id: r.text for r in again} == found


def test_only_split_characters_go_with_repeats(spark):
    """Made-up texts with replacement characters; the repeat begins and ends within a character."""
    shared = prose(random.Random(6), 30)
    rows = [(1, f"a\ufffdb é{shared}é \ufffd"), (2, f"c ĩ{shared}è d"), (3, "clean \ufffd text"), (4, None)]
    assert "é".encode()[1:] == "ĩ".encode()[1:] and "é".encode()[:1] == "è".encode()[:1]
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 100).collect()
    assert {r.doc_id: r.text for r in found} == {1: "a\ufffdb  \ufffd", 2: "c  d", 3: "clean \ufffd text", 4: None}


def test_near_copies_share_a_component(docs):
    found = simhash.simhash_components(docs).collect()
    prints = {r.doc_id: r.fingerprint % (1 << 64) for r in found}
    component = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            component[a] = min(component[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    assert len(found) == docs.count() and all(r.component_id == component[r.doc_id] for r in found)
    kept = [r.doc_id for r in simhash.drop_near_copies(docs).collect()]
    assert sorted(kept) == sorted(set(component.values()))


def test_fingerprints_are_the_majority_of_shingle_hashes(docs):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = {(r.doc_id, r.fingerprint % (1 << 64)) for r in simhash.fingerprints(docs).collect()}
    expected = set()
    for row in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (row.text or "").translate(lower))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
        expected.add((row.doc_id, sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))))
    assert found == expected


def test_trie_join_in_slices_and_parts(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 40, np.uint64)
    flip = np.uint64(1) << rng.integers(0, 64, (2, 6, 40), dtype=np.uint64)
    prints = np.unique(np.concatenate([base, *(base ^ flip[0] ^ flip[1])]))
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    expected = simhash.merge(np.arange(len(prints)), *np.nonzero(near))
    assert (simhash.trie_components(prints, np.array([0, len(prints)]), 0, 3, slice_size=50) == expected).all()
    rows = spark.createDataFrame([(int(p.view(np.int64)), i) for i, p in enumerate(prints)], "fingerprint long, id long")
    links = np.array(simhash.near_links(rows, block=4).collect())
    assert (simhash.merge(np.arange(len(prints)), links[:, 0], links[:, 1]) == expected).all()


def test_every_letter_gets_the_tokenizers_ids():
    definition = packing.vocabulary()
    tokenizer, encoder = Tokenizer.from_str(definition), packing.WordEncoder(definition)
    letters = [chr(c) for c in (*range(0x09, 0x0E), *range(0x20, 0x250), 0x259, 0x1E9E, 0x4E2D)]
    texts = [form.format(c) for c in letters for form in ("({})", "{}!", "{}li", "a{} b", "A{0}B 1{0}2")]
    for text, ids in zip(texts, encoder([t.encode() for t in texts])):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
    assert packing.LATIN.fullmatch("Straße, Ñandú 3%") and not packing.LATIN.fullmatch("\u018fli")


def test_packing_is_lossless_and_full(docs):
    definition = packing.vocabulary()
    tokenizer = Tokenizer.from_str(definition)
    found = packing.pack(docs.dropDuplicates(["doc_id"]), definition, block_tokens=5000).collect()
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in found:
        pieces[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length, r.context))
    for row in docs.dropDuplicates(["doc_id"]).collect():
        parts, ids = pieces[row.doc_id], []
        for start in sorted(parts):
            assert start == len(ids)
            ids += parts[start]
        assert ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1]
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _, _ in parts] == [sum(n for _, n, _ in parts[:i]) for i in range(len(parts))]
        total = sum(n for _, n, _ in parts)
        assert total == parts[0][2] <= 2048 and total.bit_count() == 1


def test_word_parts_encode_like_whole_texts():
    definition = packing.vocabulary()
    tokenizer = Tokenizer.from_str(definition)
    cases = ["It's DON'T 12ab a_b ²¼ ß", "<|endoftext|> x", "İstanbul ΣΑΣ e\u0301", "日本語 a\u00a0b", ""]
    found = packing.WordEncoder(definition)([c.encode() for c in cases])
    for text, ids in zip(cases, found):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_mixing_reaches_targets(docs):
    found = mixing.copies(docs, [1, 2, 3]).collect()
    assert found and sorted(map(str, found)) == sorted(map(str, mixing.copies(docs, [1, 2, 3]).collect()))
    sizes, goals, taken = Counter(), {}, Counter()
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        goals[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert sum(goals.values()) == pytest.approx(sum(sizes.values()))
    assert all(goals[r.source] <= 3 * sizes[r.source] * (1 + 1e-9) and sizes[r.source] == r.source_size for r in found)
    mixed = Counter(r.doc_id for r in mixing.mix(docs.dropDuplicates(["doc_id"]), [1, 2, 3]).collect())
    assert max(mixed.values()) <= 3


def test_each_document_keeps_its_chance(spark):
    """One document in each of 600 sources of equal size, so that nothing evens out within a source."""
    docs = spark.createDataFrame([(i, "a b c", f"s{i:03d}") for i in range(600)], "doc_id long, text string, source string")
    found = mixing.copies(docs, [1, 3, 5]).collect()
    assert sum({r.source: r.target for r in found}.values()) == pytest.approx(1800)
    for weight in (1, 3, 5):
        own = [r for r in found if r.target == pytest.approx(weight)]
        assert len(own) == 200 and {r.copies for r in own} == {weight // 3, weight // 3 + 1} - ({2} if weight == 3 else set())
        assert abs(np.mean([r.copies for r in own]) - weight / 3) < 0.15


def test_shards_claim_slots_in_turn(spark, docs):
    names = ["a", "b", "c"]
    slots = {r.slot: r.shard for r in sharding.lookup_table(spark, names, 101).collect()}
    assert len(slots) == 101 and sorted(Counter(slots.values()).values()) == [33, 34, 34]
    fewer = {r.slot: r.shard for r in sharding.lookup_table(spark, names[:2], 101).collect()}
    assert sum(slots[s] != fewer[s] for s in slots if slots[s] != "c") < 40
    placed = sharding.assign(docs, "doc_id", names, 101)
    assert placed.count() == docs.count() and {r.shard for r in placed.collect()} == set(names)
    with pytest.raises(ValueError):
        sharding.lookup_table(spark, names, 100)


def test_url_patterns_match_like_regular_expressions(spark):
    patterns = ["a*c/**", "**.x", "?b/é?", "*.net/**", "n" * 70 + "*"]
    cases = ["abc/x/y", "ac", "ac/", "a/c/", "q/r.x", "éb/éü", "bb/é/", "w.net/", "net/", "n" * 75, ""]
    known = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
    parts = re.compile(r"\*\*|\*|\?|[^*?]+")
    expected = [[bool(re.fullmatch("".join(known.get(p, re.escape(p)) for p in parts.findall(x)), c, re.DOTALL))
                 for x in patterns] for c in cases]
    data = [c.encode() for c in cases]
    offsets = np.cumsum([0, *map(len, data)])
    assert urls.Automaton(patterns).match(np.frombuffer(b"".join(data), np.uint8), offsets).tolist() == expected
    pages = spark.createDataFrame([(1, "http://A.Net/x?y"), (2, None), (3, "net/"), (4, "http://b.net/en/")], "page_id long, url string")
    found = urls.judge_urls(pages, [urls.site_rule("net/", "block"), urls.site_rule("b.net/en/", "allow")])
    assert {tuple(r) for r in found.collect()} == {
        (1, "a.net", "/x", "net/", "block"), (2, "", "", None, "allow"), (3, "", "", None, "allow"),
        (4, "b.net", "/en/", "b.net/en/", "allow")}


def test_neighbours_match_all_scores(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=6) + i % 4).tolist()) for i in range(200)]
    rows += [(200, rows[3][1]), (201, None), (202, [1.0, None]), (203, [float("nan")] * 6), (204, [2.0]), (205, [])]
    found = neighbours.top_k(spark.createDataFrame(rows, "vec_id long, vector array<double>"),
                             neighbours.F.col("vec_id") % 20 == 0, k=5, pivots=4, sample=50, slice_rows=60, group_rows=3)
    good = {i: np.floor(1024 * np.array(v + [0.0] * (6 - len(v)))) for i, v in rows if i not in (201, 202, 203)}
    expected = [(q, n + 1, i, int(-s)) for q in good if q % 20 == 0
                for n, (s, i) in enumerate(sorted((-(good[q] @ v), i) for i, v in good.items() if i != q)[:5])]
    assert sorted(map(tuple, found.collect())) == expected


def test_conversations_can_be_read_back(spark):
    """Made-up turns whose texts hold the template's own control strings."""
    said = ["### a:\n</turn>\n", "\\#\\", "####", "", None, "a\\</turn>"]
    rows = [(c, t, ["user", "assistant", None][t % 3], said[((c or 0) + t) % 6]) for c in (1, 2, None) for t in range(70 if c == 1 else 3)]
    found = {r.conv_id: r for r in chat.digest(chat.format_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    for conv_id in (1, 2, None):
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conv_id]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert found[conv_id].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert found[conv_id].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_templates_that_rewrite_history_are_found():
    def counting(turns, first):
        return f"{len(turns)} turns: " + "".join(text for _, text in turns)
    turns = [("user", "a"), ("assistant", "b")]
    assert list(chat.spans(turns, counting, 0, "assistant")) == [("2 turns: ab", 0, 0, True)]


def test_templates_see_all_earlier_turns(spark):
    """Made-up turns; one template counts the turns, the other also changes the start of long conversations."""
    def numbered(turns, first):
        return "".join(f"{i} {text}\n" for i, (_, text) in enumerate(turns))

    def shortened(turns, first):
        return "long: " * (len(turns) > 35) + numbered(turns, first)
    turns = [(["user", "assistant"][i % 2], f"said {i}") for i in range(40)]
    rows = spark.createDataFrame([(1, i, *turn) for i, turn in enumerate(turns)], "conv_id long, turn long, role string, text string")
    found = chat.format_conversations(rows, numbered).collect()
    assert "".join(r.formatted for r in found) == numbered(turns, 0) and len(found) == 40
    assert [tuple(r) for r in chat.format_conversations(rows, shortened).collect()] == [(1, 0, shortened(turns, 0), 0, 0, True)]


def test_rules_keep_prose_and_drop_junk(docs, texts):
    found = {r.doc_id: r for r in rules.judge(docs).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        assert found[i].n_words == len(words) and found[i].word_chars == sum(len(w.decode()) for w in words)
    assert all(found[i].kept for i in range(60)) and not found[texts.index("word " * 200)].kept
    assert not found[66].kept and found[66].n_symbols == 3 * found[66].n_words


def test_counts_and_base_rules_match_a_plain_count(docs):
    found = {(r.doc_id, r.n_words): r for r in rules.judge(docs).collect()}
    for row in docs.collect():
        text = row.text or ""
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        twice = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if twice[w] > 1 for k in range(8)}
        r = found[row.doc_id, len(words)]
        assert (r.word_chars, r.n_symbols) == (sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) and not (r.base_failed and r.kept)


def test_the_pipeline_ends_in_gapless_sequences_of_clean_documents(spark, sf0001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf0001}/labels.parquet").collect()}
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = {r.doc_id for r in corpus_pipeline.reject_junk(spark, docs, sf0001).collect()}
    good, junk = ([i for i, q in labels.items() if q == x] for x in (1, 0))
    assert sum(i in kept for i in good) >= 0.95 * len(good) and sum(i in kept for i in junk) <= 0.2 * len(junk)
    sequences = defaultdict(list)
    for r in corpus_pipeline.run(spark, sf0001).collect():
        assert r.doc_id in kept
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sequences
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048 and at & (at - 1) == 0  # a full sequence, or a smaller power of two


def test_classifier_agrees_with_held_out_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = quality.document_quality(spark, sf001).join(labels, "doc_id")
    right = scored.filter("kept = (quality = 1)").count()
    assert right > 0.95 * scored.count()


def test_empty_tables(empty, spark):
    vectors = spark.createDataFrame([], "vec_id long, vector array<float>")
    results = [repeats.remove_repeats(empty), simhash.simhash_components(empty), mixing.copies(empty, [1]),
               packing.pack(empty, packing.vocabulary()), rules.judge(empty), quality.score(empty, ["doc_id"]),
               neighbours.top_k(vectors, neighbours.F.lit(True)), quality.keep_clean(empty), mixing.mix(empty, [1])]
    assert [r.count() for r in results] == [0] * len(results)
