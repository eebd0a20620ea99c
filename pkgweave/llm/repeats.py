"""Removal of long repeated byte strings, found with suffix arrays.

A suffix array needs the strings that may be equal side by side, so texts are dealt to shards by
content. Every window of ``length`` bytes has an anchor: the run of ``ANCHOR`` bytes in it with
the smallest hash, which equal windows share. Neighbouring windows with one anchor form a piece.
A piece whose anchor occurs once in the corpus holds no repeated window and goes no further.
All other pieces meet in the shard of their anchor, each distinct piece once with the number of
its occurrences. There induced sorting gives the suffix array, and its permuted common prefixes
tell which windows occur elsewhere.

Passages of a number of words go the same way, with a code of ``CODE`` bytes in place of each word.
"""

from __future__ import annotations

from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pkgweave.llm.suffixes import common_prefixes, suffix_array
from pkgweave.llm.texts import SPACES, byte_column, chunks, flat, stash, table, word_blocks

ANCHOR = 100
CHUNK = 1 << 20
CODE = 4
MULTIPLIER = 0x9E3779B97F4A7C15
PIECE = ["key", "digest", "size"]


class _Windows:
    """Pieces of neighbouring windows in a block of texts of at most ``CHUNK`` bytes."""

    def __init__(self, length: int):
        self.length = length
        self.anchor = min(ANCHOR, max(1, length // 2))
        self.powers = np.cumprod(np.full(CHUNK, MULTIPLIER, np.uint64))
        self.inverses = np.cumprod(np.full(CHUNK, pow(MULTIPLIER, -1, 1 << 64), np.uint64))
        self.symbols = np.random.default_rng(42).integers(0, 1 << 64, 256, np.uint64)

    def pieces(self, data: np.ndarray, offsets: np.ndarray):
        """Row, first byte, size, anchor hash and own hash of each piece."""
        n, k, w = len(data), self.anchor, self.length - self.anchor + 1
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.symbols[data] * self.powers[:n], out=sums[1:])
        hashes = (sums[k:] - sums[:-k]) * self.inverses[:n - k + 1]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(MULTIPLIER)
        # The low bits hold the place, so that the smallest value also tells where it is.
        place = np.uint64(CHUNK - 1)
        m = len(hashes)
        ranked = np.full(-(-m // w) * w, ~np.uint64(0))
        ranked[:m] = (hashes & ~place) | np.arange(m, dtype=np.uint64)
        rows = ranked.reshape(-1, w)
        up = np.minimum.accumulate(rows, axis=1).ravel()
        down = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        least = (np.minimum(down[:m - w + 1], up[w - 1:m]) & place).astype(np.int64)
        ends = offsets[1:] - self.length + 1
        bounds = np.concatenate([np.flatnonzero(least[1:] != least[:-1]) + 1, offsets[:-1], ends, [len(least)]])
        bounds = np.unique(bounds[(bounds >= 0) & (bounds <= len(least))])
        first, last = bounds[:-1], bounds[1:] - 1
        row = np.searchsorted(offsets, first, side="right") - 1
        inside = first < ends[row]
        row, first, last = row[inside], first[inside], last[inside]
        stop = last + self.length
        own = (sums[stop] - sums[first]) * self.inverses[first]
        return row, first - offsets[row], stop - first, hashes[least[first]].view(np.int64), own.view(np.int64)


def _pieces(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, tag, start, size, key, digest`` of every piece; ``tag`` tells apart texts with one id."""
    def run(batches):
        windows = _Windows(length)
        for batch in batches:
            column = byte_column(batch, "text")
            for first, last in chunks(column, CHUNK):
                data, offsets = flat(column[first:last])
                found = []
                if len(data) <= CHUNK:
                    if len(data) >= length:
                        found.append(windows.pieces(data, offsets))
                else:
                    for at in range(0, len(data) - length + 1, CHUNK - length + 1):
                        part = data[at:at + CHUNK]
                        row, start, *rest = windows.pieces(part, np.array([0, len(part)]))
                        found.append((row, start + at, *rest))
                for row, start, size, key, digest in found:
                    ids = pa.array(row + first)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(ids), batch.column("tag").take(ids), pa.array(start),
                         pa.array(size.astype(np.int32)), pa.array(key), pa.array(digest)],
                        names=["doc_id", "tag", "start", "size", "key", "digest"])
    return docs.select("doc_id", "tag", "text").mapInArrow(
        run, "doc_id long, tag int, start long, size int, key long, digest long")


def _piece_texts(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """``pieces`` with their bytes, cut from the first document that holds each."""
    wanted = pieces.groupBy("at.doc_id", "at.tag").agg(
        F.collect_list(F.struct("at.start", *PIECE, "copies", "crowded")).alias("wanted"))
    schema = T.StructType([T.StructField("piece", T.BinaryType()), *pieces.select(*PIECE, "copies", "crowded").schema])

    def run(batches):
        for batch in batches:
            column = byte_column(batch, "text")
            lists = batch.column("wanted")
            each = lists.flatten()
            row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            starts, sizes = (each.field(k).to_numpy() for k in ("start", "size"))
            for i in range(0, len(each), 4096):
                texts, at, cut = {}, row[i:i + 4096], []
                for r, start, size in zip(at.tolist(), starts[i:i + 4096].tolist(), sizes[i:i + 4096].tolist()):
                    if r not in texts:
                        texts = {r: column[r].as_buffer()}
                    cut.append(texts[r][start:start + size].to_pybytes())
                part = each[i:i + 4096]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cut, pa.binary()), *(part.field(k) for k in schema.names[1:])], names=schema.names)

    same = docs["doc_id"].eqNullSafe(wanted["doc_id"]) & (docs["tag"] == wanted["tag"])
    return docs.join(wanted, same).select("text", "wanted").mapInArrow(run, schema)


def repeated_windows(pieces: list[bytes], copies: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Piece, first and last start of each run of windows that occur elsewhere in the ``pieces``."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    ends = np.cumsum(sizes + 1)
    starts = ends - sizes - 1
    data = np.frombuffer(b"\0".join([*pieces, b""]), np.uint8)
    present = np.bincount(data, minlength=256) > 0
    # Symbols are numbered without gaps: 0 ends the whole, 1 ends a piece, bytes follow.
    symbols = (np.cumsum(present) + 1).astype(np.uint8 if present.sum() < 250 else np.uint16)
    text = np.concatenate([symbols[data], symbols[:1] * 0])
    text[ends - 1] = 1
    before, prefix = common_prefixes(text, suffix_array(text))
    found = np.zeros(len(text), bool)
    long = np.flatnonzero(prefix >= length)
    piece = np.searchsorted(ends, long, side="right")
    long = long[ends[piece] - 1 - long >= length]
    found[long] = found[before[long]] = True
    for i in np.flatnonzero(copies > 1):
        found[starts[i]:ends[i] - length] = True
    edge = np.flatnonzero(np.diff(np.concatenate([[0], found.view(np.int8), [0]])))
    first, last = edge[::2], edge[1::2] - 1
    piece = np.searchsorted(ends, first, side="right")
    return piece, first - starts[piece], last - starts[piece]


def _search_shards(texts: DataFrame, length: int, block: int) -> DataFrame:
    """Runs of repeated windows in each piece, shard after shard in blocks of about ``block`` bytes."""
    def solve(t: pa.Table):
        piece, first, last = repeated_windows(t.column("piece").to_pylist(), t.column("copies").to_numpy(), length)
        ids = pa.array(piece)
        return pa.RecordBatch.from_arrays(
            [*(t.column(k).take(ids).combine_chunks() for k in PIECE), pa.array(first), pa.array(last)],
            names=[*PIECE, "first", "last"])

    def run(batches):
        held, size = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(pa.Table.from_batches([batch]))
                size += batch.column("size").to_numpy().sum()
                if size < block:
                    continue
            if not size:
                continue
            t = pa.concat_tables(held)
            keys, filled = t.column("key").to_numpy(), np.cumsum(t.column("size").to_numpy())
            stops = np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)] if batch is None else [])
            at, used = 0, 0
            for stop, following in zip(stops.astype(int), np.append(stops[1:], -1).astype(int)):
                if following < 0 or filled[following - 1] - used > block:
                    yield solve(t.slice(at, stop - at))
                    at, used = stop, filled[stop - 1]
            held, size = [t.slice(at)], filled[-1] - used

    return (texts.select("piece", *PIECE, "copies").repartition("key").sortWithinPartitions("key")
            .mapInArrow(run, "key long, digest long, size int, first long, last long"))


def _search_crowded(texts: DataFrame, length: int) -> DataFrame:
    """The same for anchors with too many distinct pieces for one shard: their windows are
    counted by digest, which spreads them evenly."""
    window = F.expr(f"substring(piece, first + 1, {length})")
    windows = (texts.withColumn("first", F.explode(F.sequence(F.lit(0), F.col("size") - length)))
               .select(*PIECE, "copies", F.col("first").cast("long"),
                       F.xxhash64(window).alias("a"), F.xxhash64(F.lit(1), window).alias("b")))
    often = windows.groupBy("a", "b").agg(F.sum("copies").alias("n")).filter("n > 1").select("a", "b")
    return windows.join(often, ["a", "b"], "left_semi").select(*PIECE, "first", F.col("first").alias("last"))


def _repeated_starts(docs: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """``doc_id, tag, first, last``: runs of places where strings of ``length`` bytes start that occur elsewhere."""
    pieces = _pieces(docs, length)
    # Stored, so that the join deals it out anew and can split the rows of a frequent anchor.
    again = stash(pieces.groupBy("key").count().filter("count > 1").select("key"), "repeated-anchors")
    shared = stash(pieces.join(again, "key", "left_semi"), "shared-pieces")
    distinct = shared.groupBy(*PIECE).agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "tag", "start")).alias("at"))
    crowded = (distinct.groupBy("key").agg(F.sum("size").alias("bytes")).filter(F.col("bytes") > 2 * shard_bytes)
               .select("key", F.lit(True).alias("crowded")))
    distinct = distinct.join(crowded, "key", "left").withColumn("crowded", F.col("crowded").isNotNull())
    texts = stash(_piece_texts(docs, distinct), "piece-texts")
    found = (_search_shards(texts.filter(~F.col("crowded")), length, shard_bytes)
             .unionByName(_search_crowded(texts.filter("crowded"), length)))
    return shared.join(found, PIECE).select(
        "doc_id", "tag", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))


def word_codes(text: bytes) -> bytes:
    """``CODE`` bytes for each word: 28 bits of its hash, the first byte alone above 127.

    So a string of codes that starts with a whole word is only found where a word starts.
    """
    hashes = np.fromiter(map(crc32, chain.from_iterable(word_blocks(text))), np.uint32)
    codes = hashes[:, None] >> np.array([21, 14, 7, 0], np.uint32) & 127
    codes[:, 0] |= 128
    return codes.astype(np.uint8).tobytes()


def _word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and where it ends."""
    inside = ~np.isin(np.frombuffer(text, np.uint8), np.frombuffer(SPACES, np.uint8))
    edge = np.flatnonzero(np.diff(np.concatenate([[0], inside.view(np.int8), [0]])))
    return edge[::2], edge[1::2]


def _byte_spans(docs: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """``doc_id, tag, first, stop, in_words``: bytes covered by strings of ``length`` bytes that occur elsewhere."""
    return _repeated_starts(docs, length, shard_bytes).select(
        "doc_id", "tag", "first", (F.col("last") + length).alias("stop"), F.lit(False).alias("in_words"))


def _word_spans(docs: DataFrame, words: int, shard_bytes: int) -> DataFrame:
    """The same for passages of ``words`` words, with ``first`` and ``stop`` counted in words."""
    def run(batches):
        for batch in batches:
            codes = pa.array([word_codes(t.as_py()) for t in byte_column(batch, "text")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("tag"), codes],
                                             names=["doc_id", "tag", "text"])

    # Stored, so that no task runs two Python workers at once and each word is coded once.
    codes = stash(docs.select(F.col("doc_id").cast("long"), "tag", "text")
                  .mapInArrow(run, "doc_id long, tag int, text binary"), "word-codes")
    # Only strings that start with a whole word count.
    first, last = F.ceil(F.col("first") / CODE), F.floor(F.col("last") / CODE)
    return (_repeated_starts(codes, words * CODE, shard_bytes)
            .select("doc_id", "tag", first.alias("first"), (last + words).alias("stop"), F.lit(True).alias("in_words"))
            .filter(F.col("stop") - F.col("first") >= words))


def _character_edge(text: bytes, at: int, step: int) -> int:
    """``at``, or the nearest edge of a UTF-8 character in the direction of ``step`` if it lies within one."""
    for _ in range(3):
        if at < len(text) and text[at] & 0xC0 == 0x80:
            at += step
    return at


def _cut(docs: DataFrame, spans: DataFrame, characters: bool = False) -> DataFrame:
    """``docs`` without what the ``spans`` cover, and without the rest of split ``characters`` if asked for."""
    kept = docs.drop("tag")
    schema = T.StructType([*kept.schema, T.StructField("kept", T.BinaryType()), T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType())])

    def cut(text: bytes, runs) -> tuple[bytes, int]:
        first, stop, in_words = (np.array([r[k] for r in runs]) for k in ("first", "stop", "in_words"))
        if in_words.any():
            starts, ends = _word_bounds(text)
            first[in_words], stop[in_words] = starts[first[in_words]], ends[stop[in_words] - 1]
        order = np.argsort(first)
        first, stop = first[order], np.maximum.accumulate(stop[order])
        new = np.flatnonzero(first[1:] > stop[:-1]) + 1
        begins, ends = first[np.append(0, new)], stop[np.append(new - 1, len(stop) - 1)]
        if characters:
            begins = [_character_edge(text, at, -1) for at in begins]
            ends = [_character_edge(text, at, 1) for at in ends]
        return b"".join(text[a:b] for a, b in zip([0, *ends], [*begins, len(text)])), len(begins)

    def run(batches):
        for batch in batches:
            column, spans = byte_column(batch, "text"), batch.column("spans")
            texts = column.to_pylist()
            kept, n_spans = list(texts), np.zeros(len(texts), np.int64)
            for i in np.flatnonzero(spans.is_valid().to_numpy(zero_copy_only=False)):
                kept[i], n_spans[i] = cut(texts[i], spans[i].as_py())
            n_bytes, n_kept = (np.fromiter(map(len, x), np.int64, len(x)) for x in (texts, kept))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in schema.names[:-4]), pa.array(kept, pa.binary()),
                 pa.array(n_bytes), pa.array(n_bytes - n_kept), pa.array(n_spans)], names=schema.names)

    by_doc = spans.groupBy("doc_id", "tag").agg(F.collect_list(F.struct("first", "stop", "in_words")).alias("spans"))
    same = docs["doc_id"].eqNullSafe(by_doc["doc_id"]) & (docs["tag"] == by_doc["tag"])
    return docs.join(by_doc, same, "left").select(*(docs[c] for c in kept.columns), "spans").mapInArrow(run, schema)


def _tagged(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``tag`` that tells apart texts with one id, and no columns named like results."""
    return docs.drop("kept", "n_bytes", "n_removed", "n_spans", "spans").withColumn("tag", F.hash("text"))


def remove_repeats(docs: DataFrame, length: int = 400, shard_bytes: int = 1 << 20) -> DataFrame:
    """``docs`` plus ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans``.

    ``kept`` is the text's UTF-8 bytes without every byte covered by a string of ``length`` bytes
    that also starts anywhere else in the corpus, in the same document included. Strings never
    cross documents and are judged on the input. ``n_spans`` counts the removed runs. A null text
    counts as empty. Repeated rows are copies of one another, so both lose what they share.
    Columns of ``docs`` named like a result, ``tag`` or ``spans`` are replaced or dropped.
    """
    docs = _tagged(docs)
    return _cut(docs, _byte_spans(docs, length, shard_bytes))


def without_repeats(docs: DataFrame, length: int = 400, words: int | None = None,
                    shard_bytes: int = 1 << 20) -> DataFrame:
    """``docs`` with the remaining text in ``text``, and its length in ``n_chars`` if there is such a column.

    Besides strings of ``length`` bytes, passages of ``words`` words that occur elsewhere go, however
    short their words are and whatever white space parts them.
    Characters of which a part was cut off go as a whole. Texts without repeats stay as they are.
    """
    text = F.when(F.col("n_spans") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    tagged = _tagged(docs)
    spans = _byte_spans(tagged, length, shard_bytes)
    if words:
        spans = spans.unionByName(_word_spans(tagged, words, shard_bytes))
    cut = _cut(tagged, spans, characters=True).withColumn("text", text)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*(c for c in docs.columns if c in cut.columns))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document once passages of 400 bytes that occur elsewhere are gone."""
    return remove_repeats(table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
