"""Removal of benchmark texts from training documents.

The benchmark's windows of consecutive words go to every task as sorted hashes. Each document's
windows are looked up there, and hits are compared with the benchmark's own text, so equal hashes
of different texts do no harm. A benchmark too large for one table is searched for in several
passes over the documents, each with a part of bounded size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pkgweave.llm.texts import byte_column, stash, table

#: Words are runs of digits, letters and bytes beyond ASCII, in lower case; all else parts them.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
               for b in range(256))
GAP, WORD = rb"[^0-9A-Za-z\x80-\xff]", rb"[0-9A-Za-z\x80-\xff]"
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
BLOCK = 1 << 19
TABLE_BITS = 22
SPAN = T.StructType([T.StructField(c, T.LongType()) for c in ("word", "n_words", "first", "stop")])


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse modulo 2^64."""
    factors = np.array([BASE, pow(BASE, -1, 1 << 64)], np.uint64).repeat(size).reshape(2, size)
    factors[:, 0] = 1
    return tuple(np.cumprod(factors, axis=1))


class Words:
    """The words of a text: where each begins and stops, there and in a normalised copy with single spaces."""

    def __init__(self, text: bytes):
        normal = np.frombuffer(text.translate(NORMAL) + b" ", np.uint8)
        inside = normal != 32
        edge = np.flatnonzero(np.diff(inside, prepend=False))
        self.first, self.stop = edge[::2], edge[1::2]
        inside[self.stop] = True
        self.text = normal[inside]
        self.ends = np.cumsum(self.stop - self.first + 1) - 1
        self.starts = self.ends - (self.stop - self.first)

    def hashes(self, window: int) -> np.ndarray:
        """One for each run of ``window`` words."""
        if len(self.starts) < window:
            return np.zeros(0, np.uint64)
        powers, inverse = _powers(len(self.text))
        sums = np.zeros(len(self.text) + 1, np.uint64)
        np.cumsum(self.text * powers, out=sums[1:])
        starts = self.starts[:len(self.starts) - window + 1]
        return (sums[self.ends[window - 1:]] - sums[starts]) * inverse[starts]


def pieces(text: bytes, window: int) -> Iterator[tuple[int, int, int]]:
    """``(first, own, stop)``: a text in pieces of bounded size, cut between words.

    Bytes up to ``own`` belong to the piece alone. Up to ``stop`` it shares the next
    ``window - 1`` words with its successor, so that every window lies in some piece.
    """
    first = 0
    while True:
        gap = re.compile(GAP).search(text, first + BLOCK)
        if not gap:
            yield first, len(text), len(text)
            return
        own = gap.start()
        yield first, own, re.compile(rb"(?:%b*+%b++){0,%d}+" % (GAP, WORD, window - 1)).match(text, own).end()
        first = own


class Windows:
    """All windows of some ``(item_id, text)``; a text of fewer words than ``window`` is one window."""

    def __init__(self, items: list[tuple[object, bytes]], window: int):
        self.items = [item for item, _ in items]
        texts, by_size, at = [b""], {}, 0
        for number, (_, text) in enumerate(items):
            words = Words(text)
            size = min(window, len(words.starts))
            if size:
                hashes, starts = words.hashes(size), words.starts[:len(words.starts) - size + 1]
                by_size.setdefault(size, []).append(
                    (hashes, starts + at, words.ends[size - 1:] + at, np.full(len(starts), number)))
            texts.append(words.text.tobytes())
            at += len(words.text)
        self.text = b"".join(texts)
        self.by_size = {}
        for size, found in by_size.items():
            hashes, *places = map(np.concatenate, zip(*found))
            order = np.argsort(hashes)
            may_be = np.zeros(1 << TABLE_BITS, bool)
            may_be[hashes >> np.uint64(64 - TABLE_BITS)] = True
            self.by_size[size] = may_be, hashes[order], np.stack(places, axis=1)[order]

    def search(self, words: Words, piece: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """``(word, size, item numbers)`` for every window that begins at a word and ends in the same piece."""
        text = words.text.tobytes()
        for size, (may_be, hashes, places) in self.by_size.items():
            own = words.hashes(size)
            at = np.flatnonzero(may_be[own >> np.uint64(64 - TABLE_BITS)])
            at = at[piece[at] == piece[at + size - 1]]
            low, high = (np.searchsorted(hashes, own[at], side) for side in ("left", "right"))
            known = {}
            for i, a, b in zip(*(x[high > low].tolist() for x in (at, low, high))):
                said = text[words.starts[i]:words.ends[i + size - 1]]
                if said not in known:
                    known[said] = np.array([k for start, stop, k in places[a:b].tolist() if self.text[start:stop] == said])
                if len(known[said]):
                    yield i, size, known[said]


class Found:
    """What a document shares with the benchmark."""

    def __init__(self, spans: list[dict] | None, items: list | None):
        self.n_words, self.spans = 0, [tuple(s.values()) for s in spans or []]
        self.items = dict.fromkeys(items or [])

    def joined(self) -> list[tuple[int, int, int, int]]:
        """Spans ``(word, n_words, first, stop)`` in order, with those that touch made one."""
        spans = []
        for word, n, first, stop in sorted(self.spans):
            if spans and word <= spans[-1][0] + spans[-1][1]:
                before = spans[-1]
                spans[-1] = before[0], max(before[1], word + n - before[0]), before[2], max(before[3], stop)
            else:
                spans.append((word, n, first, stop))
        return spans


def _search_block(block: list[tuple[Found, int, int, bytes]], windows: Windows) -> None:
    """Search pieces ``(document, first, own, text)`` of different documents together."""
    starts = np.cumsum([0, *(len(text) + 1 for *_, text in block)])
    words = Words(b" ".join(text for *_, text in block))
    piece = np.searchsorted(starts, words.first, side="right") - 1
    begin = np.searchsorted(piece, np.arange(len(block)))  # the first word of each piece
    cover, seen = np.zeros(len(piece) + 1, np.int64), set()
    for i, size, items in windows.search(words, piece):
        cover[i] += 1
        cover[i + size] -= 1
        if (piece[i], id(items)) not in seen:
            seen.add((piece[i], id(items)))
            block[piece[i]][0].items.update(dict.fromkeys(windows.items[k] for k in items.tolist()))
    covered = np.flatnonzero(np.cumsum(cover[:-1]))
    breaks = np.flatnonzero((np.diff(covered) > 1) | (np.diff(piece[covered]) > 0)) + 1
    for run in np.split(covered, breaks) if len(covered) else []:
        p = piece[run[0]]
        found, first, _, _ = block[p]
        found.spans.append((int(found.n_words + run[0] - begin[p]), len(run), int(first + words.first[run[0]] - starts[p]),
                            int(first + words.stop[run[-1]] - starts[p])))
    own = words.first - starts[piece] < np.array([own - first for _, first, own, _ in block])[piece]
    for (found, *_), n in zip(block, np.bincount(piece[own], minlength=len(block)).tolist()):
        found.n_words += n


def search(texts: Iterator[tuple[bytes, Found]], windows: Windows, window: int) -> None:
    """Add to each document's ``Found`` what its text shares with ``windows``."""
    block, size = [], 0
    for text, found in texts:
        for first, own, stop in pieces(text, window):
            block.append((found, first, own, text[first:stop]))
            size += stop - first
            if size >= BLOCK:
                _search_block(block, windows)
                block, size = [], 0
    if block:
        _search_block(block, windows)


def _parts(items: DataFrame, window: int, part_bytes: int) -> Iterator[list[tuple[object, bytes]]]:
    """The items' texts in parts of about ``part_bytes`` each; long texts are spread over several."""
    n_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if n_bytes <= part_bytes:
        yield [(item, (text or "").encode()) for item, text in items.select("item_id", "text").toLocalIterator()]
        return

    def run(batches):
        for batch in batches:
            for i, text in enumerate(byte_column(batch, "text").to_pylist()):
                cut = [text[first:stop] for first, _, stop in pieces(text, window)]
                yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array([i] * len(cut))), pa.array(cut, pa.binary())],
                                                 names=["item_id", "text"])

    schema = T.StructType([items.schema["item_id"], T.StructField("text", T.BinaryType())])
    n_parts = -(-n_bytes // part_bytes)
    dealt = stash(items.select("item_id", "text").mapInArrow(run, schema)
                  .withColumn("part", F.floor(F.rand(1) * n_parts).cast("int")), "benchmark-parts")
    for part in range(n_parts):
        yield [(r.item_id, bytes(r.text)) for r in dealt.filter(F.col("part") == part).toLocalIterator()]


def find_leaks(docs: DataFrame, items: DataFrame, window: int = 10, text: str | None = None,
               part_bytes: int = 1 << 23) -> DataFrame:
    """``docs`` plus ``n_words, n_hit, spans, items``: what each text shares with the benchmark.

    ``items`` has ``item_id`` and ``text``. A document's word is hit if it lies in ``window``
    consecutive words of an item, or in all words of an item that has fewer. ``spans`` are the
    stretches of hit words: number of the first ``word``, ``n_words``, and the UTF-8 bytes from
    ``first`` to ``stop``. ``items`` are the ids of the items that occur, each once. Null texts and
    texts without words have none, and such items are in no document. Repeated rows are judged
    each. Columns of ``docs`` named like a result are replaced.

    The texts themselves are left out, unless ``text`` is ``whole``, or ``cut`` for texts without
    their spans.
    """
    results = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
                            T.StructField("spans", T.ArrayType(SPAN)),
                            T.StructField("items", T.ArrayType(items.schema["item_id"].dataType))])
    found = docs.drop(*results.names).withColumn("text", F.col("text").cast("string"))
    own = found.schema
    parts = _parts(items, window, part_bytes)
    part = next(parts)
    while part is not None:
        following = next(parts, None)
        last = following is None
        schema = T.StructType([*(f for f in own if f.name != "text" or text or not last), *results])
        found = found.mapInArrow(_searcher(Windows(part, window), window, schema, last and text == "cut"), schema)
        if not last:
            found = stash(found, "searched-documents")
        part = following
    return found


def _searcher(windows: Windows, window: int, schema: T.StructType, cut: bool):
    arrow = to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            texts = byte_column(batch, "text").to_pylist()
            earlier = (batch.column(c).to_pylist() if c in batch.schema.names else [None] * len(texts) for c in ("spans", "items"))
            found = [Found(*x) for x in zip(*earlier)]
            search(zip(texts, found), windows, window)
            spans = [f.joined() for f in found]
            columns = {c: batch.column(c) for c in schema.names[:-4]}
            if cut:
                columns["text"] = pa.array([None if not whole.is_valid else without(text, s).decode() for whole, text, s
                                            in zip(batch.column("text"), texts, spans)], pa.string())
            columns |= {"n_words": [f.n_words for f in found], "n_hit": [sum(s[1] for s in x) for x in spans],
                        "spans": [[dict(zip(SPAN.names, s)) for s in x] for x in spans], "items": [list(f.items) for f in found]}
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns.values(), arrow)], schema=arrow)
    return run


def without(text: bytes, spans: list[tuple[int, int, int, int]]) -> bytes:
    """``text`` without the bytes of the ``spans``."""
    edges = [0, *(at for span in spans for at in span[2:]), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def without_leaks(docs: DataFrame, items: DataFrame, whole_documents: bool = False, window: int = 10) -> DataFrame:
    """``docs`` without the passages of benchmark ``items``, or without the documents that hold any."""
    found = find_leaks(docs, items, window, "whole" if whole_documents else "cut")
    return (found.filter("n_hit = 0") if whole_documents else found).select(
        *(c for c in docs.columns if c in found.columns and c not in ("n_words", "n_hit", "spans", "items")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document come from benchmark items, and which items those are."""
    ids = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return find_leaks(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
