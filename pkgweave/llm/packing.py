"""Packing of documents into training sequences of several context sizes.

Whole windows of a long document become sequences of the largest context as they are. What is
left of each document goes to the tier of the smallest context that holds it. Tiers are packed
from the longest down: each sequence opens with one of its tier's pieces, and its gap is filled
with pieces of shorter tiers, the last of them cut to fit. So every sequence is full. Sequences
are then dealt to step groups of about equal numbers of tokens.

All of it happens inside a task, in blocks of bounded size, and needs no shuffle.
"""

from __future__ import annotations

import heapq
import os
import re

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pkgweave.llm.texts import byte_column, chunks, segments, table

CONTEXTS = (2048, 1024, 512, 256)
END = 1
SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long, context int, step_group long")


#: Latin letters, digits, marks and white space. Letters with a small form elsewhere don't belong.
_PLAIN = {*map(chr, (*range(0x09, 0x0E), *range(0x20, 0x7F), *range(0xA1, 0x130), *range(0x131, 0x250)))}
#: Texts of these characters, whose parts can be encoded one by one.
LATIN = re.compile(f"[{re.escape(''.join(sorted(c for c in _PLAIN if _PLAIN.issuperset(c.lower()))))}]*")
LETTER, DIGIT = "a-z\u00aa\u00b5\u00ba\u00df-\u00f6\u00f8-\u024f", "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"
PARTS = re.compile(f"[{LETTER}]+|'(?:[stmd]|re|ve|ll)|[{DIGIT}]|[^\\s{LETTER}{DIGIT}]+")
WORD_END = "</w>"


class WordEncoder:
    """Token ids of texts, as bytes of little-endian 32-bit numbers, with a memory for word parts.

    For vocabularies in lower case that drop white space, split words as ``PARTS`` does, and end
    the last token of each part with ``WORD_END``. Parts recur far more often than whole words.
    New ones are encoded together in one string and told apart by that ending.
    """

    def __init__(self, definition: str, memory: int = 500_000):
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.known: dict[str, bytes] = {}
        self.memory = memory

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _look_up(self, waiting: list[tuple[int, list[str]]], found: list[list[bytes]]) -> None:
        distinct = set().union(*(parts for _, parts in waiting))
        if len(self.known) + len(distinct) > self.memory:
            self.known = {}
        new = [part for part in distinct if part not in self.known]
        if new:
            ids = self._ids(" ".join(new))
            cuts = np.concatenate([[0], np.flatnonzero(self.ends[ids]) + 1]).tolist()
            if len(cuts) != len(new) + 1:
                raise ValueError(f"the vocabulary does not end words with {WORD_END}")
            data = ids.tobytes()
            self.known.update((part, data[4 * a:4 * b]) for part, a, b in zip(new, cuts, cuts[1:]))
        for i, parts in waiting:
            found[i].append(b"".join(map(self.known.__getitem__, parts)))

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        found, waiting, size = [[] for _ in texts], [], 0
        for i, text in enumerate(texts):
            # Other scripts and special tokens (they begin with "<|") are left to the tokenizer.
            whole = text.decode("utf-8", "replace")
            if not LATIN.fullmatch(whole) or "<|" in whole:
                found[i].append(self._ids(whole).tobytes())
                continue
            for segment in segments(text):
                waiting.append((i, PARTS.findall(segment.decode().lower())))
                size += len(segment)
                if size > 1 << 20:
                    self._look_up(waiting, found)
                    waiting, size = [], 0
        self._look_up(waiting, found)
        return [b"".join(parts) for parts in found]


class Pool:
    """Pieces (document, start, length) by length, with one bit for each length at hand."""

    def __init__(self):
        self.pieces: dict[int, list[tuple[int, int]]] = {}
        self.lengths = 0

    def put(self, doc: int, start: int, length: int) -> None:
        self.pieces.setdefault(length, []).append((doc, start))
        self.lengths |= 1 << length

    def take(self, most: int) -> tuple[int, int, int] | None:
        """The longest piece of at most ``most`` tokens; else the shortest one, cut to that."""
        fit = self.lengths & ((2 << most) - 1)
        length = fit.bit_length() - 1 if fit else (self.lengths & -self.lengths).bit_length() - 1
        if length < 0:
            return None
        doc, start = self.pieces[length].pop()
        if not self.pieces[length]:
            self.lengths ^= 1 << length
        if length > most:
            self.put(doc, start + most, length - most)
            length = most
        return doc, start, length


def fill(pool: Pool, contexts: tuple[int, ...], last: bool) -> list[tuple[int, list]]:
    """Full sequences ``(context, pieces)`` from the pool, the longest tier first.

    What does not fill a sequence stays in the pool, or, if ``last``, goes into sequences of
    powers of two.
    """
    packed = []
    for context, shorter in zip(contexts, (*contexts[1:], 0)):
        while pool.lengths >> (shorter + 1):
            pieces, gap = [], context
            while gap and (piece := pool.take(gap)):
                pieces.append(piece)
                gap -= piece[2]
            if gap:
                for piece in pieces:
                    pool.put(*piece)
                break
            packed.append((context, pieces))
    if last:
        rest = sum(length * len(at) for length, at in pool.pieces.items())
        for context in (1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1):
            pieces, gap = [], context
            while gap:
                pieces.append(pool.take(gap))
                gap -= pieces[-1][2]
            packed.append((context, pieces))
    return packed


def step_groups(contexts: list[int], tokens: int) -> list[int]:
    """A group for each sequence, so that groups of about ``tokens`` tokens differ little."""
    heap = [(0, g) for g in range(max(1, round(sum(contexts) / tokens)))]
    found = []
    for context in contexts:  # longest first
        size, group = heapq.heappop(heap)
        heapq.heappush(heap, (size + context, group))
        found.append(group)
    return found


def pack(docs: DataFrame, definition: str, contexts: tuple[int, ...] = CONTEXTS, end: int = END,
         block_tokens: int = 1 << 21, step_tokens: int = 1 << 15) -> DataFrame:
    """One row per piece of a document, with its token ``ids`` and place in a sequence.

    ``definition`` is a tokenizer's JSON text. Each document's ids, followed by ``end``, lie in
    pieces without gap or overlap; ``start`` counts the ids before a piece and ``doc_tokens`` all
    ids of its document. ``offset`` is the piece's place in sequence ``sequence_id``. Sequences
    hold exactly ``context`` tokens, the largest context or a smaller power of two, and need no
    padding. ``step_group`` puts sequences into balanced steps. A null text counts as empty.
    Repeated rows are packed as often as they occur.
    """
    contexts = tuple(sorted(contexts, reverse=True))
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one vocabulary file

    def run(batches):
        encode, pool, tokens, waiting = WordEncoder(shared.value), Pool(), {}, 0
        sequence = group = TaskContext.get().partitionId() << 40
        number = 0

        def rows(packed):
            nonlocal sequence, group
            packed = sorted(packed, key=lambda s: -s[0])
            groups = step_groups([c for c, _ in packed], step_tokens)
            found = []
            for (context, pieces), g in zip(packed, groups):
                offset = 0
                for doc, start, length in pieces:
                    doc_id, ids = tokens[doc]
                    found.append((doc_id, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4,
                                  sequence, offset, context, group + g))
                    offset += length
                sequence += 1
            group += max(groups, default=-1) + 1
            for i in range(0, len(found), 4096):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, t) for v, t in zip(zip(*found[i:i + 4096]), types)], names=names)

        for batch in batches:
            column, ids = byte_column(batch, "text"), batch.column("doc_id").to_pylist()
            for first, last in chunks(column):
                for doc_id, found in zip(ids[first:last], encode(column[first:last].to_pylist())):
                    found += np.array(end, "<u4").tobytes()
                    n, number = len(found) // 4, number + 1
                    tokens[number] = doc_id, found
                    waiting += n
                    whole = n - n % contexts[0]
                    for start in range(0, whole, contexts[0]):
                        pool.put(number, start, contexts[0])
                    if n > whole:
                        pool.put(number, whole, n - whole)
                if waiting >= block_tokens:
                    yield from rows(fill(pool, contexts, False))
                    left = {doc for at in pool.pieces.values() for doc, _ in at}
                    tokens, waiting = {doc: tokens[doc] for doc in left}, 0
        yield from rows(fill(pool, contexts, True))

    names = [c.split()[0] for c in SCHEMA.split(", ")]
    types = [{"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[c.split()[1]] for c in SCHEMA.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)


def vocabulary(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A tokenizer's JSON text, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its ids."""
    return pack(table(spark, folder, "documents"), vocabulary()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
