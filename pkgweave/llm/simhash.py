"""Near-duplicate documents by SimHash: a binary trie joined with itself.

A document's 64-bit fingerprint holds, bit by bit, the majority vote of its shingles' hashes.
Documents whose fingerprints differ in at most ``budget`` bits are linked, and linked documents
form components.

The join walks pairs of trie nodes together, from the root down. A pair carries the number of
bits in which its two prefixes differ and is dropped as soon as that exceeds the budget. To
spread the walk over tasks, the trie is built over ``budget + 1`` rotations of the fingerprints,
each led by another band of bits. Two fingerprints within the budget agree on at least one whole
band, so below that band's node they meet in one subtree, and every subtree is walked on its own.
"""

from __future__ import annotations

from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pkgweave.llm.texts import byte_column, stash, table, word_blocks
from pkgweave.llm.components import connected_components

BITS = 64
SEED = 42


def _vote(blocks, width: int) -> int:
    """Majority of the hashes of ``width``-word shingles, for lists of lower-case words."""
    lanes = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
    votes, total, carry = np.zeros(BITS, np.int64), 0, []
    for words in blocks:
        words = carry + words
        carry = words[1 - width:] if width > 1 else []
        if len(words) < width:
            continue
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - width + 1].tolist()
        shingles = map(joined.__getitem__, map(slice, starts, ends[width - 1:].tolist()))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(starts))
        # Eight byte lanes count eight bits at once; a lane holds at most 255 votes.
        spread = lanes[hashes.view(np.uint8).reshape(-1, 8)]
        sums = np.add.reduceat(spread, np.arange(0, len(spread), 255), axis=0)
        votes += sums.view(np.uint8).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
        total += len(hashes)
    if not total:
        if not carry:
            return 0
        return xxh64_intdigest(b" ".join(carry), SEED)
    return int(np.packbits(2 * votes > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (64 bits in a long) of every document.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case. A text with
    fewer than ``width`` words counts as one shingle; one without words, or null, gets 0.
    """
    def run(batches):
        for batch in batches:
            found = [_vote(word_blocks(t.as_py().lower()), width) for t in byte_column(batch, "text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(np.array(found, np.uint64).view(np.int64))],
                names=["doc_id", "fingerprint"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` after linking ``a[i]`` with ``b[i]``: each item's smallest linked index."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while True:
            up = labels[labels]
            if (up == labels).all():
                break
            labels = up


def trie_components(prints: np.ndarray, roots: np.ndarray, depth: int, budget: int,
                    slice_size: int = 1 << 18) -> np.ndarray:
    """Join subtrees of a trie with themselves; gives each fingerprint's smallest linked index.

    ``prints`` are sorted within each subtree; subtree i spans ``roots[i]`` to ``roots[i + 1]``
    and shares its first ``depth`` bits. Pairs of nodes that lie in one component already are
    not walked further. Pairs are walked in slices, so memory stays bounded.
    """
    n = len(prints)
    labels = np.arange(n)
    ones: dict[int, np.ndarray] = {}

    def split(lo, hi, level):
        """Where the one-branch of node [lo, hi) begins."""
        if level not in ones:
            bit = (prints >> np.uint64(BITS - 1 - level)) & np.uint64(1)
            ones[level] = np.concatenate([[0], np.cumsum(bit, dtype=np.int64)]).astype(np.int32)
        return hi - (ones[level][hi] - ones[level][lo])

    lo, hi = roots[:-1], roots[1:]
    stack = [(depth, lo, hi, lo, hi, np.zeros(len(lo), np.int64))]
    while stack:
        level, alo, ahi, blo, bhi, differ = stack.pop()
        if len(alo) > slice_size:
            stack += [(level, *(x[i:i + slice_size] for x in (alo, ahi, blo, bhi, differ)))
                      for i in range(0, len(alo), slice_size)]
            continue
        same = alo == blo
        live = (ahi > alo) & (bhi > blo) & (differ <= budget) & ~(same & (ahi - alo == 1))
        changes = np.concatenate([[0], np.cumsum(labels[1:] != labels[:-1])])
        first, last = np.minimum(alo, n - 1), np.maximum(bhi - 1, 0)
        linked = ((changes[first] == changes[np.maximum(ahi - 1, 0)])
                  & (changes[np.minimum(blo, n - 1)] == changes[last]) & (labels[first] == labels[last]))
        live &= ~linked
        alo, ahi, blo, bhi, differ, same = (x[live] for x in (alo, ahi, blo, bhi, differ, same))
        leaf = (ahi - alo == 1) & (bhi - blo == 1)
        if leaf.any():
            a, b = alo[leaf], blo[leaf]
            near = np.bitwise_count(prints[a] ^ prints[b]) <= budget  # all bits that are left, at once
            labels = merge(labels, a[near], b[near])
            alo, ahi, blo, bhi, differ, same = (x[~leaf] for x in (alo, ahi, blo, bhi, differ, same))
        if not len(alo):
            continue
        amid, bmid = split(alo, ahi, level), split(blo, bhi, level)
        cross = ~same  # a node paired with itself has one mixed pair of children, not two
        # Pairs that take another bit of the budget come first, so that nearer ones are walked before them.
        stack.append((level + 1,
                      np.concatenate([alo, amid[cross], alo, amid]), np.concatenate([amid, ahi[cross], amid, ahi]),
                      np.concatenate([bmid, blo[cross], blo, bmid]), np.concatenate([bhi, bmid[cross], bmid, bhi]),
                      np.concatenate([differ + 1, differ[cross] + 1, differ, differ])))
    return labels


def near_links(prints: DataFrame, budget: int = 3, block: int = 100_000) -> DataFrame:
    """``a, b``: links that connect all fingerprints within ``budget`` bits, at most one per
    fingerprint and rotation. ``prints`` has distinct ``fingerprint`` values with an ``id`` each.

    A subtree with more than ``block`` fingerprints is dealt into parts, and each pair of parts
    is joined by a task of its own.
    """
    width = BITS // (budget + 1)
    turned = [F.struct(F.lit(i).alias("turn"), (F.shiftleft("fingerprint", i * width).bitwiseOR(
        F.shiftrightunsigned("fingerprint", BITS - i * width)) if i else F.col("fingerprint")).alias("print"))
        for i in range(budget + 1)]
    keys = ["turn", "node"]
    members = (prints.select("id", F.explode(F.array(*turned)).alias("r")).select("id", "r.*")
               .withColumn("node", F.shiftrightunsigned("print", BITS - width)))
    crowded = (members.groupBy(*keys).count().filter(F.col("count") > block)
               .select(*keys, F.ceil(F.col("count") * 2 / block).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    dealt = members.join(crowded, keys, "left").withColumn("part", F.explode(F.when(
        F.col("parts").isNull(), F.array(F.lit(0))).otherwise(F.transform(
            F.sequence(F.lit(0), F.col("parts") - 1),
            lambda q: F.least(part, q) * F.col("parts") + F.greatest(part, q)))))
    keys.append("part")

    def run(batches):
        held: list[pa.Table] = []
        rows = 0

        def solve(t: pa.Table):
            ids, value = t.column("id").to_numpy(), t.column("print").to_numpy().view(np.uint64)
            key = [t.column(k).to_numpy() for k in keys]
            new = np.flatnonzero(np.any([k[1:] != k[:-1] for k in key], axis=0)) + 1
            labels = trie_components(value, np.concatenate([[0], new, [len(ids)]]), width, budget)
            linked = labels != np.arange(len(ids))
            return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[labels[linked]])], names=["a", "b"])

        for batch in chain(batches, [None]):
            if batch is not None:
                if batch.num_rows:
                    held.append(pa.Table.from_batches([batch]))
                    rows += batch.num_rows
                if rows < block:
                    continue
            if not rows:
                continue
            t = pa.concat_tables(held)
            end = rows
            if batch is not None:  # the last subtree may go on in the next batch
                key = [t.column(k).to_numpy() for k in keys]
                whole = np.flatnonzero(np.any([k != k[-1] for k in key], axis=0))
                end = int(whole[-1]) + 1 if len(whole) else 0
            if end:
                yield solve(t.slice(0, end))
            held, rows = [t.slice(end)], rows - end

    return (dealt.select("id", "print", *keys).repartition(*keys).sortWithinPartitions(*keys, "print")
            .mapInArrow(run, "a long, b long"))


def simhash_components(docs: DataFrame, width: int = 3, budget: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id``: one row per row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most ``budget``
    differing bits, the document itself included. Rows with equal texts have equal fingerprints
    and so share a component, repeated rows too. Rows without a ``doc_id`` take part under the
    smallest id of their component, null if it has none.
    """
    prints = stash(fingerprints(docs, width), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    links = near_links(distinct.filter(F.col("id").isNotNull()), budget)
    parts = connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    named = (distinct.join(parts, distinct["id"] == parts["node"], "left")
             .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, width: int = 3, budget: int = 3) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest ``doc_id``.

    Rows that repeat a kept ``doc_id`` go too. Rows without a ``doc_id`` cannot be told apart and
    stay.
    """
    kept = (simhash_components(docs, width, budget)
            .filter(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct())
    return (docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.filter(F.col("doc_id").isNull())))


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, in hexadecimal, and its component of near copies."""
    return simhash_components(table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
