"""How a corpus's filters interact: what each one removes after others have run.

Every document has a mask of the filters it fails. Documents are counted by mask, so the number of
documents no longer matters, and a Gray-code walk then visits all subsets of filters. It toggles
one filter at a time, and keeps for each mask how many active filters it fails and for the corpus
how many documents survive. The survivors of all subsets are stored: a filter's effect at any place
of any order is the difference of two of them.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pkgweave.llm.texts import byte_column, table, word_blocks

UPPER = bytes(range(65, 91))
CONTINUATION = bytes(range(0x80, 0xC0))
SIGNS = b"#$%&*|"
#: Filters by letter; the first four look at a text alone, the last at its copies.
FILTERS = {"A": "too few words", "B": "repetitive", "C": "too many capitals", "D": "odd signs", "E": "copy"}
COPY = 1 << 4
COUNTS = ("docs", "good", "toxic")
SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def text_mask(text: bytes, min_words: int = 200) -> int:
    """One bit for each of the first four ``FILTERS`` that a text fails."""
    n_words, distinct = 0, set()
    for words in word_blocks(text):
        n_words += len(words)
        distinct.update(words)
    characters = len(text.translate(None, CONTINUATION))
    capitals = len(text) - len(text.translate(None, UPPER))
    return (n_words < min_words) | (100 * len(distinct) < 50 * n_words) << 1 | (100 * capitals > 2 * characters) << 2 \
        | (len(text.translate(None, SIGNS)) < len(text)) << 3


def _masks(docs: DataFrame) -> DataFrame:
    """``doc_id, part, digest, mask`` without the copies' bit."""
    def run(batches):
        for batch in batches:
            masks = np.array([text_mask(t.as_py()) for t in byte_column(batch, "text")], np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(masks)], names=["doc_id", "part", "digest", "mask"])
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    part = F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part")
    return docs.select(F.col("doc_id").cast("long"), part, text).select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), "text").mapInArrow(
        run, "doc_id long, part string, digest binary, mask int")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, docs, good, toxic``: how many documents of each source fail just the filters in ``mask``.

    Documents with one text are counted in their tasks before they meet, so a text with very many
    copies is few rows. The first of them by id is no copy; rows without an id come last.
    """
    def said(name: str) -> Column:
        return F.coalesce(F.max(F.col(name) == 1), F.lit(False)).alias(name)

    known = labels.groupBy(F.col("doc_id").cast("long").alias("labelled")).agg(said("quality"), said("toxic"))
    judged = _masks(docs).join(known, F.col("doc_id") == F.col("labelled"), "left")
    good, toxic = (F.coalesce(F.col(c), F.lit(False)).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic")))
    ids = judged.groupBy("doc_id", "part", "digest", "mask", good, toxic).agg(F.count("*").alias("n"))
    first = F.min(F.struct(F.isnull("doc_id").alias("unknown"), "doc_id", "n")).alias("first")
    texts = ids.groupBy("digest", "part", "mask", "good", "toxic").agg(F.sum("n").alias("n"), first)
    place = F.struct("first.unknown", "first.doc_id")
    originals = F.when(place == F.min(place).over(Window.partitionBy("digest")), F.col("first.n")).otherwise(0)
    split = F.explode(F.array(F.struct("mask", F.col("originals").alias("n")),
                              F.struct((F.col("mask") + COPY).alias("mask"), (F.col("n") - F.col("originals")).alias("n"))))
    return (texts.withColumn("originals", originals).select("part", "good", "toxic", split.alias("s")).groupBy("part", "s.mask")
            .agg(F.sum("s.n").alias("docs"), *(F.sum(F.when(F.col(c), F.col("s.n")).otherwise(0)).alias(c) for c in ("good", "toxic")))
            .filter("docs > 0"))


def survivors(masks: np.ndarray, counts: np.ndarray, n_filters: int) -> np.ndarray:
    """What is left of ``counts``, one row per mask, under each subset of the filters."""
    states = np.zeros((1 << n_filters, counts.shape[1]), np.int64)
    states[0] = now = counts.sum(axis=0)
    failed, subset = np.zeros(len(masks), np.int64), 0  # how many active filters each mask fails
    for i in range(1, 1 << n_filters):
        one = i & -i
        hit = masks & one > 0
        if subset & one:
            failed[hit] -= 1
            now = now + counts[hit & (failed == 0)].sum(axis=0)
        else:
            now = now - counts[hit & (failed == 0)].sum(axis=0)
            failed[hit] += 1
        subset ^= one
        states[subset] = now
    return states


def interactions(counts: DataFrame, letters: str) -> DataFrame:
    """One row for each part, order of the filters and step: what the step's filter does there.

    ``counts`` has ``part, mask, docs, good, toxic``; bit i of a mask stands for ``letters[i]``.
    ``kept`` and ``removed`` are documents after and by this step, ``redundant`` those that fail
    its filter too but were gone before, ``unique_fails`` those that fail no other filter,
    ``good_lost`` and ``toxic_lost`` the removed ones with these labels, and ``shapley`` what the
    filter removes in all orders together. No counts, no rows.
    """
    n = len(letters)
    orders = list(permutations(sorted(letters)))
    bits = np.array([[1 << letters.index(f) for f in order] for order in orders])
    after = np.bitwise_or.accumulate(bits, axis=1)
    before, after, bits = (after ^ bits).ravel(), after.ravel(), bits.ravel()
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    all_filters = (1 << n) - 1

    def run(batches):
        for batch in batches:
            for part, cells in zip(batch.column("part").to_pylist(), batch.column("cells").to_pylist()):
                table = np.array([[c["mask"], *(c[x] for x in COUNTS)] for c in cells], np.int64)
                states = survivors(table[:, 0], table[:, 1:], n)
                kept, lost = states[after], states[before] - states[after]
                shapley = np.bincount(bits, lost[:, 0]).astype(np.int64)[bits]
                columns = [kept[:, 0], lost[:, 0], states[0, 0] - states[bits, 0] - lost[:, 0],
                           states[all_filters ^ bits, 0] - states[all_filters, 0], lost[:, 1], lost[:, 2], shapley]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(bits)), pa.array(["".join(order) for order in orders for _ in order]),
                     pa.array(np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders))), *map(pa.array, columns)], names=names)

    cells = F.collect_list(F.struct("mask", *COUNTS)).alias("cells")  # at most one for each subset
    return counts.groupBy("part").agg(cells).mapInArrow(run, SCHEMA)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each text filter removes from every source, at every place of every order of the filters."""
    return interactions(failure_counts(table(spark, folder, "documents"), table(spark, folder, "labels")), "".join(FILTERS))
