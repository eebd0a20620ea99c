"""Quality rules whose thresholds follow the data of each language and source.

Fixed cutoffs fit one kind of text. Here each language and source has quantile sketches of its
documents' measures, and a document goes if a measure lies far outside its own group. Groups with
few documents use the merged sketches of their language, or of the whole corpus.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pkgweave.llm.texts import SPACES, byte_column, stash, table, word_blocks

SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))
MULTIPLIER = 0x9E3779B97F4A7C15

#: Measures, and how far above the usual spread a value may always lie.
MEASURES = {
    "symbol_share": ("n_symbols / word_chars", 0.05),
    "dup_line_share": ("n_dup_lines / n_lines", 0.5),
    "repeat_share": ("n_repeat_words / n_words", 0.25),
    "word_length": ("word_chars / n_words", 4.0),
}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def repeated_words(hashes: np.ndarray, window: int = 8) -> int:
    """Words in runs of ``window`` words that occur twice or more in one text."""
    n = len(hashes) - window + 1
    if n < 2:
        return 0
    runs = np.zeros(n, np.uint64)
    for i in range(window):
        runs = runs * np.uint64(MULTIPLIER) + hashes[i:i + n]
    order = np.argsort(runs)
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(n + window, np.int64)
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges[:n] += twice
    edges[window:] -= twice
    return int(np.count_nonzero(np.cumsum(edges)))


def word_hashes(text: bytes) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *(
        np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64) for words in word_blocks(text))])


def text_counts(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text."""
    hashes = word_hashes(text)
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    return (len(hashes), len(text.translate(None, SPACES + CONTINUATION)),
            len(text) - len(text.translate(None, SYMBOLS)), len(lines), len(lines) - len(set(lines)),
            repeated_words(hashes))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and ``COUNTS`` of every document."""
    def run(batches):
        for batch in batches:
            found = np.array([text_counts(t.as_py()) for t in byte_column(batch, "text")], np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "lang", "source")), *map(pa.array, found.reshape(-1, 6).T.copy())],
                names=["doc_id", "lang", "source", *COUNTS])
    columns = [F.col("doc_id").cast("long"), "text", F.col("lang").cast("string"), F.col("source").cast("string")]
    return docs.select(*columns).mapInArrow(
        run, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))


def thresholds(measured: DataFrame, reach: float = 3.0, least: int = 100) -> DataFrame:
    """``lang, source`` and the highest value that each measure may take there.

    That is the upper quartile plus ``reach`` times the distance between the quartiles, or plus
    the measure's own tolerance if that is more. Sketches of small groups are merged.
    """
    groups = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES))
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES)]
    by_lang, overall = groups.groupBy("lang").agg(*merged), groups.agg(*merged)

    def limits(level: DataFrame, name: str) -> DataFrame:
        def limit(m):
            low, high = (F.kll_sketch_get_quantile_double(m, F.lit(q)) for q in (0.25, 0.75))
            return high + F.greatest(reach * (high - low), F.lit(MEASURES[m][1]))
        keys = [c for c in ("lang", "source") if c in level.columns]
        return level.select(*keys, F.struct("n", *(limit(m).alias(m) for m in MEASURES)).alias(name))

    own = limits(groups, "own")
    lang = limits(by_lang, "wider").withColumnRenamed("lang", "of_lang")
    chosen = F.when(F.col("own.n") >= least, F.col("own")).when(F.col("wider.n") >= least, F.col("wider")).otherwise(F.col("widest"))
    return (own.join(lang, own["lang"].eqNullSafe(lang["of_lang"])).join(F.broadcast(limits(overall, "widest")))
            .select("lang", "source", chosen.alias("limits")))


def judge(docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """``doc_id``, counts, ``base_failed`` and ``kept``: one row per row of ``docs``.

    Texts with fewer than ``min_words`` words, or more than ``max_repeat_percent`` percent of their
    words in repeated runs of eight, fail at once and don't count towards the thresholds. The
    others are kept unless a measure exceeds the limit of their language and source. Null texts
    count as empty; null languages and sources are groups like any other.
    """
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    measured = stash(measure(docs).withColumn("base_failed", base_failed), "text-counts")
    rated = measured.filter(~F.col("base_failed")).withColumns({m: F.expr(e) for m, (e, _) in MEASURES.items()})
    limits = thresholds(rated).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    joined = measured.join(limits, measured["lang"].eqNullSafe(limits["of_lang"])
                           & measured["source"].eqNullSafe(limits["of_source"]), "left")
    outside = reduce(or_, (F.expr(e) > F.col(f"limits.{m}") for m, (e, _) in MEASURES.items()))
    kept = F.when(F.col("base_failed"), F.lit(False)).otherwise(~outside)
    return joined.select("doc_id", *COUNTS, "base_failed", kept.alias("kept"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document, judged against its own language and source."""
    return judge(table(spark, folder, "documents"))
