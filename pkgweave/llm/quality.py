"""A quality classifier trained without hand-made labels.

Several heuristic labellers look at every document. Each calls it junk or has no opinion, and one
calls it clean if nothing at all stands out. They overlap and err. Expectation-maximisation over the counts of all vote patterns estimates how each labeller
votes on clean and on junk texts, and from that the chance that a document is clean. These soft
labels train a linear scorer over hashed features, which then judges every document.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pkgweave.llm.rules import SYMBOLS, repeated_words, word_hashes
from pkgweave.llm.texts import SPACES, byte_column, stash, table

LOWER, UPPER = bytes(range(97, 123)), bytes(range(65, 91))
MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
BUCKETS = 4096
HEAD = 1 << 16  # bytes whose trigrams are counted at once

#: Signals, all shares between 0 and 1: nothing stands out up to the first value; from the second the
#: signal's labeller votes junk. Repeats count against a text's length or a least length, if that is more.
LABELLERS = {
    "symbols": (0.02, 0.08),
    "bare_marks": (0.03, 0.15),
    "capitals": (0.25, 0.6),
    "double_marks": (0.02, 0.2),
    "stutter": (0.02, 0.2),
    "repeated_runs": (0.1, 0.4),
    "repeated_lines": (0.1, 0.4),
}
CLEAN, JUNK, SILENT = 0, 1, 2


def signals(text: bytes) -> np.ndarray:
    """The labellers' signals of one text, in the order of ``LABELLERS``."""
    hashes = word_hashes(text)
    n = max(1, len(hashes))
    size = max(1, len(text.translate(None, SPACES)))
    lower, upper = (len(text) - len(text.translate(None, x)) for x in (LOWER, UPPER))
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    return np.minimum(1, np.array([
        (len(text) - len(text.translate(None, SYMBOLS))) / size,
        1 - len(text.translate(None, MARKS).split()) / n if len(hashes) else 0,
        upper / max(1, lower + upper),
        sum(text.count(bytes([c, c])) for c in b"!?.,;:") / n,
        np.count_nonzero(hashes[1:] == hashes[:-1]) / n,
        repeated_words(hashes) / max(150, n),
        (len(lines) - len(set(lines))) / max(15, len(lines)),
    ]))


def features(text: bytes, shares: np.ndarray) -> np.ndarray:
    """Hashed features: how often each bucket of byte trigrams occurs, and the signals in steps."""
    found = np.zeros(BUCKETS)
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data), HEAD):
        part = data[at:at + HEAD + 2].astype(np.uint32)
        if len(part) > 2:
            trigrams = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)
            found += np.bincount(trigrams >> np.uint32(20), minlength=BUCKETS)
    found = np.sqrt(found / max(1, len(data)))
    steps = np.ceil(np.round(shares * 20, 6)).astype(int)
    for name, step in zip(LABELLERS, steps):
        for i in range(1, min(step, 10) + 1):
            found[crc32(f"{name} {i}".encode()) % BUCKETS] += 0.5
    return found


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Chance that each vote pattern means clean, and each labeller's vote rates by class.

    ``patterns`` has a row for each distinct pattern of votes, ``counts`` how many texts have it.
    Starts from the belief that most texts are clean and that junk votes are rarely wrong.
    """
    votes = np.eye(3)[patterns]  # pattern, labeller, vote
    rates = np.tile(np.array([[0.6, 0.02, 0.38], [0.1, 0.3, 0.6]])[:, None, :], (1, patterns.shape[1], 1))
    share = np.array([0.85, 0.15])
    for _ in range(rounds):
        chance = np.einsum("plv,clv->pc", votes, np.log(rates)) + np.log(share)
        chance = np.exp(chance - chance.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        weight = chance * counts[:, None]
        rates = np.einsum("pc,plv->clv", weight, votes) + 0.01
        rates /= rates.sum(axis=2, keepdims=True)
        share = (weight.sum(axis=0) + 0.01) / (counts.sum() + 0.02)
    return chance[:, 0], rates


def fit(x: np.ndarray, target: np.ndarray, rounds: int = 300, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a logistic scorer for soft targets, the last being the constant."""
    x = np.hstack([x, np.ones((len(x), 1))]).astype(np.float32)
    weights, speed = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    step = 4 / max(1e-9, float((x * x).sum(axis=1).mean()))
    for _ in range(rounds):
        ahead = weights + 0.9 * speed
        error = 1 / (1 + np.exp(-(x @ ahead))) - target
        speed = 0.9 * speed - step * (x.T @ error / len(x) + penalty * ahead)
        weights = weights + speed
    return weights.astype(np.float64)


def _by_text(docs: DataFrame, columns: list[str], new: str, make) -> DataFrame:
    """``columns`` of ``docs`` and new ones: ``make`` gets a text and its signals and returns their values."""
    schema = T.StructType([*docs.select(*columns).schema, *T.StructType.fromDDL(new)])

    def run(batches):
        for batch in batches:
            found = []
            for t in byte_column(batch, "_text"):
                text = t.as_py()
                found.append(make(text, signals(text)))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in columns), *(pa.array(list(v)) for v in zip(*found))], names=schema.names)
    return docs.select(*columns, F.col("text").alias("_text")).mapInArrow(run, schema)


def score(docs: DataFrame, columns: list[str], sample: int = 4000) -> DataFrame:
    """``columns`` of ``docs``, ``clean`` (chance that the text is clean) and ``kept`` (at least one half).

    One row per row of ``docs``; its own columns named ``clean`` or ``kept`` can't be asked for. Vote patterns are counted over all documents. The scorer learns
    from at most ``sample`` documents, half of them with junk votes if there are as many, chosen
    by a hash of their ids. A text without words, or null, gets 0 and isn't kept.
    """
    low, high = (np.array(x) for x in zip(*LABELLERS.values()))
    places = 3 ** np.arange(len(LABELLERS) + 1)

    def vote(text, shares):
        plain = CLEAN if (shares <= low).all() else SILENT
        return (int(np.append(np.where(shares >= high, JUNK, SILENT), plain) @ places),)

    worded = docs.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    votes = stash(_by_text(worded, ["doc_id"], "pattern long", vote), "votes")
    seen = votes.groupBy("pattern").count().collect()  # at most 2 ** 8 rows
    if not seen:
        return docs.select(*columns, F.lit(0.0).alias("clean"), F.lit(False).alias("kept"))
    codes, counts = (np.array(x) for x in zip(*seen))
    patterns = codes[:, None] // places % 3
    clean, _ = estimate(patterns, counts)
    target = dict(zip(codes.tolist(), clean.tolist()))
    suspect = F.col("pattern").isin(codes[(patterns == JUNK).any(axis=1)].tolist())
    chosen = None
    for part in (votes.filter(suspect), votes.filter(~suspect)):
        part = part.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample // 2)
        chosen = part if chosen is None else chosen.union(part)
    learned = _by_text(worded.join(F.broadcast(chosen.dropDuplicates(["doc_id"])), "doc_id"), ["pattern"],
                       "features binary",
                       lambda text, shares: (features(text, shares).astype(np.float16).tobytes(),)).toArrow()
    x = np.frombuffer(b"".join(learned.column("features").to_pylist()), np.float16).reshape(-1, BUCKETS)
    weights = fit(x, np.array([target[p] for p in learned.column("pattern").to_pylist()], np.float32))

    def rate(text, shares):
        if not text.strip(SPACES):
            return 0.0, False
        chance = float(1 / (1 + np.exp(-(features(text, shares) @ weights[:-1] + weights[-1]))))
        return chance, chance >= 0.5

    return _by_text(docs, columns, "clean double, kept boolean", rate)


def keep_clean(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that the classifier rejects. Columns named ``clean`` or ``kept`` go."""
    columns = [c for c in docs.columns if c not in ("clean", "kept")]
    return score(docs, columns).filter("kept").select(*columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance of being clean text, and whether it is kept."""
    return score(table(spark, folder, "documents"), ["doc_id"])
