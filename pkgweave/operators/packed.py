"""Breadth-first search from many starts at once, with the starts packed into bits.

Starts are numbered from 0. A row stands for a vertex and a run of 256 starts, with one bit for each
start that reaches the vertex. A step along an edge hands on a whole row, so the work of a round grows
with the edges and these runs, not with the pairs of start and vertex. Pairs are made only where they
are the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored

WORDS = 4
STARTS = 64 * WORDS
SEEN = [f"seen{i}" for i in range(WORDS)]
NEW = [f"new{i}" for i in range(WORDS)]


def _none(names: list[str]) -> list[Column]:
    return [F.lit(0).cast("long").alias(name) for name in names]


def _rounds(starts: DataFrame, links: DataFrame, max_rounds: int, what: str) -> Iterator[DataFrame]:
    """``vid, part, seen.., new..`` after each round, until a round reaches nothing new."""
    words = [F.expr(f"bit_or(if(no div 64 % {WORDS} = {i}, shiftleft(1L, cast(no % 64 as int)), 0L))") for i in range(WORDS)]
    state = starts.groupBy("vid", F.expr(f"no div {STARTS}").alias("part")).agg(
        *[w.alias(name) for names in (SEEN, NEW) for w, name in zip(words, names)])
    for _ in range(max_rounds + 2):
        state = stored(state)
        front = state.filter(" | ".join(NEW) + " <> 0")
        if front.isEmpty():
            return
        yield state
        handed = front.join(links, "vid").select(F.col("next").alias("vid"), "part", *_none(SEEN), *NEW)
        state = (state.select("vid", "part", *SEEN, *_none(NEW)).union(handed).groupBy("vid", "part")
                 .agg(*[F.bit_or(name).alias(name) for name in SEEN + NEW])
                 .select("vid", "part", *[F.expr(f"{s} | {n}").alias(s) for s, n in zip(SEEN, NEW)],
                         *[F.expr(f"{n} & ~{s}").alias(n) for s, n in zip(SEEN, NEW)]))
    raise RuntimeError(f"{what} did not finish within {max_rounds} rounds")


def first_reached(starts: DataFrame, links: DataFrame, max_rounds: int, what: str) -> DataFrame:
    """``vid, part, depth, bits``: the starts that reach each vertex in ``depth`` steps and no fewer.

    ``starts`` has ``no, vid``, and ``links`` has ``vid, next``. Fails instead of stopping short if
    something new is left to reach after ``max_rounds``.
    """
    found = None
    for depth, state in enumerate(_rounds(starts, links, max_rounds, what)):
        front = state.filter(" | ".join(NEW) + " <> 0").select(
            "vid", "part", F.lit(depth).alias("depth"), F.array(*NEW).alias("bits"))
        found = front if found is None else found.union(front)
    return found if found is not None else starts.sparkSession.createDataFrame(
        [], "vid long, part long, depth int, bits array<long>")


def reached(starts: DataFrame, links: DataFrame, max_rounds: int, what: str) -> DataFrame:
    """``vid, part, bits``: the starts that reach each vertex in any number of steps."""
    state = None
    for state in _rounds(starts, links, max_rounds, what):
        pass
    return state.select("vid", "part", F.array(*SEEN).alias("bits")) if state is not None else \
        starts.sparkSession.createDataFrame([], "vid long, part long, bits array<long>")


def unpacked(sets: DataFrame) -> DataFrame:
    """One row for each start in ``bits``, with its number as ``no`` and the other columns of ``sets``."""
    others = [c for c in sets.columns if c not in ("part", "bits")]
    # Packed rows are few and small but give many, so they are dealt out first.
    parts = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (sets.repartition(parts, "vid", "part").select(*others, "part", F.posexplode("bits").alias("word", "set")).filter("`set` <> 0")
            .select(*others, "part", "word", "set", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit"))
            .filter("shiftright(`set`, bit) & 1L = 1L")
            .select(F.expr(f"part * {STARTS} + word * 64 + bit").alias("no"), *others))
