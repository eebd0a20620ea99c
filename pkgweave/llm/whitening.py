"""Whitening of embeddings: principal components scaled to unit variance.

The components come from a Golub-Kahan-Lanczos bidiagonalisation of the centred vectors X. Each
step multiplies X by a right vector and its transpose by the left vector that results, both in one
distributed pass, and makes both orthogonal to all earlier ones. The small bidiagonal matrix that
remains has the singular values of X, and its right singular vectors give the components.

A left vector has an entry for each row, so it is never stored: it is X times a short vector of
coefficients, from which every task computes its own part.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pkgweave.llm.texts import flat, stash, table
from pkgweave.llm.vectors import blocks, finite_rows

SCALE = 256
LONG = (1 << 63) - 1
HIGHEST = float((1 << 63) - 1024)  # the largest double below 2^63
EPS = np.finfo(float).eps
SCHEMA = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def whole_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """``vec_id, packed``: the usable vectors as floor(256 * x), packed as 64-bit numbers."""
    def run(batches):
        for batch in batches:
            rows, matrix = finite_rows(batch.column("vector"), size)
            whole = np.clip(np.floor(SCALE * matrix), -HIGHEST, HIGHEST).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(rows)),
                                              pa.array([v.tobytes() for v in whole], pa.binary())], names=["vec_id", "packed"])
    return vectors.mapInArrow(run, "vec_id long, packed binary")


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return flat(batch.column("packed"))[0].view(np.int64).reshape(batch.num_rows, size)


def _column_sums(fit: DataFrame, size: int) -> list[int]:
    """Exact sums of each dimension; upper and lower halves are added apart so that none overflows."""
    def run(batches):
        high, low = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for batch in batches:
            x = _matrix(batch, size)
            high, low = high + (x >> 32).sum(axis=0), low + (x & 0xFFFFFFFF).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(high), pa.array(low)],
                                         names=["at", "high", "low"])
    high, low = (F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low"))
    rows = fit.mapInArrow(run, "at int, high long, low long").groupBy("at").agg(high, low).orderBy("at").collect()
    return [(int(r.high) << 32) + int(r.low) for r in rows]


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """n * x - S, exactly: as 64-bit numbers, or as Python's where those could overflow."""
    if n * max(int(x.max(initial=0)), -int(x.min(initial=0))) + max(map(abs, sums), default=0) <= LONG:
        return n * x - np.array(sums, np.int64)
    return n * x.astype(object) - np.array(sums, object)


def _squares(deviations: np.ndarray) -> list[int | None]:
    """The sum of squares of each row, exactly; null where it exceeds a 64-bit number."""
    if deviations.dtype != object:
        if (deviations.astype(float) ** 2).sum(axis=1).max(initial=0) < LONG * (1 - 1e-9):
            return (deviations ** 2).sum(axis=1).tolist()
        deviations = deviations.astype(object)
    return [s if s <= LONG else None for s in (deviations ** 2).sum(axis=1)]


class Rows:
    """The centred fit list: sums over all its rows, each computed in one distributed pass."""

    def __init__(self, fit: DataFrame, n: int, size: int):
        self.fit, self.n, self.size = fit, n, size
        self.sums = _column_sums(fit, size)

    def total(self, value: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum of ``value(block)`` over blocks of centred rows."""
        n, size, sums = self.n, self.size, self.sums

        def run(batches):
            total = None
            for batch in batches:
                x = _matrix(batch, size)
                for part in blocks(len(x), size):
                    found = value(_deviations(x[part], n, sums).astype(float) / n)
                    total = found if total is None else total + found
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)],
                                                 names=["at", "value"])
        rows = self.fit.mapInArrow(run, "at int, value double").groupBy("at").agg(F.sum("value")).collect()
        return np.array([value for _, value in sorted(rows)])


def _orthogonal(vector: np.ndarray, to: np.ndarray) -> np.ndarray:
    """``vector`` without its part in the span of the columns ``to``; twice is enough."""
    for _ in range(2):
        vector = vector - to @ (to.T @ vector)
    return vector


def bidiagonalise(rows: Rows, known: np.ndarray, wanted: int, scale: float) -> tuple[np.ndarray, np.ndarray, bool]:
    """The ``wanted`` largest singular values and right vectors orthogonal to the columns ``known``.

    The last result tells whether the search has covered the whole space, so that nothing is left.
    ``scale`` is the norm of X, against which zero is judged.
    """
    size = rows.size
    rng = np.random.default_rng(size + known.shape[1])
    tiny = 8 * size * EPS * scale
    right, left, images = np.zeros((size, 0)), np.zeros((size, 0)), np.zeros((size, 0))
    diagonal, above = [], []
    beta = 0.0
    while True:
        basis = np.hstack([known, right])
        if beta <= tiny:  # no way on from here, so the search starts anew outside of what it has seen
            beta = 0.0
            if basis.shape[1] == size:
                break
            vector = _orthogonal(rng.standard_normal(size), basis)
            vector = _orthogonal(vector / np.linalg.norm(vector), basis)
            vector /= np.linalg.norm(vector)
        new = vector - beta * left[:, -1] if beta else vector
        for _ in range(2):  # once more if most of it lay in the earlier vectors
            def both(x, new=new, left=left):
                """X times the right vector, its products with earlier left vectors, and X' times it."""
                own = x @ new
                return np.concatenate([[own @ own], (x @ left).T @ own, x.T @ own])
            found = rows.total(both)
            inner, image = found[1:1 + left.shape[1]], found[1 + left.shape[1]:]
            new, image = new - left @ inner, image - images @ inner
            alpha = np.sqrt(max(0.0, found[0] - inner @ inner))
            if alpha <= tiny or inner @ inner <= 0.5 * found[0]:
                break
        if alpha <= tiny and not beta:
            break  # X maps a random vector to zero: nothing is left
        right = np.hstack([right, vector[:, None]])
        diagonal.append(alpha if alpha > tiny else 0.0)
        above.append(beta)
        if alpha <= tiny:
            left, images = (np.hstack([m, np.zeros((size, 1))]) for m in (left, images))
            beta = 0.0
            continue
        left, images = np.hstack([left, new[:, None] / alpha]), np.hstack([images, image[:, None] / alpha])
        vector = _orthogonal(images[:, -1] - alpha * right[:, -1], np.hstack([known, right]))
        beta = np.linalg.norm(vector)
        if known.shape[1] + right.shape[1] == size:
            break
        if beta > tiny:
            vector /= beta
            u, _, _ = np.linalg.svd(np.diag(diagonal) + np.diag(above[1:], 1))
            if len(diagonal) >= wanted and (beta * np.abs(u[-1, :wanted]) <= EPS * scale).all():
                values, vectors = _right_vectors(diagonal, above, right)
                return values[:wanted], vectors[:, :wanted], False
    values, vectors = _right_vectors(diagonal, above, right)
    return values[:wanted], vectors[:, :wanted], True


def _right_vectors(diagonal: list[float], above: list[float], right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not diagonal:
        return np.zeros(0), right
    _, values, turned = np.linalg.svd(np.diag(diagonal) + np.diag(above[1:], 1))
    return values, right @ turned.T


def principal_components(rows: Rows, wanted: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Singular values of the centred rows, largest first, and the components as columns.

    A search finds one vector for equal singular values, so it is repeated outside of the
    components found until it brings no larger value than they have.
    """
    values, vectors = np.zeros(0), np.zeros((rows.size, 0))
    while True:
        more, found, complete = bidiagonalise(rows, vectors, wanted if not len(values) else 1, scale)
        lowest = np.sort(values)[-wanted] if len(values) >= wanted else 0.0
        values, vectors = np.append(values, more), np.hstack([vectors, found])
        if complete or (more <= lowest).all():
            break
    order = np.argsort(-values, kind="stable")[:wanted]
    order = order[values[order] > 8 * rows.size * EPS * scale]
    vectors = vectors[:, order]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))]) if len(order) else 1.0
    return values[order], vectors * signs


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for every usable vector.

    ``vectors`` has ``vec_id`` and ``vector``; other columns are ignored. Entries count as
    floor(256 * x). Vectors that are null or hold null or non-finite entries are left out; shorter
    ones count as if filled up with zeros. Means and components come from the ``n`` distinct
    vectors, so copies don't weigh more, but every row, repeated ones included, has its result:
    one row for each component, numbered from 1 by falling variance. ``whitened`` is the centred
    vector's share of it, with unit variance; ``explained`` the component's part of the total
    variance; ``deviation`` the exact sum of the squares of n * x - S, S being the dimension's sum,
    or null where a long can't hold it; ``identity_error`` how far the covariance of all
    ``whitened`` is from the identity. Directions without variance are no components, so equal
    vectors, a single one and an empty table give no rows.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long"), "vector")
    size = max(0, vectors.agg(F.max(F.size("vector"))).first()[0] or 0)
    nothing = spark.createDataFrame([], SCHEMA)
    if not size:
        return nothing
    packed = stash(whole_vectors(vectors, size), "whole-vectors")
    fit = stash(packed.select("packed").distinct(), "distinct-vectors")
    n = fit.count()
    if n < 2:
        return nothing
    rows = Rows(fit, n, size)
    variance = float(rows.total(lambda x: np.array([(x ** 2).sum()]))[0])
    values, axes = principal_components(rows, components, np.sqrt(variance))
    count, sums = len(values), rows.sums
    scaled = axes * (np.sqrt(n) / values)
    mean = rows.total(lambda x: (x @ scaled).sum(axis=0)) / n

    def products(x):
        centred = x @ scaled - mean
        return (centred.T @ centred).ravel()

    error = float(np.abs(rows.total(products).reshape(count, count) / n - np.eye(count)).max())
    explained = values ** 2 / variance

    def run(batches):
        for batch in batches:
            x = _matrix(batch, size)
            for part in blocks(len(x), size):
                deviations = _deviations(x[part], n, sums)
                m = len(deviations)
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id").take(pa.array(np.repeat(np.arange(part.start, part.start + m), count))),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), m)), pa.array(np.full(m * count, n)),
                    pa.array([s for s in _squares(deviations) for _ in range(count)], pa.int64()),
                    pa.array((deviations.astype(float) / n @ scaled).ravel()),
                    pa.array(np.tile(explained, m)), pa.array(np.full(m * count, error))],
                    names=[c.split()[0] for c in SCHEMA.split(", ")])

    return packed.mapInArrow(run, SCHEMA)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings, projected on their four strongest components with unit variance."""
    return whiten(table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector")))
