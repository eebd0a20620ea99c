"""Exact nearest neighbours by inner product: a Voronoi join.

Pivots cut the vectors into cells. Queries of one cell form a group, for which a summary gives the
score that each of its queries reaches at least and how far they lie from their pivot. A vector
can only matter to a group if its highest possible score there reaches that bound, so it is sent
to those groups alone. Each group's queries meet their vectors in slices of bounded size, and the
best of all slices are the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pkgweave.llm.texts import stash, table

SCALE = 1024
LIMIT = (1 << 31) - 1
FLOATS = 1 << 53  # whole numbers below this are exact in a double


def _scaled(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that take part, and their vectors as whole numbers with ``size`` components."""
    lists = batch.column("vector")
    lengths = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False), nan=-1).astype(np.int64)
    values = lists.flatten()
    values = values.to_numpy(zero_copy_only=False).astype(np.float64)  # null becomes nan
    row = np.repeat(np.arange(len(lists)), np.maximum(lengths, 0))
    place = np.arange(len(values)) - np.repeat(np.cumsum(np.maximum(lengths, 0)) - np.maximum(lengths, 0), np.maximum(lengths, 0))
    good = lengths >= 0
    good[row[~np.isfinite(values)]] = False
    with np.errstate(all="ignore"):
        whole = np.clip(np.nan_to_num(np.floor(SCALE * values)), -LIMIT, LIMIT)
    matrix = np.zeros((len(lists), size))
    matrix[row, place] = whole
    return np.flatnonzero(good), matrix[good]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows with whole components."""
    if a.size and b.size and np.abs(a).max() * np.abs(b).max() * a.shape[1] >= FLOATS:
        exact = a.astype(np.int64).astype(object) @ b.astype(np.int64).astype(object).T
        return np.clip(exact, -(1 << 63), (1 << 63) - 1).astype(np.int64)
    return (a @ b.T).astype(np.int64)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, pivots: int = 16, sample: int = 1024,
          slice_rows: int = 16_384, group_rows: int = 512) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest scores among all other rows.

    ``vectors`` has ``vec_id`` and ``vector``. Components count as floor(1024 * x), at most 2^31 - 1
    either way; the score is the inner product. Rows with the query's own id don't count. Vectors
    that are null or hold null or non-finite components take no part; shorter vectors count as if
    filled up with zeros. Ties go to the smaller id. Repeated rows are candidates each; a repeated
    query is answered once. Pivots and the sample that gives the first bounds have a fixed size.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "vector", F.coalesce(is_query, F.lit(False)).alias("asks"))
    size = vectors.agg(F.max(F.size("vector"))).first()[0] or 0

    def pack(batches):
        for batch in batches:
            rows, matrix = _scaled(batch, size)
            rows = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(rows), batch.column("asks").take(rows),
                 pa.array([v.tobytes() for v in matrix.astype(np.int32)], pa.binary())], names=["vec_id", "asks", "packed"])

    packed = stash(vectors.filter("vec_id is not null").mapInArrow(pack, "vec_id long, asks boolean, packed binary"), "vectors")

    def matrix(column) -> np.ndarray:
        values = column.to_pylist()
        return np.frombuffer(b"".join(values), np.int32).reshape(len(values), size).astype(np.float64)

    drawn = packed.orderBy(F.xxhash64("vec_id"), "vec_id").select("vec_id", "packed").limit(sample).toArrow()
    known, known_ids = matrix(drawn.column("packed")), drawn.column("vec_id").to_numpy()
    centres = known[:pivots]

    def place(batches):
        """Cell, distance from its pivot and a score that the query is sure to reach."""
        for batch in batches:
            own, ids = matrix(batch.column("packed")), batch.column("vec_id").to_numpy()
            distance = np.sqrt(np.maximum(0, (own ** 2).sum(1)[:, None] - 2 * own @ centres.T + (centres ** 2).sum(1)))
            cell = distance.argmin(axis=1)
            scores = np.where(known_ids == ids[:, None], -np.inf, products(own, known))
            sure = np.sort(scores, axis=1)[:, -k] if len(known) >= k else np.full(len(ids), -np.inf)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("packed"), pa.array(cell.astype(np.int32)),
                 pa.array(distance[np.arange(len(ids)), cell]), pa.array(sure)],
                names=["vec_id", "packed", "cell", "distance", "sure"])

    asked = packed.filter("asks").dropDuplicates(["vec_id"]).select("vec_id", "packed").mapInArrow(
        place, "vec_id long, packed binary, cell int, distance double, sure double")
    groups = asked.groupBy("cell").agg(F.max("distance"), F.min("sure"), F.count("*")).orderBy("cell").collect()
    cells = np.array([g[0] for g in groups], int)
    reach, bound = (np.array([g[i] for g in groups], float) for i in (1, 2))
    parts = {g[0]: -(-g[3] // group_rows) for g in groups}
    slices = -(-packed.count() // slice_rows) or 1

    def send(batches):
        """Each vector once for every group in which it may be among the best."""
        for batch in batches:
            own = matrix(batch.column("packed"))
            highest = own @ centres[cells].T + np.sqrt((own ** 2).sum(1))[:, None] * reach
            row, group = np.nonzero(highest * (1 + 1e-9 * np.sign(highest)) + 1e-3 >= bound)
            ids = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(ids), batch.column("packed").take(ids), pa.array(cells[group].astype(np.int32))],
                names=["vec_id", "packed", "cell"])

    def solve(asked: pa.Table, near: pa.Table) -> pa.Table:
        ids, own = near.column("vec_id").to_numpy(), asked.column("vec_id").to_numpy()
        found = []
        if len(ids) and len(own):
            for query, scores in zip(own, products(matrix(asked.column("packed")), matrix(near.column("packed")))):
                other = np.flatnonzero(ids != query)
                at = other[best(scores[other], ids[other], k)]
                found.append((np.full(len(at), query), ids[at], scores[at]))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    if not groups:
        return packed.limit(0).select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.col("vec_id").alias("score"))
    n_parts = F.element_at(F.create_map(*(F.lit(int(x)) for p in parts.items() for x in p)), F.col("cell"))
    keys = ["cell", "part", "slice"]
    asked = (asked.withColumn("part", F.pmod(F.xxhash64("vec_id"), n_parts).cast("int"))
             .withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))).select(*keys, "vec_id", "packed"))
    near = (packed.select("vec_id", "packed").mapInArrow(send, "vec_id long, packed binary, cell int")
            .withColumn("part", F.explode(F.sequence(F.lit(0), n_parts.cast("int") - 1)))
            .withColumn("slice", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(slices)).cast("int")).select(*keys, "vec_id", "packed"))
    found = asked.groupBy(*keys).cogroup(near.groupBy(*keys)).applyInArrow(solve, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest scores for every hundredth vector."""
    vectors = table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return top_k(vectors, F.col("vec_id") % 100 == 0)
