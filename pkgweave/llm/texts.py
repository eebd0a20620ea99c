"""Shared access to document texts: tables, Arrow buffers and stored intermediate results."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from pkgweave.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
_SPACE = re.compile(rb"[\x09-\x0d\x20]")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stash(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    The copy survives lost executors, and later readers take only the columns they need.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def byte_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A text or binary column as bytes, null as empty."""
    column = batch.column(name).cast(pa.binary())
    return pc.fill_null(column, b"") if column.null_count else column


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column in one array, and the offset where each value starts."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(column: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes, or of one longer value."""
    ends = flat(column)[1][1:]
    first = 0
    while first < len(ends):
        base = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield first, last
        first = last


def segments(text: bytes, size: int = 1 << 21) -> Iterator[bytes]:
    """A text in parts of about ``size`` bytes, cut at white space."""
    at = 0
    while at < len(text):
        cut = _SPACE.search(text, at + size) if at + size < len(text) else None
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end


def word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, in lists for parts of bounded size."""
    return filter(None, map(bytes.split, segments(text)))
