"""Input tables: names, schemas and a reader over a folder of Parquet tables.

Every table lives as ``<root>/<name>.parquet``. Readers select only the columns a job needs,
so Catalyst prunes the Parquet scan; filters placed after ``read_table`` are pushed into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "manifest_index": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("repo", T.StringType()),
        T.StructField("ref", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("listed_at", T.TimestampType()),
    ]),
    "manifests": T.StructType([
        T.StructField("fetch_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("repo", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("dir_no", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("content", T.BinaryType()),
    ]),
    "projects": T.StructType([
        T.StructField("project_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("layout", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("image", T.StringType()),
        T.StructField("cmd", T.StringType()),
        T.StructField("args", T.ArrayType(T.StringType())),
        T.StructField("submitted_at", T.TimestampType()),
    ]),
    "sources": T.StructType([
        T.StructField("project_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("content", T.StringType()),
    ]),
    "basket_log": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("log", T.StringType()),
        T.StructField("line", T.StringType()),
    ]),
    "packages": T.StructType([
        T.StructField("system", T.StringType()),
        T.StructField("name", T.StringType()),
    ]),
    "provides": T.StructType([
        T.StructField("system", T.StringType()),
        T.StructField("package", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("resource", T.StringType()),
    ]),
    "requires": T.StructType([
        T.StructField("system", T.StringType()),
        T.StructField("package", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("resource", T.StringType()),
    ]),
    "associations": T.StructType([
        T.StructField("src_system", T.StringType()),
        T.StructField("src", T.StringType()),
        T.StructField("dst_system", T.StringType()),
        T.StructField("dst", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("lift", T.DoubleType()),
    ]),
    "registry_docs": T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    "stdlib_modules": T.StructType([
        T.StructField("module", T.StringType()),
        T.StructField("py2_only", T.BooleanType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
