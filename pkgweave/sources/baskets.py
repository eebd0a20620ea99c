"""Basket logs: parsing, and exchange as space-separated text or ragged CSV.

A basket log line is ``<basket id> <token> <token> ...``. Parsing trims the line, splits it at
runs of spaces and tabs, takes a decimal first token as the id and the distinct remaining
tokens, sorted by code point, as the items. Blank lines, id-only lines and lines without a
numeric id give no basket. Repeated lines stay separate baskets, so callers key rows by the
log's own line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BASKETS_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("log", T.StringType()),
    T.StructField("basket_id", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
])


def _tokens(line: Column) -> Column:
    trimmed = F.regexp_replace(line, r"^[ \t]+|[ \t]+$", "")
    return F.split(trimmed, r"[ \t]+")


def parse_basket_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse basket text lines into ``basket_id`` and sorted distinct ``items``.

    Other columns of ``df`` are kept. Lines without an id and at least one token are dropped.
    """
    tok = _tokens(F.col(line_col))
    return (df.withColumn("_tok", tok)
            .filter(F.col("_tok")[0].rlike(r"^[0-9]+$") & (F.size("_tok") >= 2))
            .withColumn("basket_id", F.expr("try_cast(_tok[0] AS BIGINT)"))
            .filter(F.col("basket_id").isNotNull())
            .withColumn("items", F.array_sort(F.array_distinct(
                F.slice("_tok", 2, F.size("_tok") - 1))))
            .drop("_tok", line_col))


def read_basket_text(basket_log: DataFrame) -> DataFrame:
    """Baskets of the merged package logs: ``line_no, log, basket_id, items``."""
    return parse_basket_lines(basket_log.select("line_no", "log", "line"))


def basket_text_lines(baskets: DataFrame) -> DataFrame:
    """Render baskets as ``basket_id item item ...`` lines (items never hold white space)."""
    return baskets.select(
        "line_no",
        F.concat_ws(" ", F.col("basket_id").cast("string"), F.array_join("items", " ")).alias("line"))


def write_basket_text(baskets: DataFrame, path: str) -> None:
    """Write baskets as a text folder, one ``id item item ...`` line per basket."""
    basket_text_lines(baskets).select("line").write.mode("errorifexists").text(path)


def read_basket_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by :func:`write_basket_text` back into ``basket_id, items``."""
    return parse_basket_lines(spark.read.text(path).withColumnRenamed("value", "line"))


def _csv_field(x: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(x, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(x.contains(",") | x.contains('"'), quoted).otherwise(x)


def basket_csv_lines(baskets: DataFrame) -> DataFrame:
    """Render baskets as ragged CSV lines, id first, quoting items that hold ',' or '"'."""
    return baskets.select(
        "line_no",
        F.concat_ws(",", F.col("basket_id").cast("string"),
                    F.array_join(F.transform("items", _csv_field), ",")).alias("csv_line"))


def write_basket_csv(baskets: DataFrame, path: str) -> None:
    """Write baskets as a headerless ragged CSV text folder."""
    basket_csv_lines(baskets).select("csv_line").write.mode("errorifexists").text(path)


# One CSV field after its leading comma: quoted with doubled inner quotes, or a bare run.
CSV_FIELD_PATTERN = r',("(?:[^"]|"")*"|[^,"]*)'


def _unquote(field: Column) -> Column:
    inner = F.replace(F.regexp_replace(field, r'^"|"$', ""), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), inner).otherwise(field)


def parse_csv_fields(line: Column) -> Column:
    """Split a CSV line at unquoted commas and unquote the fields."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN), 1)
    return F.transform(raw, _unquote)


def read_basket_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by :func:`write_basket_csv` back into ``basket_id, items``."""
    return (spark.read.text(path)
            .select(parse_csv_fields(F.col("value")).alias("_f"))
            .select(F.col("_f")[0].cast("bigint").alias("basket_id"),
                    F.slice("_f", 2, F.size("_f") - 1).alias("items")))
