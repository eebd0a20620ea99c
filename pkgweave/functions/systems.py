"""Rules of package systems, as rows of a table.

Each row says how a system's names become keys, whether a package must be registered, and which
commands install it. Jobs join their rows with this table, so that a further system needs a row
and no code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = ("system string, lower_case boolean, dashes boolean, registered boolean, install string, "
          "update string, pin string")
#: Keys in lower case, '_' turned into '-', looked up in the registry; commands; sign before a version.
DEFAULT_RULES = [
    ("pip", True, True, True, "pip install", None, "=="),
    ("apt", False, False, False, "apt-get install -y", "apt-get update", "="),
]


def default_rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(DEFAULT_RULES, SCHEMA)


def _by_rule(name: Column, lower_case: Column, dashes: Column) -> Column:
    cased = F.when(lower_case, F.lower(name)).otherwise(name)
    return F.when(dashes, F.translate(cased, "_", "-")).otherwise(cased)


def with_keys(df: DataFrame, rules: DataFrame, **names: tuple[str, str]) -> DataFrame:
    """``df`` plus one key column for each ``key=(system column, name column)``.

    Rows of systems without a rule are left out.
    """
    for key, (system, name) in names.items():
        own = rules.select(F.col("system").alias("_system"), F.col("lower_case").alias("_lower"), F.col("dashes").alias("_dashes"))
        df = (df.join(own, F.col(system) == F.col("_system"))
              .withColumn(key, _by_rule(F.col(name), F.col("_lower"), F.col("_dashes"))).drop("_system", "_lower", "_dashes"))
    return df


def keyed_graph(tables: dict[str, DataFrame], rules: DataFrame) -> dict[str, DataFrame]:
    """The tables of the package graph with the keys that the rules give."""
    keys = {"packages": {"key": ("system", "name")}, "requires": {"key": ("system", "package")},
            "provides": {"key": ("system", "package")},
            "associations": {"src_key": ("src_system", "src"), "dst_key": ("dst_system", "dst")}}
    return {name: with_keys(table, rules, **keys[name]) for name, table in tables.items()}
