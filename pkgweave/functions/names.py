"""Column expressions for package identity.

A package is identified by ``(system, key)``. Pip names are case-insensitive and treat ``_``
and ``-`` alike, so their key is the lower-cased name with every ``_`` turned into ``-``;
apt names are used as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pip_key(name: Column) -> Column:
    """Pip normalisation: lower case, every '_' replaced by '-'."""
    return F.translate(F.lower(name), "_", "-")


def package_key(system: Column, name: Column) -> Column:
    """Identity key of a package name within its system."""
    return F.when(system == F.lit("pip"), pip_key(name)).otherwise(name)


def key_column(df: DataFrame, system: str, name: str, key: str = "key") -> Column:
    """The column ``key`` if ``df`` has it already, or the key made from its system and name."""
    return F.col(key) if key in df.columns else package_key(F.col(system), F.col(name))


def strip_extras(name: Column) -> Column:
    """Drop a trailing ``[extras]`` suffix from a requirement name (``a[b,c]`` -> ``a``)."""
    return F.regexp_replace(name, r"\[[^\]]*\]$", "")


def split_token(token: Column) -> tuple[Column, Column]:
    """Split an item token ``<system>_<name>`` at its first '_' into system and name."""
    return (F.substring_index(token, "_", 1),
            F.regexp_extract(token, r"^[^_]*_(.*)$", 1))
