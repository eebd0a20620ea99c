"""Registry records and canonical package spellings.

Registry fetches are reduced to one record per package key: whether the registry knows the
package, its canonical spelling there and whether any release carries a file. This replaces
one HTTP lookup per package with a join against a snapshot of fetched documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.names import package_key, pip_key


def canonical_packages(packages: DataFrame) -> DataFrame:
    """One row per ``(system, key)`` with the distinct spellings that map to it."""
    return (packages.select("system", package_key(F.col("system"), F.col("name")).alias("key"), "name")
            .groupBy("system", "key")
            .agg(F.array_sort(F.collect_set("name")).alias("names")))


def registry_records(registry_docs: DataFrame) -> DataFrame:
    """One record per registry key from the latest usable fetch: ``key, found, name, has_release``."""
    return released_versions(registry_docs).select(
        "key", "found", "name", (F.size("versions") > 0).alias("has_release"))


def released_versions(registry_docs: DataFrame) -> DataFrame:
    """Registry records with the versions that have a file: ``key, found, name, versions``.

    A fetch is usable when it is a 404, or a 200 whose body is a JSON object with a string
    ``info.name``. Truncated bodies, 502s and missing bodies are ignored. At equal fetch
    times a 200 wins over a 404.
    """
    doc = F.try_parse_json(F.col("body"))
    info_name = F.try_variant_get(doc, "$.info.name", "variant")
    is_ok = ((F.col("status") == 200) & doc.isNotNull()
             & (F.schema_of_variant(info_name) == F.lit("STRING")))
    releases = F.try_variant_get(doc, "$.releases", "map<string, array<variant>>")
    parsed = registry_docs.select(
        pip_key(F.col("name")).alias("key"), "fetched_at", "status",
        is_ok.alias("ok"),
        F.try_variant_get(doc, "$.info.name", "string").alias("reg_name"),
        F.coalesce(F.map_keys(F.map_filter(releases, lambda _, files: F.size(files) > 0)),
                   F.array().cast("array<string>")).alias("versions"))
    usable = parsed.filter((F.col("status") == 404) | F.col("ok"))
    order = F.struct("fetched_at", F.col("ok"), F.coalesce(F.col("reg_name"), F.lit("")),
                     F.size("versions") > 0, F.array_sort("versions"))
    best = (usable.groupBy("key")
            .agg(F.max_by(F.struct("ok", "reg_name", "versions"), order).alias("r")))
    return best.select(
        "key", F.col("r.ok").alias("found"),
        F.when(F.col("r.ok"), F.col("r.reg_name")).alias("name"),
        F.when(F.col("r.ok"), F.col("r.versions")).otherwise(F.array().cast("array<string>"))
        .alias("versions"))


def registered(records: DataFrame) -> DataFrame:
    """Keys whose registry record is found and has a release file: ``key, name``."""
    return records.filter(F.col("found") & F.col("has_release")).select("key", "name")
