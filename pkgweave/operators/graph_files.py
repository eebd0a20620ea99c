"""The package graph as nodes and relationships, for loading into a property-graph database.

A node's id is a digest of what it stands for, so every run gives the same ids, and relationships
need no join to name their ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import graph

SCHEMA = "label string, id string, from_id string, to_id string, system string, name string, confidence double, lift double"
COLUMNS = [c.split()[0] for c in SCHEMA.split(", ")]


def _id(label: str, *parts: str | Column) -> Column:
    return F.sha2(F.to_json(F.array(F.lit(label), *(F.col(p).cast("string") if isinstance(p, str) else p for p in parts))), 256)


def _rows(df: DataFrame, label: str, **columns: Column) -> DataFrame:
    types = dict(c.split() for c in SCHEMA.split(", "))
    own = columns | {"label": F.lit(label)}
    return df.select(*(own.get(c, F.lit(None)).cast(types[c]).alias(c) for c in COLUMNS)).distinct()


def graph_rows(packages: DataFrame, requires: DataFrame, provides: DataFrame, associations: DataFrame) -> DataFrame:
    """One row per node (``id`` set) or relationship (``from_id`` and ``to_id`` set) of the package graph.

    Packages have versions, which provide resources or depend on them; an association is a node
    between two packages. A missing version is a version of its own.
    """
    def versions(df: DataFrame) -> DataFrame:
        return df.select("system", graph.key_column(df, "system", "package").alias("key"), "version", "resource")

    provided, required = versions(provides), versions(requires)
    both = provided.union(required)
    ends = [graph.key_column(associations, f"{end}_system", end, f"{end}_key").alias(f"{end}_key") for end in ("src", "dst")]
    pairs = associations.select("src_system", "dst_system", "confidence", "lift", *ends)
    package, resource = _id("package", "system", "key"), _id("resource", "resource")
    version = _id("version", "system", "key", "version")
    link = _id("association", "src_system", "src_key", "dst_system", "dst_key", "confidence", "lift")
    parts = [
        _rows(graph.named_packages(packages, requires, provides, associations), "package", id=package,
              system=F.col("system"), name=F.col("key")),
        _rows(both, "version", id=version, name=F.col("version")),
        _rows(both.filter(F.col("resource").isNotNull()), "resource", id=resource, name=F.col("resource")),
        _rows(pairs, "association", id=link, confidence=F.col("confidence"), lift=F.col("lift")),
        _rows(both, "version", from_id=package, to_id=version),
        _rows(provided.filter(F.col("resource").isNotNull()), "resource", from_id=version, to_id=resource),
        _rows(required.filter(F.col("resource").isNotNull()), "resource_dependency", from_id=version, to_id=resource),
        _rows(pairs, "association", from_id=_id("package", "src_system", "src_key"), to_id=link),
        _rows(pairs, "association", from_id=link, to_id=_id("package", "dst_system", "dst_key")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_graph(rows: DataFrame, path: str) -> None:
    """CSV files with a header, one folder for each label: ``nodes/label=...`` and ``relationships/label=...``."""
    is_node = F.col("id").isNotNull()
    for name, kept, columns in (("nodes", is_node, ["id", "system", "name", "confidence", "lift"]),
                                ("relationships", ~is_node, ["from_id", "to_id"])):
        (rows.filter(kept).select("label", *columns).write.mode("errorifexists").partitionBy("label")
         .option("header", True).option("escape", '"').csv(f"{path}/{name}"))
