"""Queries over the package graph tables and the registry snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.systems import default_rules
from ..operators import graph, graph_files
from ..session import cut, work_dir
from ..sources import registry as reg
from ..sources.tables import read_table

GRAPH_TABLES = ("packages", "requires", "provides", "associations")


def _key(system: str, name: str) -> str:
    return f"CASE WHEN {system} = 'pip' THEN replace(lower({name}), '_', '-') ELSE {name} END"


CANONICAL_PACKAGES_SQL = f"""
SELECT system, key, list_sort(list(DISTINCT name)) AS names
FROM (SELECT system, {_key('system', 'name')} AS key, name FROM packages)
GROUP BY system, key
"""

REGISTRY_RECORDS_SQL = """
WITH p AS (
  SELECT key, fetched_at, status, body,
         coalesce(status = 200 AND json_type(body) = 'OBJECT'
                  AND json_type(json_extract(body, '$.info.name')) = 'VARCHAR', false) AS ok
  FROM (SELECT replace(lower(name), '_', '-') AS key, fetched_at, status,
               CASE WHEN json_valid(body) THEN body END AS body FROM registry_docs)),
u AS (SELECT *, CASE WHEN ok THEN json_extract_string(body, '$.info.name') END AS reg_name,
             CASE WHEN ok THEN coalesce(list_bool_or(list_transform(
                    json_extract(body, '$.releases.*'), lambda v: json_array_length(v) > 0)), false)
                  ELSE false END AS rel
      FROM p WHERE status = 404 OR ok),
r AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, ok DESC,
                                   coalesce(reg_name, '') DESC, rel DESC) AS rn FROM u)
SELECT key, ok AS found, reg_name AS name, ok AND rel AS has_release FROM r WHERE rn = 1
"""

RESOURCE_EDGES_SQL = f"""
SELECT DISTINCT q.system AS src_system, {_key('q.system', 'q.package')} AS src_key,
       p.system AS dst_system, {_key('p.system', 'p.package')} AS dst_key
FROM requires q JOIN provides p ON q.resource = p.resource
"""

ASSOCIATION_GRAPH_EDGES_SQL = f"""
SELECT DISTINCT src_system, {_key('src_system', 'src')} AS src_key,
       dst_system, {_key('dst_system', 'dst')} AS dst_key
FROM associations
"""

DEPENDENCY_EDGES_SQL = f"""
SELECT src_system, src_key, dst_system, dst_key, bool_or(d) AS via_deps, bool_or(a) AS via_assoc
FROM (SELECT *, true AS d, false AS a FROM ({RESOURCE_EDGES_SQL})
      UNION ALL SELECT *, false, true FROM ({ASSOCIATION_GRAPH_EDGES_SQL}))
GROUP BY ALL
"""

STRONG_ASSOCIATIONS_SQL = f"""
WITH k AS (SELECT *, {_key('src_system', 'src')} AS src_key FROM (SELECT DISTINCT * FROM associations)),
s AS (SELECT src_system, src_key, avg(lift) AS m, coalesce(stddev_samp(lift), 0) AS sd
      FROM k GROUP BY ALL)
SELECT k.src_system, src, k.src_key, dst_system, dst, confidence, lift
FROM k JOIN s USING (src_system, src_key)
WHERE confidence >= 0.8 AND lift >= m + 3 * sd
"""

VALIDATE_PACKAGES_SQL = f"""
WITH c AS (
  SELECT system, {_key('system', 'name')} AS key FROM packages
  UNION SELECT system, {_key('system', 'package')} FROM requires
  UNION SELECT system, {_key('system', 'package')} FROM provides
  UNION SELECT src_system, {_key('src_system', 'src')} FROM associations
  UNION SELECT dst_system, {_key('dst_system', 'dst')} FROM associations),
r AS ({REGISTRY_RECORDS_SQL})
SELECT c.system, c.key, CASE WHEN c.system = 'apt' THEN c.key ELSE r.name END AS name
FROM c LEFT JOIN r ON c.system = 'pip' AND r.key = c.key
WHERE c.system = 'apt' OR (r.found AND r.has_release)
"""

REGISTRY_NAME_MISMATCHES_SQL = f"""
SELECT c.key, c.names AS graph_names, r.name AS registry_name
FROM ({CANONICAL_PACKAGES_SQL}) c JOIN ({REGISTRY_RECORDS_SQL}) r ON r.key = c.key
WHERE c.system = 'pip' AND r.found AND NOT list_contains(c.names, r.name)
"""

# Breadth-first closure: each round adds only pairs not reached before, so depths are shortest.
DEPENDENCY_CLOSURE_SQL = f"""
WITH RECURSIVE e AS ({DEPENDENCY_EDGES_SQL}),
v AS (SELECT src_system AS s, src_key AS k FROM e UNION SELECT dst_system, dst_key FROM e),
c(src_system, src_key, dst_system, dst_key, depth) USING KEY (src_system, src_key, dst_system, dst_key) AS (
  SELECT s, k, s, k, 0 FROM v
  UNION
  SELECT c.src_system, c.src_key, e.dst_system, e.dst_key, min(c.depth + 1)
  FROM c JOIN e ON c.dst_system = e.src_system AND c.dst_key = e.src_key
  WHERE NOT EXISTS (SELECT 1 FROM recurring.c r WHERE r.src_system = c.src_system
                    AND r.src_key = c.src_key AND r.dst_system = e.dst_system AND r.dst_key = e.dst_key)
  GROUP BY ALL)
SELECT src_system, src_key, dst_system, dst_key, CAST(depth AS INTEGER) AS depth FROM c
"""

REACH_SIZES_SQL = f"""
WITH c AS ({DEPENDENCY_CLOSURE_SQL}),
d AS (SELECT src_system, src_key, count(*) AS n_direct FROM ({DEPENDENCY_EDGES_SQL}) GROUP BY ALL)
SELECT c.src_system AS system, c.src_key AS key, count(*) AS reach_size,
       coalesce(any_value(d.n_direct), 0) AS n_direct
FROM c LEFT JOIN d USING (src_system, src_key) GROUP BY c.src_system, c.src_key
"""

REVERSE_DEPENDENTS_SQL = f"""
WITH c AS ({DEPENDENCY_CLOSURE_SQL}), e AS ({DEPENDENCY_EDGES_SQL}),
v AS (SELECT src_system AS system, src_key AS key FROM e UNION SELECT dst_system, dst_key FROM e),
r AS (SELECT dst_system AS system, dst_key AS key, count(*) AS n FROM c
      WHERE src_system <> dst_system OR src_key <> dst_key GROUP BY ALL),
d AS (SELECT dst_system AS system, dst_key AS key, count(*) AS n FROM e
      WHERE src_system <> dst_system OR src_key <> dst_key GROUP BY ALL)
SELECT v.system, v.key, coalesce(r.n, 0) AS n_dependents, coalesce(d.n, 0) AS n_direct_dependents
FROM v LEFT JOIN r USING (system, key) LEFT JOIN d USING (system, key)
"""

DEPENDENCY_CYCLES_SQL = f"""
WITH c AS ({DEPENDENCY_CLOSURE_SQL}), e AS ({DEPENDENCY_EDGES_SQL}),
m AS (SELECT a.src_system AS system, a.src_key AS key, min(a.dst_system || ':' || a.dst_key) AS component,
             count(*) AS size
      FROM c a JOIN c b ON a.src_system = b.dst_system AND a.src_key = b.dst_key
                       AND a.dst_system = b.src_system AND a.dst_key = b.src_key
      GROUP BY ALL)
SELECT system, key, component, size FROM m
WHERE size >= 2 OR EXISTS (SELECT 1 FROM e WHERE e.src_system = m.system AND e.src_key = m.key
                           AND e.dst_system = m.system AND e.dst_key = m.key)
"""


def canonical_packages(spark: SparkSession, root: str) -> DataFrame:
    """Identity key of every package and the spellings merged into it."""
    return reg.canonical_packages(read_table(spark, root, "packages"))


def registry_records(spark: SparkSession, root: str) -> DataFrame:
    """One registry record per package key from the latest usable fetch."""
    return reg.registry_records(read_table(spark, root, "registry_docs"))


def resource_edges(spark: SparkSession, root: str) -> DataFrame:
    """Package-to-package dependencies through required and provided resources."""
    return graph.resource_edges(read_table(spark, root, "requires"),
                                read_table(spark, root, "provides"))


def graph_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables that describe the package graph, by name."""
    return {name: read_table(spark, root, name) for name in GRAPH_TABLES}


def edges(spark: SparkSession, root: str, only: str | None = None) -> DataFrame:
    """The dependency edges the traversal follows (see :func:`graph.dependency_edges`)."""
    t = graph_tables(spark, root)
    return graph.dependency_edges(t["requires"], t["provides"], t["associations"], only)


def dependency_edges(spark: SparkSession, root: str, only: str | None = None) -> DataFrame:
    """Resource edges, association edges or their union, with the kinds that give each."""
    return edges(spark, root, only)


def strong_associations(spark: SparkSession, root: str, min_confidence: float = 0.8,
                        sigmas: float = 3.0) -> DataFrame:
    """Confident association edges whose lift stands out among their source's edges."""
    return graph.strong_associations(read_table(spark, root, "associations"),
                                     min_confidence, sigmas)


def validate(named: DataFrame, records: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Installable packages among ``named``: ``system, key, name``.

    Where the system's rule asks for it, a package must be registered and has its name there; any
    other is named after its key. Systems without a rule have no installable packages.
    """
    rules = rules or default_rules(named.sparkSession)
    ok = reg.registered(records).withColumnRenamed("name", "reg_name")
    return (named.join(rules.select("system", "registered"), "system").join(ok, "key", "left")
            .filter(~F.col("registered") | F.col("reg_name").isNotNull())
            .select("system", "key", F.when(F.col("registered"), F.col("reg_name")).otherwise(F.col("key")).alias("name")))


def validate_packages(spark: SparkSession, root: str) -> DataFrame:
    """Packages that can be installed, pip ones under the registry's spelling."""
    return validate(graph.named_packages(**graph_tables(spark, root)), registry_records(spark, root))


def registry_name_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Pip packages whose registry spelling is none of the spellings the graph uses."""
    canon = canonical_packages(spark, root).filter(F.col("system") == "pip")
    rec = registry_records(spark, root).filter(F.col("found"))
    return (canon.join(rec, "key")
            .filter(~F.array_contains(F.col("names"), F.col("name")))
            .select("key", F.col("names").alias("graph_names"), F.col("name").alias("registry_name")))


def graph_load_files(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Node and relationship files of the package graph for a graph database, and their rows."""
    path = out_dir or work_dir(spark, "graph-files")
    rows = cut(graph_files.graph_rows(**graph_tables(spark, root)))
    graph_files.write_graph(rows, path)
    return rows


def dependency_closure(spark: SparkSession, root: str) -> DataFrame:
    """All reachable package pairs with their shortest distance."""
    return graph.closure(edges(spark, root))


def dependency_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Packages on dependency cycles, grouped into their components."""
    return graph.cycles(edges(spark, root))


def reach_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Per package, how many packages an install pulls in, counting itself."""
    return graph.reach_sizes(edges(spark, root))


def reverse_dependents(spark: SparkSession, root: str) -> DataFrame:
    """Per package, how many other packages depend on it directly or indirectly."""
    return graph.reverse_dependents(edges(spark, root))


def approx_reach_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Estimated reach per package from propagated HyperLogLog sketches."""
    return graph.approx_reach_sizes(edges(spark, root))
