"""Dependency resolution for many projects at once.

Imports become candidate packages through a *prefix join*: a provided resource ``r`` matches
an import ``i`` when ``r`` is a string prefix of ``i``. Rather than a nested-loop join on
``startswith``, every distinct import is exploded into its prefixes and equi-joined with the
provided resources, so the join is a hash or sort-merge join whose input grows with the total
import length. Candidates are resolved once per distinct import and joined back to projects.

The transitive closure is one search for all projects together; packages that fail validation are
followed but not reported.

Most projects reach the graph's hub, and with it everything below. Where no distances are asked for,
:class:`ProjectPackages` holds that part once and searches only for what else each project needs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.names import key_column, pip_key
from ..functions.ranking import global_rank
from ..session import stored
from . import graph, packed

MAX_DEPTH = 1000


def candidate_packages(resources: DataFrame, provides: DataFrame, packages: DataFrame,
                       system: str = "pip", boundary: bool = False) -> DataFrame:
    """Packages that may satisfy each import: ``resource, system, key, via``.

    With ``boundary`` a provided resource matches only whole dotted parts of an import: ``yaml``
    matches ``yaml.nodes``, but no longer ``yamllint``.
    """
    imports = resources.select("resource").distinct()
    prefixes = imports.select(
        "resource",
        F.explode(F.transform(F.sequence(F.lit(1), F.length("resource")),
                              lambda k: F.substring("resource", 1, k))).alias("prefix")) \
        .filter(F.length("resource") > 0)
    if boundary:
        prefixes = prefixes.filter(F.concat("resource", F.lit(".")).startswith(F.concat("prefix", F.lit("."))))
    offered = (provides.filter(F.col("system") == system)
               .select(F.col("resource").alias("prefix"), "system",
                       key_column(provides, "system", "package").alias("key")).distinct())
    by_prefix = prefixes.join(offered, "prefix").select("resource", "system", "key",
                                                        F.lit("provides").alias("via"))
    named = (packages.filter(F.col("system") == system)
             .select(F.col("name").alias("resource"), "system",
                     key_column(packages, "system", "name").alias("key")).distinct())
    by_name = imports.join(named, "resource").select("resource", "system", "key",
                                                     F.lit("name").alias("via"))
    return by_prefix.unionByName(by_name).distinct()


def direct_dependencies(resources: DataFrame, candidates: DataFrame, valid: DataFrame,
                        registered: DataFrame) -> DataFrame:
    """Installable packages per project: ``project_id, system, key, name, via, resolved_from``.

    ``valid`` is ``system, key, name`` of installable packages; ``registered`` is ``key, name``
    of registered pip keys, used as a fallback for imports no graph candidate is named after.
    """
    cand = candidates.select("resource", "system", "key").distinct().join(valid, ["system", "key"])
    graph = resources.join(cand, "resource").select("project_id", "resource", "system", "key", "name",
                                                    F.lit("graph").alias("via"))
    graph_keys = graph.select("project_id", F.col("key").alias("canon")).distinct()
    wanted = resources.withColumn("canon", pip_key(F.col("resource")))
    missing = wanted.join(graph_keys, ["project_id", "canon"], "left_anti")
    fallback = (missing.join(registered.select(F.col("key").alias("canon"), "name"), "canon")
                .select("project_id", "resource", F.lit("pip").alias("system"),
                        F.col("canon").alias("key"), "name", F.lit("registry").alias("via")))
    both = graph.unionByName(fallback)
    return (both.groupBy("project_id", "system", "key")
            .agg(F.min("via").alias("via"),
                 F.min_by("name", "via").alias("name"),
                 F.array_sort(F.collect_set("resource")).alias("resolved_from"))
            .select("project_id", "system", "key", "name", "via", "resolved_from"))


def transitive_dependencies(direct: DataFrame, edges: DataFrame, valid: DataFrame,
                            max_depth: int = MAX_DEPTH) -> DataFrame:
    """Packages reachable from each project's direct dependencies: ``project_id, system, key,
    name, depth`` (direct dependencies and packages failing validation are not reported)."""
    g = graph.IndexedGraph(edges)
    projects = stored(global_rank(direct.select("project_id").distinct(), [F.col("project_id")], "no")
                      .withColumn("no", F.col("no").cast("long")))
    starts = direct.join(g.ids, ["system", "key"]).join(projects, "project_id").select("no", "vid")
    sets = packed.first_reached(starts, g.links, max_depth, "dependency traversal")
    names = stored(g.ids.join(valid, ["system", "key"]).select("vid", "system", "key", "name"))
    return (packed.unpacked(sets.filter("depth > 0").join(names, "vid")).join(projects, "no")
            .select("project_id", "system", "key", "name", "depth"))


class ProjectPackages:
    """Each project's direct and transitive packages, with those that many projects share held once.

    ``own`` has ``project_id, direct, system, key, name`` and ``shared`` has ``vid, system, key, name``.
    The projects in ``users`` also have all that is shared, except what ``taken`` lists: those ids are
    direct dependencies and stand among their own. Lists of whole projects are put together row by row.
    """

    def __init__(self, own: DataFrame, shared: DataFrame, users: DataFrame):
        self.own, self.shared, self.users = own, shared, users

    @classmethod
    def search(cls, direct: DataFrame, g: graph.IndexedGraph, valid: DataFrame) -> ProjectPackages:
        projects = stored(global_rank(direct.select("project_id").distinct(), [F.col("project_id")], "no")
                          .withColumn("no", F.col("no").cast("long")))
        sided = g.ids.join(g.sides, "vid")
        starts = stored(direct.join(sided, ["system", "key"]).join(projects, "project_id")
                        .select("project_id", "no", "vid", "above", "below"))
        users = stored(starts.groupBy("project_id").agg(
            F.max("above").alias("above"), F.collect_list(F.when(F.col("below"), F.col("vid"))).alias("taken")))
        ahead = starts.drop("above").join(users.select("project_id", "above"), "project_id").filter("not (above and below)")
        sets = packed.reached(ahead.select("no", F.when(F.col("above"), F.col("vid")).otherwise(-F.col("vid")).alias("vid")),
                              g.outer_links, MAX_DEPTH, "dependency traversal")
        named = stored(sided.join(valid, ["system", "key"]).select("vid", "below", "system", "key", "name"))
        found = (packed.unpacked(sets.withColumn("vid", F.abs("vid")).join(named.drop("below"), "vid")).join(projects, "no")
                 .join(direct.select("project_id", "system", "key"), ["project_id", "system", "key"], "left_anti"))
        columns = ["project_id", "direct", "system", "key", "name"]
        own = stored(direct.withColumn("direct", F.lit(True)).select(*columns)
                     .union(found.withColumn("direct", F.lit(False)).select(*columns)))
        return cls(own, named.filter("below").drop("below"), users.filter("above").drop("above"))

    def each(self, change: Callable[[DataFrame], DataFrame]) -> ProjectPackages:
        """The same packages after ``change``, which looks at each package alone."""
        return ProjectPackages(change(self.own), change(self.shared), self.users)

    def systems(self) -> DataFrame:
        """``project_id, system``: the package systems of each project."""
        return (self.own.select("project_id", "system").distinct()
                .union(self.users.select("project_id").crossJoin(self.shared.select("system").distinct())).distinct())

    def lists(self, *fields: str, transitive: bool = False) -> DataFrame:
        """``project_id, packages``: one row for each project, its packages sorted by ``fields``.

        With ``transitive``, direct dependencies are left out.
        """
        own = self.own.filter(~F.col("direct")) if transitive else self.own
        own = own.groupBy("project_id").agg(
            F.collect_list(F.struct(*fields, F.lit(None).cast("long").alias("vid"))).alias("own"))
        shared = self.shared.agg(F.sort_array(F.collect_list(F.struct(*fields, "vid"))).alias("shared"))
        rows = own.join(self.users, "project_id", "full")
        # Rows are small but give long lists, so they are dealt out first.
        parts = int(own.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        none = F.slice("shared", 1, 0)
        rest = F.when(F.col("taken").isNull(), none).otherwise(
            F.filter("shared", lambda p: ~F.array_contains("taken", p["vid"])))
        return rows.repartition(parts, "project_id").crossJoin(F.broadcast(shared)).select(
            "project_id", F.sort_array(F.concat(rest, F.coalesce("own", none))).alias("packages"))


def with_reach(packages: DataFrame, reach: DataFrame) -> DataFrame:
    """``packages`` with their ``reach_size``; those without edges reach only themselves."""
    return packages.join(reach.select("system", "key", "reach_size"), ["system", "key"], "left") \
        .withColumn("reach_size", F.coalesce("reach_size", F.lit(1)).cast("bigint"))


def install_order(direct: DataFrame, transitive: DataFrame, reach: DataFrame) -> DataFrame:
    """Per project, packages numbered so dependencies come first: by reach size, system, key."""
    pkgs = (direct.select("project_id", "system", "key", "name")
            .unionByName(transitive.select("project_id", "system", "key", "name")))
    sized = with_reach(pkgs, reach)
    w = Window.partitionBy("project_id").orderBy("reach_size", "system", "key")
    return sized.select("project_id", F.row_number().over(w).cast("int").alias("step"),
                        "system", "key", "name", "reach_size")


def inference_summary(projects: DataFrame, resources: DataFrame, direct: DataFrame,
                      transitive: DataFrame) -> DataFrame:
    """One row per project with its resources, direct and transitive dependency names.

    ``transitive`` has a row for each package, or one for each project with its ``packages`` by name.
    """
    empty = F.array().cast("array<string>")
    res = resources.groupBy("project_id").agg(F.array_sort(F.collect_set("resource")).alias("resources"))
    d = direct.groupBy("project_id").agg(
        F.array_sort(F.collect_list("name")).alias("direct"),
        F.collect_list(F.when(F.col("via") == "graph", F.col("name"))).alias("_graph_names"))
    t = (transitive.select("project_id", F.col("packages.name").alias("transitive")) if "packages" in transitive.columns else
         transitive.groupBy("project_id").agg(F.array_sort(F.collect_list("name")).alias("transitive")))
    joined = (projects.select("project_id").join(res, "project_id", "left")
              .join(d, "project_id", "left").hint("shuffle_hash").join(t, "project_id", "left")
              .select("project_id",
                      F.coalesce("resources", empty).alias("resources"),
                      F.coalesce("direct", empty).alias("direct"),
                      F.coalesce("transitive", empty).alias("transitive"),
                      F.coalesce("_graph_names", empty).alias("_graph_names")))
    return joined.select(
        "project_id",
        F.size("resources").alias("n_resources"), F.size("direct").alias("n_direct"),
        F.size("transitive").alias("n_transitive"),
        F.size(F.filter("_graph_names", lambda n: ~F.array_contains(F.col("resources"), n)))
        .alias("n_resolutions"),
        "resources", "direct", "transitive")


def unresolved_imports(resources: DataFrame, direct: DataFrame) -> DataFrame:
    """``project_id, resource`` of the imports that no installable package satisfies."""
    resolved = direct.select("project_id", F.explode("resolved_from").alias("resource")).distinct()
    return resources.join(resolved, ["project_id", "resource"], "left_anti")


def unknown_imports(resources: DataFrame, direct: DataFrame) -> DataFrame:
    """Imports no installable package satisfies, with the number of projects affected."""
    return (unresolved_imports(resources, direct)
            .groupBy("resource").agg(F.count(F.lit(1)).alias("n_projects"))
            .select("resource", F.col("n_projects").cast("bigint")))
