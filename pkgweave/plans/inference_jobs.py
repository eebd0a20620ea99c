"""Inference queries: from project sources, the package graph and the registry to
Dockerfiles, install commands, requirements lists and metadata, for all projects at once."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import pip_key, strip_extras
from ..functions.systems import keyed_graph
from ..operators import graph, mining, paths
from ..operators import pysource as ps
from ..operators import render
from ..operators import resolve as rs
from ..operators.images import shared_images
from ..operators.similarity import similar_sets
from ..operators.spelling import near_names
from ..sources import registry as reg
from ..session import cut, stored, work_dir
from ..sources.tables import read_table
from . import corpus_jobs, graph_jobs

FORMATS = ("dockerfile", "install-commands", "metadata")

# Reference answer in DuckDB SQL for the file selection, used by the tests.
READ_SOURCES_SQL = """
SELECT DISTINCT s.project_id, s.path, s.content
FROM sources s JOIN projects p USING (project_id)
WHERE s.content IS NOT NULL
  AND (p.layout = 'file' OR (p.layout = 'dir' AND NOT contains(s.path, '/') AND ends_with(s.path, '.py')))
"""


class Inference:
    """The inference stages over one folder of tables.

    ``tables`` stand in for tables of that folder, and ``projects`` for the projects to infer.
    ``systems`` are the rules of the package systems, if other than pip's and apt's own.
    """

    def __init__(self, spark: SparkSession, root: str, only: str | None = None,
                 projects: DataFrame | None = None, static: dict | None = None,
                 tables: dict[str, DataFrame] | None = None, systems: DataFrame | None = None):
        if only not in (None, "deps", "assoc"):
            raise ValueError(f"only must be None, 'deps' or 'assoc', not {only!r}")
        self.spark = spark
        self.root = root
        self.only = only
        self._tables = dict(tables or {}, **({} if projects is None else {"projects": projects}))
        self.systems = systems
        self._static = static or {}

    def table(self, name: str) -> DataFrame:
        return self._tables[name] if name in self._tables else read_table(self.spark, self.root, name)

    @cached_property
    def graph_tables(self) -> dict[str, DataFrame]:
        tables = {name: self.table(name) for name in graph_jobs.GRAPH_TABLES}
        return tables if self.systems is None else keyed_graph(tables, self.systems)

    @cached_property
    def projects(self) -> DataFrame:
        return self.table("projects")

    @cached_property
    def files(self) -> DataFrame:
        return ps.read_sources(self.projects, self.table("sources"))

    @cached_property
    def stdlib(self) -> frozenset:
        return ps.stdlib_names(self.table("stdlib_modules"))

    @cached_property
    def parsed(self) -> DataFrame:
        # Parsed once: imports, calls, resources and health all read this table.
        return cut(ps.parse_files(self.files, self.stdlib))

    @cached_property
    def imports(self) -> DataFrame:
        return ps.python_imports(self.parsed)

    @cached_property
    def calls(self) -> DataFrame:
        return ps.python_calls(self.parsed)

    @cached_property
    def resources(self) -> DataFrame:
        return ps.imported_resources(self.imports, self.table("stdlib_modules"))

    @cached_property
    def candidates(self) -> DataFrame:
        return rs.candidate_packages(self.resources, self.graph_tables["provides"], self.graph_tables["packages"])

    @cached_property
    def records(self) -> DataFrame:
        return self._static.get("records") or cut(reg.registry_records(self.table("registry_docs")))

    @cached_property
    def valid(self) -> DataFrame:
        return self._static.get("valid") or cut(graph_jobs.validate(
            graph.named_packages(**self.graph_tables), self.records, self.systems))

    @cached_property
    def edges(self) -> DataFrame:
        t = self.graph_tables
        return self._static.get("edges") or cut(
            graph.dependency_edges(t["requires"], t["provides"], t["associations"], self.only))

    @cached_property
    def direct(self) -> DataFrame:
        return cut(rs.direct_dependencies(self.resources, self.candidates, self.valid,
                                          reg.registered(self.records)))

    @cached_property
    def transitive(self) -> DataFrame:
        return rs.transitive_dependencies(self.direct, self.edges, self.valid)

    @cached_property
    def reach(self) -> DataFrame:
        if "reach" in self._static:
            return self._static["reach"]
        return stored(graph.reach_sizes(self.index))

    @cached_property
    def index(self) -> graph.IndexedGraph:
        return self._static.get("index") or graph.IndexedGraph(self.edges)

    @cached_property
    def packages(self) -> rs.ProjectPackages:
        return rs.ProjectPackages.search(self.direct, self.index, self.valid)

    @cached_property
    def sized(self) -> rs.ProjectPackages:
        return self.packages.each(lambda df: rs.with_reach(df, self.reach))

    @cached_property
    def ordered(self) -> DataFrame:
        fields = ["reach_size", "system", "key", "name"]
        return (self.sized.lists(*fields).select("project_id", F.posexplode("packages").alias("place", "p"))
                .select("project_id", (F.col("place") + 1).alias("step"), "p.system", "p.key", "p.name", "p.reach_size"))

    @cached_property
    def steps(self) -> DataFrame:
        commands = self.sized.each(lambda df: render.with_commands(df, self.systems))
        installs = (commands.lists("reach_size", "system", "key", "command", "args")
                    .select("project_id", F.posexplode("packages").alias("place", "p"))
                    .select("project_id", (F.col("place") + 1).alias("step"), "p.command", "p.args").filter("command is not null"))
        return render.update_steps(self.packages.systems(), self.systems).unionByName(installs)

    @cached_property
    def step_lists(self) -> DataFrame:
        return render.step_lists(self.sized, self.systems)

    @cached_property
    def summary(self) -> DataFrame:
        return rs.inference_summary(self.projects, self.resources, self.direct, self.packages.lists("name", transitive=True))

    def output(self, fmt: str = "dockerfile", sep: str = ",") -> DataFrame:
        if fmt not in FORMATS:
            raise ValueError(f"format must be one of {FORMATS}, not {fmt!r}")
        if fmt == "dockerfile":
            out = render.render_dockerfiles(self.projects, self.step_lists) \
                .select("project_id", F.col("dockerfile").alias("output"))
        elif fmt == "install-commands":
            out = render.render_install_commands(self.projects, self.step_lists, sep) \
                .select("project_id", F.col("text").alias("output"))
        else:
            s = self.summary
            out = s.select("project_id", F.to_json(F.struct(*s.columns)).alias("output"))
        return out.select("project_id", F.lit(fmt).alias("format"), "output")


def read_sources(spark: SparkSession, root: str) -> DataFrame:
    """The Python files each project's inference reads."""
    return Inference(spark, root).files


def python_imports(spark: SparkSession, root: str) -> DataFrame:
    """Modules imported by each project file; files that do not parse are flagged."""
    return Inference(spark, root).imports


def imported_resources(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-standard modules each project imports."""
    return Inference(spark, root).resources


def python_calls(spark: SparkSession, root: str) -> DataFrame:
    """Distinct called names of each project file, aliases resolved."""
    return Inference(spark, root).calls


def project_parse_health(spark: SparkSession, root: str) -> DataFrame:
    """Per project: selected files, files that do not parse and their paths."""
    inf = Inference(spark, root)
    return ps.parse_health(inf.projects, inf.files, inf.imports)


def py2_import_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Imports read from the lines of files that do not parse as Python 3."""
    inf = Inference(spark, root)
    bad = inf.imports.filter(F.col("error") == "syntax").select("project_id", "path")
    return ps.line_imports(inf.files.join(bad, ["project_id", "path"]))


def candidate_packages(spark: SparkSession, root: str) -> DataFrame:
    """pip packages that may satisfy each imported resource."""
    return Inference(spark, root).candidates


def direct_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Installable packages satisfying each project's imports, registry fallback included."""
    return Inference(spark, root).direct


def transitive_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Installable packages reachable from each project's direct dependencies."""
    return Inference(spark, root).transitive


def install_order(spark: SparkSession, root: str) -> DataFrame:
    """Each project's packages numbered so dependencies install first."""
    return Inference(spark, root).ordered


def inference_summary(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per project: resources, direct and transitive dependencies."""
    return Inference(spark, root).summary


def install_steps(spark: SparkSession, root: str) -> DataFrame:
    """Install commands per project, with an apt index update before apt steps."""
    return Inference(spark, root).steps


def render_install_commands(spark: SparkSession, root: str, sep: str = ",") -> DataFrame:
    """Each project's install steps as one command string."""
    inf = Inference(spark, root)
    return render.render_install_commands(inf.projects, inf.step_lists, sep)


def render_dockerfiles(spark: SparkSession, root: str) -> DataFrame:
    """Each project's Dockerfile text."""
    inf = Inference(spark, root)
    return render.render_dockerfiles(inf.projects, inf.step_lists)


def render_requirements(spark: SparkSession, root: str) -> DataFrame:
    """Each project's pip requirements list in install order."""
    inf = Inference(spark, root)
    return render.render_requirements(inf.projects, inf.sized.lists("reach_size", "system", "key", "name"))


def infer_environments(spark: SparkSession, root: str, only: str | None = None,
                       fmt: str = "dockerfile") -> DataFrame:
    """Whole inference: one Dockerfile, command list or metadata document per project."""
    return Inference(spark, root, only).output(fmt)


def unknown_imports(spark: SparkSession, root: str) -> DataFrame:
    """Imported resources no installable package satisfies, by number of projects."""
    inf = Inference(spark, root)
    return rs.unknown_imports(inf.resources, inf.direct)


def install_waves(spark: SparkSession, root: str) -> DataFrame:
    """Which of a project's packages can be installed at the same time, in as few waves as possible."""
    inf = Inference(spark, root)
    columns = ["project_id", "system", "key", "name"]
    waves = paths.install_waves(inf.edges, inf.valid)
    return (inf.direct.select(*columns).unionByName(inf.transitive.select(*columns))
            .join(waves, ["system", "key"], "left").select(*columns, F.coalesce("wave", F.lit(1)).alias("wave")))


def unavoidable_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """For each package of a project, the packages through which every dependency path leads to it."""
    inf = Inference(spark, root)
    columns = ["project_id", "system", "key"]
    return paths.drags(inf.direct.select(*columns).unionByName(inf.transitive.select(*columns)),
                       paths.unavoidable(inf.direct, inf.edges))


def shared_base_images(spark: SparkSession, root: str) -> DataFrame:
    """A few sets of packages that, as base images, spare the projects as many installs as possible."""
    inf = Inference(spark, root, "deps")
    sets = inf.packages.each(lambda df: df.withColumn("package", F.concat_ws(":", "system", "key"))).lists("package").select(
        "project_id", F.col("packages.package").alias("packages"))
    return shared_images(sets, inf.projects.count())


def misspelt_packages(spark: SparkSession, root: str) -> DataFrame:
    """Package names in manifests and imports that don't exist, one slip away from one that does."""
    inf = Inference(spark, root)
    listed = cut(corpus_jobs.package_popularity(spark, root).filter("system = 'pip'").select("key", "n_files"))
    imported = cut(rs.unresolved_imports(inf.resources, inf.direct)
                   .select("project_id", pip_key(F.substring_index("resource", ".", 1)).alias("key"))
                   .groupBy("key").agg(F.count_distinct("project_id").alias("n_projects")))
    known = reg.registered(inf.records).select("key")
    suspects = listed.select("key").union(imported.select("key")).distinct().join(known, "key", "left_anti")

    def count(name: str):
        return F.coalesce(name, F.lit(0)).cast("long").alias(name)

    return (near_names(suspects, known).join(listed, "key", "left").join(imported, "key", "left")
            .join(listed.toDF("suggestion", "suggestion_files"), "suggestion", "left")
            .select("key", "suggestion", count("n_files"), count("n_projects"), count("suggestion_files")))


def registry_refresh(spark: SparkSession, root: str, split: str = "2026-07-01 00:00:00+00:00") -> DataFrame:
    """Projects whose Dockerfile the registry fetches since ``split`` have changed.

    ``added`` and ``removed`` name the packages that only the new or only the old one installs.
    """
    new = Inference(spark, root)
    docs = new.table("registry_docs")
    shared = {"edges": new.edges, "index": new.index, "reach": new.reach}
    new = Inference(spark, root, static=shared)
    old = Inference(spark, root, static=shared, tables={"registry_docs": docs.filter(
        F.col("fetched_at") < F.lit(split).cast("timestamp"))})
    old.resources = new.resources = cut(new.resources)  # imports don't depend on the registry

    def built(inf: Inference, text: str, packages: str) -> DataFrame:
        own = (inf.packages.each(lambda df: df.withColumn("package", F.concat_ws(":", "system", "key"))).lists("package")
               .select("project_id", F.col("packages.package").alias(packages)))
        return inf.output().select("project_id", F.col("output").alias(text)).join(own, "project_id", "left").withColumn(
            packages, F.coalesce(packages, F.array().cast("array<string>")))

    both = built(new, "dockerfile", "now").join(built(old, "before", "then"), "project_id")
    return both.filter("dockerfile <> before").select(
        "project_id", F.array_sort(F.array_except("now", "then")).alias("added"),
        F.array_sort(F.array_except("then", "now")).alias("removed"), "dockerfile")


def loose_match_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Direct dependencies that rest only on matches inside a name, such as ``yaml`` in ``yamllint``."""
    inf = Inference(spark, root)
    whole = rs.candidate_packages(inf.resources, inf.table("provides"), inf.table("packages"), boundary=True)
    strict = rs.direct_dependencies(inf.resources, whole, inf.valid, reg.registered(inf.records))
    return (inf.direct.join(strict, ["project_id", "system", "key"], "left_anti")
            .select("project_id", "system", "key", "name", "resolved_from"))


def project_similarity(spark: SparkSession, root: str, min_similarity: float = 0.3) -> DataFrame:
    """Pairs of projects that share much of what they import, as candidates for one environment."""
    return similar_sets(Inference(spark, root).resources, min_similarity)


def pinned_dockerfiles(spark: SparkSession, root: str) -> DataFrame:
    """Each project's Dockerfile with the versions that most crawled manifests pin.

    Versions of pip packages count only if the registry has a file for them.
    """
    inf = Inference(spark, root)
    released = reg.released_versions(inf.table("registry_docs")).select(
        F.lit("pip").alias("system"), "key", F.explode("versions").alias("version"))
    found = cut(corpus_jobs.Corpus(spark, root).version_pins)
    usable = found.filter("system = 'apt'").unionByName(
        found.join(released, ["system", "key", "version"], "left_semi"))
    pins = usable.groupBy("system", "key").agg(F.max_by("version", F.struct("n_files", "version")).alias("version"))
    return render.render_dockerfiles(inf.projects, render.step_lists(inf.sized.each(lambda df: render.pinned(df, pins))))


def crawl_to_environments(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each project's Dockerfile, inferred with package associations mined from the crawled manifests."""
    path = out_dir or work_dir(spark, "crawl-to-environments")
    rules = corpus_jobs.manifest_association_rules(spark, root, f"{path}/mined")
    mined = mining.one_to_one_edges(rules)
    for side in ("src", "dst"):
        mined = mined.withColumn(side, F.when(F.col(f"{side}_system") == "pip", strip_extras(F.col(side)))
                                 .otherwise(F.col(side)))
    mined.write.mode("errorifexists").parquet(f"{path}/associations")
    inf = Inference(spark, root, tables={"associations": spark.read.parquet(f"{path}/associations")})
    return render.render_dockerfiles(inf.projects, inf.step_lists)
