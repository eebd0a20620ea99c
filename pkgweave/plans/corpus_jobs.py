"""Queries over the crawl: catalog, snapshot, extraction, baskets and corpus statistics.

:class:`Corpus` wires the extraction stages for one folder of tables; each query function
builds one and returns the DataFrame it needs. Stages are lazy, so a query only runs the
stages it uses, and Catalyst prunes the columns each stage reads.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import versions
from ..functions.names import package_key, pip_key, split_token, strip_extras
from ..functions.shell import cut_at_version
from ..operators import dockerfile as dk
from ..operators import frontier, mining, sequences
from ..operators import requirements as rq
from ..session import cut, work_dir
from ..sources import manifests as mf
from ..sources import registry as reg
from ..sources.tables import read_table
from . import mining_jobs


# Reference answers in DuckDB SQL for the snapshot-level queries, used by the tests.
MANIFEST_CATALOG_SQL = r"""
WITH r AS (
  SELECT line_no, kind,
         'https://raw.codehost.test/' || repo || '/' || string_split(ref, '/')[-1] || '/'
           || regexp_replace(path, '^\s+|\s+$', '', 'g') AS url
  FROM manifest_index WHERE repo IS NOT NULL AND ref IS NOT NULL AND path IS NOT NULL)
SELECT line_no, kind, url, regexp_extract(url, '^(.*)/[^/]*$', 1) AS remote_dir,
       string_split(url, '/')[-1] AS fname, min(line_no) OVER (PARTITION BY url) AS dup_of
FROM r
"""

MANIFEST_SNAPSHOT_SQL = r"""
WITH f AS (SELECT DISTINCT * FROM manifests),
c AS (SELECT url, count(DISTINCT fetch_id) AS n_fetches FROM f GROUP BY url),
l AS (SELECT *, try(decode(content)) AS dec FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM f) WHERE rn = 1)
SELECT l.url, repo, kind, dir_no, fetched_at, status,
       CASE WHEN status = 200 AND content IS NOT NULL AND dec IS NOT NULL
            THEN replace(regexp_replace(dec, '^' || chr(65279), ''), chr(13) || chr(10), chr(10)) END AS text,
       CASE WHEN status <> 200 THEN 'http_' || status WHEN content IS NULL THEN 'no_content'
            WHEN dec IS NULL THEN 'invalid_utf8' END AS error,
       n_fetches
FROM l JOIN c USING (url)
"""

CRAWL_COVERAGE_SQL = f"""
WITH cat AS ({MANIFEST_CATALOG_SQL}),
g AS (SELECT url, arg_min(kind, line_no) AS kind, count(*) AS n_listings FROM cat GROUP BY url),
s AS ({MANIFEST_SNAPSHOT_SQL})
SELECT g.url, g.kind, g.n_listings, coalesce(s.n_fetches, 0) AS n_fetches,
       s.fetched_at AS last_fetched_at,
       CASE WHEN s.url IS NULL THEN 'not_fetched' ELSE s.error END AS error
FROM g LEFT JOIN s ON s.url = g.url
"""

DUPLICATE_MANIFESTS_SQL = f"""
SELECT min(url) AS rep_url, kind, count(*) AS n_files, count(DISTINCT repo) AS n_repos,
       list_sort(list(url)) AS urls
FROM ({MANIFEST_SNAPSHOT_SQL}) WHERE error IS NULL
GROUP BY kind, text HAVING count(*) >= 2
"""


class Corpus:
    """The extraction stages over the manifest tables of one folder."""

    def __init__(self, spark: SparkSession, root: str,
                 apt_prefixes=dk.DEFAULT_APT_PREFIXES, pip_prefixes=dk.DEFAULT_PIP_PREFIXES,
                 fetches: DataFrame | None = None):
        self._fetches = fetches
        self.spark = spark
        self.root = root
        self.apt_prefixes = apt_prefixes
        self.pip_prefixes = pip_prefixes

    @cached_property
    def manifests(self) -> DataFrame:
        return self._fetches or read_table(self.spark, self.root, "manifests")

    @cached_property
    def snapshot(self) -> DataFrame:
        return mf.manifest_snapshot(self.manifests)

    @cached_property
    def current(self) -> DataFrame:
        return self.snapshot.filter(F.col("error").isNull())

    @cached_property
    def dockerfiles(self) -> DataFrame:
        return mf.current_files(self.manifests, "Dockerfile")

    @cached_property
    def requirement_files(self) -> DataFrame:
        return mf.current_files(self.manifests, "Requirements")

    @cached_property
    def instructions(self) -> DataFrame:
        # Split once: bindings and commands both read the instructions.
        return cut(dk.instructions(self.dockerfiles))

    @cached_property
    def bindings(self) -> DataFrame:
        return dk.env_bindings(self.instructions)

    @cached_property
    def commands(self) -> DataFrame:
        return dk.run_commands(self.instructions)

    @cached_property
    def expanded(self) -> DataFrame:
        return cut(dk.expand_variables(self.commands, self.bindings))

    @cached_property
    def apt(self) -> DataFrame:
        return dk.apt_mentions(self.expanded, self.apt_prefixes)

    @cached_property
    def pip(self) -> DataFrame:
        return dk.pip_mentions(self.expanded, self.pip_prefixes)

    @cached_property
    def requirement_mentions(self) -> DataFrame:
        return cut(rq.requirement_mentions(self.requirement_files))

    @cached_property
    def include_edges(self) -> DataFrame:
        return rq.include_edges(self.requirement_mentions)

    @cached_property
    def roots(self) -> DataFrame:
        return self.requirement_files.filter(F.col("dir_no").isNotNull()).select("url", "dir_no")

    @cached_property
    def reached(self) -> DataFrame:
        return rq.reach(self.roots, self.include_edges, self.requirement_files.select("url"))

    @cached_property
    def resolved(self) -> DataFrame:
        return rq.resolve_includes(self.reached, self.requirement_mentions)

    @cached_property
    def dockerfile_baskets(self) -> DataFrame:
        m = self.apt.unionByName(self.pip)
        tokens = m.select("url", dk.basket_tokens(m).alias("item")) \
            .groupBy("url").agg(F.array_sort(F.collect_set("item")).alias("items"))
        return tokens.join(self.dockerfiles.select("url", F.col("dir_no").alias("basket_id")), "url") \
            .select("url", "basket_id", "items")

    @cached_property
    def requirements_baskets(self) -> DataFrame:
        r = self.resolved
        token = F.when(F.col("kind") == "vcs", F.concat(F.lit("pip_vcs_"), F.col("name"))) \
            .otherwise(F.concat(F.lit("pip_"), F.col("name")))
        tokens = r.select(F.col("root_url").alias("url"), token.alias("item")) \
            .groupBy("url").agg(F.array_sort(F.collect_set("item")).alias("items"))
        return tokens.join(self.roots.select("url", F.col("dir_no").alias("basket_id")), "url") \
            .select("url", "basket_id", "items")

    @cached_property
    def merged_baskets(self) -> DataFrame:
        return (self.dockerfile_baskets.select(F.lit("dockerfile").alias("corpus"), "*")
                .unionByName(self.requirements_baskets.select(F.lit("requirements").alias("corpus"), "*")))

    @cached_property
    def package_mentions(self) -> DataFrame:
        """(file url, system, key) of every package mention, both corpora."""
        dock = self.apt.unionByName(self.pip).filter(F.col("kind") == "package") \
            .select("url", "system", "name", F.lit("dockerfile").alias("corpus"))
        req = self.resolved.filter(F.col("kind") == "package") \
            .select(F.col("root_url").alias("url"), F.lit("pip").alias("system"), "name",
                    F.lit("requirements").alias("corpus"))
        m = dock.unionByName(req)
        key = package_key(F.col("system"), strip_extras(F.col("name")))
        repos = self.snapshot.select("url", "repo")
        return m.select("url", "system", key.alias("key"), "corpus").distinct().join(repos, "url")

    @cached_property
    def version_pins(self) -> DataFrame:
        """(system, key, version) with the number of files that pin exactly that version."""
        apt = dk.apt_command_targets(self.expanded, self.apt_prefixes).withColumn("system", F.lit("apt"))
        pip = dk.pip_command_targets(self.expanded, self.pip_prefixes).filter(F.col("kind") == "package")
        listed = dk.pins(rq.requirement_targets(self.requirement_files).filter(F.col("kind") == "package")
                         .withColumn("system", F.lit("pip"))).withColumnRenamed("url", "file_url")
        found = dk.pins(apt.unionByName(pip.select("url", "target", F.lit("pip").alias("system")))).unionByName(
            self.reached.join(listed, "file_url").select(F.col("root_url").alias("url"), "system", "key", "version"))
        return (found.distinct().groupBy("system", "key", "version")
                .agg(F.count(F.lit(1)).alias("n_files")))


    @cached_property
    def pip_requirements(self) -> DataFrame:
        """(file url, key, conditions) of every pip package mention, both corpora."""
        dock = dk.pip_command_targets(self.expanded, self.pip_prefixes).select("url", "kind", "target")
        listed = rq.requirement_targets(self.requirement_files).select(F.col("url").alias("file_url"), "kind", "target")
        found = dock.unionByName(self.reached.join(listed, "file_url").select(F.col("root_url").alias("url"), "kind", "target"))
        name = cut_at_version(F.col("target"))
        return (found.filter((F.col("kind") == "package") & (name != ""))
                .select("url", pip_key(strip_extras(name)).alias("key"),
                        versions.conditions_of(F.substr("target", F.length(name) + 1)).alias("conditions")).distinct())


class History(Corpus):
    """The extraction stages over every version of every file instead of the current ones.

    A version is one fetch, in force from then until the URL's next fetch. Its ``url`` carries the
    fetch's number after a ``#``, so that the stages tell versions apart.
    """

    @cached_property
    def file_versions(self) -> DataFrame:
        spans = mf.fetch_spans(self.manifests).filter(F.col("error").isNull())
        return cut(spans.withColumn("address", F.col("url")).withColumn("url", F.concat_ws("#", "url", "fetch_id")))

    @cached_property
    def dockerfiles(self) -> DataFrame:
        return self.file_versions.filter(F.col("kind") == "Dockerfile")

    @cached_property
    def requirement_files(self) -> DataFrame:
        return self.file_versions.filter(F.col("kind") == "Requirements")

    @cached_property
    def reached(self) -> DataFrame:
        """Versions each root file reaches through includes, and for how long: ``root, url, since, until``."""
        files = self.requirement_files.select("address", "url", "since", "until", "dir_no")
        start = files.filter(F.col("dir_no").isNotNull()).select(F.col("address").alias("root"), "url", "since", "until")
        targets = cut(self.include_edges.join(files.select(
            F.col("address").alias("target_url"), F.col("url").alias("target"), F.col("since").alias("from"),
            F.col("until").alias("to")), "target_url").select("url", "target", "from", "to"))

        def advance(front: DataFrame, depth: int) -> DataFrame:
            return front.join(targets, "url").select(
                "root", F.col("target").alias("url"), F.greatest("since", "from").alias("since"),
                F.least("until", "to").alias("until")).filter("since < until")

        return frontier.expand(start, advance, ["root", "url", "since", "until"], rq.MAX_INCLUDE_DEPTH, "include resolution")

    @cached_property
    def packages(self) -> DataFrame:
        """Unbroken spans in which a file installs a package: ``url, system, key, added_at, dropped_at``."""
        def keyed(mentions: DataFrame) -> DataFrame:
            key = package_key(F.col("system"), strip_extras(F.col("name")))
            return mentions.filter(F.col("kind") == "package").select("url", "system", key.alias("key")).distinct()

        spans = self.dockerfiles.select(F.col("address").alias("root"), "url", "since", "until")
        found = (keyed(self.apt.unionByName(self.pip)).join(spans, "url")
                 .unionByName(keyed(self.requirement_mentions).join(self.reached, "url")))
        return mf.joined_spans(found.withColumn("url", F.col("root")), ["url", "system", "key"]).select(
            "url", "system", "key", F.col("since").alias("added_at"),
            F.when(F.col("until") < F.lit(mf.END_OF_TIME).cast("timestamp"), F.col("until")).alias("dropped_at"))


def write_text_lines(b: DataFrame, path: str) -> None:
    """One line per basket, id first; a basket without an id gets one derived from its file's URL."""
    own_id = F.coalesce("basket_id", F.shiftrightunsigned(F.xxhash64("url"), 1)).cast("string")
    lines = b.select(F.concat_ws(" ", own_id, F.array_join("items", " ")).alias("line"))
    lines.write.mode("errorifexists").text(path)


def manifest_catalog(spark: SparkSession, root: str, out_dir: str | None = None,
                     host: str = mf.RAW_HOST) -> DataFrame:
    """File catalog of the crawl index, written as a table and read back."""
    cat = mf.manifest_catalog(read_table(spark, root, "manifest_index"), host)
    path = out_dir or work_dir(spark, "catalog")
    cat.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def manifest_snapshot(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Current decoded text per manifest URL; failed fetches also go to a quarantine table."""
    c = Corpus(spark, root)
    path = out_dir or work_dir(spark, "snapshot")
    c.snapshot.write.mode("errorifexists").parquet(f"{path}/snapshot")
    snap = spark.read.parquet(f"{path}/snapshot")
    snap.filter(F.col("error").isNotNull()).write.mode("errorifexists").parquet(f"{path}/quarantine")
    return snap


def crawl_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per listed URL: listings, fetches and whether a usable current file exists."""
    cat = mf.manifest_catalog(read_table(spark, root, "manifest_index"))
    return mf.crawl_coverage(cat, Corpus(spark, root).snapshot)


def duplicate_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Groups of current manifest files with identical text."""
    return mf.duplicate_manifests(Corpus(spark, root).current)


def dockerfile_instructions(spark: SparkSession, root: str) -> DataFrame:
    """ENV and RUN instructions of every current Dockerfile."""
    return Corpus(spark, root).instructions


def env_bindings(spark: SparkSession, root: str) -> DataFrame:
    """Variable bindings of every Dockerfile ENV instruction."""
    return Corpus(spark, root).bindings


def run_commands(spark: SparkSession, root: str) -> DataFrame:
    """Simple commands and words of every Dockerfile RUN instruction."""
    return Corpus(spark, root).commands


def expand_variables(spark: SparkSession, root: str) -> DataFrame:
    """RUN words with variables replaced by the bindings in force."""
    return Corpus(spark, root).expanded


def apt_mentions(spark: SparkSession, root: str) -> DataFrame:
    """apt packages installed with apt-get by each current Dockerfile."""
    return Corpus(spark, root).apt


def pip_mentions(spark: SparkSession, root: str) -> DataFrame:
    """pip packages, includes and VCS targets installed by each current Dockerfile."""
    return Corpus(spark, root).pip


def broad_dockerfile_mentions(spark: SparkSession, root: str,
                              apt_prefixes=dk.BROAD_APT_PREFIXES,
                              pip_prefixes=dk.BROAD_PIP_PREFIXES) -> DataFrame:
    """Dockerfile mentions read under a configurable list of command prefixes."""
    c = Corpus(spark, root, apt_prefixes, pip_prefixes)
    return c.apt.unionByName(c.pip)


def pip_targets(spark: SparkSession, root: str) -> DataFrame:
    """Every pip install target of both corpora, classified."""
    c = Corpus(spark, root)
    from pyspark.sql import Window

    dock = dk.pip_command_targets(c.expanded, c.pip_prefixes)
    w = Window.partitionBy("url").orderBy("instr_no", "cmd_no", "w")
    dock = dock.select("url", F.row_number().over(w).cast("int").alias("target_no"),
                       F.lit("dockerfile").alias("corpus"), "target", "kind")
    req = rq.requirement_targets(c.requirement_files) \
        .select("url", "target_no", F.lit("requirements").alias("corpus"), "target", "kind")
    return dock.unionByName(req)


def unbound_variables(spark: SparkSession, root: str) -> DataFrame:
    """Dockerfile words lost to unbound or unsettled variables, per file and variable."""
    return dk.unbound_variables(Corpus(spark, root).expanded)


def dockerfile_baskets(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One basket of package tokens per current Dockerfile, also written as basket text."""
    c = Corpus(spark, root)
    path = out_dir or work_dir(spark, "dockerfile-baskets")
    c.dockerfile_baskets.write.mode("errorifexists").parquet(f"{path}/table")
    b = spark.read.parquet(f"{path}/table")
    write_text_lines(b, f"{path}/text")
    return b


def requirement_mentions(spark: SparkSession, root: str) -> DataFrame:
    """pip mentions of every current requirements file, line by line."""
    return Corpus(spark, root).requirement_mentions


def resolve_includes(spark: SparkSession, root: str) -> DataFrame:
    """Mentions of every file each root requirements file reaches through includes."""
    return Corpus(spark, root).resolved


def unresolved_includes(spark: SparkSession, root: str) -> DataFrame:
    """Includes reached from root files whose target is missing or unusable."""
    c = Corpus(spark, root)
    return rq.unresolved_includes(c.reached, c.include_edges, c.snapshot)


def requirements_baskets(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One basket of pip tokens per root requirements file, includes resolved."""
    c = Corpus(spark, root)
    path = out_dir or work_dir(spark, "requirements-baskets")
    c.requirements_baskets.write.mode("errorifexists").parquet(f"{path}/table")
    b = spark.read.parquet(f"{path}/table")
    write_text_lines(b, f"{path}/text")
    rq.unresolved_includes(c.reached, c.include_edges, c.snapshot) \
        .write.mode("errorifexists").parquet(f"{path}/unresolved")
    return b


def merged_baskets(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Dockerfile and requirements baskets in one corpus (duplicates kept)."""
    c = Corpus(spark, root)
    path = out_dir or work_dir(spark, "merged-baskets")
    c.merged_baskets.write.mode("errorifexists").parquet(f"{path}/table")
    b = spark.read.parquet(f"{path}/table")
    write_text_lines(b, f"{path}/text")
    return b


def manifest_association_rules(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Association rules mined from the crawled manifests' own baskets."""
    path = out_dir or work_dir(spark, "manifest-rules")
    b = merged_baskets(spark, root, f"{path}/baskets")
    rules = mining_jobs.mine_rules(b.select("items"))
    mining_jobs.write_rules_json(rules, f"{path}/rules")
    return mining_jobs.read_rules_json(spark, f"{path}/rules")


def package_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Per package: current files and repositories installing it, in both corpora."""
    m = Corpus(spark, root).package_mentions
    return (m.groupBy("system", "key").agg(
        F.count_distinct(F.when(F.col("corpus") == "dockerfile", F.col("url"))).alias("n_dockerfile"),
        F.count_distinct(F.when(F.col("corpus") == "requirements", F.col("url"))).alias("n_requirements"),
        F.count_distinct("repo").alias("n_repos"))
        .select("system", "key", (F.col("n_dockerfile") + F.col("n_requirements")).cast("bigint").alias("n_files"),
                F.col("n_dockerfile").cast("bigint"), F.col("n_requirements").cast("bigint"),
                F.col("n_repos").cast("bigint")))


def repo_package_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per repository, the distinct packages its current manifest files install."""
    m = Corpus(spark, root).package_mentions
    return (m.groupBy("repo").agg(
        F.count_distinct("corpus", "url").alias("n_files"),
        F.array_sort(F.collect_set(F.concat_ws(":", "system", "key"))).alias("packages"))
        .select("repo", F.col("n_files").cast("bigint"), "packages"))


def approx_repo_counts(spark: SparkSession, root: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct repositories per package, from HyperLogLog sketches."""
    m = Corpus(spark, root).package_mentions
    return (m.groupBy("system", "key")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("repo", lg_config_k)).alias("est_repos"))
            .select("system", "key", F.col("est_repos").cast("bigint")))



def version_pins(spark: SparkSession, root: str) -> DataFrame:
    """Per package and version, how many current manifest files pin exactly that version."""
    return Corpus(spark, root).version_pins


def joint_versions(spark: SparkSession, root: str) -> DataFrame:
    """Per repository and registered pip package, the newest release that suits all manifests.

    ``version`` is null where no release meets all ``conditions``.
    """
    c = Corpus(spark, root)
    wanted = (c.pip_requirements.join(c.snapshot.select("url", "repo"), "url")
              .select("repo", "key", F.explode_outer("conditions").alias("condition"))
              .groupBy("repo", "key").agg(F.array_sort(F.collect_set("condition")).alias("conditions")))
    released = reg.released_versions(read_table(spark, root, "registry_docs")).filter(F.size("versions") > 0)
    return wanted.join(released.select("key", "versions"), "key").select(
        "repo", "key", "conditions", versions.newest(F.col("versions"), F.col("conditions")).alias("version"))


def broken_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Manifests that can no longer be installed, and the package, version or include to blame.

    Packages of which the registry has no record are not judged.
    """
    c = Corpus(spark, root)
    released = cut(reg.released_versions(read_table(spark, root, "registry_docs")))
    wanted = (c.pip_requirements.select("url", "key", F.explode_outer("conditions").alias("condition"))
              .groupBy("url", "key").agg(F.collect_set("condition").alias("conditions")).join(released, "key"))
    gone = F.size("versions") == 0
    packages = wanted.select("url", F.when(gone, "package").otherwise("version").alias("reason"), F.col("key").alias("target"),
                             (gone | versions.newest(F.col("versions"), F.col("conditions")).isNull()).alias("broken"))
    includes = rq.unresolved_includes(c.reached, c.include_edges, c.snapshot)
    return packages.filter("broken").drop("broken").unionByName(includes.select(
        F.col("root_url").alias("url"), F.lit("include").alias("reason"), F.col("target_url").alias("target")).distinct())


def manifest_package_history(spark: SparkSession, root: str) -> DataFrame:
    """When each crawled manifest began and ceased to install each package, includes resolved."""
    return History(spark, root).packages


def install_sequences(spark: SparkSession, root: str, min_fraction: float = 0.02) -> DataFrame:
    """Orders in which Dockerfiles commonly install packages, one command after another."""
    c = Corpus(spark, root)
    installs = cut(dk.package_installs(c.expanded, c.apt_prefixes, c.pip_prefixes).select(
        "url", F.struct("instr_no", "cmd_no").alias("step"), F.concat_ws(":", "system", "key").alias("item")))
    n = installs.select("url").distinct().count()
    found = sequences.frequent_sequences(installs, max(2, mining.min_count_for(n, min_fraction)))
    return found.select(F.col("items").alias("packages"), "n_files", (F.col("n_files") / F.lit(float(max(n, 1)))).alias("support"))


def missing_companions(spark: SparkSession, root: str) -> DataFrame:
    """Packages a manifest lacks although files with the same packages nearly always install them.

    A package held under another spelling is not missing.
    """
    baskets = cut(Corpus(spark, root).merged_baskets)
    rules = mining_jobs.mine_rules(baskets.select("items"))
    rules = rules.filter(~F.col("consequent")[0].rlike(NO_PACKAGE))
    packages = F.filter("items", lambda x: ~x.rlike(NO_PACKAGE))
    lacking = mining.missing_items(baskets, rules).filter(
        ~F.array_contains(F.transform(packages, _token_key), _token_key(F.col("item"))))
    return baskets.select("corpus", "url", "items").join(lacking, "items").select(
        "corpus", "url", "item", "confidence", "n_rules")


#: Items that name an include or a repository instead of a package.
NO_PACKAGE = "^pip_(req|vcs)_"


def _token_key(token: Column) -> Column:
    system, name = split_token(token)
    return F.concat_ws(":", system, package_key(system, strip_extras(name)))


def rule_drift(spark: SparkSession, root: str, split: str = "2026-05-01 00:00:00+00:00") -> DataFrame:
    """Rules mined from the fetches before and since ``split``, with their confidence in both."""
    fetches = read_table(spark, root, "manifests")
    later = F.col("fetched_at") >= F.lit(split).cast("timestamp")
    before, after = (cut(Corpus(spark, root, fetches=fetches.filter(part)).merged_baskets.select("items"))
                     for part in (~later, later))
    rules = [mining_jobs.mine_rules(b, least=2).select("antecedent", "consequent") for b in (before, after)]
    return mining.rule_changes(before, after, rules[0].union(rules[1]))
