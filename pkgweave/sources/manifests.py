"""Crawled manifests: the file catalog, the current-file snapshot and crawl health.

The fetch log holds every fetch of every manifest URL, with repeated deliveries, refetches and
late arrivals. The snapshot keeps the latest fetch per URL (latest ``fetched_at``, ties to the
larger ``fetch_id``), decodes it and flags failures instead of stopping: ``http_<status>``,
``no_content`` or ``invalid_utf8``. Rows whose ``error`` is null are the *current files* every
extraction job reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RAW_HOST = "https://raw.codehost.test/"

SNAPSHOT_COLUMNS = ["url", "repo", "kind", "dir_no", "fetched_at", "status", "text", "error",
                    "n_fetches"]


def manifest_catalog(index: DataFrame, host: str = RAW_HOST) -> DataFrame:
    """File catalog of the crawl index: ``line_no, kind, url, remote_dir, fname, dup_of``.

    Index rows lacking a repo, ref or path are left out. ``dup_of`` is the first listing
    (smallest ``line_no``) of the same URL.
    """
    path = F.regexp_replace("path", r"^\s+|\s+$", "")
    url = F.concat(F.lit(host), F.col("repo"), F.lit("/"), F.substring_index("ref", "/", -1),
                   F.lit("/"), path)
    rows = (index.filter(F.col("repo").isNotNull() & F.col("ref").isNotNull()
                         & F.col("path").isNotNull())
            .select("line_no", "kind", url.alias("url")))
    first = rows.groupBy("url").agg(F.min("line_no").alias("dup_of"))
    return (rows.join(first, "url")
            .select("line_no", "kind", "url",
                    F.regexp_extract("url", r"^(.*)/[^/]*$", 1).alias("remote_dir"),
                    F.substring_index("url", "/", -1).alias("fname"), "dup_of"))


def decode(content: Column) -> tuple[Column, Column]:
    """UTF-8 validity and decoded text of raw bytes (one BOM dropped, CRLF turned into LF)."""
    raw = content.cast("string")
    valid = F.is_valid_utf8(raw)
    text = F.replace(F.regexp_replace(raw, "^\uFEFF", ""), F.lit("\r\n"), F.lit("\n"))
    return valid, text


def decoded_fetches(manifests: DataFrame) -> DataFrame:
    """Each fetch with ``text`` and ``error`` columns, as :func:`manifest_snapshot` defines them."""
    valid, text = decode(F.col("content"))
    error = (F.when(F.col("status") != 200, F.concat(F.lit("http_"), F.col("status").cast("string")))
             .when(F.col("content").isNull(), F.lit("no_content"))
             .when(~valid, F.lit("invalid_utf8")))
    return (manifests.withColumn("error", error)
            .withColumn("text", F.when(F.col("error").isNull(), text)))


def latest_fetches(manifests: DataFrame, kind: str | None = None) -> DataFrame:
    """Per URL, the latest fetch's columns and the number of distinct fetches.

    The latest fetch is found on narrow columns, so contents are moved once at most, and not read
    unless they are asked for. With ``kind`` only URLs whose latest fetch is of that kind remain.
    """
    latest = manifests.groupBy("url").agg(
        F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id"),
        F.count_distinct("fetch_id").alias("n_fetches"))
    files = manifests if kind is None else manifests.filter(F.col("kind") == kind)
    return files.join(latest, ["url", "fetch_id"]).dropDuplicates(["url", "fetch_id"])


END_OF_TIME = "9999-01-01 00:00:00+00:00"


def fetch_spans(manifests: DataFrame) -> DataFrame:
    """Every fetch with its decoded text and the time it was the latest of its URL: ``since, until``.

    Of fetches at the same moment the one with the highest id counts.
    """
    following = F.lead("fetched_at").over(Window.partitionBy("url").orderBy("fetched_at"))
    spans = (manifests.groupBy("url", "fetched_at").agg(F.max("fetch_id").alias("fetch_id"))
             .select("url", "fetch_id", F.col("fetched_at").alias("since"), F.coalesce(following, F.lit(END_OF_TIME).cast("timestamp")).alias("until")))
    return decoded_fetches(manifests.join(spans, ["url", "fetch_id"]).dropDuplicates(["url", "fetch_id"]))


def joined_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, since, until`` with the spans of a key that touch or overlap made one."""
    order = Window.partitionBy(*keys).orderBy("since", "until")
    before = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(before >= F.col("since"), 0).otherwise(1)
    return (spans.select(*keys, "since", "until").withColumn("_starts", starts)
            .withColumn("_span", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "_span").agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("_span"))


def manifest_snapshot(manifests: DataFrame, kind: str | None = None) -> DataFrame:
    """Current decoded text of every fetched URL, failures flagged in ``error``."""
    return decoded_fetches(latest_fetches(manifests, kind)).select(*SNAPSHOT_COLUMNS)


def current_files(manifests: DataFrame, kind: str | None = None) -> DataFrame:
    """Snapshot rows without an error, optionally of one kind."""
    return manifest_snapshot(manifests, kind).filter(F.col("error").isNull())


def crawl_coverage(catalog: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per listed URL: listings, fetches, last fetch time and the snapshot error."""
    listed = catalog.groupBy("url").agg(
        F.min_by("kind", "line_no").alias("kind"), F.count(F.lit(1)).alias("n_listings"))
    snap = snapshot.select("url", "n_fetches", F.col("fetched_at").alias("last_fetched_at"),
                           F.col("error").alias("snap_error"), F.lit(True).alias("_seen"))
    return (listed.join(snap, "url", "left")
            .select("url", "kind", F.col("n_listings").cast("bigint"),
                    F.coalesce("n_fetches", F.lit(0)).cast("bigint").alias("n_fetches"),
                    "last_fetched_at",
                    F.when(F.col("_seen").isNull(), F.lit("not_fetched"))
                    .otherwise(F.col("snap_error")).alias("error")))


def duplicate_manifests(current: DataFrame) -> DataFrame:
    """Groups of two or more current files of one kind with identical text.

    Files are grouped by a SHA-256 digest of their text, so the shuffle moves digests and
    URLs rather than whole files.
    """
    keyed = current.select("url", "repo", "kind", F.sha2("text", 256).alias("_digest"))
    return (keyed.groupBy("kind", "_digest")
            .agg(F.min("url").alias("rep_url"), F.count(F.lit(1)).alias("n_files"),
                 F.count_distinct("repo").alias("n_repos"),
                 F.array_sort(F.collect_list("url")).alias("urls"))
            .filter(F.col("n_files") >= 2)
            .select("rep_url", "kind", F.col("n_files").cast("bigint"),
                    F.col("n_repos").cast("bigint"), "urls"))

