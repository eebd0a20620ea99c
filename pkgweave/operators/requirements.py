"""Requirements files: line-by-line pip mentions and recursive include resolution.

A file's lines are processed with array functions inside its own row, so numbering the
mentions of a file needs no shuffle. Includes are resolved by a frontier loop over all root
files at once: each round follows the include edges of the files reached in the previous
round, removes files the root has already reached and checkpoints the new state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from ..session import cut
from . import dockerfile as dk
from . import frontier

MAX_INCLUDE_DEPTH = 100


def _line_words(line: Column) -> Column:
    """Target words of one requirements line, or an empty array for skipped lines."""
    lead = F.regexp_replace(line, r"^\s+", "")
    skipped = (lead.startswith("#") | lead.rlike(r"^[0-9]{3}")
               | (lead.startswith("--") & ~lead.startswith("--requirement")
                  & ~lead.startswith("--editable")))
    body = F.regexp_replace(line, r"(^|\s)#.*$", "")
    body = F.substring_index(body, ";", 1)
    # Glue a spaced version list to its name, so 'a >= 1.0 , < 2.0' stays one requirement.
    body = F.regexp_replace(body, r"\s*([=<>!~]+|,)\s*", "$1")
    body = F.regexp_replace(body, r"^\s+|\s+$", "")
    words = F.filter(F.split(body, r"\s+"), lambda w: w != "")
    return F.when(skipped, F.array().cast("array<string>")).otherwise(words)


def file_targets(text: Column) -> Column:
    """All classified pip targets of a requirements text, in line order, locals included."""
    lines = F.split(text, "\n")
    return F.flatten(F.transform(lines, lambda ln: dk.pip_targets_of(_line_words(ln))))


def requirement_targets(files: DataFrame) -> DataFrame:
    """Classified targets of requirements files: ``url, target_no, kind, target``."""
    return (files.select("url", F.posexplode(file_targets(F.col("text"))).alias("p", "t"))
            .select("url", (F.col("p") + 1).cast("int").alias("target_no"),
                    F.col("t.kind").alias("kind"), F.col("t.target").alias("target")))


def requirement_mentions(files: DataFrame) -> DataFrame:
    """pip mentions of requirements files: ``url, pos, system, kind, name``."""
    named = F.transform(
        F.filter(file_targets(F.col("text")), lambda t: t["kind"] != "local"),
        lambda t: F.struct(t["kind"].alias("kind"),
                           dk.pip_mention_of(t["kind"], t["target"]).alias("name")))
    kept = F.filter(named, lambda m: m["name"] != "")
    return (files.select("url", F.posexplode(kept).alias("p", "m"))
            .select("url", (F.col("p") + 1).cast("int").alias("pos"), F.lit("pip").alias("system"),
                    F.col("m.kind").alias("kind"), F.col("m.name").alias("name")))


def include_url(including_url: Column, target: Column) -> Column:
    """URL an include names: the including file's directory plus the target, leading '/' and
    './' removed."""
    directory = F.regexp_extract(including_url, r"^(.*)/[^/]*$", 1)
    return F.concat(directory, F.lit("/"), F.regexp_replace(target, r"^(?:\./|/)+", ""))


def include_edges(mentions: DataFrame) -> DataFrame:
    """``url -> target_url`` for every include mention."""
    return (mentions.filter(F.col("kind") == "include")
            .select("url", include_url(F.col("url"), F.col("name")).alias("target_url"))
            .distinct())


def reach(roots: DataFrame, edges: DataFrame, current_urls: DataFrame,
          max_depth: int = MAX_INCLUDE_DEPTH) -> DataFrame:
    """Files reached from each root through includes: ``root_url, file_url``."""
    e = cut(edges.join(current_urls.select(F.col("url").alias("target_url")), "target_url", "left_semi")
            .select(F.col("url").alias("file_url"), "target_url"))
    start = roots.select(F.col("url").alias("root_url"), F.col("url").alias("file_url"))

    def advance(front: DataFrame, depth: int) -> DataFrame:
        return front.join(e, "file_url").select("root_url", F.col("target_url").alias("file_url"))

    return frontier.expand(start, advance, ["root_url", "file_url"], max_depth, "include resolution")


def resolve_includes(reached: DataFrame, mentions: DataFrame) -> DataFrame:
    """Package and VCS mentions of every file a root reaches: ``root_url, kind, name, from_url``."""
    m = mentions.filter(F.col("kind").isin("package", "vcs")) \
        .select(F.col("url").alias("file_url"), "kind", "name")
    return (reached.join(m, "file_url")
            .groupBy("root_url", "kind", "name").agg(F.min("file_url").alias("from_url")))


def unresolved_includes(reached: DataFrame, edges: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Includes reached from a root whose target is not a current file, with the reason."""
    snap = snapshot.select(F.col("url").alias("target_url"), F.col("error").alias("snap_error"),
                           F.lit(True).alias("_seen"))
    hits = (reached.join(edges.withColumnRenamed("url", "file_url"), "file_url")
            .select("root_url", F.col("file_url").alias("including_url"), "target_url").distinct()
            .join(snap, "target_url", "left"))
    return (hits.filter(F.col("_seen").isNull() | F.col("snap_error").isNotNull())
            .select("root_url", "including_url", "target_url",
                    F.when(F.col("_seen").isNull(), F.lit("not_fetched"))
                    .otherwise(F.col("snap_error")).alias("reason")))
