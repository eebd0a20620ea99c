"""Per-project outputs: install steps, command strings, Dockerfiles and requirements lists.

Each output is an ordered aggregate per project: rows carry their step number, are
collected as structs, sorted by step and joined into text. A project with nothing to install
still gets a row where the output is defined for every project.

Outputs of large projects are long, so joins build their tables from the projects and pass the texts by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.systems import default_rules
from .resolve import ProjectPackages

DEFAULT_IMAGE = "python:2.7.13"


def pinned(ordered: DataFrame, pins: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Ordered packages whose name carries the version in ``pins`` (``system, key, version``), if any."""
    rules = rules or default_rules(ordered.sparkSession)
    return (ordered.join(pins.select("system", "key", "version"), ["system", "key"], "left")
            .join(F.broadcast(rules.select("system", "pin")), "system")
            .withColumn("name", F.concat("name", F.coalesce(F.concat("pin", "version"), F.lit("")))).drop("version", "pin"))


def with_commands(packages: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """``packages`` with the ``command`` and ``args`` that install each; null if its system has no rule."""
    rules = rules or default_rules(packages.sparkSession)
    words = F.split("install", " ")
    return (packages.join(F.broadcast(rules.select("system", "install")), "system", "left")
            .withColumn("command", words[0])
            .withColumn("args", F.concat(F.slice(words, F.lit(2), F.size(words)), F.array("name"))).drop("install"))


def update_steps(used: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """``project_id, step, command, args``: the update commands of the systems that each project uses.

    ``used`` has ``project_id, system``. Commands run by system name, the last of them at step 0.
    """
    rules = rules or default_rules(used.sparkSession)
    later_first = Window.partitionBy("project_id").orderBy(F.desc("system"))
    words = F.split("update", " ")
    return (used.select("project_id", "system").distinct()
            .join(F.broadcast(rules.filter(F.col("update").isNotNull()).select("system", "update")), "system")
            .select("project_id", (1 - F.row_number().over(later_first)).alias("step"), words[0].alias("command"),
                    F.slice(words, F.lit(2), F.size(words)).alias("args")))


def install_steps(ordered: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """``project_id, step, command, args``: how each package is installed, by its system's rule.

    The update commands of a project's systems come first.
    """
    steps = with_commands(ordered, rules).filter(F.col("command").isNotNull())
    return update_steps(ordered, rules).unionByName(steps.select("project_id", "step", "command", "args"))


def step_lists(packages: ProjectPackages, rules: DataFrame | None = None) -> DataFrame:
    """``project_id, texts``: each project's install steps in order, updates included.

    ``packages`` have ``reach_size``, by which they are ordered.
    """
    text = F.when(F.col("command").isNotNull(), step_text(F.col("command"), F.col("args"))).alias("text")
    steps = packages.each(lambda df: with_commands(df, rules).select("*", text))
    # Update steps count down from 0 and reach sizes up from 1, so updates come first.
    updates = update_steps(packages.systems(), rules).select("project_id", F.lit(True).alias("direct"), F.lit("").alias("system"),
                                                             F.lit("").alias("key"), F.col("step").alias("reach_size"), text)
    own = steps.own.select(*updates.columns).union(updates)
    return (ProjectPackages(own, steps.shared, steps.users).lists("reach_size", "system", "key", "text")
            .select("project_id", F.col("packages.text").alias("texts")))


def step_text(command: Column, args: Column) -> Column:
    return F.concat_ws(" ", command, F.array_join(args, " "))


def _ordered_texts(steps: DataFrame) -> DataFrame:
    """``project_id, texts`` of single steps, or of :func:`step_lists` as they are."""
    if "texts" in steps.columns:
        return steps
    return steps.groupBy("project_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("step", step_text(F.col("command"), F.col("args"))
                                                         .alias("text")))),
                    lambda s: s["text"]).alias("texts"))


def render_install_commands(projects: DataFrame, steps: DataFrame, sep: str = ",") -> DataFrame:
    """Each project's install steps joined in order with ``sep`` (``''`` when none)."""
    texts = _ordered_texts(steps)
    return (projects.select("project_id").hint("shuffle_hash").join(texts, "project_id", "left")
            .select("project_id", F.coalesce(F.array_join("texts", sep), F.lit("")).alias("text")))


def _json_string(x: Column) -> Column:
    return F.regexp_replace(F.to_json(F.array(x)), r"^\[|\]$", "")


def render_dockerfiles(projects: DataFrame, steps: DataFrame,
                       default_image: str = DEFAULT_IMAGE) -> DataFrame:
    """Each project's Dockerfile text: FROM, COPY, one RUN per step and CMD."""
    texts = _ordered_texts(steps)
    base = F.element_at(F.filter(F.split("path", "/"), lambda x: x != ""), -1)
    cmd = F.when(F.col("cmd").isNull(), F.array(F.lit("python"), F.concat(F.lit("/"), base))) \
        .otherwise(F.concat(F.array(F.col("cmd")), F.coalesce("args", F.array().cast("array<string>"))))
    cmd_json = F.concat(F.lit("["), F.array_join(F.transform(cmd, _json_string), ", "), F.lit("]"))
    # Long lists are joined as they are: putting lines before and after them would copy every list.
    runs = F.nullif(F.array_join("texts", "\nRUN "), F.lit(""))
    text = F.concat(F.lit("FROM "), F.coalesce("image", F.lit(default_image)),
                    F.coalesce(F.concat(F.lit("\nCOPY "), F.col("path"), F.lit(" /"), base), F.lit("")),
                    F.coalesce(F.concat(F.lit("\nRUN "), runs), F.lit("")), F.lit("\nCMD "), cmd_json, F.lit("\n"))
    return (projects.hint("shuffle_hash").join(texts, "project_id", "left")
            .select("project_id", text.alias("dockerfile")))


def render_requirements(projects: DataFrame, ordered: DataFrame) -> DataFrame:
    """Each project's pip package names in install order, one per line.

    ``ordered`` has a row for each package, or one for each project with its ``packages`` in order.
    """
    if "packages" not in ordered.columns:
        ordered = ordered.groupBy("project_id").agg(F.array_sort(F.collect_list(F.struct("step", "system", "name"))).alias("packages"))
    lines = F.transform(F.filter("packages", lambda p: p["system"] == "pip"), lambda p: F.concat(p["name"], F.lit("\n")))
    return (projects.select("project_id").hint("shuffle_hash").join(ordered.select("project_id", F.array_join(lines, "").alias("text")), "project_id", "left")
            .select("project_id", F.coalesce("text", F.lit("")).alias("text")))
