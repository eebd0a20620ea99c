"""Python project sources: file selection, imports, calls and parse health.

Parsing needs Python's own ``ast`` module, so it is the one per-file Python step of the
inference: ``mapInArrow`` hands each task Arrow batches of files and gets back flat rows of
imports, calls and parse errors. Selection before it and everything after it are DataFrame
operations.
"""

from __future__ import annotations

import ast
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's worker code with the tasks, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARSE_SCHEMA = T.StructType([
    T.StructField("project_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("what", T.StringType()),
    T.StructField("value", T.StringType()),
])

MAX_STDLIB_MODULES = 100_000


def read_sources(projects: DataFrame, sources: DataFrame) -> DataFrame:
    """Files the inference reads: a file project's file, or a directory's top-level ``.py`` files.

    They are spread by file, so that a project with very many files is parsed by several tasks.
    """
    p = projects.select("project_id", "layout")
    s = sources.filter(F.col("content").isNotNull()).select("project_id", "path", "content")
    top_py = ~F.col("path").contains("/") & F.col("path").endswith(".py")
    return (s.join(p, "project_id")
            .filter((F.col("layout") == "file") | ((F.col("layout") == "dir") & top_py))
            .select("project_id", "path", "content")
            .repartition("project_id", "path").distinct())


def _in_source_order(tree: ast.AST):
    """Every node of ``tree``, parents before children; an explicit stack allows any depth.

    The decorators, arguments and bases of a function or class come before its body.
    """
    ahead = [tree]
    while ahead:
        node = ahead.pop()
        yield node
        children = list(ast.iter_child_nodes(node))
        if hasattr(node, "decorator_list"):
            children.sort(key=lambda child: isinstance(child, ast.stmt))
        ahead.extend(reversed(children))


def _dotted_name(node: ast.AST, aliases: dict[str, str], through_calls: bool) -> str | None:
    """``a.b.c`` for an attribute chain, with an alias in first place replaced.

    With ``through_calls`` a call inside the chain counts as what it calls, and any other start
    is named after its kind of node; otherwise such chains have no name.
    """
    names = []
    while isinstance(node, ast.Attribute) or through_calls and isinstance(node, ast.Call):
        if isinstance(node, ast.Attribute):
            names.append(node.attr)
        node = node.value if isinstance(node, ast.Attribute) else node.func
    if isinstance(node, ast.Name):
        names.append(aliases.get(node.id, node.id))
    elif through_calls:
        names.append(type(node).__name__.lower())
    else:
        return None
    return ".".join(reversed(names))


def called_names(tree: ast.AST, stdlib: frozenset) -> set[str]:
    """Called names of a file, with import aliases and simple assignments before a call resolved."""
    aliases: dict[str, str] = {}
    calls = set()
    for node in _in_source_order(tree):
        match node:
            case ast.Call():
                calls.add(_dotted_name(node.func, aliases, True))
            case ast.Assign() if (name := _dotted_name(node.value, aliases, False)) is not None:
                aliases.update((t.id, name) for t in node.targets if isinstance(t, ast.Name))
            case ast.Import():
                for item in node.names:
                    top = item.name.partition(".")[0]
                    aliases[item.asname or top] = item.name if item.asname else top
            case ast.ImportFrom(level=0, module=str(module)):
                prefix = "" if module.partition(".")[0] in stdlib else f"{module}."
                aliases.update((i.asname or i.name, prefix + i.name) for i in node.names if i.name != "*")
    return calls


def parse_source(text: str, stdlib: frozenset) -> tuple[list[str], list[str]] | None:
    """Imported modules and called names of one file, or None when it does not parse."""
    try:
        tree = ast.parse(text.removeprefix("\ufeff"))
    except Exception:
        return None
    modules = []
    seen = set()
    for node in ast.walk(tree):
        names = []
        if isinstance(node, ast.Import):
            names = [a.name for a in node.names]
        elif isinstance(node, ast.ImportFrom) and node.level == 0 and node.module:
            names = [node.module]
        for n in names:
            if n not in seen:
                seen.add(n)
                modules.append(n)
    return modules, sorted(called_names(tree, stdlib))


def _parse_batches(stdlib: frozenset):
    def run(batches):
        for batch in batches:
            pids, paths, whats, values = [], [], [], []
            cols = [batch.column(c).to_pylist() for c in ("project_id", "path", "content")]
            for pid, path, text in zip(*cols):
                parsed = parse_source(text, stdlib) if text is not None else None
                if parsed is None:
                    pids.append(pid)
                    paths.append(path)
                    whats.append("error")
                    values.append("syntax")
                    continue
                modules, calls = parsed
                for m in modules:
                    pids.append(pid)
                    paths.append(path)
                    whats.append("import")
                    values.append(m)
                for c in calls:
                    pids.append(pid)
                    paths.append(path)
                    whats.append("call")
                    values.append(c)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pids, pa.int64()), pa.array(paths, pa.string()),
                 pa.array(whats, pa.string()), pa.array(values, pa.string())],
                names=PARSE_SCHEMA.fieldNames())
    return run


def stdlib_names(stdlib_modules: DataFrame) -> frozenset:
    """The standard-module table as a set for the parser; it is a fixed list, size-checked."""
    rows = stdlib_modules.select("module").limit(MAX_STDLIB_MODULES + 1).collect()
    if len(rows) > MAX_STDLIB_MODULES:
        raise ValueError("stdlib_modules is far larger than a standard-module list")
    return frozenset(r[0] for r in rows)


def parse_files(files: DataFrame, stdlib: frozenset) -> DataFrame:
    """One row per parse fact: ``project_id, path, what ('import'|'call'|'error'), value``."""
    return files.select("project_id", "path", "content").mapInArrow(_parse_batches(stdlib), PARSE_SCHEMA)


def python_imports(parsed: DataFrame) -> DataFrame:
    """``project_id, path, module, error``: modules per file, or one 'syntax' row per bad file."""
    return parsed.filter(F.col("what").isin("import", "error")).select(
        "project_id", "path",
        F.when(F.col("what") == "import", F.col("value")).alias("module"),
        F.when(F.col("what") == "error", F.col("value")).alias("error"))


def python_calls(parsed: DataFrame) -> DataFrame:
    """``project_id, path, call``: distinct called names per parsed file."""
    return parsed.filter(F.col("what") == "call").select(
        "project_id", "path", F.col("value").alias("call")).distinct()


def imported_resources(imports: DataFrame, stdlib_modules: DataFrame) -> DataFrame:
    """Distinct non-standard modules per project: ``project_id, resource``."""
    std = stdlib_modules.select(F.col("module").alias("_top"))
    mods = imports.filter(F.col("module").isNotNull()).select(
        "project_id", F.col("module").alias("resource"),
        F.substring_index("module", ".", 1).alias("_top"))
    return (mods.join(std, "_top", "left_anti")
            .select("project_id", "resource").distinct())


def parse_health(projects: DataFrame, files: DataFrame, imports: DataFrame) -> DataFrame:
    """Per project: selected files, files that do not parse and their paths."""
    n_files = files.groupBy("project_id").agg(F.count(F.lit(1)).alias("n_files"))
    errors = imports.filter(F.col("error") == "syntax").groupBy("project_id").agg(
        F.count(F.lit(1)).alias("n_errors"), F.array_sort(F.collect_list("path")).alias("error_paths"))
    return (projects.select("project_id").join(n_files, "project_id", "left")
            .join(errors, "project_id", "left")
            .select("project_id", F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
                    F.coalesce("n_errors", F.lit(0)).cast("bigint").alias("n_errors"),
                    F.coalesce("error_paths", F.array().cast("array<string>")).alias("error_paths")))


_NAME = r"[A-Za-z_][A-Za-z0-9_]*"
_DOTTED = rf"{_NAME}(?:\.{_NAME})*"
_IMPORT_ITEM = rf"{_DOTTED}(?:\s+as\s+{_NAME})?"
# 'import a.b [as x], c [as y]' with an optional trailing comment.
IMPORT_LINE = rf"^\s*import\s+({_IMPORT_ITEM}(?:\s*,\s*{_IMPORT_ITEM})*)\s*(?:#.*)?$"
# 'from a.b import ...' (absolute only).
FROM_LINE = rf"^\s*from\s+({_DOTTED})\s+import\b"


def line_imports(bad_files: DataFrame) -> DataFrame:
    """Modules named on import lines of files read as plain text: ``project_id, path, module``."""
    lines = bad_files.select("project_id", "path", F.explode(F.split("content", "\n")).alias("line"))
    plain = lines.select("project_id", "path", F.regexp_extract("line", IMPORT_LINE, 1).alias("items"),
                         F.regexp_extract("line", FROM_LINE, 1).alias("from_mod"))
    imported = plain.filter(F.col("items") != "").select(
        "project_id", "path", F.explode(F.split("items", r"\s*,\s*")).alias("item")) \
        .select("project_id", "path", F.regexp_extract("item", rf"^({_DOTTED})", 1).alias("module"))
    from_ = plain.filter(F.col("from_mod") != "").select("project_id", "path",
                                                         F.col("from_mod").alias("module"))
    return imported.unionByName(from_).distinct()
