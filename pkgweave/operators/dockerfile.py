"""Dockerfile extraction: instructions, variable bindings, commands and package mentions.

The pipeline is ``files -> instructions -> (bindings, commands) -> expanded commands ->
mentions``; every stage is a DataFrame keyed by ``url`` and positions within the file.

Only the logical-line split runs in Python (``mapInArrow``, one Arrow batch at a time): line
continuations, comment lines and here-documents form a small state machine over a file's
lines. Everything after it, including the variable expansion and the option-aware word walk,
is built from Spark SQL expressions and stays inside the JVM.
"""

from __future__ import annotations

import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import shell
from ..functions.names import package_key, strip_extras

# Ship this module's worker code with the tasks, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INSTRUCTION_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("instr_no", T.IntegerType()),
    T.StructField("op", T.StringType()),
    T.StructField("arg", T.StringType()),
    T.StructField("error", T.StringType()),
])

_CONTINUED = re.compile(r"\\[ \t]*$")
# Escapes, quoted strings, arithmetic and here-strings come first, so that a << inside them opens nothing.
_REDIRECTION = re.compile(
    r"""\\.|'[^']*'|"(?:\\.|[^"\\])*"|\(\(.*?\)\)|<<<"""
    r"""|<<(?P<tabs>-?)[ \t]*(?P<word>(?:'[^']*'|"[^"]*"|\\.|[^\s;&|<>()'"\\])+)""", re.DOTALL)
_QUOTING = re.compile(r"""['"]|\\(?=.)""", re.DOTALL)
KEPT_OPS = ("ENV", "RUN")


def _heredocs(command: str) -> list[tuple[str, bool]]:
    """Closing word of each here-document that ``command`` opens, and whether tabs before it are ignored."""
    return [(_QUOTING.sub("", m["word"]), bool(m["tabs"])) for m in _REDIRECTION.finditer(command) if m["word"]]


def split_instructions(text: str) -> list[tuple[int, str, str, str | None]]:
    """ENV and RUN instructions of one Dockerfile: ``(instr_no, op, arg, error)``.

    A line ending in a backslash joins the next; comment lines are dropped, also inside a
    continuation; a here-document's body belongs to its instruction, which is flagged. One that is
    never closed has no body, so the instructions after it count.
    ``instr_no`` counts every instruction of the file.
    """
    lines = text.split("\n")
    out = []
    n = 0
    i = 0
    while i < len(lines):
        line = lines[i]
        i += 1
        if not line.strip() or line.lstrip().startswith("#"):
            continue
        logical = line
        while _CONTINUED.search(logical):
            logical = _CONTINUED.sub("", logical)
            while i < len(lines) and lines[i].lstrip().startswith("#"):
                i += 1
            if i >= len(lines):
                break
            logical = logical + " " + lines[i]
            i += 1
        if not logical.strip():
            continue
        error = None
        for word, tabs in _heredocs(logical):  # their bodies follow one another
            error = "heredoc"
            ends = (line.rstrip("\r").lstrip("\t" if tabs else "") == word for line in lines[i:])
            i += next((k + 1 for k, closes in enumerate(ends) if closes), 0)
        n += 1
        parts = logical.strip().split(None, 1)
        op = parts[0].upper()
        if op in KEPT_OPS:
            out.append((n, op, parts[1].strip() if len(parts) > 1 else "", error))
    return out


def _instructions_batches(batches):
    for batch in batches:
        urls, nos, ops, args, errors = [], [], [], [], []
        for url, text in zip(batch.column("url").to_pylist(), batch.column("text").to_pylist()):
            if text is None:
                continue
            for no, op, arg, err in split_instructions(text):
                urls.append(url)
                nos.append(no)
                ops.append(op)
                args.append(arg)
                errors.append(err)
        yield pa.RecordBatch.from_arrays(
            [pa.array(urls, pa.string()), pa.array(nos, pa.int32()), pa.array(ops, pa.string()),
             pa.array(args, pa.string()), pa.array(errors, pa.string())],
            names=INSTRUCTION_SCHEMA.fieldNames())


def instructions(files: DataFrame) -> DataFrame:
    """ENV and RUN instructions of Dockerfiles (``url, text``), in file order."""
    return files.select("url", "text").mapInArrow(_instructions_batches, INSTRUCTION_SCHEMA)


# name=value pairs of an ENV list; quoted parts of a value may hold spaces.
ENV_PAIR_PATTERN = r"""([^\s=]+)=((?:"[^"]*"|'[^']*'|\S)*)"""


def _unquote_once(v: Column) -> Column:
    quoted = ((v.startswith('"') & v.endswith('"')) | (v.startswith("'") & v.endswith("'"))) \
        & (F.length(v) >= 2)
    return F.when(quoted, v.substr(F.lit(2), F.length(v) - 2)).otherwise(v)


def env_bindings(instr: DataFrame) -> DataFrame:
    """Bindings of ENV instructions: ``url, instr_no, pos, name, value`` (values as written)."""
    env = instr.filter(F.col("op") == "ENV").select("url", "instr_no", "arg")
    first = F.regexp_extract("arg", r"^\S*", 0)
    names = F.regexp_extract_all("arg", F.lit(ENV_PAIR_PATTERN), 1)
    values = F.regexp_extract_all("arg", F.lit(ENV_PAIR_PATTERN), 2)
    rest = F.regexp_replace(F.regexp_replace("arg", r"^\S+", ""), r"^\s+|\s+$", "")
    pairs = F.when(first.contains("="), F.arrays_zip(names.alias("name"), values.alias("value"))) \
        .otherwise(F.array(F.struct(first.alias("name"), rest.alias("value"))))
    exploded = env.select("url", "instr_no", F.posexplode(pairs).alias("p", "b"))
    return exploded.select("url", "instr_no", (F.col("p") + 1).cast("int").alias("pos"),
                           F.col("b.name").alias("name"), _unquote_once(F.col("b.value")).alias("value"))


def run_commands(instr: DataFrame) -> DataFrame:
    """Simple commands of RUN instructions: ``url, instr_no, cmd_no, words, error``."""
    run = instr.filter((F.col("op") == "RUN") & F.col("error").isNull())
    subst = F.col("arg").contains("$(") | F.col("arg").contains("`")
    cmds = F.when(subst, F.array(F.array().cast("array<string>"))).otherwise(shell.split_commands(F.col("arg")))
    return (run.select("url", "instr_no", subst.alias("_subst"), F.posexplode(cmds).alias("p", "words"))
            .select("url", "instr_no", (F.col("p") + 1).cast("int").alias("cmd_no"), "words",
                    F.when(F.col("_subst"), F.lit("substitution")).alias("error")))


def environments(commands: DataFrame, bindings: DataFrame) -> DataFrame:
    """Per RUN instruction, the map of bindings in force: ``url, instr_no, env``."""
    runs = commands.select("url", F.col("instr_no").alias("run_no")).distinct()
    b = bindings.select("url", F.col("instr_no").alias("b_no"), "pos", "name", "value")
    latest = (runs.join(b, "url").filter(F.col("b_no") < F.col("run_no"))
              .groupBy("url", "run_no", "name")
              .agg(F.max_by("value", F.struct("b_no", "pos")).alias("value")))
    return latest.groupBy("url", F.col("run_no").alias("instr_no")).agg(
        F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("env"))


def _expand_once(word: Column, env: Column) -> Column:
    found = F.regexp_extract_all(word, F.lit(f"({shell.VARIABLE_PATTERN})"), 1)
    pieces = F.split(word, shell.VARIABLE_PATTERN, -1)
    return F.array_join(F.transform(pieces, lambda p, i: F.concat(p, F.coalesce(
        F.try_element_at(env, F.regexp_replace(F.try_element_at(found, i + 1), r"[${}]", "")),
        F.try_element_at(found, i + 1), F.lit("")))), "")


# White space of a quoted word, and what stands for it while variables are replaced.
_OWN_SPACES, _HELD_SPACES = " \t\n\r", "\ue000\ue001\ue002\ue003"


def _expand_word(word: Column, env: Column) -> Column:
    """``struct(words, dropped)`` for one RUN word under the bindings ``env``.

    A word is split at white space that comes from a value, not at its own.
    """
    def restored(w: Column) -> Column:
        return F.translate(w, _HELD_SPACES, _OWN_SPACES)

    plain = F.struct(F.array(word).alias("words"), F.lit(None).cast("string").alias("dropped"))
    has_var = word.contains("$") & word.rlike(shell.VARIABLE_PATTERN)
    word = F.translate(word, _OWN_SPACES, _HELD_SPACES)
    before = F.regexp_extract(word, f"^(.*?)({shell.VARIABLE_PATTERN})", 1)
    cut = F.when(before.rlike("[=<>!~]"), F.regexp_extract(word, r"^[^=<>!~]*", 0)).otherwise(word)
    expanded = F.aggregate(F.sequence(F.lit(1), F.lit(shell.MAX_EXPANSION_ROUNDS)), cut,
                           lambda acc, r: F.when(acc.rlike(shell.VARIABLE_PATTERN),
                                                 _expand_once(acc, env)).otherwise(acc))
    unresolved = expanded.rlike(shell.VARIABLE_PATTERN)
    words = F.when(unresolved, F.array().cast("array<string>")).otherwise(
        F.transform(F.filter(F.split(expanded, r"\s+"), lambda x: x != ""), restored))
    substituted = F.struct(words.alias("words"), F.when(unresolved, restored(expanded)).alias("dropped"))
    return F.when(has_var, substituted).otherwise(plain)


def expand_variables(commands: DataFrame, bindings: DataFrame) -> DataFrame:
    """Commands with ``$VAR``/``${VAR}`` replaced: ``url, instr_no, cmd_no, words, dropped``."""
    ok = commands.filter(F.col("error").isNull())
    env = environments(ok, bindings)
    empty = F.create_map().cast("map<string,string>")
    joined = ok.join(env, ["url", "instr_no"], "left").withColumn("env", F.coalesce("env", empty))
    parts = F.transform("words", lambda w: _expand_word(w, F.col("env")))
    return joined.select(
        "url", "instr_no", "cmd_no",
        F.flatten(F.transform(parts, lambda p: p["words"])).alias("words"),
        F.filter(F.transform(parts, lambda p: p["dropped"]), lambda d: d.isNotNull()).alias("dropped"))


def _after_prefix(words: Column, prefixes: list[list[str]]) -> Column:
    """Words after the first matching command prefix, or null when none matches."""
    out = F.lit(None).cast("array<string>")
    for p in sorted(prefixes, key=len):
        n = len(p)
        match = F.slice(words, 1, n) == F.array(*[F.lit(x) for x in p])
        out = F.when(match, F.slice(words, n + 1, F.greatest(F.size(words) - n, F.lit(0)))).otherwise(out)
    return out


def _after_install(words: Column) -> Column:
    idx = F.array_position(words, "install")
    return F.when(idx > 0, F.slice(words, (idx + 1).cast("int"),
                                   F.greatest(F.size(words) - idx, F.lit(0)).cast("int")))


def apt_targets(args: Column) -> Column:
    """Packages among apt-get arguments after ``install``, with their versions."""
    return F.filter(args, lambda w, i: ~(
        w.isin(shell.APT_COMMAND_WORDS) | w.startswith("-") | w.contains("::")
        | F.coalesce(F.when(i > 0, F.try_element_at(args, i).isin(shell.APT_VALUE_OPTIONS)),
                     F.lit(False))))


def apt_names(args: Column) -> Column:
    """Package names among apt-get arguments after ``install``."""
    return F.filter(F.transform(apt_targets(args), lambda w: F.substring_index(w, "=", 1)), lambda w: w != "")


def pip_targets_of(args: Column) -> Column:
    """Classified pip targets after ``install``: ``array<struct<kind, target>>``."""
    folded = shell.pip_target_fold(args)
    typed = F.transform(folded, lambda x: F.struct(shell.target_kind(x["k"], x["t"]).alias("kind"),
                                                   x["t"].alias("target")))
    return F.filter(typed, lambda x: x["kind"].isNotNull())


def pip_mention_of(kind: Column, target: Column) -> Column:
    """Mention name of a classified target (packages cut at their version specifier)."""
    return F.when(kind == "package", shell.cut_at_version(target)).otherwise(target)


DEFAULT_APT_PREFIXES = [["apt-get"]]
DEFAULT_PIP_PREFIXES = [["pip"]]
BROAD_APT_PREFIXES = [["apt-get"], ["apt"], ["sudo", "apt-get"], ["sudo", "apt"]]
BROAD_PIP_PREFIXES = [["pip"], ["pip2"], ["pip3"], ["python", "-m", "pip"],
                      ["python3", "-m", "pip"], ["sudo", "pip"], ["sudo", "pip3"]]


def _number(rows: DataFrame, order: list[str]) -> DataFrame:
    w = Window.partitionBy("url", "system").orderBy(*order)
    return rows.withColumn("pos", F.row_number().over(w).cast("int"))


def apt_mentions(expanded: DataFrame, prefixes: list[list[str]] = DEFAULT_APT_PREFIXES) -> DataFrame:
    """apt packages installed by each Dockerfile: ``url, pos, system, kind, name``."""
    args = _after_install(_after_prefix(F.col("words"), prefixes))
    rows = (expanded.select("url", "instr_no", "cmd_no", F.posexplode(apt_names(args)).alias("w", "name"))
            .withColumn("system", F.lit("apt")).withColumn("kind", F.lit("package")))
    return _number(rows, ["instr_no", "cmd_no", "w"]).select("url", "pos", "system", "kind", "name")


def pip_command_targets(expanded: DataFrame,
                        prefixes: list[list[str]] = DEFAULT_PIP_PREFIXES) -> DataFrame:
    """Classified pip targets of Dockerfile commands, local paths included."""
    args = _after_install(_after_prefix(F.col("words"), prefixes))
    return expanded.select("url", "instr_no", "cmd_no",
                           F.posexplode(pip_targets_of(args)).alias("w", "t")) \
        .select("url", "instr_no", "cmd_no", "w", F.col("t.kind").alias("kind"),
                F.col("t.target").alias("target"))


def pip_mentions(expanded: DataFrame, prefixes: list[list[str]] = DEFAULT_PIP_PREFIXES) -> DataFrame:
    """pip packages, includes and VCS targets of each Dockerfile: ``url, pos, system, kind, name``."""
    t = pip_command_targets(expanded, prefixes).filter(F.col("kind") != "local")
    rows = t.select("url", "instr_no", "cmd_no", "w", F.lit("pip").alias("system"), "kind",
                    pip_mention_of(F.col("kind"), F.col("target")).alias("name")) \
        .filter(F.col("name") != "")
    return _number(rows, ["instr_no", "cmd_no", "w"]).select("url", "pos", "system", "kind", "name")


#: A package with one exact version: name, [extras], operator, version without wildcard or variable.
PIP_PIN = r"^([^=<>!~\[\s]+)(?:\[[^\]]*\])?==([^=<>!~,;*$\s]+)$"
APT_PIN = r"^([^=<>!~\s]+)=([^=*$\s]+)$"


def pins(targets: DataFrame) -> DataFrame:
    """Exact versions among install targets (``url, system, target``): ``url, system, key, version``."""
    def part(i: int) -> Column:
        return F.when(F.col("system") == "apt", F.regexp_extract("target", APT_PIN, i)) \
            .otherwise(F.regexp_extract("target", PIP_PIN, i))

    return (targets.select("url", "system", package_key(F.col("system"), part(1)).alias("key"),
                           part(2).alias("version")).filter(F.col("version") != ""))


def apt_command_targets(expanded: DataFrame, prefixes: list[list[str]] = DEFAULT_APT_PREFIXES) -> DataFrame:
    """Packages that Dockerfile commands install with apt-get, as written: ``url, target``."""
    args = _after_install(_after_prefix(F.col("words"), prefixes))
    return expanded.select("url", F.explode(apt_targets(args)).alias("target"))


def package_installs(expanded: DataFrame, apt_prefixes: list[list[str]] = DEFAULT_APT_PREFIXES,
                     pip_prefixes: list[list[str]] = DEFAULT_PIP_PREFIXES) -> DataFrame:
    """Which command installs which package: ``url, instr_no, cmd_no, system, key``."""
    args = _after_install(_after_prefix(F.col("words"), apt_prefixes))
    apt = expanded.select("url", "instr_no", "cmd_no", F.lit("apt").alias("system"), F.explode(apt_names(args)).alias("name"))
    pip = (pip_command_targets(expanded, pip_prefixes).filter(F.col("kind") == "package")
           .select("url", "instr_no", "cmd_no", F.lit("pip").alias("system"), shell.cut_at_version(F.col("target")).alias("name")))
    found = apt.unionByName(pip).filter(F.col("name") != "")
    return found.select("url", "instr_no", "cmd_no", "system",
                        package_key(F.col("system"), strip_extras(F.col("name"))).alias("key")).distinct()


def unbound_variables(expanded: DataFrame) -> DataFrame:
    """Per file and variable, the dropped words that name it first."""
    d = expanded.select("url", "instr_no", F.explode("dropped").alias("word"))
    var = F.regexp_replace(F.regexp_extract("word", f"({shell.VARIABLE_PATTERN})", 1), r"[${}]", "")
    return (d.select("url", "instr_no", var.alias("variable"))
            .groupBy("url", "variable")
            .agg(F.count(F.lit(1)).alias("n_words"), F.min("instr_no").alias("first_instr_no"))
            .select("url", "variable", F.col("n_words").cast("bigint"),
                    F.col("first_instr_no").cast("int")))


def basket_tokens(mentions: DataFrame) -> Column:
    """Item token of a mention: ``apt_x``, ``pip_x``, ``pip_vcs_x`` or ``pip_req_x``."""
    return (F.when(F.col("kind") == "vcs", F.concat(F.lit("pip_vcs_"), F.col("name")))
            .when(F.col("kind") == "include", F.concat(F.lit("pip_req_"), F.col("name")))
            .otherwise(F.concat(F.col("system"), F.lit("_"), F.col("name"))))
