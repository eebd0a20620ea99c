"""Extraction cases that are easily mistaken: redirections, quoting, spaced versions, deep code."""

from __future__ import annotations

import re

from pyspark.sql import functions as F
from pkgweave.operators import dockerfile as dk
from pkgweave.operators import mining
from pkgweave.operators import requirements as rq
from pkgweave.operators.pysource import parse_source


def args(text):
    return [(op, arg, error) for _, op, arg, error in dk.split_instructions(text)]


def test_only_here_documents_take_the_lines_after_them():
    for first in ('grep x <<< "foo"', "echo $((1<<2))", "echo '<<EOF'", "cat <<EOF"):
        found = args(f"RUN {first}\nRUN pip install a")
        assert found[-1] == ("RUN", "pip install a", None)
    assert args("RUN cat <<EOF\nRUN no\nEOF\nRUN yes") == [("RUN", "cat <<EOF", "heredoc"), ("RUN", "yes", None)]


def test_lone_backslashes_are_blank_lines():
    assert args("\\\n\nRUN a\n\\") == [("RUN", "a", None)]


def test_values_and_words_keep_their_quoted_parts(spark):
    text = 'ENV P="/a":/b Q="x y" N=1 L="c d"\nRUN echo "hello  big $N" $L $P'
    instr = dk.instructions(spark.createDataFrame([("u", text)], "url string, text string"))
    bindings = dk.env_bindings(instr)
    assert {r["name"]: r["value"] for r in bindings.collect()} == {"P": '"/a":/b', "Q": "x y", "N": "1", "L": "c d"}
    words = dk.expand_variables(dk.run_commands(instr), bindings).first()["words"]
    assert words == ["echo", "hello  big 1", "c", "d", '"/a":/b']


def test_spaced_version_lists_belong_to_their_package(spark):
    found = spark.range(1).select(F.explode(rq.file_targets(F.lit("a >= 1.0 , < 2.0\nb ~= 1"))).alias("t")).collect()
    assert len(found) == 2


def test_long_expressions_keep_their_imports():
    text = "import numpy as np\nx = " + " + ".join(["'a'"] * 600) + "\ny = np.array(x).sum().real"
    assert parse_source(text, frozenset()) == (["numpy"], ["numpy.array", "numpy.array.sum"])


def test_rules_of_long_itemsets(spark):
    """Every subset of one long basket is frequent; each of its splits is a rule."""
    from itertools import combinations

    names = "abcdefg"
    sets = [(list(s), 2) for k in range(1, 8) for s in combinations(names, k)]
    rules = mining.association_rules(spark.createDataFrame(sets, "items array<string>, freq long"), 2)
    assert rules.count() == sum(2 ** len(s) - 2 for s, _ in sets)
    assert rules.dropDuplicates(["antecedent", "consequent"]).count() == rules.count()


def test_here_documents_end_at_their_own_words():
    """Made-up Dockerfiles: several here-documents, words with dashes and quotes, indented endings."""
    def args(text):
        return [arg for _, _, arg, _ in dk.split_instructions(text)]

    assert args("RUN cat <<A <<B\nRUN one\nA\nRUN two\nB\nRUN yes") == ["cat <<A <<B", "yes"]
    assert args("RUN cat <<END-OF>x\nRUN no\nEND\nEND-OF\nRUN yes") == ["cat <<END-OF>x", "yes"]
    assert args("RUN cat <<EOF\nRUN no\n  EOF\n\tEOF\nEOF\nRUN yes") == ["cat <<EOF", "yes"]
    assert args("RUN cat <<-'E F'\nRUN no\n E F\n\t\tE F\nRUN yes") == ["cat <<-'E F'", "yes"]
    assert args("RUN cat <<EOF\nRUN yes") == ["cat <<EOF", "yes"]


def test_byte_order_marks_and_decorators():
    assert parse_source("\ufeffimport yaml", frozenset()) == (["yaml"], [])
    assert parse_source("import a\n@a.deco()\ndef f(x=a.g()) -> a.h():\n    import b as a\n    a.k()\n", frozenset()) == (
        ["a", "b"], ["a.deco", "a.g", "a.h", "b.k"])
