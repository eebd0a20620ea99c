"""URL filtering with wildcard rules, all of them matched at once by bit operations.

Every rule's patterns become bits in a few machine words: bit i of a pattern says that its first i
items match what has been read. One character moves all patterns on together, by a shift and a
mask for that character, and a second mask holds the bits that a wildcard keeps. Whole batches of
URLs advance side by side.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pkgweave.llm.texts import byte_column, flat, table

CONTINUATION = range(0x80, 0xC0)


class Rule(NamedTuple):
    """A verdict for URLs that match any of the patterns. ``*`` stands for characters other than
    a slash, ``**`` for any characters and ``?`` for one character other than a slash."""

    name: str
    verdict: str
    patterns: tuple[str, ...]


def site_rule(name: str, verdict: str) -> Rule:
    """The rule for a host, its subdomains and all paths that begin alike, such as ``example.com/de/``."""
    return Rule(name, verdict, (f"{name}**", f"*.{name}**"))


class Automaton:
    """Masks for a set of patterns, over the bytes of UTF-8 text."""

    def __init__(self, patterns: list[str]):
        step, loop = [0] * 256, [0] * 256
        start, accept, bit = 0, [], 0
        for pattern in patterns:
            start |= 1 << bit
            items = pattern.replace("**", "\0")
            for item in items:
                if item in "*\0":
                    for c in range(256):
                        if item == "\0" or c != ord("/"):
                            loop[c] |= 1 << bit
                elif item == "?":
                    bit += 1
                    for c in range(256):
                        if c in CONTINUATION:
                            loop[c] |= 1 << bit
                        elif c != ord("/"):
                            step[c] |= 1 << bit
                else:
                    for c in item.encode():
                        bit += 1
                        step[c] |= 1 << bit
            accept.append(1 << bit)
            bit += 1
        self.words = bit // 64 + 1
        self.step, self.loop = self._words(step), self._words(loop)
        self.start, self.accept = self._words([start])[0], self._words(accept)

    def _words(self, masks: list[int]) -> np.ndarray:
        return np.array([[m >> 64 * w & 0xFFFFFFFFFFFFFFFF for w in range(self.words)] for m in masks], np.uint64)

    def match(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text, which patterns match it as a whole."""
        sizes = np.diff(offsets)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = offsets[:-1][order], sizes[order]
        state = np.tile(self.start, (len(order), 1))
        for at in range(int(sizes[0]) if len(sizes) else 0):
            n = np.searchsorted(-sizes, -at)  # texts that go on
            now, read = state[:n], data[starts[:n] + at]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = moved & self.step[read] | now & self.loop[read]
        found = np.empty((len(order), len(self.accept)), bool)
        found[order] = (state[:, None, :] & self.accept).any(axis=2)
        return found


def site_and_path(url) -> tuple:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://`` or for null."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def judge_urls(pages: DataFrame, rules: list[Rule], otherwise: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict``: one row per row of ``pages``.

    Patterns are matched against host and path together. Of several matching rules the one with
    the longest name wins, then the first. Without a match, and so for null or malformed URLs,
    ``rule`` is null and the verdict is ``otherwise``.
    """
    rules = sorted(rules, key=lambda r: -len(r.name))
    automaton = Automaton([p for r in rules for p in r.patterns])
    owner = np.repeat(np.arange(len(rules)), [len(r.patterns) for r in rules])
    names, verdicts = [r.name for r in rules] + [None], [r.verdict for r in rules] + [otherwise]

    def run(batches):
        for batch in batches:
            found = automaton.match(*flat(byte_column(batch, "target")))
            best = np.where(found, owner, len(rules)).min(axis=1, initial=len(rules))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("page_id", "host", "path")),
                 pa.array(names, pa.string()).take(pa.array(best)), pa.array(verdicts, pa.string()).take(pa.array(best))],
                names=["page_id", "host", "path", "rule", "verdict"])

    host, path = site_and_path(F.col("url"))
    return (pages.select(F.col("page_id").cast("long"), host.alias("host"), path.alias("path"))
            .withColumn("target", F.concat("host", "path"))
            .mapInArrow(run, "page_id long, host string, path string, rule string, verdict string"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page's address is allowed, and by which rule."""
    return judge_urls(table(spark, folder, "pages"), [
        site_rule("net/", "block"), site_rule("example.net/en/", "allow"),
        site_rule("example.com/de/", "block"), site_rule("org/fr/", "allow")])
