"""Formatting of conversations with templates that are only known by what they return.

The template renders the first turn, the first two turns, and so on. Comparing each output with
the one before shows which characters a turn adds, and whether the template changed what it had
written earlier. Rendering a turn with two other texts shows where its own text begins, which
gives the loss mask of the assistant's turns.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
#: Renders turns that begin at the given number of their conversation.
Template = Callable[[list[Turn], int], str]

SCHEMA = ("conv_id long, turn_no long, formatted string, loss_start long, loss_length long, rewrites boolean")


def escape(text: str) -> str:
    """``text`` without the control strings ``###`` and ``</turn>``; ``unescape`` reverses it."""
    return text.replace("\\", "\\\\").replace("##", "#\\#").replace("</", "<\\/")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def marked_turns(turns: list[Turn], first: int = 0) -> str:
    """Each turn as a header with its role, the text and an end mark."""
    return "".join(f"### {escape(role).replace('\n', '\\\n')}:\n{escape(text)}</turn>\n" for role, text in turns)


_TURN = re.compile(r"### ((?:[^\\\n]|\\.)*):\n(.*)</turn>\n", re.DOTALL)


def read_turn(formatted: str) -> Turn:
    """The turn that ``marked_turns`` has written."""
    return tuple(map(unescape, _TURN.fullmatch(formatted).groups()))


def spans(turns: list[Turn], template: Template, first: int, learn: str) -> Iterator[tuple[str, int, int, bool]]:
    """What each turn adds to the output, where its text lies there if its role is ``learn``, and
    whether the template rewrites history. If it does, all turns form one span without a mask."""
    before, found = "", []
    for i, (role, text) in enumerate(turns):
        after = template(turns[:i + 1], first)
        if not after.startswith(before):
            yield template(turns, first), 0, 0, True
            return
        start = length = 0
        if role == learn:
            one, other, none = (template([*turns[:i], (role, x)], first) for x in ("a", "b", ""))
            start, length = len(commonprefix([one, other])) - len(before), len(after) - len(none)
        found.append((after[len(before):], start, length, False))
        before = after
    yield from found


def format_conversations(rows: DataFrame, template: Template = marked_turns, learn: str = "assistant",
                         window: int | None = None) -> DataFrame:
    """``conv_id, turn_no, formatted, loss_start, loss_length, rewrites``: one row per turn.

    ``rows`` has ``conv_id, turn, role, text``. Turns are ordered by ``turn``, null first, and ties
    by role and text; repeated rows are turns of their own. Null roles and texts count as empty,
    and rows with a null ``conv_id`` as one conversation. ``formatted`` is what the turn adds to the
    output; the loss mask covers ``loss_length`` characters of it from ``loss_start``. The template sees
    all earlier turns. Only for one that treats every turn alone, as ``marked_turns`` does, may a
    ``window`` be given: so many turns are then rendered at a time, which keeps long conversations cheap.
    Each conversation's rows come out together and in order.
    """
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_()]
    names = [c.split()[0] for c in SCHEMA.split(", ")]

    def run(batches):
        turns = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found = []
        for conv_id, rows in groupby(turns, key=lambda row: row[0]):
            first = 0
            while part := [(role, text) for _, role, text in islice(rows, window)]:
                for i, span in enumerate(spans(part, template, first, learn)):
                    found.append((conv_id, first + i, *span))
                first += len(part)
                if len(found) >= 1000:
                    yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*found), types)], names=names)
                    found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*found), types)], names=names)

    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    return (rows.select(F.col("conv_id").cast("long"), "turn", role, text).repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn").mapInArrow(run, SCHEMA))


def digest(formatted: DataFrame) -> DataFrame:
    """What the output of ``format_conversations`` with ``marked_turns`` holds, one row per conversation.

    Reads the turns back from the formatted text: ``n_turns``, a digest of all roles and texts, the
    number of characters under the loss mask and their digest, and the characters of the output.
    """
    def run(batches):
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found = []
        for conv_id, turns in groupby(rows, key=lambda row: row[0]):
            n_turns = loss_chars = size = 0
            whole, loss = sha256(), sha256()
            for _, _, text, start, length, _ in turns:
                role, said = read_turn(text)
                whole.update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
                learned = unescape(text[start:start + length])
                loss.update(learned.encode("utf-8", "surrogatepass"))
                n_turns, loss_chars, size = n_turns + 1, loss_chars + len(learned), size + len(text)
            found.append((conv_id, n_turns, whole.hexdigest(), loss_chars, loss.hexdigest(), size))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in zip(*found)], names=names)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    names = [c.split()[0] for c in schema.split(", ")]
    return formatted.mapInArrow(run, schema)
