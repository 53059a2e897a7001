"""Formatting conversations with any chat template, and finding the turns in what it renders."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Renders a list of (role, text) as one string.
Template = Callable[[list[tuple[str, str]]], str]
#: Turns rendered as a whole. A longer conversation is formatted in parts of so many turns, each behind the
#: part before it, so a task holds the texts of twice as many turns at most.
PART = 512
#: Stand in for a text to see where the template puts it; the one is taken that the text doesn't start with.
PROBES = "\ue000", "\ue001"
#: Conversation parts that leave a task at a time.
ROWS = 256
FORMATTED = pa.schema({
    "conv_id": pa.int64(), "part": pa.int64(), "n_turns": pa.int64(), "formatted": pa.string(),
    "loss": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})), "rewritten": pa.int32(),
})
READ = pa.schema({
    "conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
    "loss_sha256": pa.string(), "formatted_chars": pa.int64(),
})
_TURN = re.compile(r"<turn ([^<\n]*)>\n([^<]*)</turn>\n")


def escape(text: str) -> str:
    """``text`` without the characters that control strings start with; ``unescape`` undoes it."""
    return text.replace("&", "&amp;").replace("<", "&lt;")


def unescape(text: str) -> str:
    return text.replace("&lt;", "<").replace("&#10;", "\n").replace("&#62;", ">").replace("&amp;", "&")


def turn_template(messages: list[tuple[str, str]]) -> str:
    """Turns between ``<turn role>`` and ``</turn>``, with both escaped inside roles and texts."""
    name = lambda role: escape(role).replace("\n", "&#10;").replace(">", "&#62;")
    return "".join(f"<turn {name(role)}>\n{escape(text)}</turn>\n" for role, text in messages)


def parsed(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs that ``turn_template`` rendered."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


@dataclass
class Rendered:
    """What a template makes of some turns: per turn its span and that of its text; ``rewritten`` is
    the first turn at which the template changed what it had rendered before, -1 if it never did."""

    text: str = ""
    turns: list[tuple[int, int]] = field(default_factory=list)
    contents: list[tuple[int, int]] = field(default_factory=list)
    rewritten: int = -1


def same_start(a: str, b: str) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if a[low:mid] == b[low:mid] else (low, mid - 1)
    return low


def render(messages: list[tuple[str, str]], template: Template, behind: int = 0) -> Rendered:
    """Render longer and longer beginnings of ``messages``, and compare each with the last.

    The first ``behind`` messages only come before: the result holds what the others add to them.

    What a turn adds is its span. Its text lies between what the rendering shares with one that has a
    probe in its place. A template that rewrites history has no lasting spans, so none are given from there on.
    """
    before = template(messages[:behind])
    out = Rendered(before)
    for i, (role, text) in enumerate(messages[behind:], behind):
        now = template(messages[: i + 1])
        if out.rewritten < 0 and not now.startswith(out.text):
            out.rewritten, out.turns, out.contents = i - behind, [], []
        if out.rewritten < 0:
            probed = template([*messages[:i], (role, PROBES[text.startswith(PROBES[0])])])
            start = same_start(now, probed)
            out.turns.append((len(out.text), len(now)))
            out.contents.append((start, start + 1 + len(now) - len(probed)))
        out.text = now
    if behind:
        cut = same_start(before, out.text)
        shifted = lambda spans: [(a - cut, b - cut) for a, b in spans]
        out.text, out.turns, out.contents = out.text[cut:], shifted(out.turns), shifted(out.contents)
    return out


def formatted(turns: DataFrame, template: Template = turn_template, learned: str = "assistant", part: int = PART) -> DataFrame:
    """``conv_id, turn, role, text`` to ``conv_id, part, n_turns, formatted, loss, rewritten``.

    ``loss`` lists the spans (start, end) of the texts of role ``learned``. Turns stand by turn number;
    null roles and texts count as empty, null turn numbers as the first. A conversation of up to ``part``
    turns is rendered whole. A longer one is rendered in parts, each behind the turns of the part before,
    and of each only what it adds is kept, so that the parts joined are the conversation. A template that
    looks further back than that sees no more of a longer conversation.
    """

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (conv_id, nth_part), turns in groupby(values(batches), itemgetter(0, 1)):
            placed = [(nth, role or "", text or "") for _, _, nth, role, text in turns]
            messages = [(role, text) for _, role, text in placed]
            behind = sum(nth < nth_part * part for nth, _, _ in placed)
            made, own = render(messages, template, behind), messages[behind:]
            loss = [{"start": a, "end": b} for (a, b), (role, _) in zip(made.contents, own) if role == learned]
            yield conv_id, nth_part, len(own), made.text, loss, made.rewritten

    told = Window.partitionBy("conv_id")
    placed = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text").select(
        "conv_id", "role", "text",
        (F.row_number().over(told.orderBy("turn", "role", "text")) - 1).cast("long").alias("nth"),
        F.count("*").over(told).alias("of"),
    )
    own = F.floor(F.col("nth") / part)
    # Turns also go to the next part, if there is one.
    parts = F.when((own + 1) * part < F.col("of"), F.array(own, own + 1)).otherwise(F.array(own))
    keyed = placed.select("conv_id", F.explode(parts).alias("part"), "nth", "role", "text")
    return keyed.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "nth").mapInArrow(
        lambda batches: tables(rendered(batches), FORMATTED), "conv_id long, part long, n_turns long, formatted string, loss array<struct<start:long,end:long>>, rewritten int"
    )


def values(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches as plain values."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def tables(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The rows as batches of ``ROWS``."""
    while some := list(islice(rows, ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema=schema)


def read_back(parts: DataFrame) -> DataFrame:
    """Per conversation what its formatted parts hold, read from them alone: ``conv_id, n_turns,
    turns_sha256`` (of role, newline, text, newline per turn), ``loss_chars, loss_sha256`` (of all text
    under the loss spans) and ``formatted_chars``. Parts stream through, so digests take little memory."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, own in groupby(values(batches), itemgetter(0)):
            n_turns, loss_chars, chars, turns, learned = 0, 0, 0, hashlib.sha256(), hashlib.sha256()
            for _, text, loss in own:
                for role, said in parsed(text):
                    n_turns += 1
                    turns.update(f"{role}\n{said}\n".encode())
                for span in loss:
                    said = unescape(text[span["start"] : span["end"]])
                    loss_chars += len(said)
                    learned.update(said.encode())
                chars += len(text)
            yield conv_id, n_turns, turns.hexdigest(), loss_chars, learned.hexdigest(), chars

    ordered = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part").select("conv_id", "formatted", "loss")
    return ordered.mapInArrow(
        lambda batches: tables(read(batches), READ),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
