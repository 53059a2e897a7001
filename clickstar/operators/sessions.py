"""Visitor sessions: a device's events split wherever it was idle for longer than a gap.

A window over a device's whole history would put a scraping device (a sizeable share of all
events) into one task. Instead sessions are built in two steps. First, events are cut into
pieces within (device, time chunk) groups, whose size is bounded by one device's traffic in one
chunk. Then pieces, far fewer than events, are chained per device: a piece starts a new session
when it begins more than the gap after everything before it ended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.session import shared_root

DEFAULT_GAP_SECONDS = 30 * 60
DEFAULT_CHUNK_SECONDS = 60 * 60
# What orders the events of a session.
ORDER = ("event_ts", "timestamp", "partition", "offset")


def in_pieces(events: DataFrame, columns: dict[str, Column], device_col: str = "device_id", ts_col: str = "event_ts",
              gap_seconds: int = DEFAULT_GAP_SECONDS, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Events with a device and an instant as (device_id, t, chunk, piece, ``columns``); t in microseconds."""
    rows = (events.where(F.col(device_col).isNotNull() & (F.col(device_col) != "") & F.col(ts_col).isNotNull())
            .select(F.col(device_col).alias("device_id"), F.unix_micros(ts_col).alias("t"),
                    *[value.alias(name) for name, value in columns.items()]))
    rows = rows.withColumn("chunk", F.floor(F.col("t") / (chunk_seconds * 1_000_000)))
    in_chunk = Window.partitionBy("device_id", "chunk").orderBy("t")
    rows = rows.withColumn("_new", F.coalesce(F.col("t") - F.lag("t").over(in_chunk) > gap_seconds * 1_000_000, F.lit(True)))
    return rows.withColumn("piece", F.sum(F.col("_new").cast("int")).over(
        in_chunk.rowsBetween(Window.unboundedPreceding, 0))).drop("_new")


def chained(pieces: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Pieces (device_id, start, end, ...) with the number of the ``session`` they belong to."""
    chain = Window.partitionBy("device_id").orderBy("start", "end")
    before = F.max("end").over(chain.rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.withColumn("_new", F.coalesce(F.col("start") - before > gap_seconds * 1_000_000, F.lit(True)))
    return pieces.withColumn("session", F.sum(F.col("_new").cast("int")).over(
        chain.rowsBetween(Window.unboundedPreceding, 0))).drop("_new")


def sessions(events: DataFrame, device_col: str = "device_id", ts_col: str = "event_ts",
             gap_seconds: int = DEFAULT_GAP_SECONDS, chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
             measures: dict[str, tuple[Callable[[str], Column], Column]] | None = None) -> DataFrame:
    """(device_id, session_start, session_end, events) for rows with a device and an instant.

    ``measures`` adds columns by name: an aggregate that may be taken in steps (``F.min`` or ``F.max``)
    and the expression over an event that it takes.
    """
    measures = measures or {}
    combined = [combine(name).alias(name) for name, (combine, _) in measures.items()]
    rows = in_pieces(events, {name: value for name, (_, value) in measures.items()}, device_col, ts_col, gap_seconds, chunk_seconds)
    pieces = rows.groupBy("device_id", "chunk", "piece").agg(
        F.min("t").alias("start"), F.max("t").alias("end"), F.count(F.lit(1)).alias("events"), *combined)
    out = chained(pieces, gap_seconds).groupBy("device_id", "session").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("events").alias("events"), *combined)
    return out.select("device_id", F.timestamp_micros("start").alias("session_start"),
                      F.timestamp_micros("end").alias("session_end"), F.col("events").cast("bigint"), *measures)


def moves(facts: DataFrame, item: Column) -> DataFrame:
    """(item, next_item, moves): how often an event of one ``item`` is followed by one of another in its session.

    Events whose ``item`` is NULL are skipped, and successive events of one item count once. Within a
    piece each event looks back at the one before; a piece's first then follows the last of the pieces before.
    """
    shared_root(facts.sparkSession)
    rows = in_pieces(facts, {"at": F.struct(*ORDER), "item": item}).checkpoint()
    piece = ["device_id", "chunk", "piece"]
    within = rows.where("item IS NOT NULL").select(
        F.lag("item").over(Window.partitionBy(*piece).orderBy("at")).alias("item"), F.col("item").alias("next_item"))
    seen = F.when(F.col("item").isNotNull(), F.col("at"))
    pieces = chained(rows.groupBy(*piece).agg(F.min("t").alias("start"), F.max("t").alias("end"),
                                              F.min_by("item", seen).alias("first"), F.max_by("item", seen).alias("last")))
    earlier = Window.partitionBy("device_id", "session").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    across = pieces.select(F.last("last", ignorenulls=True).over(earlier).alias("item"), F.col("first").alias("next_item"))
    return within.unionByName(across).where("item != next_item").groupBy("item", "next_item").agg(F.count("*").alias("moves"))


def followed(facts: DataFrame, asked: Column, answer: Column, columns: dict[str, Column]) -> DataFrame:
    """``columns`` of the ``asked`` events that an ``answer`` event follows later in their session."""
    shared_root(facts.sparkSession)
    rows = in_pieces(facts, {"at": F.struct(*ORDER), "asked": asked, "answer": answer, **columns}).checkpoint()
    piece = ["device_id", "chunk", "piece"]
    pieces = chained(rows.groupBy(*piece).agg(F.min("t").alias("start"), F.max("t").alias("end"), F.max(F.when(F.col("answer"), F.col("at"))).alias("answered")))
    answers = pieces.select(*piece, F.max("answered").over(Window.partitionBy("device_id", "session")).alias("answered"))
    return rows.where("asked").join(answers, piece).where("answered > at").select(*columns)
