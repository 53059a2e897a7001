"""Loads of whole days into lasting star tables, with the growth of every table per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstar.operators import enrich as E
from clickstar.operators import star as S
from clickstar.operators.monitors import utc_date
from clickstar.session import fresh_folder, path_exists
from clickstar.sources.sinks import insert_if_absent, new_rows
from clickstar.sources.tables import read_messages
from clickstar.streaming.source import BATCH_MESSAGES
from clickstar.streaming.star_load import REJECTS, star_events

GROWTH_SCHEMA = "load_date DATE, table_name STRING, rows_added BIGINT, row_count BIGINT"
# Microseconds that are counted together at first, over an hour; halves of it never overlap.
SLOT = 1 << 32


def batches(messages: DataFrame, limit: int) -> list[tuple[int, int]]:
    """Spans of broker time, in microseconds, that hold at most ``limit`` messages each, earliest first.

    Slots of about an hour are put together; one with more is halved until its parts are small enough or a single instant.
    """
    at = F.unix_micros("timestamp")
    counts = lambda width, rows: sorted((r.slot, r["count"]) for r in rows.groupBy(F.floor(at / width).cast("long").alias("slot")).count().collect())
    spans, width = [(slot * SLOT, (slot + 1) * SLOT, n) for slot, n in counts(SLOT, messages)], SLOT
    while any(n > limit and end - begin > 1 for begin, end, n in spans):
        width //= 2
        full = [(b, e) for b, e, n in spans if n > limit and e - b > 1]
        within = messages.where(" OR ".join(f"unix_micros(timestamp) >= {b} AND unix_micros(timestamp) < {e}" for b, e in full))
        spans = sorted([s for s in spans if s[:2] not in full] + [(slot * width, (slot + 1) * width, n) for slot, n in counts(width, within)])
    out: list[list[int]] = []
    for begin, end, n in spans:
        if out and out[-1][2] + n <= limit:
            out[-1][1:] = [end, out[-1][2] + n]
        else:
            out.append([begin, end, n])
    return [(begin, end) for begin, end, _ in out]


def dated_rows(events: DataFrame, table: S.StarTable) -> DataFrame:
    """The rows of one table for all dates of ``events`` at once, each with its ``first_date``.

    Each row is what a load of its first date alone would have added: only the events of that date
    reach its builder. So many days take one pass, in the result of one load after another. Builders that
    take columns to keep apart build all dates at once, and no event is joined; a key then has a row per date at most.
    """
    if table is S.FACT:  # the earliest copy of an event is of its first date
        return E.first_copies(events.select(*S.COPY_COLUMNS, F.col("load_date").alias("first_date")), id_col="event_id").select(*S.FACT_COLUMNS, "first_date")
    if table.takes_by:
        first = F.min("load_date").over(Window.partitionBy(*table.key))
        return table.build(events, "load_date").withColumn("first_date", first).where("load_date = first_date").drop("load_date")
    source = table.source_key or table.key
    firsts = events.groupBy(*source).agg(F.min("load_date").alias("first_date"))
    firsts = firsts.select(*[F.col(c).alias(f"first_{k}") for c, k in zip(source, table.key)], "first_date")
    same = lambda columns: [F.col(c).eqNullSafe(F.col(f"first_{k}")) for c, k in zip(columns, table.key)]
    on_first = events.join(firsts, [*same(source), F.col("load_date") == F.col("first_date")], "left_semi")
    return table.build(on_first).join(firsts, same(table.key)).drop(*[f"first_{k}" for k in table.key])


def add_by_date(events: DataFrame, table: S.StarTable, path: str) -> dict[dt.date, int]:
    """Add the ``dated_rows`` that the table at ``path`` lacks; the rows added per date."""
    rows = dated_rows(events, table).persist()
    fresh = new_rows(events.sparkSession, rows, path, table.key).persist()
    try:
        added = {r.first_date: r["count"] for r in fresh.groupBy("first_date").count().collect()}
        fresh.drop("first_date").sortWithinPartitions(*table.key).write.mode("append").parquet(path)
        return added
    finally:
        fresh.unpersist()
        rows.unpersist()


def load_days(messages: DataFrame, root: str, lookups: E.Lookups, limit: int = BATCH_MESSAGES,
              dimensions: tuple[S.StarTable, ...] = S.DIMENSIONS) -> DataFrame:
    """Load all dates (UTC, by broker time) of ``messages`` into the star under ``root``; growth per date and table.

    Only keys that a table lacks are added, so a date loaded again adds nothing. Facts without an event id
    go to a table of rejects. At most ``limit`` messages are loaded at a time, in order of time. A failed
    load may be run again: what it had written stays and is not added twice.
    """
    spark = messages.sparkSession
    tables = (*dimensions, S.FACT)
    counts = {t.name: spark.read.parquet(f"{root}/{t.name}").count() if path_exists(spark, f"{root}/{t.name}") else 0 for t in tables}
    added: dict[tuple[dt.date, str], int] = {}
    for begin, end in batches(messages, limit):
        span = messages.where(F.col("timestamp").between(F.timestamp_micros(F.lit(begin)), F.timestamp_micros(F.lit(end - 1))))
        events = star_events(span, lookups, dimensions).withColumn("load_date", utc_date("timestamp")).persist()
        try:
            for date in events.select("load_date").distinct().collect():
                for table in tables:
                    added.setdefault((date.load_date, table.name), 0)
            for table in tables:
                for date, n in add_by_date(events, table, f"{root}/{table.name}").items():
                    added[date, table.name] += n
            rejects = events.where("event_id IS NULL").select("topic", "partition", "offset", *S.FACT_COLUMNS)
            insert_if_absent(spark, rejects, f"{root}/{REJECTS}", ("topic", "partition", "offset"))
        finally:
            events.unpersist()
    growth = []
    for (date, name), n in sorted(added.items()):
        counts[name] += n
        growth.append((date, name, n, counts[name]))
    return spark.createDataFrame(growth, GROWTH_SCHEMA)


def star_daily_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load every day's messages into the star under ``root`` (new if None); how much each table grew per day."""
    return load_days(read_messages(spark, folder), root or fresh_folder(spark, "star"), E.Lookups.load(spark, folder))
