"""Streaming load of the star schema: seven dimensions and the event fact, safe to replay.

Each micro-batch is decoded and enriched once and cached; then every dimension and the fact are
built from it and appended with insert-if-absent, dimensions first. The target tables hold the
keys already seen, so the stream needs no state of its own: replaying a batch, or the whole
input, adds nothing. Fact rows without an event id go to a rejects table, and every batch and
table gets an audit row (rows written, skipped or failed). A failed table fails the batch after
the audit is written, so Spark retries it from the checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.functions.payload import with_decoded
from clickstar.operators import enrich as E
from clickstar.operators import star as S
from clickstar.operators.decode import decode_messages
from clickstar.operators.restatement import restate_places
from clickstar.session import fresh_folder, path_exists
from clickstar.sources.sinks import AUDIT_SCHEMA, WriteResult, insert_if_absent, jdbc_insert_if_absent
from clickstar.sources.tables import read_messages, spread
from clickstar.streaming.relay import archive_rows
from clickstar.streaming.source import BATCH_FILES, message_stream, with_trigger

REJECTS = "fact_event_rejects"
AUDIT = "load_audit"


def star_events(messages: DataFrame, lookups: E.Lookups, dimensions: tuple[S.StarTable, ...] = S.DIMENSIONS) -> DataFrame:
    """Enriched events with their message's order and, as ``fields``, what ``dimensions`` read besides.

    Columns that neither the fact nor a dimension reads are left out.
    """
    own = list(dict.fromkeys(f for table in dimensions for f in table.fields))
    decoded = decode_messages(messages, keep=("timestamp",), fields=list(dict.fromkeys([*E.fields_for(E.ALL_PARTS), *own])))
    if own:
        decoded = decoded.withColumn("fields", F.struct(*own))
    events = E.enrich(decoded, lookups, E.ALL_PARTS, keep=("topic", "partition", "offset", "timestamp", *["fields"] * bool(own)))
    if any(table.reads is None for table in dimensions):
        return events
    read = {"topic", *S.COPY_COLUMNS, "fields"}.union(*(table.reads for table in dimensions))
    return events.select(*[c for c in events.columns if c in read])


@dataclass
class JdbcSink:
    """Writes star tables into a relational database with insert-if-absent (staging table plus
    one set-based insert per table). Needs the database's JDBC driver on the classpath."""

    url: str
    properties: dict

    def __call__(self, spark: SparkSession, rows: DataFrame, table: str, key: tuple[str, ...]) -> WriteResult:
        jdbc_insert_if_absent(rows, self.url, table, key, self.properties)
        return WriteResult(table, None, "written")


@dataclass
class StarLoader:
    """foreachBatch handler that loads one micro-batch into the star tables.

    Tables are Parquet folders under ``root``; with ``sink`` (such as ``JdbcSink``) the star
    tables go there instead, while the audit stays under ``root``. ``dimensions`` are written in order,
    before the fact.
    """

    root: str
    lookups: E.Lookups
    sink: object | None = None
    dimensions: tuple[S.StarTable, ...] = S.DIMENSIONS

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def enrich_batch(self, batch: DataFrame) -> DataFrame:
        return star_events(batch, self.lookups, self.dimensions)

    def load(self, batch: DataFrame, batch_id: int) -> list[WriteResult]:
        spark = batch.sparkSession
        if batch.isEmpty():
            results = [WriteResult(t.name, 0, "skipped") for t in (*self.dimensions, S.FACT)]
            self.audit(spark, batch_id, results)
            return results
        enriched = self.enrich_batch(spread(batch)).persist()
        results = []
        try:
            for table in self.dimensions:
                results.append(self._write(spark, table.name, table.key, lambda t=table: t.build(enriched)))
            first = E.first_copies(enriched.select(*S.COPY_COLUMNS), id_col="event_id")
            results.append(self._write(spark, S.FACT.name, S.FACT.key, lambda: S.fact_event(first)))
            rejects = enriched.where(F.col("event_id").isNull()).select("topic", "partition", "offset", *S.FACT_COLUMNS)
            results.append(self._write(spark, REJECTS, ("topic", "partition", "offset"), lambda: rejects))
        finally:
            enriched.unpersist()
        self.audit(spark, batch_id, results)
        failed = [r for r in results if r.status == "failed"]
        if failed:
            raise RuntimeError(f"batch {batch_id}: writing {', '.join(r.table_name for r in failed)} failed")
        return results

    def _write(self, spark: SparkSession, name: str, key: tuple[str, ...], build) -> WriteResult:
        try:
            if self.sink is not None:
                return self.sink(spark, build(), name, key)
            return insert_if_absent(spark, build(), self.path(name), key, name)
        except Exception as exc:
            return WriteResult(name, None, "failed", f"{type(exc).__name__}: {str(exc)[:500]}")

    def audit(self, spark: SparkSession, batch_id: int, results: list[WriteResult]) -> None:
        rows = [(int(batch_id), r.table_name, r.n_rows, r.status, r.error) for r in results]
        spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.path(AUDIT))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.load(batch, batch_id)


def start_star_load(spark: SparkSession, stream: DataFrame, root: str, lookups: E.Lookups,
                    checkpoint: str | None = None, available_now: bool = False, sink: object | None = None,
                    dimensions: tuple[S.StarTable, ...] = S.DIMENSIONS):
    """Start the star load query; tables land under ``root`` (or in ``sink``), progress under
    ``checkpoint``."""
    loader = StarLoader(root, lookups, sink, dimensions)
    writer = (stream.writeStream.queryName(f"star_load_{abs(hash(root)) % 10**8}")
              .option("checkpointLocation", checkpoint or f"{root}/_checkpoint")
              .foreachBatch(loader))
    return with_trigger(writer, available_now).start()


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, row_count) of the eight star tables under ``root``, 0 for a missing table."""
    parts = []
    for table in S.STAR_TABLES:
        path = f"{root}/{table.name}"
        if path_exists(spark, path):
            part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
        else:
            part = spark.range(1).select(F.lit(0).cast("bigint").alias("row_count"))
        parts.append(part.select(F.lit(table.name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_star_load(spark: SparkSession, folder: str, root: str | None = None,
                  max_files_per_trigger: int = BATCH_FILES, dimensions: tuple[S.StarTable, ...] = S.DIMENSIONS) -> str:
    """Drain the message table into a star schema under ``root`` (new when not given)."""
    root = root or fresh_folder(spark, "star")
    lookups = E.Lookups.load(spark, folder)
    stream = message_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    query = start_star_load(spark, stream, root, lookups, available_now=True, dimensions=dimensions)
    query.awaitTermination()
    return root


def star_schema_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream every message into a new star schema and report each table's row count."""
    return table_counts(spark, run_star_load(spark, folder))


def load_dim_campaign(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream every message into the star schema with a campaign dimension besides, and return that."""
    root = run_star_load(spark, folder, root, dimensions=(*S.DIMENSIONS, S.CAMPAIGN))
    return spark.read.parquet(f"{root}/{S.CAMPAIGN.name}")


def star_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit rows a star load writes: per batch and table, rows written, skipped or failed."""
    root = run_star_load(spark, folder)
    return spark.read.parquet(f"{root}/{AUDIT}")


def location_restatement(spark: SparkSession, folder: str, old: E.Lookups, out: str | None = None) -> DataFrame:
    """Load the star with an ``old`` edition of the geolocation data, then correct it by the one in ``folder``.

    The corrected fact and location tables go to ``out`` (a new folder if None); the result lists the facts that moved.
    """
    star = fresh_folder(spark, "star")
    start_star_load(spark, message_stream(spark, folder, max_files_per_trigger=BATCH_FILES), star, old, available_now=True).awaitTermination()
    checked = with_decoded(read_messages(spark, folder), ["_id", "ip"])
    archive = archive_rows(checked.where("reject_reason IS NULL").drop("value"), ("ip",))
    return restate_places(spark, star, out or fresh_folder(spark, "star"), archive, E.Lookups.load(spark, folder, agents=False))


def export_star_jdbc(spark: SparkSession, root: str, url: str, properties: dict) -> list[WriteResult]:
    """Copy the star tables under ``root`` into a database, dimensions before the fact, inserting
    only keys each table lacks."""
    sink = JdbcSink(url, properties)
    return [sink(spark, spark.read.parquet(f"{root}/{t.name}"), t.name, t.key) for t in S.STAR_TABLES]
