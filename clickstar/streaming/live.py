"""Live reports kept current as messages stream in.

Each event id counts once: ``dropDuplicates`` on the id keeps the seen ids as streaming state
(no watermark, since late events must still count; use the RocksDB state store at scale), and a
stateful ``groupBy().count()`` keeps the counts. Every micro-batch writes a fresh snapshot of the
report (top ten, or counts with shares) through ``foreachBatch``. Snapshots are numbered folders, and
``read_snapshot`` takes the last complete one: a reader never meets a half-written report, and a crash
leaves the one before in place.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstar.functions.columns import UNKNOWN, VIEW_EVENT, fact_product_id, lenient_int
from clickstar.functions.times import parse_local_time, time_key
from clickstar.operators import geo
from clickstar.operators.decode import decode_messages
from clickstar.operators.enrich import Lookups
from clickstar.operators.reports import with_share
from clickstar.session import file_system, fresh_folder
from clickstar.streaming.source import message_stream, with_trigger


def snapshots(spark: SparkSession, path: str, complete: bool = True) -> list[str]:
    """The snapshot folders under ``path`` in the order they were written."""
    files, found = file_system(spark, f"{path}/[0-9]*" + ("/_SUCCESS" if complete else ""))
    names = [f.getPath().getParent() if complete else f.getPath() for f in files.globStatus(found) or []]
    return sorted(name.toString() for name in names)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The report as of the last batch that was written whole."""
    found = snapshots(spark, path)
    if not found:
        raise FileNotFoundError(f"no report has been written to {path} yet")
    return spark.read.parquet(found[-1])


class SnapshotWriter:
    """foreachBatch handler that adds ``shape(counts)`` to ``path`` as the next snapshot.

    Of the snapshots it wrote itself it keeps the last two, so that a reader can finish with the older one.
    """

    def __init__(self, path: str, shape: Callable[[DataFrame], DataFrame]):
        self.path, self.shape, self.written = path, shape, []

    def __call__(self, counts: DataFrame, batch_id: int) -> None:
        spark = counts.sparkSession
        before = snapshots(spark, self.path, complete=False)
        number = int(before[-1].rsplit("/", 1)[-1]) + 1 if before else 0
        made = f"{self.path}/{number:012d}"
        self.shape(counts).write.parquet(made)
        self.written.append(made)
        while len(self.written) > 2:
            files, old = file_system(spark, self.written.pop(0))
            files.delete(old, True)


def distinct_events(stream: DataFrame, fields: list[str]) -> DataFrame:
    """Decoded events with an id, each id once across the whole stream."""
    events = decode_messages(stream, fields=["_id", *fields]).where(F.col("_id").isNotNull())
    return events.dropDuplicates(["_id"])


def start_live(counts: DataFrame, out: str, checkpoint: str, shape: Callable[[DataFrame], DataFrame],
               available_now: bool = False):
    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(SnapshotWriter(out, shape)))
    return with_trigger(writer, available_now).start()


def top_n(counts: DataFrame, n: int = 10) -> DataFrame:
    w = Window.partitionBy().orderBy(F.col("views").desc(), F.col("product_id").asc())
    top = counts.orderBy(F.col("views").desc(), F.col("product_id").asc()).limit(n)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_id", "views")


def live_top_products_counts(stream: DataFrame) -> DataFrame:
    events = distinct_events(stream, ["collection", "product_id"])
    viewed = events.select(fact_product_id("product_id").alias("product_id"), "collection").where(
        (F.col("collection") == VIEW_EVENT) & (F.col("product_id") != UNKNOWN))
    return viewed.groupBy("product_id").agg(F.count(F.lit(1)).alias("views"))


def live_geo_counts(stream: DataFrame, lookups: Lookups) -> DataFrame:
    events = distinct_events(stream, ["ip", "local_time"])
    placed = geo.with_places(events, "ip", lookups.buckets, lookups.broadcast_ranges, lookups.range_levels)
    day = F.to_date(parse_local_time(time_key("local_time")))
    return placed.groupBy(day.alias("local_date"), "country", "region", "city").agg(
        F.count(F.lit(1)).alias("events"))


def live_store_counts(stream: DataFrame) -> DataFrame:
    events = distinct_events(stream, ["store_id"])
    return events.groupBy(lenient_int("store_id").alias("store_id")).agg(F.count(F.lit(1)).alias("events"))


def store_shares(counts: DataFrame) -> DataFrame:
    named = counts.withColumn("store_name", F.concat(F.lit("store_"), F.col("store_id").cast("string")))
    return with_share(named).select("store_id", "store_name", "events", "share")


def _run(spark: SparkSession, name: str, counts: DataFrame, shape) -> DataFrame:
    root = fresh_folder(spark, name)
    start_live(counts, f"{root}/snapshot", f"{root}/_checkpoint", shape, True).awaitTermination()
    return read_snapshot(spark, f"{root}/snapshot")


def live_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most viewed products, kept current per micro-batch."""
    return _run(spark, "live_top_products", live_top_products_counts(message_stream(spark, folder)), top_n)


def live_geo_trends(spark: SparkSession, folder: str) -> DataFrame:
    lookups = Lookups.load(spark, folder, places=True, agents=False)
    counts = live_geo_counts(message_stream(spark, folder), lookups)
    return _run(spark, "live_geo_trends", counts, lambda c: c)


def live_store_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, "live_store_traffic", live_store_counts(message_stream(spark, folder)), store_shares)
