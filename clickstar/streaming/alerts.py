"""Live health alerts from streamed telemetry snapshots.

The five telemetry tables arrive as one stream of (table, row-as-JSON) records. Checks compare a poll with
the highest value of all polls before it. So three things are kept per UTC day: the day's readings, its
alerts, and its marks, the highest value of each cluster and watched series. A micro-batch appends its
rows and evaluates the days it touches, from their readings and the marks of earlier days; it
reads no older telemetry. Rows may arrive out of order: where a late poll raises the mark that a later day
started from, that day is evaluated again. Alerts and marks of a day are overwritten as a whole, and repeated rows
count once, so a replayed batch changes nothing and repeats no alert.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstar.operators import monitors as M
from clickstar.session import fresh_folder, path_exists, shared_root
from clickstar.sources.tables import read_table
from clickstar.streaming.source import streamed_table, with_trigger

TELEMETRY = ("monitor_polls", "end_offsets", "committed_offsets", "table_counts", "workers")
# The series of broker totals among the marks; the others are named after their table.
OFFSETS = "end offsets"
MARKS = "cluster string, series string, peak bigint, day date"
_DAY = T.StructField("day", T.DateType())
# Rows travel as JSON; keep instants to the microsecond.
_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def telemetry_stream(spark: SparkSession, folder: str) -> tuple[DataFrame, dict]:
    """One stream of (table, cluster, row) over the five telemetry tables, and their schemas."""
    schemas = {name: read_table(spark, folder, name).schema for name in TELEMETRY}
    parts = []
    for name in TELEMETRY:
        stream = streamed_table(spark.readStream.schema(schemas[name]), spark, folder, name)
        parts.append(stream.select(F.lit(name).alias("table"), "cluster",
                                   F.to_json(F.struct(*schemas[name].fieldNames()), _JSON_OPTIONS).alias("row")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out, schemas


class AlertWriter:
    """foreachBatch handler keeping readings, marks and alerts per day under ``root``."""

    def __init__(self, root: str, schemas: dict, watched: tuple[str, ...] = M.WATCHED_TABLES):
        self.root, self.schemas, self.watched = root, schemas, watched

    def readings(self, spark: SparkSession, name: str, days: list[dt.date]) -> DataFrame:
        """Rows of one telemetry table for some days; only their folders are read."""
        path = f"{self.root}/state/{name}"
        if not path_exists(spark, path):
            return spark.createDataFrame([], self.schemas[name])
        stored = spark.read.schema(T.StructType([*self.schemas[name].fields, _DAY])).parquet(path)
        return stored.where(F.col("day").isin(days)).drop("day")

    def marks(self, spark: SparkSession) -> DataFrame:
        """The highest value per cluster, series and day, a few rows for each day."""
        path = f"{self.root}/marks"
        return spark.read.schema(MARKS).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], MARKS)

    def with_carried(self, tables: dict[str, DataFrame], marks: DataFrame, days: list[dt.date]) -> dict[str, DataFrame]:
        """``tables`` with one more poll before each run of ``days``, which stands for all polls before it.

        It shows the marks reached by then and lies outside the days, so its own check is never reported.
        """
        starts = [day for day in days if day - dt.timedelta(days=1) not in days]
        begins = marks.sparkSession.createDataFrame([(d,) for d in starts], "start date")
        carried = marks.join(F.broadcast(begins), F.col("day") < F.col("start")).groupBy("cluster", "series", "start").agg(F.max("peak").alias("peak"))
        carried = carried.withColumn("snapshot_ts", F.timestamp_micros(F.unix_date("start") * F.lit(86_400_000_000) - 1))
        offsets = carried.where(F.col("series") == OFFSETS)
        counts = carried.where(F.col("series") != OFFSETS)
        polls = offsets.withColumn("monitor", F.lit("kafka")).unionByName(counts.withColumn("monitor", F.lit("postgres")))
        added = {
            "monitor_polls": polls,
            "end_offsets": offsets.select("cluster", "snapshot_ts", F.lit("carried").alias("topic"), F.lit(0).alias("partition"), F.col("peak").alias("end_offset")),
            "table_counts": counts.select("cluster", "snapshot_ts", F.col("series").alias("table_name"), F.col("peak").alias("row_count")),
        }
        return {name: table.unionByName(added[name].select(*table.columns)) if name in added else table for name, table in tables.items()}

    def evaluate(self, spark: SparkSession, days: list[dt.date]) -> None:
        """Write the alerts and marks of ``days`` anew."""
        tables = self.with_carried({name: self.readings(spark, name, days) for name in TELEMETRY}, self.marks(spark), days)
        polls, counts = tables["monitor_polls"], tables["table_counts"]
        ingest = M.ingest_growth_check(polls, counts, self.watched)
        alerts = M.health_alert_feed(M.kafka_health_check(polls, tables["end_offsets"], tables["committed_offsets"]),
                                     M.spark_health_check(polls, tables["workers"]), ingest)
        order = {table: i for i, table in enumerate(self.watched)}
        place = lambda c: F.coalesce(*[F.when(c == table, i) for table, i in order.items()])
        watched = polls.select("cluster").distinct().join(F.broadcast(spark.createDataFrame([(t,) for t in self.watched], "table_name string")))
        # A watched table counts only at polls whose check got as far as that table.
        checked = M.table_counts_per_poll(polls, counts, watched).join(ingest.select(*M.POLL, "failed_table"), M.POLL).where(
            F.col("failed_table").isNull() | (place(F.col("table_name")) <= place(F.col("failed_table"))))
        values = M.offset_totals(polls, tables["end_offsets"]).select(*M.POLL, F.lit(OFFSETS).alias("series"), F.col("total_end_offset").alias("peak"))
        values = values.unionByName(checked.select(*M.POLL, F.col("table_name").alias("series"), F.col("row_count").alias("peak")))
        day = M.utc_date("snapshot_ts").alias("day")
        peaks = values.select("*", day).where(F.col("day").isin(days)).groupBy("cluster", "series", "day").agg(F.max("peak").alias("peak"))
        shared_root(spark)
        found = alerts.select("*", day).where(F.col("day").isin(days)).checkpoint()
        # A row without a cluster stands for the day, so that a day whose alerts are all gone is overwritten too.
        blank = spark.createDataFrame([(d,) for d in days], "day date").select(*[F.lit(None).cast(found.schema[c].dataType).alias(c) for c in M.ALERT_COLUMNS], "day")
        for rows, name in ((peaks.checkpoint(), "marks"), (found.unionByName(blank), "alerts")):
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{self.root}/{name}")

    def restarted(self, before: DataFrame, spark: SparkSession, days: list[dt.date]) -> list[dt.date]:
        """Days that started from another mark than the current ones give."""
        later = self.marks(spark).select("day").distinct().where((F.col("day") > min(days)) & ~F.col("day").isin(days))
        reached = lambda marks, name: later.select(F.col("day").alias("later")).join(marks, F.col("day") < F.col("later")).groupBy("later", "cluster", "series").agg(F.max("peak").alias(name))
        both = reached(before, "old").join(reached(self.marks(spark), "new"), ["later", "cluster", "series"], "full")
        return sorted(r.later for r in both.where(~F.col("old").eqNullSafe(F.col("new"))).select("later").distinct().collect())

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        shared_root(spark)
        batch = batch.persist()
        try:
            days: set[dt.date] = set()
            for name in TELEMETRY:
                rows = batch.where(F.col("table") == name).select(
                    F.from_json("row", self.schemas[name], _JSON_OPTIONS).alias("r")).select("r.*", M.utc_date("r.snapshot_ts").alias("day"))
                days |= {r.day for r in rows.select("day").distinct().collect()}
                rows.write.mode("append").partitionBy("day").parquet(f"{self.root}/state/{name}")
        finally:
            batch.unpersist()
        todo = sorted(days)
        while todo:
            before = self.marks(spark).checkpoint()
            self.evaluate(spark, todo)
            todo = self.restarted(before, spark, todo)


def start_live_alerts(spark: SparkSession, folder: str, root: str, available_now: bool = False):
    stream, schemas = telemetry_stream(spark, folder)
    writer = stream.writeStream.option("checkpointLocation", f"{root}/_checkpoint").foreachBatch(
        AlertWriter(root, schemas))
    return with_trigger(writer, available_now).start()


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    # an explicit schema keeps cluster names text, whatever they look like
    texts = ", ".join(f"{c} string" for c in M.ALERT_COLUMNS if c not in ("cluster", "snapshot_ts"))
    alerts = spark.read.schema(f"cluster string, snapshot_ts timestamp, {texts}, day date").parquet(f"{root}/alerts")
    return alerts.where("cluster IS NOT NULL").select(*M.ALERT_COLUMNS)


def live_health_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Health alerts raised from the telemetry tables read as streams."""
    root = fresh_folder(spark, "alerts")
    start_live_alerts(spark, folder, root, available_now=True).awaitTermination()
    return current_alerts(spark, root)
