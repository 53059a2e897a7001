"""Health rules over telemetry snapshots: broker offsets and commits, Spark workers, star-table
row counts.

A poll is one (cluster, snapshot_ts) of a monitor. Rules that compare a poll with earlier ones
(throughput, ingest growth) use running windows partitioned by cluster over one row per poll, so a
task holds one cluster's poll series, never raw readings. Repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POLL = ["cluster", "snapshot_ts"]


def utc_hour(ts: str) -> Column:
    """Start of the instant's UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / 3600) * 3600)


def utc_date(ts: str) -> Column:
    """The instant's UTC calendar date, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))

# Defaults of the health checks.
LAG_GROUP = "archive-writer"
LAG_THRESHOLD = 15000
MIN_WORKERS = 1
MEMORY_LIMIT = 0.85
WATCHED_TABLES = ("fact_event",)

# Monitor (DAG) and alert label of each check task. The Spark monitor's name is spelled as the
# alert consumers expect it.
TASK_DAG = {
    "topic_check": "kafka_full_monitor",
    "throughput_check": "kafka_full_monitor",
    "consumer_lag_check": "kafka_full_monitor",
    "check_worker_resources": "saprk_cluster_monitor",
    "check_recent_ingest": "postgres_ingest_monitor",
}
TASK_LABEL = {
    "topic_check": "Kafka topic issue",
    "throughput_check": "Kafka throughput issue",
    "consumer_lag_check": "Kafka lag issue",
    "check_worker_resources": "Spark worker resource issue",
    "check_recent_ingest": "Postgres ingest issue",
}
ALERT_COLUMNS = ["cluster", "snapshot_ts", "dag", "task", "label", "detail", "message"]


def polls(monitor_polls: DataFrame, monitor: str) -> DataFrame:
    """Distinct polls of one monitor ('kafka', 'spark' or 'postgres')."""
    return monitor_polls.where(F.col("monitor") == monitor).select(*POLL).distinct()


def is_user_topic(topic: Column) -> Column:
    """Topics not starting with two underscores (an exact prefix, not a LIKE pattern)."""
    return ~topic.startswith("__")


def _earlier_max(value: str, partition: list[str]) -> Column:
    """Largest ``value`` at earlier polls of the partition, at least 0."""
    w = Window.partitionBy(*partition).orderBy("snapshot_ts").rowsBetween(Window.unboundedPreceding, -1)
    return F.greatest(F.lit(0).cast("bigint"), F.coalesce(F.max(value).over(w), F.lit(0).cast("bigint")))


def user_readings(end_offsets: DataFrame) -> DataFrame:
    """End offsets of user topics, one row per (cluster, snapshot_ts, topic, partition)."""
    return (end_offsets.where(is_user_topic(F.col("topic")))
            .dropDuplicates([*POLL, "topic", "partition"])
            .select(*POLL, "topic", "partition", "end_offset"))


def topic_presence(monitor_polls: DataFrame, end_offsets: DataFrame) -> DataFrame:
    counts = user_readings(end_offsets).groupBy(*POLL).agg(F.count_distinct("topic").alias("user_topics"))
    out = polls(monitor_polls, "kafka").join(counts, POLL, "left")
    n = F.coalesce(F.col("user_topics"), F.lit(0)).cast("bigint")
    return out.select(*POLL, n.alias("user_topics"), (n > 0).alias("passed"))


def offset_totals(monitor_polls: DataFrame, end_offsets: DataFrame) -> DataFrame:
    sums = user_readings(end_offsets).groupBy(*POLL).agg(
        F.count(F.lit(1)).alias("partitions"), F.sum("end_offset").alias("total_end_offset"))
    out = polls(monitor_polls, "kafka").join(sums, POLL, "left")
    return out.select(*POLL, F.coalesce("partitions", F.lit(0)).cast("bigint").alias("partitions"),
                      F.coalesce("total_end_offset", F.lit(0)).cast("bigint").alias("total_end_offset"))


def throughput_stall(monitor_polls: DataFrame, end_offsets: DataFrame) -> DataFrame:
    """Each poll's total against the running high-water mark of earlier polls (equal fails)."""
    totals = offset_totals(monitor_polls, end_offsets)
    marked = totals.withColumn("mark", _earlier_max("total_end_offset", ["cluster"]))
    return marked.select(*POLL, "total_end_offset", "mark",
                         (F.col("total_end_offset") > F.col("mark")).alias("passed"))


def _episodes(rows: DataFrame, keys: list[str], flag: Column) -> DataFrame:
    """Tags each row with ``_episode``: rows of one maximal run of consecutive flagged rows
    (ordered by snapshot_ts within ``keys``) share a tag. Returns only flagged rows."""
    order = Window.partitionBy(*keys).orderBy("snapshot_ts")
    tagged = rows.withColumn("_flag", flag).withColumn("_n", F.row_number().over(order))
    flagged = tagged.where(F.col("_flag"))
    order_f = Window.partitionBy(*keys).orderBy("snapshot_ts")
    return flagged.withColumn("_episode", F.col("_n") - F.row_number().over(order_f))


def stall_episodes(monitor_polls: DataFrame, end_offsets: DataFrame) -> DataFrame:
    stalls = _episodes(throughput_stall(monitor_polls, end_offsets), ["cluster"], ~F.col("passed"))
    return stalls.groupBy("cluster", "_episode").agg(
        F.min("snapshot_ts").alias("start_ts"), F.max("snapshot_ts").alias("end_ts"),
        F.count(F.lit(1)).alias("polls"), F.min_by("mark", "snapshot_ts").alias("mark"),
    ).select("cluster", "start_ts", "end_ts", "polls", "mark")


def partition_lag(monitor_polls: DataFrame, end_offsets: DataFrame, committed_offsets: DataFrame) -> DataFrame:
    """Lag per (group, user-topic partition) at each broker poll.

    Commits count when their topic is a user topic present among the poll's readings; the end
    offset is that partition's reading (0 when missing); a NULL commit counts as 0; lag is
    floored at 0.
    """
    readings = user_readings(end_offsets)
    present = readings.select(*POLL, "topic").distinct()
    kafka = polls(monitor_polls, "kafka")
    commits = (committed_offsets.dropDuplicates([*POLL, "group_id", "topic", "partition"])
               .join(kafka, POLL, "left_semi")
               .join(present, [*POLL, "topic"], "left_semi"))
    joined = commits.join(readings, [*POLL, "topic", "partition"], "left")
    end = F.coalesce(F.col("end_offset"), F.lit(0)).cast("bigint")
    lag = F.greatest(end - F.coalesce(F.col("committed_offset"), F.lit(0)), F.lit(0)).cast("bigint")
    return joined.select(*POLL, "group_id", "topic", "partition", end.alias("end_offset"),
                         "committed_offset", lag.alias("lag"))


def consumer_lag(monitor_polls: DataFrame, end_offsets: DataFrame, committed_offsets: DataFrame,
                 threshold: int = LAG_THRESHOLD) -> DataFrame:
    """Total lag per group and broker poll, for every group with a commit row at that poll."""
    kafka = polls(monitor_polls, "kafka")
    groups = committed_offsets.select(*POLL, "group_id").distinct().join(kafka, POLL, "left_semi")
    sums = partition_lag(monitor_polls, end_offsets, committed_offsets).groupBy(*POLL, "group_id").agg(
        F.count(F.lit(1)).alias("partitions"), F.sum("lag").alias("total_lag"))
    out = groups.join(sums, [*POLL, "group_id"], "left")
    total = F.coalesce("total_lag", F.lit(0)).cast("bigint")
    return out.select(*POLL, "group_id", F.coalesce("partitions", F.lit(0)).cast("bigint").alias("partitions"),
                      total.alias("total_lag"), (total > threshold).alias("breached"))


def lag_breach_episodes(monitor_polls: DataFrame, end_offsets: DataFrame, committed_offsets: DataFrame,
                        threshold: int = LAG_THRESHOLD) -> DataFrame:
    lags = consumer_lag(monitor_polls, end_offsets, committed_offsets, threshold)
    runs = _episodes(lags, ["cluster", "group_id"], F.col("breached"))
    return runs.groupBy("cluster", "group_id", "_episode").agg(
        F.min("snapshot_ts").alias("start_ts"), F.max("snapshot_ts").alias("end_ts"),
        F.count(F.lit(1)).alias("polls"), F.max("total_lag").alias("peak_lag"),
    ).select("cluster", "group_id", "start_ts", "end_ts", "polls", "peak_lag")


def consumer_lag_hourly_peak(lags: DataFrame) -> DataFrame:
    hour = utc_hour("snapshot_ts").alias("hour_start")
    return lags.groupBy("cluster", "group_id", hour).agg(
        F.count(F.lit(1)).alias("polls"), F.max("total_lag").alias("peak_lag"),
        F.count_if("breached").cast("bigint").alias("breached_polls"))


def kafka_health_check(monitor_polls: DataFrame, end_offsets: DataFrame, committed_offsets: DataFrame,
                       group: str = LAG_GROUP, threshold: int = LAG_THRESHOLD) -> DataFrame:
    """The broker check chain per poll; the first failing check names the failure."""
    topics = topic_presence(monitor_polls, end_offsets).select(*POLL, F.col("passed").alias("_topics_ok"))
    stall = throughput_stall(monitor_polls, end_offsets).select(
        *POLL, "total_end_offset", "mark", F.col("passed").alias("_growth_ok"))
    lag = (consumer_lag(monitor_polls, end_offsets, committed_offsets, threshold)
           .where(F.col("group_id") == group).select(*POLL, "total_lag"))
    chained = topics.join(stall, POLL, "inner").join(lag, POLL, "left")
    total_lag = F.coalesce("total_lag", F.lit(0))
    failed = (F.when(~F.col("_topics_ok"), F.lit("topic_check"))
              .when(~F.col("_growth_ok"), F.lit("throughput_check"))
              .when(total_lag > threshold, F.lit("consumer_lag_check")))
    detail = (F.when(~F.col("_topics_ok"), F.lit("No user topics found in Kafka cluster."))
              .when(~F.col("_growth_ok"), F.format_string("No new messages: previous=%d, current=%d",
                                                          "mark", "total_end_offset"))
              .when(total_lag > threshold, F.format_string("Total consumer lag %d exceeds threshold %d",
                                                           total_lag, F.lit(threshold))))
    return chained.select(*POLL, failed.alias("failed_task"), detail.alias("detail"))


def distinct_workers(workers: DataFrame) -> DataFrame:
    return workers.dropDuplicates([*POLL, "worker_id"])


def worker_count(monitor_polls: DataFrame, workers: DataFrame, minimum: int = MIN_WORKERS) -> DataFrame:
    counts = distinct_workers(workers).groupBy(*POLL).agg(F.count(F.lit(1)).alias("workers"))
    out = polls(monitor_polls, "spark").join(counts, POLL, "left")
    n = F.coalesce("workers", F.lit(0)).cast("bigint")
    return out.select(*POLL, n.alias("workers"), (n >= minimum).alias("passed"))


def worker_memory(workers: DataFrame, limit: float = MEMORY_LIMIT) -> DataFrame:
    """Memory use of each worker reading with a non-zero total; state is ignored."""
    rows = distinct_workers(workers).where(F.col("memory_total") > 0)
    ratio = F.col("memory_used") / F.col("memory_total")
    return rows.select(*POLL, "worker_id", ratio.alias("used_ratio")).select(
        *POLL, "worker_id", "used_ratio", F.bround(F.col("used_ratio") * 100, 0).cast("int").alias("pct"),
        (F.col("used_ratio") >= limit).alias("overloaded"))


def worker_memory_daily_peak(memory: DataFrame) -> DataFrame:
    return memory.groupBy("cluster", "worker_id", utc_date("snapshot_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("polls"), F.max("used_ratio").alias("peak_ratio"),
        F.count_if("overloaded").cast("bigint").alias("overloaded_polls"))


def spark_health_check(monitor_polls: DataFrame, workers: DataFrame, minimum: int = MIN_WORKERS,
                       limit: float = MEMORY_LIMIT) -> DataFrame:
    """Worker check per Spark poll: too few workers, else overloaded workers listed by id."""
    counts = worker_count(monitor_polls, workers, minimum)
    over = (worker_memory(workers, limit).where(F.col("overloaded"))
            .groupBy(*POLL).agg(F.array_sort(F.collect_list(F.struct("worker_id", "pct"))).alias("_over")))
    joined = counts.join(over, POLL, "left")
    listing = F.array_join(F.transform("_over", lambda w: F.format_string("%s at %d%%", w["worker_id"], w["pct"])), ", ")
    few = F.col("workers") < minimum
    has_over = F.coalesce(F.size("_over"), F.lit(0)) > 0
    failed = F.when(few | has_over, F.lit("check_worker_resources"))
    detail = (F.when(few, F.format_string("Only %d workers up (<%d)", "workers", F.lit(minimum)))
              .when(has_over, F.concat(F.lit("Worker memory overload: "), listing)))
    return joined.select(*POLL, "workers", failed.alias("failed_task"), detail.alias("detail"))


def table_counts_per_poll(monitor_polls: DataFrame, table_counts: DataFrame, tables: DataFrame) -> DataFrame:
    """Every (poll, table) pair with the table's count at that poll (0 when NULL or missing)."""
    pg = polls(monitor_polls, "postgres")
    counts = table_counts.dropDuplicates([*POLL, "table_name"]).select(*POLL, "table_name", "row_count")
    grid = pg.join(tables, "cluster", "inner")
    joined = grid.join(counts, [*POLL, "table_name"], "left")
    return joined.select(*POLL, "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


def ingest_freshness(monitor_polls: DataFrame, table_counts: DataFrame) -> DataFrame:
    """Every table seen in a cluster, at every poll: count against the running mark."""
    tables = table_counts.select("cluster", "table_name").distinct()
    grid = table_counts_per_poll(monitor_polls, table_counts, tables)
    marked = grid.withColumn("mark", _earlier_max("row_count", ["cluster", "table_name"]))
    return marked.select(*POLL, "table_name", "row_count", "mark",
                         (F.col("row_count") <= F.col("mark")).alias("stale"))


def ingest_growth_check(monitor_polls: DataFrame, table_counts: DataFrame,
                        watched: tuple[str, ...] = WATCHED_TABLES) -> DataFrame:
    """Growth check per poll over the watched tables, in order; the first stale table stops the
    poll, and a table's mark only counts polls at which it was checked."""
    pg = polls(monitor_polls, "postgres")
    state = pg.withColumn("failed_table", F.lit(None).cast("string")).withColumn(
        "_mark", F.lit(None).cast("bigint")).withColumn("_count", F.lit(None).cast("bigint"))
    counts = table_counts.dropDuplicates([*POLL, "table_name"])
    for table in watched:
        current = counts.where(F.col("table_name") == table).select(*POLL, F.col("row_count").alias("_rc"))
        step = state.join(current, POLL, "left").withColumn("_c", F.coalesce("_rc", F.lit(0)).cast("bigint"))
        checked = F.col("failed_table").isNull()
        # Mark: the largest count at earlier polls where this table was checked.
        step = step.withColumn("_checked_count", F.when(checked, F.col("_c")))
        step = step.withColumn("_m", _earlier_max("_checked_count", ["cluster"]))
        stale = checked & (F.col("_c") <= F.col("_m"))
        step = (step.withColumn("_mark", F.when(stale, F.col("_m")).otherwise(F.col("_mark")))
                .withColumn("_count", F.when(stale, F.col("_c")).otherwise(F.col("_count")))
                .withColumn("failed_table", F.when(stale, F.lit(table)).otherwise(F.col("failed_table"))))
        state = step.select(*POLL, "failed_table", "_mark", "_count")
    failed = F.when(F.col("failed_table").isNotNull(), F.lit("check_recent_ingest"))
    detail = F.when(F.col("failed_table").isNotNull(), F.format_string(
        "No new rows in %s (prev_max=%d, now=%d)", "failed_table", "_mark", "_count"))
    return state.select(*POLL, "failed_table", failed.alias("failed_task"), detail.alias("detail"))


def _alerts_from(checks: DataFrame) -> DataFrame:
    failed = checks.where(F.col("failed_task").isNotNull())
    dag = F.coalesce(*[F.when(F.col("failed_task") == t, F.lit(d)) for t, d in TASK_DAG.items()])
    label = F.coalesce(*[F.when(F.col("failed_task") == t, F.lit(lbl)) for t, lbl in TASK_LABEL.items()])
    rows = failed.select(*POLL, dag.alias("dag"), F.col("failed_task").alias("task"), label.alias("label"), "detail")
    message = F.concat(F.lit("WARNING: DAG "), F.col("dag"), F.lit(", Task "), F.col("task"),
                       F.lit(" failed: "), F.col("label"), F.col("detail"))
    return rows.select(*POLL, "dag", "task", "label", "detail", message.alias("message"))


def health_alert_feed(kafka: DataFrame, spark_checks: DataFrame, ingest: DataFrame) -> DataFrame:
    """One alert per failed check row, with monitor, task, label, detail and message text."""
    cols = [*POLL, "failed_task", "detail"]
    union = kafka.select(*cols).unionByName(spark_checks.select(*cols)).unionByName(ingest.select(*cols))
    return _alerts_from(union).select(*ALERT_COLUMNS)


def daily_alert_counts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy(utc_date("snapshot_ts").alias("alert_date"), "cluster", "task").agg(
        F.count(F.lit(1)).alias("alerts"), F.min("snapshot_ts").alias("first_ts"),
        F.max("snapshot_ts").alias("last_ts"))


def _readings(end_offsets: DataFrame) -> DataFrame:
    """All topics' readings, one per (cluster, snapshot_ts, topic, partition), with the
    previous reading of the same partition."""
    rows = end_offsets.dropDuplicates([*POLL, "topic", "partition"])
    w = Window.partitionBy("cluster", "topic", "partition").orderBy("snapshot_ts")
    return rows.withColumn("previous_offset", F.lag("end_offset").over(w))


def topic_ingest_rate(end_offsets: DataFrame) -> DataFrame:
    """Messages per topic and UTC hour from partition end-offset growth (a reset counts the
    new offset itself)."""
    rows = _readings(end_offsets).where(F.col("previous_offset").isNotNull())
    growth = F.when(F.col("end_offset") < F.col("previous_offset"), F.col("end_offset")).otherwise(
        F.col("end_offset") - F.col("previous_offset"))
    return rows.groupBy("cluster", "topic", utc_hour("snapshot_ts").alias("hour_start")).agg(
        F.sum(growth).cast("bigint").alias("messages"))


def offset_resets(end_offsets: DataFrame) -> DataFrame:
    rows = _readings(end_offsets).where(F.col("end_offset") < F.col("previous_offset"))
    return rows.select("cluster", "topic", "partition", "snapshot_ts", "previous_offset", "end_offset")
