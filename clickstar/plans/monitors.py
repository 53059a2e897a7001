"""Health checks and telemetry summaries over the monitor snapshot tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickstar.operators import monitors as M
from clickstar.sinks_io import write_table
from clickstar.sources.tables import read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def topic_presence(spark: SparkSession, folder: str) -> DataFrame:
    """User topics seen at each broker poll; a poll without any fails."""
    return M.topic_presence(_t(spark, folder, "monitor_polls"), _t(spark, folder, "end_offsets"))


def offset_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Summed end offsets of user-topic partitions at each broker poll."""
    return M.offset_totals(_t(spark, folder, "monitor_polls"), _t(spark, folder, "end_offsets"))


def throughput_stall(spark: SparkSession, folder: str) -> DataFrame:
    """Each broker poll's total against the running high-water mark of earlier polls."""
    return M.throughput_stall(_t(spark, folder, "monitor_polls"), _t(spark, folder, "end_offsets"))


def stall_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive failing throughput polls per cluster."""
    return M.stall_episodes(_t(spark, folder, "monitor_polls"), _t(spark, folder, "end_offsets"))


def partition_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Each consumer group's lag per user-topic partition at each broker poll."""
    return M.partition_lag(_t(spark, folder, "monitor_polls"), _t(spark, folder, "end_offsets"),
                           _t(spark, folder, "committed_offsets"))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Each consumer group's total lag per broker poll, flagged above the threshold."""
    return M.consumer_lag(_t(spark, folder, "monitor_polls"), _t(spark, folder, "end_offsets"),
                          _t(spark, folder, "committed_offsets"))


def lag_breach_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive polls where a group's lag stayed above the threshold."""
    return M.lag_breach_episodes(_t(spark, folder, "monitor_polls"), _t(spark, folder, "end_offsets"),
                                 _t(spark, folder, "committed_offsets"))


def consumer_lag_hourly_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Each group's worst total lag per UTC hour."""
    return M.consumer_lag_hourly_peak(consumer_lag(spark, folder))


def kafka_health_check(spark: SparkSession, folder: str) -> DataFrame:
    """The broker check chain per poll: topics, growth, lag; the first failure named."""
    return M.kafka_health_check(_t(spark, folder, "monitor_polls"), _t(spark, folder, "end_offsets"),
                                _t(spark, folder, "committed_offsets"))


def worker_count(spark: SparkSession, folder: str) -> DataFrame:
    """Spark workers listed at each poll; too few fails."""
    return M.worker_count(_t(spark, folder, "monitor_polls"), _t(spark, folder, "workers"))


def worker_memory(spark: SparkSession, folder: str) -> DataFrame:
    """Memory use of each Spark worker reading, flagged at 85% or more."""
    return M.worker_memory(_t(spark, folder, "workers"))


def worker_memory_daily_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Each worker's peak memory use per UTC day."""
    return M.worker_memory_daily_peak(worker_memory(spark, folder))


def spark_health_check(spark: SparkSession, folder: str) -> DataFrame:
    """The Spark worker check per poll: too few workers, else overloaded ones listed."""
    return M.spark_health_check(_t(spark, folder, "monitor_polls"), _t(spark, folder, "workers"))


def ingest_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Every table at every poll against its running row-count mark."""
    return M.ingest_freshness(_t(spark, folder, "monitor_polls"), _t(spark, folder, "table_counts"))


def ingest_growth_check(spark: SparkSession, folder: str) -> DataFrame:
    """The ingest growth check per poll over the watched star tables."""
    return M.ingest_growth_check(_t(spark, folder, "monitor_polls"), _t(spark, folder, "table_counts"))


def failed_checks(spark: SparkSession, folder: str) -> DataFrame:
    return M.health_alert_feed(kafka_health_check(spark, folder), spark_health_check(spark, folder),
                               ingest_growth_check(spark, folder))


def health_alert_feed(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Writes one alert row per failed broker, Spark or ingest check to a table for delivery."""
    return write_table(spark, failed_checks(spark, folder), "alerts", root=root)


def daily_alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts per UTC day, cluster and failed task."""
    return M.daily_alert_counts(failed_checks(spark, folder))


def topic_ingest_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Messages produced per topic and UTC hour, from end-offset growth."""
    return M.topic_ingest_rate(_t(spark, folder, "end_offsets"))


def offset_resets(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose end offset went backwards: a recreated topic."""
    return M.offset_resets(_t(spark, folder, "end_offsets"))


# Equivalent SQL (DuckDB dialect) stating what the checks above return, over tables registered
# under their own names. The test suite compares each job with its statement.

_KAFKA_POLLS = "SELECT DISTINCT cluster, snapshot_ts FROM monitor_polls WHERE monitor = 'kafka'"
_USER_READINGS = """SELECT cluster, snapshot_ts, topic, "partition", any_value(end_offset) AS end_offset
    FROM end_offsets WHERE NOT starts_with(topic, '__') GROUP BY ALL"""
_OFFSET_TOTALS_BODY = f"""
WITH polls AS ({_KAFKA_POLLS}), r AS ({_USER_READINGS})
SELECT p.cluster, p.snapshot_ts, CAST(count(r.topic) AS BIGINT) AS partitions,
       CAST(coalesce(sum(r.end_offset), 0) AS BIGINT) AS total_end_offset
FROM polls p LEFT JOIN r ON p.cluster = r.cluster AND p.snapshot_ts = r.snapshot_ts
GROUP BY p.cluster, p.snapshot_ts"""

TOPIC_PRESENCE_SQL = f"""
WITH polls AS ({_KAFKA_POLLS}),
     r AS (SELECT DISTINCT cluster, snapshot_ts, topic FROM end_offsets WHERE NOT starts_with(topic, '__'))
SELECT p.cluster, p.snapshot_ts, CAST(count(r.topic) AS BIGINT) AS user_topics, count(r.topic) > 0 AS passed
FROM polls p LEFT JOIN r ON p.cluster = r.cluster AND p.snapshot_ts = r.snapshot_ts
GROUP BY p.cluster, p.snapshot_ts"""

OFFSET_TOTALS_SQL = _OFFSET_TOTALS_BODY

THROUGHPUT_STALL_SQL = f"""
WITH t AS ({_OFFSET_TOTALS_BODY}),
m AS (SELECT cluster, snapshot_ts, total_end_offset,
             CAST(greatest(0, coalesce(max(total_end_offset) OVER (PARTITION BY cluster ORDER BY snapshot_ts
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS BIGINT) AS mark FROM t)
SELECT cluster, snapshot_ts, total_end_offset, mark, total_end_offset > mark AS passed FROM m"""

_PARTITION_LAG_BODY = f"""
WITH polls AS ({_KAFKA_POLLS}), r AS ({_USER_READINGS}),
     present AS (SELECT DISTINCT cluster, snapshot_ts, topic FROM r),
     c AS (SELECT cluster, snapshot_ts, group_id, topic, "partition", any_value(committed_offset) AS committed_offset
           FROM committed_offsets GROUP BY ALL)
SELECT c.cluster, c.snapshot_ts, c.group_id, c.topic, c."partition",
       CAST(coalesce(r.end_offset, 0) AS BIGINT) AS end_offset, c.committed_offset,
       CAST(greatest(coalesce(r.end_offset, 0) - coalesce(c.committed_offset, 0), 0) AS BIGINT) AS lag
FROM c
JOIN polls p ON c.cluster = p.cluster AND c.snapshot_ts = p.snapshot_ts
JOIN present pr ON c.cluster = pr.cluster AND c.snapshot_ts = pr.snapshot_ts AND c.topic = pr.topic
LEFT JOIN r ON c.cluster = r.cluster AND c.snapshot_ts = r.snapshot_ts AND c.topic = r.topic
           AND c."partition" = r."partition\""""

PARTITION_LAG_SQL = _PARTITION_LAG_BODY

CONSUMER_LAG_SQL = f"""
WITH polls AS ({_KAFKA_POLLS}),
     g AS (SELECT DISTINCT c.cluster, c.snapshot_ts, c.group_id FROM committed_offsets c
           JOIN polls p ON c.cluster = p.cluster AND c.snapshot_ts = p.snapshot_ts),
     l AS ({_PARTITION_LAG_BODY}),
     s AS (SELECT cluster, snapshot_ts, group_id, count(*) AS partitions, sum(lag) AS total_lag FROM l GROUP BY ALL)
SELECT g.cluster, g.snapshot_ts, g.group_id, CAST(coalesce(s.partitions, 0) AS BIGINT) AS partitions,
       CAST(coalesce(s.total_lag, 0) AS BIGINT) AS total_lag, coalesce(s.total_lag, 0) > 15000 AS breached
FROM g LEFT JOIN s ON g.cluster = s.cluster AND g.snapshot_ts = s.snapshot_ts AND g.group_id = s.group_id"""

WORKER_COUNT_SQL = """
WITH polls AS (SELECT DISTINCT cluster, snapshot_ts FROM monitor_polls WHERE monitor = 'spark'),
     w AS (SELECT DISTINCT cluster, snapshot_ts, worker_id FROM workers)
SELECT p.cluster, p.snapshot_ts, CAST(count(w.worker_id) AS BIGINT) AS workers, count(w.worker_id) >= 1 AS passed
FROM polls p LEFT JOIN w ON p.cluster = w.cluster AND p.snapshot_ts = w.snapshot_ts
GROUP BY p.cluster, p.snapshot_ts"""

WORKER_MEMORY_SQL = """
WITH w AS (SELECT cluster, snapshot_ts, worker_id, any_value(memory_used) AS used, any_value(memory_total) AS total
           FROM workers GROUP BY ALL)
SELECT cluster, snapshot_ts, worker_id, used / total AS used_ratio,
       CAST(round_even(100 * (used / total), 0) AS INTEGER) AS pct, used / total >= 0.85 AS overloaded
FROM w WHERE total > 0"""

INGEST_FRESHNESS_SQL = """
WITH polls AS (SELECT DISTINCT cluster, snapshot_ts FROM monitor_polls WHERE monitor = 'postgres'),
     t AS (SELECT DISTINCT cluster, table_name FROM table_counts),
     c AS (SELECT cluster, snapshot_ts, table_name, any_value(row_count) AS row_count FROM table_counts GROUP BY ALL),
     g AS (SELECT p.cluster, p.snapshot_ts, t.table_name, CAST(coalesce(c.row_count, 0) AS BIGINT) AS row_count
           FROM polls p JOIN t ON p.cluster = t.cluster
           LEFT JOIN c ON c.cluster = p.cluster AND c.snapshot_ts = p.snapshot_ts AND c.table_name = t.table_name),
     m AS (SELECT *, CAST(greatest(0, coalesce(max(row_count) OVER (PARTITION BY cluster, table_name ORDER BY snapshot_ts
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS BIGINT) AS mark FROM g)
SELECT cluster, snapshot_ts, table_name, row_count, mark, row_count <= mark AS stale FROM m"""

_ALL_READINGS = """
WITH r AS (SELECT cluster, snapshot_ts, topic, "partition", any_value(end_offset) AS end_offset FROM end_offsets GROUP BY ALL),
     l AS (SELECT *, lag(end_offset) OVER (PARTITION BY cluster, topic, "partition" ORDER BY snapshot_ts) AS previous_offset FROM r)"""

TOPIC_INGEST_RATE_SQL = _ALL_READINGS + """
SELECT cluster, topic, date_trunc('hour', snapshot_ts) AS hour_start,
       CAST(sum(CASE WHEN end_offset < previous_offset THEN end_offset ELSE end_offset - previous_offset END) AS BIGINT) AS messages
FROM l WHERE previous_offset IS NOT NULL GROUP BY ALL"""

OFFSET_RESETS_SQL = _ALL_READINGS + """
SELECT cluster, topic, "partition", snapshot_ts, previous_offset, end_offset FROM l WHERE end_offset < previous_offset"""
