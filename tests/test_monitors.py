"""Telemetry checks: boundary cases on small made-up snapshots, and every job against its
equivalent SQL in DuckDB over the sf0.01 tables."""

import datetime as dt

import duckdb
import pytest

from clickstar.operators import monitors as M
from clickstar.plans import monitors as PM
from tests.conftest import rows_of

T0 = dt.datetime(2024, 3, 1, 0, 0)


def ts(i):
    return T0 + dt.timedelta(minutes=5 * i)


def polls(spark, monitor, n, cluster="c1"):
    return spark.createDataFrame([(cluster, monitor, ts(i)) for i in range(n)],
                                 "cluster string, monitor string, snapshot_ts timestamp")


def test_throughput_running_mark(spark):
    totals = [0, 100, 100, 40, 60, 101]
    offsets = spark.createDataFrame([("c1", ts(i), "shop", 0, v) for i, v in enumerate(totals)],
                                    "cluster string, snapshot_ts timestamp, topic string, partition int, end_offset bigint")
    got = M.throughput_stall(polls(spark, "kafka", 6), offsets).orderBy("snapshot_ts").collect()
    assert [r.passed for r in got] == [False, True, False, False, False, True]
    assert [r.mark for r in got] == [0, 0, 100, 100, 100, 100]


def test_topic_presence_prefix(spark):
    offsets = spark.createDataFrame(
        [("c1", ts(0), "__consumer_offsets", 0, 5), ("c1", ts(1), "_one", 0, 5), ("c1", ts(1), "_one", 0, 5)],
        "cluster string, snapshot_ts timestamp, topic string, partition int, end_offset bigint")
    got = M.topic_presence(polls(spark, "kafka", 3), offsets).orderBy("snapshot_ts").collect()
    assert [(r.user_topics, r.passed) for r in got] == [(0, False), (1, True), (0, False)]


def test_partition_lag_cases(spark):
    offsets = spark.createDataFrame(
        [("c1", ts(0), "t", p, e) for p, e in [(0, 100), (1, 100), (2, 100)]] + [("c1", ts(0), "__x", 0, 9)],
        "cluster string, snapshot_ts timestamp, topic string, partition int, end_offset bigint")
    commits = spark.createDataFrame(
        [("c1", ts(0), "g", "t", 0, 40), ("c1", ts(0), "g", "t", 1, 120), ("c1", ts(0), "g", "t", 2, None),
         ("c1", ts(0), "g", "t", 3, 5), ("c1", ts(0), "g", "__x", 0, 1), ("c1", ts(0), "g", "old_events", 0, 1)],
        "cluster string, snapshot_ts timestamp, group_id string, topic string, partition int, committed_offset bigint")
    got = M.partition_lag(polls(spark, "kafka", 1), offsets, commits).orderBy("partition").collect()
    assert [(r.partition, r.lag) for r in got] == [(0, 60), (1, 0), (2, 100), (3, 0)]
    lag = M.consumer_lag(polls(spark, "kafka", 1), offsets, commits, threshold=160).collect()
    assert [(r.partitions, r.total_lag, r.breached) for r in lag] == [(4, 160, False)]
    lag = M.consumer_lag(polls(spark, "kafka", 1), offsets, commits, threshold=159).collect()
    assert lag[0].breached


def test_ingest_freshness_and_growth(spark):
    counts = spark.createDataFrame([("c1", ts(i), "fact_event", v) for i, v in enumerate([0, 5, 5, 6])],
                                   "cluster string, snapshot_ts timestamp, table_name string, row_count bigint")
    pg = polls(spark, "postgres", 4)
    got = M.ingest_freshness(pg, counts).orderBy("snapshot_ts").collect()
    assert [r.stale for r in got] == [True, False, True, False]
    growth = M.ingest_growth_check(pg, counts).orderBy("snapshot_ts").collect()
    assert [r.failed_task for r in growth] == ["check_recent_ingest", None, "check_recent_ingest", None]
    assert growth[2].detail == "No new rows in fact_event (prev_max=5, now=5)"


def test_workers_and_alerts(spark):
    workers = spark.createDataFrame(
        [("c1", ts(1), "w1", "h", "ALIVE", 1, 1, 100, 85), ("c1", ts(1), "w0", "h", "ALIVE", 1, 1, 100, 90),
         ("c1", ts(2), "w1", "h", "ALIVE", 1, 1, 100, 84), ("c1", ts(2), "w2", "h", "DEAD", 1, 0, 0, 5)],
        "cluster string, snapshot_ts timestamp, worker_id string, host string, state string, cores int, "
        "cores_used int, memory_total bigint, memory_used bigint")
    sp = polls(spark, "spark", 3)
    got = M.spark_health_check(sp, workers).orderBy("snapshot_ts").collect()
    assert got[0].detail == "Only 0 workers up (<1)"
    assert got[1].detail == "Worker memory overload: w0 at 90%, w1 at 85%"
    assert got[2].failed_task is None and got[2].workers == 2
    empty = spark.createDataFrame([], "cluster string, snapshot_ts timestamp, failed_task string, detail string")
    alerts = M.health_alert_feed(empty, M.spark_health_check(sp, workers), empty).orderBy("snapshot_ts").collect()
    assert alerts[0].message == ("WARNING: DAG saprk_cluster_monitor, Task check_worker_resources failed: "
                                 "Spark worker resource issueOnly 0 workers up (<1)")


def test_episodes(spark):
    totals = [5, 5, 5, 9, 9, 12, 3]
    offsets = spark.createDataFrame([("c1", ts(i), "shop", 0, v) for i, v in enumerate(totals)],
                                    "cluster string, snapshot_ts timestamp, topic string, partition int, end_offset bigint")
    got = M.stall_episodes(polls(spark, "kafka", 7), offsets).orderBy("start_ts").collect()
    assert [(r.start_ts, r.end_ts, r.polls, r.mark) for r in got] == [
        (ts(1), ts(2), 2, 5), (ts(4), ts(4), 1, 9), (ts(6), ts(6), 1, 12)]


TABLES = ["monitor_polls", "end_offsets", "committed_offsets", "table_counts", "workers"]
SQL_CHECKS = {
    "topic_presence": PM.TOPIC_PRESENCE_SQL,
    "offset_totals": PM.OFFSET_TOTALS_SQL,
    "throughput_stall": PM.THROUGHPUT_STALL_SQL,
    "partition_lag": PM.PARTITION_LAG_SQL,
    "consumer_lag": PM.CONSUMER_LAG_SQL,
    "worker_count": PM.WORKER_COUNT_SQL,
    "worker_memory": PM.WORKER_MEMORY_SQL,
    "ingest_freshness": PM.INGEST_FRESHNESS_SQL,
    "topic_ingest_rate": PM.TOPIC_INGEST_RATE_SQL,
    "offset_resets": PM.OFFSET_RESETS_SQL,
}


@pytest.mark.parametrize("name", sorted(SQL_CHECKS))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_against_equivalent_sql(spark, which, name):
    import os

    from tests.conftest import data_root
    sf001 = os.path.join(data_root(), which)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    rel = con.execute(SQL_CHECKS[name])
    columns = [d[0] for d in rel.description]
    expected = [dict(zip(columns, row)) for row in rel.fetchall()]
    got = getattr(PM, name)(spark, sf001)
    assert got.columns == columns
    assert rows_of(got.collect(), columns) == rows_of(expected, columns)


def test_utc_buckets_ignore_session_zone(spark, sf001):
    baseline = sorted(map(repr, PM.topic_ingest_rate(spark, sf001).collect()))
    days = sorted(map(repr, PM.worker_memory_daily_peak(spark, sf001).collect()))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(map(repr, PM.topic_ingest_rate(spark, sf001).collect())) == baseline
        assert sorted(map(repr, PM.worker_memory_daily_peak(spark, sf001).collect())) == days
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_health_chain_and_summaries(spark, sf001):
    at = lambda r: (r.cluster, r.snapshot_ts)
    topics = {at(r): r.user_topics for r in PM.topic_presence(spark, sf001).collect()}
    growth = {at(r): r for r in PM.throughput_stall(spark, sf001).collect()}
    lags = PM.consumer_lag(spark, sf001).collect()
    archive = {at(r): r.total_lag for r in lags if r.group_id == "archive-writer"}
    want = {}
    for poll, n in topics.items():
        g, lag = growth[poll], archive.get(poll, 0)
        if n == 0:
            want[poll] = ("topic_check", "No user topics found in Kafka cluster.")
        elif g.total_end_offset <= g.mark:
            want[poll] = ("throughput_check", f"No new messages: previous={g.mark}, current={g.total_end_offset}")
        elif lag > 15000:
            want[poll] = ("consumer_lag_check", f"Total consumer lag {lag} exceeds threshold 15000")
        else:
            want[poll] = (None, None)
    assert {at(r): (r.failed_task, r.detail) for r in PM.kafka_health_check(spark, sf001).collect()} == want

    hours, runs, last = {}, [], {}
    for r in sorted(lags, key=lambda r: r.snapshot_ts):
        hour = hours.setdefault((r.cluster, r.group_id, r.snapshot_ts.replace(minute=0, second=0, microsecond=0)), [0, 0, 0])
        hour[:] = hour[0] + 1, max(hour[1], r.total_lag), hour[2] + r.breached
        group = (r.cluster, r.group_id)
        if r.breached and last.get(group):
            run = last[group]
            run[3:] = r.snapshot_ts, run[4] + 1, max(run[5], r.total_lag)
        elif r.breached:
            last[group] = [*group, r.snapshot_ts, r.snapshot_ts, 1, r.total_lag]
            runs.append(last[group])
        else:
            last[group] = None
    assert {tuple(r)[:3]: list(r)[3:] for r in PM.consumer_lag_hourly_peak(spark, sf001).collect()} == hours
    assert sorted(map(list, PM.lag_breach_episodes(spark, sf001).collect())) == sorted(runs)

    days = {}
    for r in PM.health_alert_feed(spark, sf001).collect():
        days.setdefault((r.snapshot_ts.date(), r.cluster, r.task), []).append(r.snapshot_ts)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in PM.daily_alert_counts(spark, sf001).collect()} == \
        {k: (len(v), min(v), max(v)) for k, v in days.items()}
