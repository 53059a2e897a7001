"""Live alerts over many batches, out of order and replayed, against the checks over all telemetry."""

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from clickstar.operators import monitors as M
from clickstar.plans import monitors as PM
from clickstar.sources.tables import read_table
from clickstar.streaming import alerts as A
from tests.conftest import data_root


def packed(spark, folder):
    """All telemetry as the stream delivers it, and its schemas."""
    tables = {name: read_table(spark, folder, name) for name in A.TELEMETRY}
    rows = [t.select(F.lit(name).alias("table"), "cluster", "snapshot_ts", F.to_json(F.struct(*t.columns), A._JSON_OPTIONS).alias("row")) for name, t in tables.items()]
    every = rows[0]
    for part in rows[1:]:
        every = every.unionByName(part)
    return every.persist(), {name: t.schema for name, t in tables.items()}


def alerts(df):
    return sorted(map(repr, df.select(*M.ALERT_COLUMNS).collect()))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_batches_in_any_order(spark, name):
    folder = f"{data_root()}/{name}"
    rows, schemas = packed(spark, folder)
    writer = A.AlertWriter(tempfile.mkdtemp(prefix="clickstar-alerts-"), schemas)
    day = F.dayofmonth("snapshot_ts")
    parts = [rows.where(day < 12), rows.where(day > 20), rows.where((day >= 12) & (day <= 20) & (F.xxhash64("row") % 2 == 0)), rows.where((day >= 12) & (day <= 20) & (F.xxhash64("row") % 2 != 0))]
    random.Random(1).shuffle(parts)
    for i, part in enumerate([*parts, parts[1]]):  # the last one is a replay
        writer(part, i)
    assert alerts(A.current_alerts(spark, writer.root)) == alerts(PM.health_alert_feed(spark, folder))
    rows.unpersist()


def telemetry(spark, polls):
    """Made-up polls of one cluster: (time, end offset, rows of table a, rows of table b)."""
    at = lambda text: F.lit(text).cast("timestamp")
    one = spark.range(1)
    out = {"committed_offsets": [], "workers": []}
    for t, offset, a, b in polls:
        base = one.select(F.lit("c").alias("cluster"), at(t).alias("snapshot_ts"))
        out.setdefault("monitor_polls", []).extend(base.withColumn("monitor", F.lit(m)) for m in ("kafka", "postgres"))
        out.setdefault("end_offsets", []).append(base.select("*", F.lit("shop").alias("topic"), F.lit(0).alias("partition"), F.lit(offset).cast("long").alias("end_offset")))
        out.setdefault("table_counts", []).extend(base.select("*", F.lit(n).alias("table_name"), F.lit(v).cast("long").alias("row_count")) for n, v in (("a", a), ("b", b)))
    rows = [t.select(F.lit(name).alias("table"), "cluster", F.to_json(F.struct(*t.columns), A._JSON_OPTIONS).alias("row")) for name, ts in out.items() for t in ts]
    every = rows[0]
    for part in rows[1:]:
        every = every.unionByName(part)
    return every


def test_a_late_poll_corrects_later_days(spark, sf0001):
    schemas = {name: read_table(spark, sf0001, name).schema for name in A.TELEMETRY}
    polls = [("2024-03-01 10:00:00", 10, 5, 5), ("2024-03-02 10:00:00", 20, 6, 7), ("2024-03-05 10:00:00", 30, 6, 9), ("2024-03-06 10:00:00", 40, 9, 8)]
    late = [("2024-03-01 12:00:00", 35, 8, 8)]
    writer = A.AlertWriter(tempfile.mkdtemp(prefix="clickstar-alerts-"), schemas, watched=("a", "b"))
    seen = lambda: {(str(r.snapshot_ts)[8:10], r.detail) for r in A.current_alerts(spark, writer.root).where("dag != 'saprk_cluster_monitor'").collect()}
    writer(telemetry(spark, polls[:2]), 0)
    assert seen() == set()
    writer(telemetry(spark, polls[2:]), 1)
    assert {d for d, _ in seen()} == {"05"}  # table a did not grow; b counts only where it was checked
    writer(telemetry(spark, late), 2)
    assert {d for d, _ in seen()} == {"02", "05", "06"}
    assert any("prev_max=8, now=8" in detail for day, detail in seen() if day == "06")


def test_a_batch_reads_only_its_days(spark, sf0001):
    rows, schemas = packed(spark, sf0001)
    writer = A.AlertWriter(tempfile.mkdtemp(prefix="clickstar-alerts-"), schemas)
    writer(rows, 0)
    day = rows.select(F.max(F.to_date("snapshot_ts"))).first()[0]
    files = writer.readings(spark, "end_offsets", [day]).inputFiles()
    assert files and all(f"day={day}" in f for f in files)


def test_a_restarted_stream_repeats_nothing(spark, sf0001):
    root = tempfile.mkdtemp(prefix="clickstar-alerts-")
    for _ in range(2):
        A.start_live_alerts(spark, sf0001, root, available_now=True).awaitTermination()
    assert alerts(A.current_alerts(spark, root)) == alerts(PM.health_alert_feed(spark, sf0001))


def test_tables_that_are_folders_of_files(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="clickstar-telemetry-")
    for name in A.TELEMETRY:
        read_table(spark, sf0001, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    assert alerts(A.live_health_alerts(spark, folder)) == alerts(PM.health_alert_feed(spark, sf0001))
