"""Streaming jobs: several micro-batches, replay and resume, and agreement with the batch jobs."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickstar.operators import star as S
from clickstar.operators.enrich import Lookups
from clickstar.plans import events as PE
from clickstar.plans import monitors as PM
from clickstar.plans import reports as PR
from clickstar.streaming import alerts as SA
from clickstar.streaming import live as SL
from clickstar.streaming import star_load as SS


@pytest.fixture(scope="module")
def split_messages(spark, sf0001):
    """The sf0.001 messages as three Parquet files in a folder, to be read as three batches."""
    folder = tempfile.mkdtemp(prefix="clickstar-stream-")
    table = pq.read_table(f"{sf0001}/event_messages.parquet")
    os.makedirs(f"{folder}/event_messages.parquet")
    n = table.num_rows
    for i, (a, b) in enumerate([(0, n // 3), (n // 3, 2 * n // 3), (2 * n // 3, n)]):
        pq.write_table(table.slice(a, b - a), f"{folder}/event_messages.parquet/part-{i}.parquet")
    for name in ("ip_ranges", "ua_rules"):
        pq.write_table(pq.read_table(f"{sf0001}/{name}.parquet"), f"{folder}/{name}.parquet")
    return folder


def counts(spark, root):
    return {r.table_name: r.row_count for r in SS.table_counts(spark, root).collect()}


def test_live_reports_match_batch(spark, sf0001):
    live = [(r.rank, r.product_id, r.views) for r in SL.live_top_products(spark, sf0001).orderBy("rank").collect()]
    batch = [(r.rank, r.product_id, r.views) for r in PR.top_products(spark, sf0001).orderBy("rank").collect()]
    assert live == batch
    cols = ["store_id", "store_name", "events"]
    live = sorted((tuple(r) for r in SL.live_store_traffic(spark, sf0001).select(*cols).collect()), key=repr)
    batch = sorted((tuple(r) for r in PR.store_traffic(spark, sf0001).select(*cols).collect()), key=repr)
    assert live == batch
    cols = ["local_date", "country", "region", "city", "events"]
    live = sorted(map(tuple, SL.live_geo_trends(spark, sf0001).select(*cols).collect()), key=repr)
    batch = sorted(map(tuple, PR.geo_trends(spark, sf0001).select(*cols).collect()), key=repr)
    assert live == batch


def test_loads_into_an_existing_star(spark, sf0001):
    root = tempfile.mkdtemp(prefix="clickstar-again-")
    once = [PE.load_dim_store(spark, sf0001, root).count(), PE.load_fact_event(spark, sf0001, root).count()]
    rejects = spark.read.parquet(f"{root}/fact_event_rejects").count()
    assert [PE.load_dim_store(spark, sf0001, root).count(), PE.load_fact_event(spark, sf0001, root).count()] == once
    assert spark.read.parquet(f"{root}/fact_event_rejects").count() == rejects > 0


def test_star_with_a_table_of_ones_own(spark, sf0001):
    root = tempfile.mkdtemp(prefix="clickstar-extra-")
    types = S.StarTable("event_type", ("collection",), lambda rows: rows.where("collection IS NOT NULL").select("collection").distinct())
    loader = SS.StarLoader(root, Lookups.load(spark, sf0001), dimensions=(types,))
    written = {r.table_name: r.status for r in loader.load(spark.read.parquet(f"{sf0001}/event_messages.parquet"), 0)}
    assert written == {"event_type": "written", "fact_event": "written", SS.REJECTS: "written"}
    kinds = {r.collection for r in PR.event_type_counts(spark, sf0001).collect()} - {None}
    assert kinds <= {r.collection for r in spark.read.parquet(f"{root}/event_type").collect()}


def test_live_alerts_match_batch(spark, sf001):
    live = sorted(map(tuple, SA.live_health_alerts(spark, sf001).collect()), key=repr)
    batch = sorted(map(tuple, PM.health_alert_feed(spark, sf001).collect()), key=repr)
    assert live == batch


def test_empty_batch_is_skipped_and_audited(spark, sf0001):
    root = tempfile.mkdtemp(prefix="clickstar-empty-")
    empty = spark.read.parquet(f"{sf0001}/event_messages.parquet").limit(0)
    results = SS.StarLoader(root, Lookups.load(spark, sf0001)).load(empty, 7)
    assert {r.status for r in results} == {"skipped"}
    audit = spark.read.parquet(f"{root}/{SS.AUDIT}").collect()
    assert len(audit) == len(S.STAR_TABLES) and {r.batch_id for r in audit} == {7}


def test_reports_from_star_tables(spark, sf0001):
    from clickstar.operators import reports as R
    from clickstar.operators.star_facts import read_star, star_facts

    root = SS.run_star_load(spark, sf0001)
    tables = read_star(spark, root)
    pairs = [
        (R.store_traffic(star_facts(tables, ("store",))), PR.store_traffic(spark, sf0001)),
        (R.geo_trends(star_facts(tables, ("place", "time"))), PR.geo_trends(spark, sf0001)),
        (R.browser_os_share(star_facts(tables, ("agent",))), PR.browser_os_share(spark, sf0001)),
        (R.referrer_traffic(star_facts(tables, ("referrer",))), PR.referrer_traffic(spark, sf0001)),
        (R.weekday_traffic(star_facts(tables, ("time",))), PR.weekday_traffic(spark, sf0001)),
    ]
    for from_star, from_messages in pairs:
        cols = from_messages.columns
        assert sorted(map(repr, from_star.select(*cols).collect())) == sorted(map(repr, from_messages.collect()))
