"""Sketch-based queries against exact answers, within the allowed error."""

from collections import Counter

from pyspark.sql import functions as F

from clickstar.functions.columns import lenient_int
from clickstar.operators import enrich as E
from clickstar.operators import reports as R
from clickstar.operators.decode import decode_messages
from clickstar.plans import events as PE
from clickstar.sources.tables import read_messages


def within(est, exact):
    return est == exact if exact < 100 else abs(est - exact) <= 0.05 * exact


def test_distinct_devices(spark, sf001):
    est = {r.store_id: r.devices for r in PE.approx_distinct_devices_by_store(spark, sf001).collect()}
    rows = decode_messages(read_messages(spark, sf001), fields=["store_id", "device_id"]).where(
        "device_id IS NOT NULL AND device_id != ''")
    exact = {r.s: r.n for r in rows.groupBy(lenient_int("store_id").alias("s")).agg(
        F.count_distinct("device_id").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(within(est[k], v) for k, v in exact.items())


def test_distinct_ips(spark, sf001):
    est = {r.country: r.addresses for r in PE.approx_distinct_ips_by_country(spark, sf001).collect()}
    placed = E.enrich(E.decoded(spark, sf001, ("place",), keep=()).withColumn("_ip", F.col("ip")),
                      E.Lookups.load(spark, sf001, agents=False), ("place",), keep=("_ip",))
    exact = {r.country: r.n for r in placed.where("_ip IS NOT NULL AND _ip != ''").groupBy("country").agg(
        F.count_distinct("_ip").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(within(est[k], v) for k, v in exact.items())


def test_top_products_sketch(spark, sf001):
    facts = E.facts(spark, sf001, ("product",))
    views = Counter(r.product_id for r in R.views(facts).collect())
    total = sum(views.values())
    got = PE.approx_top_products(spark, sf001).orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1)) and len(got) <= 10
    for r in got:
        assert abs(r.est_views - views[r.product_id]) <= 0.005 * total
        assert views[r.product_id] >= 0.01 * total
    assert {p for p, n in views.items() if n > 0.05 * total} <= {r.product_id for r in got}


def test_delay_quantiles(spark, sf001):
    facts = E.facts(spark, sf001, ("event_time",), keep=("timestamp",)).where("event_ts IS NOT NULL")
    delays = sorted(r.d for r in facts.select(
        ((F.unix_micros("timestamp") - F.unix_micros("event_ts")) / 1e6).alias("d")).collect())
    n = len(delays)
    got = PE.arrival_delay_quantiles(spark, sf001).first()
    assert got.facts == n and got.max_delay == delays[-1]
    for q, v in [(0.5, got.p50), (0.9, got.p90), (0.99, got.p99)]:
        below = sum(1 for d in delays if d < v)
        upto = sum(1 for d in delays if d <= v)
        assert below - 0.005 * n <= q * n <= upto + 0.005 * n
