"""Physical plans keep their intended shape: no row-at-a-time Python, no nested-loop or
cartesian joins, broadcast hash joins for the range lookup, filters pushed into scans."""

from pyspark.sql import functions as F

from clickstar.functions import payload
from clickstar.operators import star as S
from clickstar.operators.agents import family_column
from clickstar.operators.decode import decode_messages
from clickstar.operators.enrich import Lookups
from clickstar.plans import events as PE
from clickstar.plans import monitors as PM
from clickstar.plans import reports as PR
from clickstar.plans.daily_load import dated_rows
from clickstar.sources.tables import read_messages
from clickstar.streaming.star_load import star_events


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_plan(spark, sf001):
    plan = plan_of(PE.enriched_events(spark, sf001))
    assert "BatchEvalPython" not in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BroadcastHashJoin" in plan
    assert plan.count("ArrowEvalPython") == 1


def test_reports_plans(spark, sf001):
    for df in (PR.geo_trends(spark, sf001), PR.store_traffic(spark, sf001), PR.device_sessions(spark, sf001),
               PE.fact_orphan_keys(spark, sf001)):
        plan = plan_of(df)
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
        assert "BatchEvalPython" not in plan
    assert "TakeOrderedAndProject" in plan_of(PR.top_products(spark, sf001))


def test_monitor_filters_reach_the_scan(spark, sf001):
    plan = plan_of(PM.kafka_health_check(spark, sf001))
    assert "EqualTo(monitor,kafka)" in plan
    assert "Not(StringStartsWith(topic,__))" in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_costly_searches_run_once(spark, sf0001):
    plan = decode_messages(read_messages(spark, sf0001), fields=["_id"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(payload._FRACTIONAL_NUMBER) == 1
    agents = spark.createDataFrame([("curl/8",), ("",), (None,), ("wget",)], "user_agent string")
    named = agents.select(family_column(F.col("user_agent"), [("^curl", "OTHER"), ("^w", "Wget")]).alias("family"))
    assert named._jdf.queryExecution().analyzed().toString().count("^curl") == 1
    assert [r.family for r in named.collect()] == ["Unknown", "Unknown", "Unknown", "Wget"]


def test_facts_of_many_days_take_no_join(spark, sf0001):
    events = star_events(read_messages(spark, sf0001), Lookups.load(spark, sf0001)).withColumn("load_date", F.to_date("timestamp"))
    events = spark.createDataFrame(events.limit(20).collect(), events.schema)
    facts = dated_rows(events, S.FACT)
    assert "Join" not in plan_of(facts)
    assert {(r.event_id, r.first_date) for r in facts.collect()} == {
        (r.event_id, r.day) for r in events.where("event_id IS NOT NULL").groupBy("event_id").agg(F.min("load_date").alias("day")).collect()}
