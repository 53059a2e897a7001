"""Retention, order attribution, the field inventory and erasure against plain Python over the messages."""

import datetime as dt
import json
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq

from clickstar.operators import erasure, identities, inventory
from clickstar.plans import reports as PR
from tests import event_model as model
from tests.conftest import normalize
from tests.test_events import folder, world  # fixtures
from tests.test_identities import direct

T0 = dt.datetime(2024, 3, 4)


def visitors(world):
    return {d: v for d, (v, _) in direct([(m["device_id"], m["user_id_db"], m["email_address"]) for m in world]).items()}


def at(m):
    return m["x"]["event_ts"], m["timestamp"], m["partition"], m["offset"]


def test_visitor_retention(spark, folder, world):
    of, weeks = visitors(world), defaultdict(set)
    for m in model.first_copies(world):
        if m["device_id"] and m["x"]["event_ts"]:
            day = m["x"]["event_ts"].date()
            weeks[of[m["device_id"]]].add(day - dt.timedelta(day.weekday()))
    size, active = defaultdict(int), defaultdict(int)
    for found in weeks.values():
        size[min(found)] += 1
        for week in found:
            active[min(found), (week - min(found)).days // 7] += 1
    got = [tuple(r) for r in PR.visitor_retention(spark, folder).collect()]
    assert sorted(got) == sorted((c, n, size[c], k, k / size[c]) for (c, n), k in active.items()) and got


def test_order_attribution(spark, folder, world):
    of, touches, orders = visitors(world), defaultdict(list), {}
    for m in model.first_copies(world):
        if m["device_id"] and m["x"]["event_ts"] and m["utm_source"] not in (None, "", "false"):
            touches[of[m["device_id"]]].append((at(m), m["utm_source"], m["utm_medium"] or "Unknown"))
        if m["collection"] == "checkout_success":
            key = ("order", m["order_id"]) if m["order_id"] else ("event", m["_id"])
            orders[key] = min(orders.get(key, m), m, key=lambda m: at(m)[1:])
    want = defaultdict(lambda: [set(), Decimal(0)])
    for key, m in orders.items():
        before = [t for t in touches[of.get(m["device_id"])] if m["x"]["event_ts"] and t[0] <= at(m)]
        campaign = max(before)[1:] if before else ("Unknown", "Unknown")
        for line in json.loads(m["cart_products"] or "[]"):
            entry = want[(*campaign, line["currency"])]
            entry[0].add(key)
            entry[1] += line["amount"] * Decimal(line["price"])
    got = {tuple(r)[:3]: tuple(r)[3:] for r in PR.order_attribution(spark, folder).collect()}
    assert got == {k: (len(o), v) for k, (o, v) in want.items()} and len(got) > 1


def test_last_value_of_a_visitor(spark):
    # Made-up visits on two devices of one visitor; q asks, other letters are values.
    steps = [("a", 0, "x"), ("b", 10, "q"), ("b", 10, "y"), ("b", 400, "q"), ("a", 401, "z"), ("c", 500, "q"), ("a", 9000, "q"), (None, 9001, "q"), ("a", None, "q")]
    rows = [(d, str(i), None if m is None else T0 + dt.timedelta(minutes=m), T0, 0, i, s) for i, (d, m, s) in enumerate(steps)]
    facts = spark.createDataFrame(rows, "device_id string, event_id string, event_ts timestamp, timestamp timestamp, partition int, offset long, s string")
    who = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "c")], "device_id string, visitor_id string")
    s = identities.F.col("s")
    found = identities.last_before(facts, who, s == "q", identities.F.when(s != "q", s))
    assert {tuple(r) for r in found.collect()} == {("1", "x"), ("3", "y"), ("5", None), ("6", "z")}


def direct_fields(value, path=""):
    """Paths and types below a parsed JSON value."""
    below = [(f"{path}.{k}" if path else k, v) for k, v in value.items()] if isinstance(value, dict) else [(f"{path}[]", v) for v in value]
    for name, v in below:
        kind = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number"}.get(type(v), "null")
        yield name, kind
        if kind in ("object", "array"):
            yield from direct_fields(v, name)


def archived(world):
    first = {}
    for m in world:
        if m["reason"] is None:
            key = m["_id"] if m["_id"] is not None else f"{m['topic']}/{m['partition']}/{m['offset']}"
            first[key] = min(first.get(key, m), m, key=lambda m: (m["timestamp"], m["partition"], m["offset"]))
    return first


def test_fields_of_odd_documents():
    # Made-up documents: empty and dotted names, half a surrogate pair, endless digits, deep nesting.
    assert inventory.fields_of('{"": {"": 1}, "a.b": [], "A ": [[null, {"c": true}]]}') == {
        ("", "object"), (".", "number"), ("a.b", "array"), ("A ", "array"), ("A []", "array"), ("A [][]", "null"), ("A [][]", "object"), ("A [][].c", "boolean")}
    assert inventory.fields_of('{"\\ud800": ' + "9" * 5000 + "}") == {("?", "number")}
    assert len(inventory.fields_of('{"a": ' + "[" * 500 + "]" * 500 + "}")) == 500
    assert inventory.fields_of("{}") == set()


def test_requests_are_computed_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    # made-up accounts and devices
    events = spark.createDataFrame([("d1", "u7", None), ("d1", "u8", "a@b.c"), ("d2", "u9", None)], "device_id string, user_id_db string, email_address string")
    requests = spark.createDataFrame([("u7",)], "user_id_db string").mapInArrow(counted, "user_id_db string")
    covered = {tuple(r) for r in erasure.belongings(events, requests).collect()}
    assert covered == {("device_id", "d1"), ("user_id_db", "u7"), ("user_id_db", "u8"), ("email_address", "a@b.c")}
    assert read.value == 1


def test_only_messages_with_covered_values_meet_the_archive(spark):
    # made-up visitors and documents: a repeated message, an id archived twice, missing and empty values, an event that is not archived
    events = spark.createDataFrame([("t", 0, 1, "d1", "u7", " A@b.c "), ("t", 0, 1, "d1", "u7", " A@b.c "), ("t", 0, 2, "d2", "", "a@B.c"), ("t", 0, 3, None, None, None),
                                    ("t", 0, 4, "d4", "u4", None), ("t", 0, 5, "d1", None, None)], "topic string, partition int, offset bigint, device_id string, user_id_db string, email_address string")
    covered = spark.createDataFrame([("device_id", "d1"), ("email_address", "a@b.c")], "field string, value string")
    assert sorted(r.offset for r in erasure.covered_messages(events, covered).collect()) == [1, 2, 5]
    text = '{"device_id": "%s", "email_address": "%s"}'
    archive = spark.createDataFrame([("a", text % ("d1", "a@b.c"), "t", 0, 1), ("a", "{}", "t", 0, 3), ("b", text % ("d2", "a@b.c"), "t", 0, 2), ("c", text % ("d4", ""), "t", 0, 4), (None, "{}", "t", 0, 3)],
                                    "doc_id string, document string, topic string, partition int, offset bigint")
    kept = [sorted(map(repr, erasure.without_covered(archive, covered, known).collect())) for known in (events, None)]
    assert kept[0] == kept[1] and len(kept[0]) == 2
    assert erasure.without_covered(archive, covered.limit(0), events).count() == 5
