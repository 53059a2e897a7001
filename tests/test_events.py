"""Decoding, lookups, dimensions, facts and reports against the brute-force model on the sf0.01
message table (4,400 messages with bad payloads, repeats and skew)."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from clickstar.plans import events as PE
from clickstar.plans import reports as PR
from tests import event_model as model


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    import os
    from tests.conftest import data_root
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def world(folder):
    sf001 = folder
    messages = pq.read_table(f"{sf001}/event_messages.parquet").to_pylist()
    ranges = model.Ranges(pq.read_table(f"{sf001}/ip_ranges.parquet").to_pylist())
    rules = model.Rules(pq.read_table(f"{sf001}/ua_rules.parquet").to_pylist())
    rows = []
    for m in messages:
        e = model.decode(m["value"])
        rows.append({**m, **e, "reason": model.reason(m["value"]), "x": model.enrich(e, ranges, rules)})
    return rows


def key(r):
    return (r["topic"], r["partition"], r["offset"])


def test_payload_validation(spark, folder, world):
    got = {key(r): r.reject_reason for r in PE.payload_validation(spark, folder).collect()}
    assert got == {key(r): r["reason"] for r in world}


def test_event_decode(spark, folder, world):
    got = {key(r): r.asDict() for r in PE.event_decode(spark, folder).collect()}
    assert len(got) == len(world)
    for r in world:
        g = got[key(r)]
        for name, _ in model.FIELDS:
            assert g[name] == r[name], (key(r), name, g[name], r[name])


def test_ip_geolocation(spark, folder, world):
    got = {r.ip: (r.country, r.region, r.city, r.location_id) for r in PE.ip_geolocation(spark, folder).collect()}
    want = {r["ip"]: (r["x"]["country"], r["x"]["region"], r["x"]["city"], r["x"]["location_id"])
            for r in world if r["ip"] is not None}
    assert got == want


def test_agent_families(spark, folder, world):
    got = {r.user_agent: (r.os_name, r.browser_name) for r in PE.agent_families(spark, folder).collect()}
    want = {r["user_agent"]: (r["x"]["os_name"], r["x"]["browser_name"]) for r in world if r["user_agent"] is not None}
    assert got == want


def test_small_dimensions(spark, folder, world):
    xs = [r["x"] for r in world]
    stores = {(x["store_id"], x["store_name"]) for x in xs if x["store_id"] is not None}
    assert {(r.store_id, r.store_name) for r in PE.load_dim_store(spark, folder).collect()} == stores
    refs = {(x["referrer_id"], x["referrer_name"]) for x in xs}
    assert {(r.referrer_id, r.referrer_name) for r in PE.load_dim_referrer(spark, folder).collect()} == refs
    locs = {x["location_id"]: (x["city"], x["region"], x["country"]) for x in xs}
    got = {r.location_id: (r.city, r.region, r.country) for r in PE.load_dim_location(spark, folder).collect()}
    assert got == locs
    assert {(r.os_id, r.os_name) for r in PE.load_dim_os(spark, folder).collect()} == \
        {(x["os_id"], x["os_name"]) for x in xs}
    assert {(r.browser_id, r.browser_name) for r in PE.load_dim_browser(spark, folder).collect()} == \
        {(x["browser_id"], x["browser_name"]) for x in xs}


def test_dim_time(spark, folder, world):
    want = {}
    for r in world:
        x = r["x"]
        cur = want.setdefault(x["time_id"], [None, x])
        if x["event_ts"] is not None and (cur[0] is None or x["event_ts"] < cur[0]):
            cur[0] = x["event_ts"]
    got = {r.time_id: r for r in PE.load_dim_time(spark, folder).collect()}
    assert set(got) == set(want)
    for tid, (first, x) in want.items():
        g = got[tid]
        assert (g.timestamp.replace(tzinfo=None) if g.timestamp else None) == first
        assert (g.year, g.hour, g.week, g.day_of_week, g.is_weekend) == \
            (x["year"], x["hour"], x["week"], x["day_of_week"], x["is_weekend"]), tid


def expected_products(world):
    names = defaultdict(list)
    for r in world:
        x = r["x"]
        if x["product_ref"] is not None:
            names[x["product_ref"]].append(x["product_name"])
    out = {}
    for pid, ns in names.items():
        real = sorted((n for n in ns if n not in (None, "Unknown")), key=lambda s: s.encode("utf-8"))
        out[pid] = real[0] if real else ("Unknown" if "Unknown" in ns else None)
    return out


def test_dim_product(spark, folder, world):
    got = {r.product_id: r.product_name for r in PE.load_dim_product(spark, folder).collect()}
    assert got == expected_products(world)
    back = {r.product_id: r.product_name for r in PE.backfill_dim_product(spark, folder).collect()}
    assert back == got


def facts(world):
    return [r["x"] for r in model.first_copies(world)]


def test_fact_event(spark, folder, world):
    want = {x["event_id"]: (x["time_id"], x["product_id"], x["store_id"], x["location_id"], x["referrer_id"],
                            x["browser_id"], x["os_id"], x["collection"]) for x in facts(world)}
    got = {r.event_id: (r.time_id, r.product_id, r.store_id, r.location_id, r.referrer_id, r.browser_id,
                        r.os_id, r.collection) for r in PE.load_fact_event(spark, folder).collect()}
    assert got == want


def test_top_products(spark, folder, world):
    views = Counter(x["product_id"] for x in facts(world)
                    if x["collection"] == "view_product_detail" and x["product_id"] != "Unknown")
    ranked = sorted(views.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
    names = expected_products(world)
    want = [(i + 1, pid, names.get(pid), n) for i, (pid, n) in enumerate(ranked)]
    got = [(r.rank, r.product_id, r.product_name, r.views)
           for r in PR.top_products(spark, folder).orderBy("rank").collect()]
    assert got == want


def test_store_traffic_and_types(spark, folder, world):
    fs = facts(world)
    stores = Counter(x["store_id"] for x in fs)
    got = {r.store_id: (r.events, round(r.share, 12)) for r in PR.store_traffic(spark, folder).collect()}
    assert got == {s: (n, round(n / len(fs), 12)) for s, n in stores.items()}
    types = Counter(x["collection"] for x in fs)
    assert {r.collection: r.events for r in PR.event_type_counts(spark, folder).collect()} == dict(types)


def test_geo_trends(spark, folder, world):
    want = Counter((x["local_ts"].date() if x["local_ts"] else None, x["country"], x["region"], x["city"])
                   for x in facts(world))
    got = {(r.local_date, r.country, r.region, r.city): r.events for r in PR.geo_trends(spark, folder).collect()}
    assert got == dict(want)


def test_duplicate_event_ids(spark, folder, world):
    groups = defaultdict(list)
    for r in world:
        if r["_id"] is not None:
            groups[r["_id"]].append(r)
    want = {k: (len(v), len({bytes(m["value"]) for m in v})) for k, v in groups.items() if len(v) > 1}
    got = {r.event_id: (r.messages, r.payloads) for r in PE.duplicate_event_ids(spark, folder).collect()}
    assert got == want


def test_device_sessions(spark, folder, world):
    import datetime as dt
    by_device = defaultdict(list)
    for m in model.first_copies(world):
        ts = m["x"]["event_ts"]
        if m["device_id"] and ts is not None:
            by_device[m["device_id"]].append(ts)
    want = set()
    gap = dt.timedelta(minutes=30)
    for device, times in by_device.items():
        times.sort()
        start = prev = times[0]
        n = 0
        for t in times:
            if t - prev > gap:
                want.add((device, start, prev, n))
                start, n = t, 0
            prev, n = t, n + 1
        want.add((device, start, prev, n))
    got = {(r.device_id, r.session_start.replace(tzinfo=None), r.session_end.replace(tzinfo=None), r.events)
           for r in PR.device_sessions(spark, folder).collect()}
    assert got == want


def test_enriched_events(spark, folder, world):
    columns = ["event_id", "collection", "store_id", "store_name", "referrer_name", "referrer_id", "country",
               "region", "city", "location_id", "os_name", "os_id", "browser_name", "browser_id", "time_id",
               "year", "quarter", "month", "week", "day", "hour", "day_of_week", "is_weekend", "local_ts",
               "event_ts", "product_id", "product_name"]
    got = {key(r): r for r in PE.enriched_events(spark, folder).collect()}
    assert len(got) == len(world)
    for r in world:
        g = got[key(r)]
        for c in columns:
            value = g[c]
            if c == "event_ts" and value is not None:
                value = value.replace(tzinfo=None)
            assert value == r["x"][c], (key(r), c, value, r["x"][c])


def test_fact_orphan_keys(spark, folder, world):
    xs = [r["x"] for r in world]
    fs = facts(world)
    dims = {
        "time_id": {x["time_id"] for x in xs},
        "product_id": {x["product_ref"] for x in xs if x["product_ref"] is not None},
        "store_id": {x["store_id"] for x in xs if x["store_id"] is not None},
        "location_id": {x["location_id"] for x in xs},
        "referrer_id": {x["referrer_id"] for x in xs},
        "browser_id": {x["browser_id"] for x in xs},
        "os_id": {x["os_id"] for x in xs},
    }
    want = {k: (sum(1 for f in fs if f[k] is None or f[k] not in keys), len(fs)) for k, keys in dims.items()}
    got = {r.fk_column: (r.orphan_facts, r.facts) for r in PE.fact_orphan_keys(spark, folder).collect()}
    assert got == want
