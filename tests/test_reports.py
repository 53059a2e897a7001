"""Reports against the brute-force model, over tables with bad payloads, repeats and nulls."""

import datetime as dt
from collections import Counter, defaultdict

from clickstar.plans import events as PE
from clickstar.plans import reports as PR
from tests import event_model as model
from tests.conftest import normalize
from tests.test_events import facts, folder, world  # fixtures and the model's facts

VIEW = "view_product_detail"


def day(x):
    return x["local_ts"].date() if x["local_ts"] else None


def counted(df, *keys, value="events"):
    rows = df.collect()
    got = {tuple(r[k] for k in keys): r[value] for r in rows}
    assert len(got) == len(rows)
    return got


def test_plain_counts(spark, folder, world):
    fs = facts(world)
    assert counted(PR.daily_event_trend(spark, folder), "local_date", "collection") == Counter((day(x), x["collection"]) for x in fs)
    assert counted(PR.store_daily_traffic(spark, folder), "store_id", "local_date") == Counter((x["store_id"], day(x)) for x in fs)
    known = [x for x in fs if x["product_id"] != "Unknown"]
    assert counted(PR.product_daily_views(spark, folder), "product_id", "local_date", value="views") == \
        Counter((x["product_id"], day(x)) for x in known if x["collection"] == VIEW)
    assert counted(PR.product_event_mix(spark, folder), "product_id", "collection") == \
        Counter((x["product_id"], x["collection"]) for x in known if x["collection"] in model.PRODUCT_TYPES)


def check_shares(df, keys, xs, within=()):
    want = Counter(tuple(x[k] for k in keys) for x in xs)
    totals = Counter(tuple(x[k] for k in within) for x in xs)
    got = {tuple(r[k] for k in keys): (r.events, round(r.share, 9)) for r in df.collect()}
    place = [keys.index(k) for k in within]
    assert got == {k: (n, round(n / totals[tuple(k[i] for i in place)], 9)) for k, n in want.items()}


def test_shares(spark, folder, world):
    fs = facts(world)
    timed = [x for x in fs if x["local_ts"]]
    check_shares(PR.store_hourly_traffic(spark, folder), ["store_id", "hour"], timed, ["store_id"])
    check_shares(PR.weekday_traffic(spark, folder), ["day_of_week", "is_weekend"], timed)
    check_shares(PR.store_country_matrix(spark, folder), ["store_id", "country"], fs, ["store_id"])
    check_shares(PR.browser_os_share(spark, folder), ["os_name", "browser_name"], fs)
    check_shares(PR.referrer_traffic(spark, folder), ["referrer_id", "referrer_name"], fs)


def test_subtotals(spark, folder, world):
    fs = facts(world)
    want = Counter()
    for x in fs:
        place = (x["country"], x["region"], x["city"])
        for n, level in enumerate(("all", "country", "region", "city")):
            want[(level, *place[:n], *[None] * (3 - n))] += 1
    assert counted(PR.geo_rollup(spark, folder), "level", "country", "region", "city") == want
    want = Counter()
    for x in fs:
        for stores in (False, True):
            for types in (False, True):
                want[(None if stores else x["store_id"], None if types else x["collection"], stores, types)] += 1
    assert counted(PR.store_event_type_cube(spark, folder), "store_id", "collection", "all_stores", "all_types") == want


def top_five(xs, group):
    counts = Counter((x[group], x["product_id"]) for x in xs if x["collection"] == VIEW and x["product_id"] != "Unknown")
    groups = defaultdict(list)
    for (g, product), n in counts.items():
        groups[g].append((-n, product.encode(), product))
    return {(g, i + 1, product, -n) for g, found in groups.items() for i, (n, _, product) in enumerate(sorted(found)[:5])}


def test_top_products_per_group(spark, folder, world):
    fs = facts(world)
    assert {tuple(r) for r in PR.top_products_per_store(spark, folder).collect()} == \
        top_five([x for x in fs if x["store_id"] is not None], "store_id")
    assert {tuple(r) for r in PR.top_products_per_country(spark, folder).collect()} == top_five(fs, "country")


def test_enrichment_coverage(spark, folder, world):
    fs = facts(world)
    lacks = {
        "store": lambda x: x["store_id"] is None, "os": lambda x: x["os_name"] == "Unknown",
        "location": lambda x: x["country"] == x["region"] == x["city"] == "Unknown",
        "browser": lambda x: x["browser_name"] == "Unknown", "product": lambda x: x["product_id"] == "Unknown",
        "time": lambda x: x["local_ts"] is None, "event_time": lambda x: x["event_ts"] is None,
        "referrer": lambda x: x["referrer_name"] is None,
    }
    got = {r.attribute: (r.unknown_facts, round(r.share, 9)) for r in PE.enrichment_coverage(spark, folder).collect()}
    assert got == {k: (n := sum(map(lack, fs)), round(n / len(fs), 9)) for k, lack in lacks.items()}


def test_archive_rejects_and_time_backfill(spark, folder, world):
    got = {(r.topic, r.partition, r.offset): (r.reject_reason, r.value) for r in PE.archive_rejects(spark, folder).collect()}
    assert got == {(r["topic"], r["partition"], r["offset"]): (r["reason"], r["value"]) for r in world if r["reason"]}
    assert sorted(map(repr, PE.backfill_dim_time(spark, folder).collect())) == sorted(map(repr, PE.load_dim_time(spark, folder).collect()))


def test_referrer_conversion(spark, folder, world):
    groups = defaultdict(list)
    for x in facts(world):
        groups[x["referrer_id"], x["referrer_name"]].append(x["collection"] == VIEW)
    got = {(r.referrer_id, r.referrer_name): (r.events, r.product_views, r.view_share) for r in PR.referrer_conversion(spark, folder).collect()}
    assert got == {k: (len(v), sum(v), sum(v) / len(v)) for k, v in groups.items()}


def test_funnel_conversion(spark, folder, world):
    devices = defaultdict(list)
    for m in model.first_copies(world):
        x = m["x"]
        if m["device_id"] and x["local_ts"] and x["product_id"] != "Unknown":
            devices[x["product_id"], day(x), m["device_id"]].append((x["local_ts"], x["collection"]))
    want = defaultdict(lambda: [0, 0, 0])
    for (product, date, _), steps in devices.items():
        viewed = min((t for t, c in steps if c == VIEW), default=None)
        if viewed is None:
            continue
        chosen = min((t for t, c in steps if c in ("select_product_option", "select_product_option_quality") and t >= viewed), default=None)
        clicked = chosen and any(c == "product_detail_recommendation_clicked" and t >= chosen for t, c in steps)
        for i, reached in enumerate((True, chosen, clicked)):
            want[product, date][i] += bool(reached)
    got = {(r.product_id, r.local_date): tuple(r)[2:] for r in PR.funnel_conversion(spark, folder).collect()}
    assert got == {k: (v, s, c, s / v, c / s if s else None) for k, (v, s, c) in want.items()}


def model_sessions(world):
    devices = defaultdict(list)
    for m in model.first_copies(world):
        if m["device_id"] and m["x"]["event_ts"]:
            devices[m["device_id"]].append(m)
    for device, found in devices.items():
        found.sort(key=lambda m: (m["x"]["event_ts"], m["timestamp"], m["partition"], m["offset"]))
        session = [found[0]]
        for m in found[1:]:
            if m["x"]["event_ts"] - session[-1]["x"]["event_ts"] > dt.timedelta(minutes=30):
                yield device, session
                session = []
            session.append(m)
        yield device, session


def test_session_entry_pages(spark, folder, world):
    page = lambda m: m["current_url"] and m["current_url"].split("?")[0].split("#")[0]
    found = list(model_sessions(world))
    entries = Counter(page(s[0]) for _, s in found)
    want = {(d, s[0]["x"]["event_ts"], s[-1]["x"]["event_ts"], len(s), page(s[0]), page(s[-1]), entries[page(s[0])]) for d, s in found}
    got = [tuple(map(normalize, r)) for r in PR.session_entry_pages(spark, folder).collect()]
    assert len(got) == len(found) and set(got) == want


def test_abandoned_carts(spark, folder, world):
    want = set()
    for device, session in model_sessions(world):
        steps = [m for m in session if m["collection"] in ("add_to_cart_action", "view_shopping_cart", "checkout")]
        if steps and all(m["collection"] != "checkout_success" for m in session):
            carts = [m["cart_products"] for m in steps if m["cart_products"] is not None]
            last = steps[-1]
            want.add((device, session[0]["x"]["event_ts"], last["collection"], last["x"]["event_ts"], last["x"]["store_id"],
                      carts[-1] if carts else None))
    assert {tuple(map(normalize, r)) for r in PR.abandoned_carts(spark, folder).collect()} == want
