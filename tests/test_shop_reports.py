"""Next products, recommendations, searches and sales against plain Python over the messages."""

import datetime as dt
import json
import re
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from clickstar.operators import reports as R
from clickstar.operators import sales as SA
from clickstar.plans import reports as PR
from tests import event_model as model
from tests.test_events import folder, world  # fixtures
from tests.test_reports import model_sessions

VIEW = "view_product_detail"
T0 = dt.datetime(2024, 3, 1)


def ranked(moves):
    out = set()
    for product in {a for a, _ in moves}:
        found = sorted(((-n, b.encode(), b) for (a, b), n in moves.items() if a == product))
        total = sum(n for n, _, _ in found)
        out |= {(product, i + 1, b, -n, round(n / total, 9)) for i, (n, _, b) in enumerate(found[:10])}
    return out


def test_next_products(spark, folder, world):
    moves = Counter()
    for _, session in model_sessions(world):
        seen = [m["x"]["product_id"] for m in session if m["collection"] == VIEW and m["x"]["product_id"] != "Unknown"]
        moves.update((a, b) for a, b in zip(seen, seen[1:]) if a != b)
    got = [(*tuple(r)[:4], round(r.share, 9)) for r in PR.next_products(spark, folder).collect()]
    assert len(got) == len(set(got)) and {(p, r, n, m, s) for p, r, n, m, s in got} == {(p, r, n, m, abs(s)) for p, r, n, m, s in ranked(moves)}


def test_moves_cross_the_hours_of_a_session(spark):
    # One visit of five hours: a view, hours of other pages, the same product again, then others.
    steps = [(0, "a"), (20, None), (45, None), (70, None), (95, "a"), (110, "b"), (119, "b"), (121, "c"), (150, None), (175, "a")]
    rows = [("d", T0 + dt.timedelta(minutes=m), VIEW if p else "other", p or "Unknown") for m, p in steps]
    rows += [("d", T0 + dt.timedelta(hours=9), VIEW, "z"), ("e", T0, VIEW, "z"), ("e", None, VIEW, "a"), (None, T0, VIEW, "a")]
    facts = spark.createDataFrame([(*r, T0, 0, i) for i, r in enumerate(rows)], "device_id string, event_ts timestamp, collection string, product_id string, timestamp timestamp, partition int, offset long")
    assert {tuple(r)[:4] for r in R.next_products(facts).collect()} == {("a", 1, "b", 1), ("b", 1, "c", 1), ("c", 1, "a", 1)}


def test_recommendation_performance(spark, folder, world):
    want = defaultdict(Counter)
    for m in model.first_copies(world):
        step = re.fullmatch("product_detail_recommendation_(visible|noticed|clicked)", m["collection"] or "")
        if step and m["recommendation_product_id"]:
            want[m["recommendation_product_id"], m["recommendation_product_position"]][step[1]] += 1
    got = {(r[0], r[1]): tuple(r)[2:] for r in PR.recommendation_performance(spark, folder).collect()}
    assert got == {k: (c["visible"], c["noticed"], c["clicked"], c["clicked"] / c["visible"] if c["visible"] else None) for k, c in want.items()}


def term(text):
    return re.sub(r"[\t-\r \x85\xa0  -     　]+", " ", unicodedata.normalize("NFC", text.lower())).strip(" ")


def test_search_demand(spark, folder, world):
    searches, devices, led = Counter(), defaultdict(set), Counter()
    is_search = lambda m: m["collection"] == "search_box_action" and m["key_search"] is not None and term(m["key_search"])
    for m in model.first_copies(world):
        if is_search(m):
            searches[term(m["key_search"])] += 1
            devices[term(m["key_search"])] |= {m["device_id"]} - {None, ""}
    for _, session in model_sessions(world):
        for i, m in enumerate(session):
            if is_search(m) and any(later["collection"] == VIEW for later in session[i + 1:]):
                led[term(m["key_search"])] += 1
    got = {r.term: tuple(r)[1:] for r in PR.search_demand(spark, folder).collect()}
    assert got == {t: (n, len(devices[t]), led[t]) for t, n in searches.items()} and sum(led.values())


def test_search_terms(spark):
    texts = ["Café  RING", "café ring", "　A  b\t", " \n", "\x1cx", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", R.search_term(R.F.col("t")).alias("term")).collect()
    assert [r.term for r in rows] == [None if t is None else term(t) for t in texts]


@pytest.mark.parametrize("text, value", [
    ("12", "12.00"), ("12,5", "12.50"), ("1.234,5", "1234.50"), ("1.234", "1234.00"), ("1,234.56", "1234.56"), ("123456789012.99", "123456789012.99"),
    ("1.234.567.890,12", "1234567890.12"), ("0", "0.00"), ("1234,567", None), ("1.234.5", None), ("12\n", None), (" 12", None), ("-1", None), ("1e3", None), ("", None),
    ("1,234,5", None), ("١", None), ("12.", None), (".5", None), ("1.2345", None), (None, None),
])
def test_prices(spark, text, value):
    found = spark.createDataFrame([(text,)], "t string").select(SA.price(SA.F.col("t")).alias("p")).first().p
    assert found == (value and Decimal(value))


def test_daily_sales(spark, folder, world):
    earliest = {}
    for m in model.first_copies(world):
        if m["collection"] == "checkout_success":
            key, at = ("order", m["order_id"]) if m["order_id"] else ("event", m["_id"]), (m["timestamp"], m["partition"], m["offset"])
            earliest[key] = min(earliest.get(key, (at, m)), (at, m), key=lambda x: x[0])
    want = defaultdict(lambda: [set(), 0, Decimal(0)])
    for key, (_, m) in earliest.items():
        for line in json.loads(m["cart_products"] or "[]"):
            x, entry = m["x"], None
            entry = want[x["local_ts"] and x["local_ts"].date(), x["store_id"], line["product_id"], line["currency"]]
            entry[0].add(key)
            entry[1] += line["amount"]
            entry[2] += line["amount"] * Decimal(line["price"])
    got = {tuple(r)[:4]: tuple(r)[4:] for r in PR.daily_sales(spark, folder).collect()}
    assert got == {k: (len(o), u, v) for k, (o, u, v) in want.items()} and got


def test_unreadable_carts_and_lines(spark):
    # Made-up orders; the second repeats the first one's number, the others have none.
    cart = [{"product_id": 7, "amount": "2", "price": 12345678.5, "currency": "€"}, {"product_id": "7", "amount": 1, "price": "1", "currency": "€"}, 5, None,
            {"product_id": "", "amount": 1, "price": "1"}, {"product_id": "8", "amount": 0, "price": "1"}, {"product_id": "8", "amount": 1.5, "price": "1"}, {"product_id": "8", "amount": 1, "price": "x"}]
    rows = [("a", "1", json.dumps(cart), 1), ("b", "1", json.dumps(cart), 2), ("c", "", "[]", 3), ("d", None, "{}", 4), ("e", "", None, 5), ("f", "", "no", 6), ("g", "", json.dumps(cart[1:2]), 7)]
    facts = spark.createDataFrame([(e, o, c, T0, 0, n, T0, 3, "checkout_success") for e, o, c, n in rows],
                                  "event_id string, order_id string, cart_products string, timestamp timestamp, partition int, offset long, local_ts timestamp, store_id int, collection string")
    lines = SA.sold_lines(facts)
    assert [tuple(r) for r in SA.daily_sales(lines).collect()] == [(T0.date(), 3, "7", "€", 2, 4, Decimal("24691359.00"))]
    assert {(r.event_id, r.line, r.reason) for r in SA.rejected_lines(lines).collect()} == {
        ("a", 2, "product_id"), ("a", 3, "product_id"), ("a", 4, "product_id"), ("a", 5, "amount"), ("a", 6, "amount"), ("a", 7, "price"),
        ("d", None, "cart"), ("e", None, "cart"), ("f", None, "cart")}
