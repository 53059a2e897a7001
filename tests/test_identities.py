"""Visitors found through shared accounts and addresses, against a direct union-find."""

import random

from clickstar.operators import graphs
from clickstar.operators.identities import visitor_identities
from clickstar.plans import reports as PR
from tests.test_events import folder, world  # fixtures


def direct(events):
    """Device to (visitor, devices) by merging one link after another."""
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    devices = {d for d, _, _ in events if d}
    for device, account, address in events:
        address = address and address.strip(" \t\n\x0b\f\r").lower()
        for value in (account and ("account", account), address and ("address", address)):
            if device and value:
                root[find(value)] = find(device)
    groups = {}
    for device in devices:
        groups.setdefault(find(device), []).append(device)
    return {d: (min(found, key=str.encode), len(found)) for found in groups.values() for d in found}


def check(spark, events):
    table = spark.createDataFrame(events, "device_id string, user_id_db string, email_address string")
    rows = visitor_identities(table.repartition(5)).collect()
    assert {r.device_id: (r.visitor_id, r.devices) for r in rows} == direct(events)
    assert len(rows) == len({r.device_id for r in rows})


def test_odd_values(spark):
    # Made-up accounts and addresses.
    check(spark, [("a", "1", None), ("b", "1", "X@y.z "), ("c", None, "\tx@Y.z"), ("d", "", ""), ("e", None, " "), ("f", "", " \n"),
                  (None, "1", "q@q"), ("", "1", "q@q"), ("g", "x@y.z", None), ("h", "1 ", None), ("É", "7", None), ("z", "7", None), ("a", "1", None)])
    check(spark, [(None, None, None)])


def test_long_chains_and_random_links(spark):
    rng = random.Random(4)
    order = rng.sample(range(300), 300)
    check(spark, [(f"d{order[i + k]:03}", str(i), None) for i in range(299) for k in (0, 1)])
    check(spark, [(f"d{rng.randrange(400)}", str(rng.randrange(300)), f"m{rng.randrange(300)}") for _ in range(450)])


def test_an_address_of_very_many_devices(spark):
    rows = [(f"d{i}", str(i // 2 if i % 100 == 0 else i), "shared@shop" if i % 3 else f"m{i}") for i in range(5000)]
    check(spark, rows)
    table = spark.createDataFrame([(i, "hot" if i % 2 else str(i)) for i in range(6000)], "i long, k string")
    assert "LeftAnti" not in graphs.with_totals(table.where("k != 'hot'"), "k", n=graphs.F.count("*"))._jdf.queryExecution().optimizedPlan().toString()
    joined = graphs.with_totals(table, "k", n=graphs.F.count("*"))
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "Union" in plan  # the frequent key takes no part in the shuffled join
    assert {(r.k, r.n) for r in joined.collect()} == {("hot", 3000)} | {(str(i), 1) for i in range(0, 6000, 2)} and joined.count() == 6000


def test_visitors_of_the_messages(spark, folder, world):
    got = {r.device_id: (r.visitor_id, r.devices) for r in PR.visitor_identities(spark, folder).collect()}
    assert got == direct([(m["device_id"], m["user_id_db"], m["email_address"]) for m in world])
