"""Hot keys: one event id carries a third of all messages and one product most views."""

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickstar.plans import events as PE
from clickstar.plans import reports as PR

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def skewed(sf0001):
    # Made-up messages: 1,000 copies of one id with different payloads, then 2,000 single events,
    # 1,500 of them views of one product.
    rows = []
    for i in range(1000):
        doc = {"_id": "hot", "store_id": str(i), "collection": "view_product_detail", "product_id": "7"}
        rows.append(("shop", i % 6, 10_000 + i, json.dumps(doc).encode(), T0 + dt.timedelta(seconds=1000 - i)))
    for i in range(2000):
        product = "100231" if i < 1500 else str(i % 40)
        doc = {"_id": f"e{i}", "store_id": "3", "collection": "view_product_detail", "product_id": product,
               "current_url": f"https://s.example.com/acme-p{product}.html"}
        rows.append(("shop", i % 6, i, json.dumps(doc).encode(), T0 + dt.timedelta(seconds=i)))
    folder = tempfile.mkdtemp(prefix="clickstar-skew-")
    table = pa.table({
        "topic": [r[0] for r in rows], "partition": pa.array([r[1] for r in rows], pa.int32()),
        "offset": pa.array([r[2] for r in rows], pa.int64()), "value": pa.array([r[3] for r in rows], pa.binary()),
        "timestamp": pa.array([r[4] for r in rows], pa.timestamp("us", tz="UTC"))})
    pq.write_table(table, os.path.join(folder, "event_messages.parquet"))
    for name in ("ip_ranges", "ua_rules"):
        pq.write_table(pq.read_table(f"{sf0001}/{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    return folder


def test_hot_event_id(spark, skewed):
    facts = {r.event_id: r for r in PE.load_fact_event(spark, skewed).collect()}
    assert len(facts) == 2001
    # The earliest copy (latest offset here, since timestamps run backwards) supplies the row.
    assert facts["hot"].store_id == 999
    dup = PE.duplicate_event_ids(spark, skewed).collect()
    assert [(r.event_id, r.messages, r.payloads) for r in dup] == [("hot", 1000, 1000)]


def test_hot_product(spark, skewed):
    top = PR.top_products(spark, skewed).orderBy("rank").collect()
    assert (top[0].product_id, top[0].views, top[0].product_name) == ("100231", 1500, "p100231")
    from collections import Counter
    views = Counter(["7"] + ["100231" if i < 1500 else str(i % 40) for i in range(2000)])
    want = sorted(views.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
    assert [(r.product_id, r.views) for r in top] == want
    stores = {r.store_id: r.events for r in PR.store_traffic(spark, skewed).collect()}
    assert stores == {3: 2000, 999: 1}
