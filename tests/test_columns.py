"""Scalar rules on small rows built here, odd values included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickstar.functions import columns as C
from clickstar.functions import times as TM
from clickstar.functions.network import ip_key
from clickstar.functions.payload import EVENT_FIELD_NAMES, with_reject_reason


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_lenient_int(spark):
    cases = {"12": 12, "012": 12, " 12 ": 12, "12.7": 12, "+7": 7, "-3": -3, "5.": 5, ".5": 0, "-0.5": 0,
             "\t9\n": 9, "abc": None, "1e3": None, "2147483648": None, "-2147483648": -2147483648, "": None,
             None: None, "1 2": None, ".": None, "+": None, "٣": None}
    got = dict(one_col(spark, list(cases)).select("v", C.lenient_int("v").alias("n")).collect())
    assert got == cases


def test_store_label(spark):
    got = one_col(spark, ["012", "-3", "x"]).select(C.store_label(C.lenient_int("v")).alias("s")).collect()
    assert [r.s for r in got] == ["store_12", "store_-3", None]


@pytest.mark.parametrize("url,expected", [
    ("https://a.example.com/x/y", "https://a.example.com"),
    ("https://a.example.com?q=1", "https://a.example.com?q=1"),
    ("HTTP://u@A.example.com:81/x", "HTTP://u@A.example.com:81"),
    ("a/b/c", "a//c"),
    ("//a.example.com/x", None), ("file:///x", None), ("direct", None), ("", None), (None, None),
])
def test_referrer_origin(spark, url, expected):
    row = one_col(spark, [url]).select(C.referrer_origin("v").alias("o"),
                                       C.nullable_hash_key(C.referrer_origin("v")).alias("k")).first()
    assert row.o == expected
    if expected is None:
        assert row.k == "88183b946cc5f0e8c96b2e66e1c74a7e"


@pytest.mark.parametrize("path,collection,expected", [
    ("/acme-ring-a.html?x=1", "view_product_detail", "ring-a"),
    ("/ring-a-sku12.html", "select_product_option", "ring-a"),
    ("/de/acme-ring.html", "view_product_detail", "de/acme-ring"),
    ("/ring-skull.html", "view_product_detail", "ring"),
    ("/cart?next=a.html", "view_product_detail", "cart?next=a"),
    ("/acme-.html", "view_product_detail", "Unknown"),
    ("/cart/", "view_product_detail", "Unknown"),
    (None, "view_product_detail", None),
    ("/acme-ring.html", "checkout", "Unknown"),
    ("/acme-ring.html", None, "Unknown"),
    ("/acme-ring.html", " view_product_detail", "Unknown"),
])
def test_product_name(spark, path, collection, expected):
    url = None if path is None else "https://s.example.com" + path
    df = spark.createDataFrame([(collection, url)], "c string, u string")
    assert df.select(C.product_name("c", "u").alias("n")).first().n == expected


@pytest.mark.parametrize("text,parts", [
    ("2020-06-04 9:05:07", (2020, 2, 6, 23, 4, 9, "Thursday", False)),
    ("2020-06-04 09:05:07", (2020, 2, 6, 23, 4, 9, "Thursday", False)),
    ("2020-06-06 0:00:00", (2020, 2, 6, 23, 6, 0, "Saturday", True)),
    ("2021-01-01 0:00:00", (2021, 1, 1, 53, 1, 0, "Friday", False)),
    ("Unknown", (None,) * 7 + (False,)),
    ("not a time", (None,) * 7 + (False,)),
    ("2020-6-4 9:05:07", (None,) * 7 + (False,)),
    ("2024-02-30 1:00:00", (None,) * 7 + (False,)),
    ("2024-02-10 24:00:00", (None,) * 7 + (False,)),
    ("2024-02-10 1:60:00", (None,) * 7 + (False,)),
    ("2024-02-10 1:00:00 ", (None,) * 7 + (False,)),
])
def test_calendar(spark, text, parts):
    df = one_col(spark, [text]).select(TM.parse_local_time("v").alias("t"))
    cal = TM.calendar_columns("t")
    row = df.select(*[c.alias(n) for n, c in cal.items()]).first()
    assert tuple(row) == parts


def test_time_key_and_epoch(spark):
    df = spark.createDataFrame([(None, "1591261507"), ("", "n/a"), ("x", "1591261507.9"), ("y", "1709251336123")],
                               "l string, e string")
    got = df.select(TM.time_key("l").alias("k"), TM.epoch_seconds_to_timestamp("e").alias("t")).collect()
    assert [r.k for r in got] == ["Unknown", "Unknown", "x", "y"]
    assert got[0].t.replace(tzinfo=None) == dt.datetime(2020, 6, 4, 9, 5, 7)
    assert got[1].t is None and got[3].t is None
    assert got[2].t.replace(tzinfo=None) == dt.datetime(2020, 6, 4, 9, 5, 7)


def test_ip_keys(spark):
    cases = {"10.3.25.0": "40a031900", "::ffff:10.3.30.7": "40a031e07", "2001:db8:a::1": "6" + "20010db8000a" + "0" * 19 + "1",
             "2001:0DB8:000A:0:0:0:0:1": "6" + "20010db8000a" + "0" * 19 + "1", "999.1.1.1": None, "1::2::3": None,
             "": None, None: None, "-": None, "01.2.3.4": None, " 1.2.3.4": None}
    got = dict(one_col(spark, list(cases)).select("v", ip_key("v").alias("k")).collect())
    assert got == cases


def test_payload_reasons(spark):
    # Payloads made up for the test: valid, repeated member names, and several kinds of broken text.
    values = {b'{"a":1}': None, b' {"a":1}\n': None, b'{"a":1,"a":2}': None, b"{}": None,
              b'{"a":1} x': "not_json", b'{"a":1}}': "not_json", b"{'a':1}": "not_json", b'{"a":NaN}': "not_json",
              b"": "not_json", b'{"a":': "not_json", b"42": "not_object", b"null": "not_object",
              b'[{"a":1}]': "not_object", b'"s"': "not_object", b"\xff\xfe": "not_utf8", None: "null_value",
              b'{"a":1},{"b":2}': "not_json", b'{"a":1}]': "not_json", b'{"a":1},0]': "not_json",
              b'{"a":1}]]': "not_json", b'{"a":1}/*x*/': "not_json", b'{"a":1},': "not_json",
              b'{"a":1}\x00': "not_json", b'{"a":1} {"b":1}': "not_json", b'{"a":1},null]': "not_json",
              b'{"a":"\xe2\x82\xac"}': None, b'\t{"a":[1,{"b":null}]}\r\n': None, b'{"a":01}': "not_json",
              b'{"a":1,}': "not_json", b"[1]]": "not_json", b"1]": "not_json"}
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    got = {None if r.value is None else bytes(r.value): r.reject_reason for r in with_reject_reason(df).collect()}
    assert got == values


def test_decode_types(spark):
    from clickstar.operators.decode import decode_messages
    # A made-up event with mismatched member types.
    doc = (b'{"_id":12,"store_id":"7","show_recommendation":"true","recommendation":false,'
           b'"recommendation_product_position":"3","is_paypal":true,"option":[1, {"k": "v"}],"Store_ID":"9"}')
    df = spark.createDataFrame([("t", 0, 1, doc)], "topic string, partition int, offset bigint, value binary")
    row = decode_messages(df).first()
    assert row._id == "12" and row.store_id == "7" and row.option == '[1,{"k":"v"}]'
    assert row.show_recommendation is None and row.recommendation is False and row.is_paypal is True
    assert row.recommendation_product_position is None
    assert len(row) == 3 + len(EVENT_FIELD_NAMES)


def test_payload_reasons_random(spark):
    import random

    from tests.event_model import reason

    rng = random.Random(7)
    tokens = ['{', '}', '[', ']', ',', ':', '"a"', '"b"', '1', '-0.5', '1e3', 'true', 'null', 'NaN', "'x'",
              ' ', '\n', '0', '01', '/*c*/', '{"a":1}', '"\\u00e9"', '"\\x"']
    texts = set()
    while len(texts) < 3000:
        texts.add("".join(rng.choice(tokens) for _ in range(rng.randint(1, 9))))
    # Valid objects with something glued after them, made up for the test.
    texts |= {'{"a":1}' + t for t in [",", "]", ",0]", " ", "x", "{}", ",null]", "]]", "\t"]}
    values = [t.encode("utf-8") for t in texts]
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    got = {bytes(r.value): r.reject_reason for r in with_reject_reason(df).collect()}
    assert got == {v: reason(v) for v in values}


def test_decode_numbers_in_text_fields(spark):
    import json

    from clickstar.operators.decode import decode_messages

    # Made-up events whose text fields hold numbers of several shapes.
    numbers = ["1709251336.5", "1709251336123", "12.70", "1e3", "0.000001", "100000000.0", "-0.0", "7", "1.5e300"]
    docs = [('{"_id":"e%d","time_stamp":%s,"option":[%s,{"k":%s}],"store_id":"x:1.5"}' % (i, n, n, n)).encode()
            for i, n in enumerate(numbers)]
    df = spark.createDataFrame([("t", 0, i, d) for i, d in enumerate(docs)],
                               "topic string, partition int, offset bigint, value binary")
    got = {r.offset: (r.time_stamp, r.option, r.store_id) for r in decode_messages(df).collect()}
    for i, n in enumerate(numbers):
        v = json.loads(n)
        text = json.dumps(v, separators=(",", ":"))
        assert got[i] == (text, json.dumps([v, {"k": v}], separators=(",", ":")), "x:1.5"), n
