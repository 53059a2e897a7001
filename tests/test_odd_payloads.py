"""Payloads and times at the edge of what decoding accepts."""

from pyspark.sql import functions as F

from clickstar.functions import payload
from clickstar.functions.times import _LOCAL_TIME

# A made-up event of a Firefox user whose name ends in half an emoji.
AGENT = "Mozilla/5.0 (X11; Linux; rv:109.0) Gecko Firefox/115.0"


def test_half_a_surrogate_pair_decodes():
    raw = ('{"_id":"a","time_stamp":1.5,"key_search":"hat \\ud83d","user_agent":"' + AGENT + '"}').encode()
    fields = payload.decode_payload(raw)
    assert fields["key_search"] == "hat ?" and fields["time_stamp"] == "1.5"


def test_agents_and_addresses_stay_in_the_jvm(spark):
    texts = [f'{{"user_agent":"{AGENT}"}}', '{"ip":"2001:db8:0:1e::1"}', '{"time_stamp": 1.5}', '{"option":[1e3]}']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(F.col("t").rlike(payload._FRACTIONAL_NUMBER)).collect()
    assert [r[0] for r in rows] == [False, False, True, True]


def test_nothing_may_follow_a_local_time(spark):
    texts = ["2024-03-01 9:05:07", "2024-03-01 9:05:07\n", "0000-03-01 9:05:07"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(F.col("t").rlike(_LOCAL_TIME)).collect()
    assert [r[0] for r in rows] == [True, False, False]
