"""Insert-if-absent, the range join against a brute-force scan, and ordered agent rules."""

import ipaddress
import random
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from clickstar.operators import agents as A
from clickstar.operators import geo


def random_ranges(seed, n=120):
    rng = random.Random(seed)
    rows, cursor4, cursor6 = [], 10 << 24, 0x20010DB8 << 96
    for i in range(n):
        if rng.random() < 0.6:
            cursor4 += rng.choice([0, 1, 255, 4096])
            size = rng.choice([1, 7, 256, 70000, 1 << 22])
            lo, hi = cursor4, cursor4 + size - 1
            cursor4 = hi + 1
            rows.append((str(ipaddress.IPv4Address(lo)), str(ipaddress.IPv4Address(hi)), f"C{i}", f"R{i}", f"T{i}"))
        else:
            cursor6 += rng.choice([0, 1 << 64, 1 << 80])
            size = rng.choice([1, 1 << 16, 1 << 70, 1 << 90])
            lo, hi = cursor6, cursor6 + size - 1
            cursor6 = hi + 1
            rows.append((str(ipaddress.IPv6Address(lo)), str(ipaddress.IPv6Address(hi)), f"C{i}", f"R{i}", f"T{i}"))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_range_join_matches_scan(spark, seed):
    ranges = random_ranges(seed)
    parsed = [(ipaddress.ip_address(a), ipaddress.ip_address(b), c) for a, b, c, _, _ in ranges]
    rng = random.Random(seed)
    probes = []
    for a, b, _ in parsed:
        probes += [str(a), str(b), str(type(a)(int(a) + (int(b) - int(a)) // 2)), str(type(a)(max(int(a) - 1, 0)))]
    probes += [str(ipaddress.IPv4Address(rng.getrandbits(32))) for _ in range(50)] + ["::ffff:" + str(next(a for a, _, _ in parsed if a.version == 4))]
    df = spark.createDataFrame(ranges, "ip_from string, ip_to string, country string, region string, city string")
    buckets, broadcast = geo.prepare_ranges(df)
    probe_df = spark.createDataFrame([(p,) for p in probes], "ip string")
    got = {r.ip: r.country for r in geo.with_places(probe_df, "ip", buckets, broadcast).collect()}
    used = {r.ip: r.country for r in geo.with_places(
        probe_df, "ip", buckets, broadcast, levels=geo.used_levels(buckets)).collect()}
    assert used == got

    def scan(text):
        a = ipaddress.ip_address(text)
        if a.version == 6 and a.ipv4_mapped:
            a = a.ipv4_mapped
        for lo, hi, country in parsed:
            if lo.version == a.version and lo <= a <= hi:
                return country
        return "Unknown"

    assert got == {p: scan(p) for p in probes}


def test_overlapping_ranges_rejected(spark):
    df = spark.createDataFrame([("10.0.0.0", "10.0.0.255", "A", "a", "a"), ("10.0.0.128", "10.0.1.0", "B", "b", "b")],
                               "ip_from string, ip_to string, country string, region string, city string")
    with pytest.raises(ValueError, match="overlapping"):
        geo.prepare_ranges(df)


def test_copies_of_a_range(spark):
    schema = "ip_from string, ip_to string, country string, region string, city string"
    rows = [("10.0.0.0", "10.0.0.255", "A", "a", "a"), ("::ffff:10.0.0.0", "10.0.0.255", "A", "a", "a")]
    buckets, broadcast = geo.prepare_ranges(spark.createDataFrame(rows, schema))
    probe = spark.createDataFrame([("10.0.0.7",), ("11.0.0.1",), (None,)], "ip string")
    for way in (broadcast, False):
        assert {(r.ip, r.country) for r in geo.with_places(probe, "ip", buckets, way).collect()} == \
            {("10.0.0.7", "A"), ("11.0.0.1", "Unknown"), (None, "Unknown")}
        assert geo.with_places(probe, "ip", buckets, way).count() == 3
    with pytest.raises(ValueError, match="overlapping"):
        geo.prepare_ranges(spark.createDataFrame([rows[0], (*rows[1][:2], "B", "b", "b")], schema))


def test_agent_rules(spark):
    rules = spark.createDataFrame(
        [("os", 10, "Windows NT", "Windows"), ("os", 999, ".", "Other"), ("browser", 10, "Edg/", "Edge"),
         ("browser", 20, "Chrome/[0-9]", "Chrome"), ("browser", 30, "curl/", "other"), ("browser", 40, "zz", "")],
        "kind string, priority int, pattern string, family string")
    compiled = A.load_rules(rules)
    agents = ["Mozilla/5.0 (Windows NT 10.0) Chrome/120.0 Edg/120.0", "Mozilla/5.0 (Windows NT 10.0) Chrome/120.0",
              "curl/8.0", "zz", "", " ", None]
    df = spark.createDataFrame([(a,) for a in agents], "user_agent string")
    got = {r.user_agent: (r.os_name, r.browser_name) for r in A.with_agent_families(df, compiled).collect()}
    assert got == {agents[0]: ("Windows", "Edge"), agents[1]: ("Windows", "Chrome"), "curl/8.0": ("Unknown", "Unknown"),
                   "zz": ("Unknown", "Unknown"), "": ("Unknown", "Unknown"), " ": ("Unknown", "Unknown"),
                   None: ("Unknown", "Unknown")}


def test_bucket_table_stays_bounded(spark, sf001):
    ranges = spark.read.parquet(f"{sf001}/ip_ranges.parquet")
    buckets = geo.bucket_ranges(ranges)
    n = ranges.count()
    per_range = buckets.groupBy("range_id").count()
    assert per_range.count() == n
    assert per_range.agg(F.max("count")).first()[0] <= geo.DEFAULT_MAX_BUCKETS
    # A bucket holds few ranges, so each probe checks only a handful of candidates.
    assert buckets.groupBy("bucket").count().agg(F.max("count")).first()[0] <= 256 // geo.DEFAULT_MAX_BUCKETS + 2
