"""Place an IP address in non-overlapping geolocation ranges.

Spark has no range join, and a bare ``between`` condition plans a nested loop. Each range is
therefore given a *level*: the longest address prefix (in hex digits) at which it spans at most
``max_buckets`` prefixes, and it is exploded to those prefixes. An address probes each level with
its own prefix through an equi-join, and ``between`` runs only on the few ranges sharing that
prefix. Ranges never overlap, so at most one level matches. The bucketed range table is bounded by
the address plan rather than by the traffic; while it is small it is broadcast, so the events are
never shuffled, and beyond that only distinct addresses are. Wide ranges (a /10, an fd00::/8) stay cheap because they sit at a short level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.functions.columns import UNKNOWN, place_key
from clickstar.functions.network import ip_key
from clickstar.session import shared_root
from clickstar.sources.tables import fits_broadcast

# Prefix lengths in hex digits, finest first: IPv4 keys have 8 hex digits, IPv6 keys 32.
IPV4_LEVELS = (6, 4, 2, 0)
IPV6_LEVELS = (16, 14, 12, 10, 8, 6, 4, 2, 0)
LEVEL_COUNT = max(len(IPV4_LEVELS), len(IPV6_LEVELS))
# A range spans at most this many buckets of its level, and a bucket holds at most about
# 256 / DEFAULT_MAX_BUCKETS ranges of that level beyond its narrow neighbours.
DEFAULT_MAX_BUCKETS = 16

PLACE_COLUMNS = ["country", "region", "city"]


def _level_length(family: Column, index: int) -> Column:
    v4 = IPV4_LEVELS[index] if index < len(IPV4_LEVELS) else None
    v6 = IPV6_LEVELS[index] if index < len(IPV6_LEVELS) else None
    return F.when(family == "4", F.lit(v4)).when(family == "6", F.lit(v6))


def _prefix_number(hex_digits: Column, length: Column) -> Column:
    """Numeric value of the first ``length`` hex digits (0 for length 0) as DECIMAL(20,0)."""
    return F.when(length == 0, F.lit(0).cast("decimal(20,0)")).otherwise(
        F.conv(F.substring(hex_digits, 1, length), 16, 10).cast("decimal(20,0)"))


def bucket_ranges(ranges: DataFrame, max_buckets: int = DEFAULT_MAX_BUCKETS) -> DataFrame:
    """Ranges as (level, bucket, lo, hi, range_id, country, region, city), one row per prefix.

    ``ranges`` has ip_from, ip_to, country, region, city. Bounds are read like addresses; a bound
    that is not an address, bounds of different families or reversed bounds are an error, raised
    when the result is evaluated. Copies of a range, however its bounds are written, count once.
    """
    keyed = ranges.select(
        ip_key("ip_from").alias("lo"), ip_key("ip_to").alias("hi"),
        F.col("ip_from"), F.col("ip_to"), *PLACE_COLUMNS,
    )
    bad_bounds = (F.col("lo").isNull() | F.col("hi").isNull()
                  | (F.substring("lo", 1, 1) != F.substring("hi", 1, 1)) | (F.col("lo") > F.col("hi")))
    keyed = keyed.withColumn(
        "lo", F.when(bad_bounds, F.raise_error(F.concat(
            F.lit("invalid geolocation range: "), F.coalesce("ip_from", F.lit("NULL")), F.lit(" - "),
            F.coalesce("ip_to", F.lit("NULL"))))).otherwise(F.col("lo"))).dropDuplicates(["lo", "hi", *PLACE_COLUMNS])
    keyed = keyed.withColumn("lengths", F.when(
        F.substring("lo", 1, 1) == "4", F.array(*[F.lit(n) for n in IPV4_LEVELS])
    ).otherwise(F.array(*[F.lit(n) for n in IPV6_LEVELS])))
    lo_hex, hi_hex = F.substring("lo", 2, 64), F.substring("hi", 2, 64)

    def span_at(length: Column) -> Column:
        return _prefix_number(hi_hex, length) - _prefix_number(lo_hex, length) + 1

    # Finest level (lowest index) at which the range spans at most max_buckets prefixes; the
    # last level (length 0) always qualifies.
    candidates = F.sequence(F.lit(0), F.size("lengths") - 1)
    level = F.array_min(F.filter(candidates, lambda i: span_at(F.element_at("lengths", i + 1)) <= max_buckets))
    with_level = keyed.withColumn("level", level).withColumn("length", F.element_at("lengths", F.col("level") + 1))
    with_level = with_level.withColumn("first", _prefix_number(lo_hex, F.col("length"))).withColumn(
        "range_id", F.concat_ws(" ", F.concat_ws("-", "lo", "hi"), *PLACE_COLUMNS))
    count = (_prefix_number(hi_hex, F.col("length")) - F.col("first")).cast("int")
    exploded = with_level.select("*", F.explode(F.sequence(F.lit(0), count)).alias("step"))
    bucket_hex = F.when(F.col("length") == 0, F.lit("")).otherwise(
        F.lpad(F.lower(F.conv((F.col("first") + F.col("step")).cast("string"), 10, 16)), F.col("length"), "0"))
    return exploded.select(
        "level", F.concat(F.col("level").cast("string"), F.lit(":"), F.substring("lo", 1, 1), bucket_hex).alias("bucket"),
        "lo", "hi", "range_id", *PLACE_COLUMNS)


def probe_bucket(key: Column, index: int) -> Column:
    """The bucket an address key probes at level ``index``: level, family digit, hex prefix."""
    family = F.substring(key, 1, 1)
    length = _level_length(family, index)
    return F.when(length.isNotNull(), F.concat(F.lit(f"{index}:"), family, F.substring(key, 2, length)))


def _side(buckets: DataFrame, broadcast: bool) -> DataFrame:
    side = buckets.select("bucket", "lo", "hi", "range_id", *PLACE_COLUMNS)
    return F.broadcast(side) if broadcast else side


def used_levels(buckets: DataFrame) -> list[int]:
    """The levels that hold ranges (at most nine small integers), so probes skip empty levels."""
    return sorted(r[0] for r in buckets.select("level").distinct().collect())


def locate(df: DataFrame, key_col: str, buckets: DataFrame, broadcast: bool = True,
           keep_range_id: bool = False, levels: list[int] | None = None) -> DataFrame:
    """Adds country, region and city (NULL when no range holds the key) to ``df``.

    One left equi-join per level on the level-tagged bucket, with ``lo <= key <= hi`` as the
    extra condition. Every join reads the same bucket table, so Spark builds and broadcasts it
    once; with ``broadcast`` no join shuffles ``df``.
    """
    side = _side(buckets, broadcast)
    key = F.col(key_col)
    out = df
    probed = list(range(LEVEL_COUNT)) if levels is None else list(levels)
    for index in probed:
        g = f"_g{index}"
        cond = ((probe_bucket(key, index) == F.col(f"{g}.bucket"))
                & (key >= F.col(f"{g}.lo")) & (key <= F.col(f"{g}.hi")))
        out = out.join(side.alias(g), cond, "left")
    if not probed:
        nothing = F.lit(None).cast("string")
        extra = [nothing.alias("range_id")] if keep_range_id else []
        return out.select(*[F.col(f"`{c}`") for c in df.columns], *[nothing.alias(c) for c in PLACE_COLUMNS], *extra)
    aliases = [f"_g{i}" for i in probed]
    places = [F.coalesce(*[F.col(f"{g}.{c}") for g in aliases]).alias(c) for c in PLACE_COLUMNS]
    extra = [F.coalesce(*[F.col(f"{g}.range_id") for g in aliases]).alias("range_id")] if keep_range_id else []
    return out.select(*[F.col(f"`{c}`") for c in df.columns], *places, *extra)


def place_columns(country: Column, region: Column, city: Column) -> list[Column]:
    """Final place attributes: 'Unknown' on its own for each missing or empty value."""
    def fix(c: Column) -> Column:
        return F.when(c.isNull() | (c == ""), F.lit(UNKNOWN)).otherwise(c)
    return [fix(country).alias("country"), fix(region).alias("region"), fix(city).alias("city")]


def overlapping_ranges(buckets: DataFrame, broadcast: bool = True) -> DataFrame:
    """Pairs (probe_range, range_id) of distinct ranges where the first one's lower bound lies
    inside the second.

    Two ranges overlap exactly when one holds the other's lower bound, so probing every lower
    bound at every level through one equi-join on the bucket finds all overlaps; a bucket holds
    few ranges, so no pair of unrelated ranges is ever formed.
    """
    probes = buckets.select(F.col("lo").alias("_probe"), F.col("range_id").alias("probe_range")).distinct()
    probes = probes.select("*", F.explode(F.array(*[probe_bucket(F.col("_probe"), i)
                                                    for i in range(LEVEL_COUNT)])).alias("_bucket"))
    side = _side(buckets, broadcast)
    cond = ((F.col("_bucket") == F.col("bucket")) & (F.col("_probe") >= F.col("lo"))
            & (F.col("_probe") <= F.col("hi")) & (F.col("range_id") != F.col("probe_range")))
    return probes.join(side, cond, "inner").select("probe_range", "range_id").distinct()


def check_ranges(buckets: DataFrame, broadcast: bool = True) -> None:
    """Raise ValueError when the range table has invalid or overlapping ranges."""
    clash = overlapping_ranges(buckets, broadcast).limit(1).collect()
    if clash:
        raise ValueError(f"overlapping geolocation ranges: {clash[0]['probe_range']} and {clash[0]['range_id']}")


def prepare_ranges(ranges: DataFrame, max_buckets: int = DEFAULT_MAX_BUCKETS,
                   validate: bool = True) -> tuple[DataFrame, bool]:
    """Bucketed ranges and whether they may be broadcast, after checking size and overlaps.

    The bucket table is checkpointed to the session's checkpoint folder, so the size check, the
    overlap check and every later join read it instead of recomputing it.
    """
    shared_root(ranges.sparkSession)
    # Persisted first, so the checkpoint writes what was computed instead of computing it again.
    computed = bucket_ranges(ranges, max_buckets).persist()
    try:
        buckets = computed.checkpoint(eager=True)
    finally:
        computed.unpersist()
    broadcast = fits_broadcast(buckets)
    if validate:
        check_ranges(buckets, broadcast)
    return buckets, broadcast


def with_places(df: DataFrame, ip_col: str, buckets: DataFrame, broadcast: bool = True,
                levels: list[int] | None = None) -> DataFrame:
    """Adds country, region, city and location_id for the address text in ``ip_col``.

    Each attribute is 'Unknown' on its own when the address is NULL, empty or invalid, when no
    range holds it, or when the range's value is empty; '-' placeholders pass through.
    """
    keyed = df.withColumn("_ip_key", ip_key(F.col(ip_col)))
    if broadcast or df.isStreaming:
        located = locate(keyed, "_ip_key", buckets, broadcast, levels=levels)
    else:
        keys = keyed.select("_ip_key").where(F.col("_ip_key").isNotNull()).distinct()
        located = keyed.join(locate(keys, "_ip_key", buckets, broadcast, levels=levels), "_ip_key", "left")
    cols = [c for c in df.columns]
    placed = located.select(*cols, *place_columns(F.col("country"), F.col("region"), F.col("city")))
    return placed.withColumn("location_id", place_key("city", "region", "country"))
