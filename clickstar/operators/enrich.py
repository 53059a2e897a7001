"""Per-event enrichment and the one-row-per-event-id fact rows.

Every attribute group is optional, so a report derives only the columns it reads: a store report
never joins the geolocation ranges. All attributes are built-in expressions or broadcast joins
against bounded lookup data, so enrichment adds no shuffle of the events.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.functions.columns import (
    fact_product_id, lenient_int, nullable_hash_key, product_name, referrer_origin, store_label,
)
from clickstar.functions.times import calendar_columns, epoch_seconds_to_timestamp, parse_local_time, time_key
from clickstar.operators import agents as agent_ops
from clickstar.operators import geo
from clickstar.operators.decode import decode_messages
from clickstar.sources.tables import read_messages, read_table, table_path

ALL_PARTS = ("store", "referrer", "place", "agent", "time", "event_time", "product", "product_name")

# Decoded fields each attribute group reads.
PART_FIELDS = {
    "store": ["store_id"],
    "referrer": ["referrer_url"],
    "place": ["ip"],
    "agent": ["user_agent"],
    "time": ["local_time"],
    "event_time": ["time_stamp"],
    "product": ["product_id"],
    "product_name": ["product_id", "current_url"],
}

ENRICHED_COLUMNS = [
    "topic", "partition", "offset", "event_id", "collection", "store_id", "store_name", "referrer_name",
    "referrer_id", "country", "region", "city", "location_id", "os_name", "os_id", "browser_name",
    "browser_id", "time_id", "year", "quarter", "month", "week", "day", "hour", "day_of_week",
    "is_weekend", "event_ts", "local_ts", "product_id", "product_name",
]


@dataclass
class Lookups:
    """Prepared lookup data: bucketed geolocation ranges and compiled user-agent rules."""

    buckets: DataFrame | None = None
    broadcast_ranges: bool = True
    rules: dict | None = None
    range_levels: list[int] | None = None

    @classmethod
    def load(cls, spark: SparkSession, folder: str, places: bool = True, agents: bool = True,
             validate_ranges: bool = True) -> "Lookups":
        """Prepared lookups of ``folder``. Preparation (bucketing, checkpoint, overlap check, rule
        compilation) runs once per session and table version; later calls reuse it."""
        buckets, broadcast, levels = (None, True, None)
        if places:
            def prepare():
                prepared, may_broadcast = geo.prepare_ranges(read_table(spark, folder, "ip_ranges"),
                                                             validate=validate_ranges)
                return prepared, may_broadcast, geo.used_levels(prepared)

            buckets, broadcast, levels = _cached(spark, table_path(folder, "ip_ranges"), validate_ranges, prepare)
        rules = None
        if agents:
            rules = _cached(spark, table_path(folder, "ua_rules"), True,
                            lambda: agent_ops.load_rules(read_table(spark, folder, "ua_rules")))
        return cls(buckets, broadcast, rules, levels)


_PREPARED: dict[tuple, object] = {}


def _version(spark: SparkSession, path: str) -> tuple:
    """Modification stamp of a table (file or folder), so a rewritten table is prepared again."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    status = fs.getFileStatus(hpath)
    summary = fs.getContentSummary(hpath)
    return (status.getModificationTime(), summary.getLength(), summary.getFileCount())


def _cached(spark: SparkSession, path: str, flag: bool, prepare):
    key = (spark.sparkContext.applicationId, path, flag, _version(spark, path))
    if key not in _PREPARED:
        _PREPARED[key] = prepare()
    return _PREPARED[key]


def fields_for(parts: tuple[str, ...]) -> list[str]:
    out = ["_id", "collection"]
    for part in parts:
        for name in PART_FIELDS[part]:
            if name not in out:
                out.append(name)
    return out


def decoded(spark: SparkSession, folder: str, parts: tuple[str, ...] = ALL_PARTS,
            keep: tuple[str, ...] = ("timestamp",)) -> DataFrame:
    """Decoded events from the message table, with only the fields ``parts`` need."""
    return decode_messages(read_messages(spark, folder), keep=keep, fields=fields_for(parts))


def first_copies(events: DataFrame, id_col: str = "_id") -> DataFrame:
    """One row per non-NULL ``id_col``: the copy with the earliest (timestamp, partition, offset).

    A single aggregation with partial (map-side) combining, so a hot or heavily repeated id never
    gathers all its copies in one task, unlike a row_number window.
    """
    order = F.struct("timestamp", "partition", "offset")
    rest = [c for c in events.columns if c != id_col]
    return (events.where(F.col(id_col).isNotNull())
            .groupBy(id_col)
            .agg(F.min_by(F.struct(*rest), order).alias("_row"))
            .select(id_col, *[F.col("_row").getField(c).alias(c) for c in rest]))


def enrich(events: DataFrame, lookups: Lookups | None, parts: tuple[str, ...] = ALL_PARTS,
           keep: tuple[str, ...] = ()) -> DataFrame:
    """Derived attributes of decoded events, named as in the enriched record.

    ``events`` holds decoded fields (at least those of ``parts``). The result has ``keep``,
    event_id, collection and the attribute columns of every requested part. Attributes that
    others derive from (store id, origin, local time) come out of a generator, so each is
    computed once per row; the dependent columns then read them.
    """
    df = events
    looked_up: list[str] = []
    if "place" in parts:
        df = geo.with_places(df, "ip", lookups.buckets, lookups.broadcast_ranges, lookups.range_levels)
        looked_up += ["country", "region", "city", "location_id"]
    if "agent" in parts:
        df = agent_ops.with_agent_families(df, lookups.rules)
        looked_up += ["os_name", "os_id", "browser_name", "browser_id"]
    passthrough = [*keep, F.col("_id").alias("event_id"), "collection", *looked_up]
    base: list[Column] = []
    derived: list[Column] = []
    if "store" in parts:
        base.append(lenient_int("store_id").alias("store_id"))
        derived += ["store_id", store_label("store_id").alias("store_name")]
    if "referrer" in parts:
        base.append(referrer_origin("referrer_url").alias("referrer_name"))
        derived += ["referrer_name", nullable_hash_key("referrer_name").alias("referrer_id")]
    if "time" in parts:
        tid = time_key("local_time")
        base += [tid.alias("time_id"), parse_local_time(tid).alias("local_ts")]
        derived += ["time_id", *[c.alias(n) for n, c in calendar_columns("local_ts").items()], "local_ts"]
    if "event_time" in parts:
        base.append(epoch_seconds_to_timestamp("time_stamp").alias("event_ts"))
        derived.append("event_ts")
    if "product" in parts:
        raw = F.col("product_id")
        base += [fact_product_id(raw).alias("product_id"), F.when(raw != "", raw).alias("product_ref")]
        derived += ["product_id", "product_ref"]
    if "product_name" in parts:
        base.append(F.when(F.col("product_id") != "", product_name("collection", "current_url")).alias("product_name"))
        derived.append("product_name")
    if not base:
        return df.select(*passthrough)
    df = df.select(*passthrough, F.inline(F.array(F.struct(*base))))
    return df.select(*keep, "event_id", "collection", *looked_up, *derived)


def enriched_events(spark: SparkSession, folder: str, lookups: Lookups | None = None) -> DataFrame:
    """One wide enriched record per message, bad and repeated messages included."""
    lookups = lookups or Lookups.load(spark, folder)
    events = decoded(spark, folder, ALL_PARTS, keep=())
    out = enrich(events, lookups, ALL_PARTS, keep=("topic", "partition", "offset"))
    return out.select(*ENRICHED_COLUMNS)


def facts(spark: SparkSession, folder: str, parts: tuple[str, ...], lookups: Lookups | None = None,
          keep: tuple[str, ...] = ()) -> DataFrame:
    """Enriched attributes of the fact rows: one per distinct event id, taken from its earliest
    copy. Deduplication runs before enrichment, on the narrow decoded rows."""
    needs = {"place": "place" in parts, "agent": "agent" in parts}
    if lookups is None and (needs["place"] or needs["agent"]):
        lookups = Lookups.load(spark, folder, places=needs["place"], agents=needs["agent"])
    events = first_copies(decoded(spark, folder, parts, keep=("timestamp",)))
    return enrich(events, lookups, parts, keep=keep)
