"""Jobs over the raw message table: decoding, validation, archiving, enrichment, lookups,
dimension backfills and event-level quality measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.functions.columns import lenient_int
from clickstar.operators import agents as agent_ops
from clickstar.operators import geo
from clickstar.operators import enrich as E
from clickstar.operators import reports as R
from clickstar.operators import star as S
from clickstar.operators.decode import decode_messages, rejected_messages, validate_messages
from clickstar.session import shared_root
from clickstar.sinks_io import write_dimension, write_table
from clickstar.sources.tables import read_messages, read_table


def event_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every message as the fixed 32-field event record (all NULL for a bad payload)."""
    return decode_messages(read_messages(spark, folder))


def payload_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every message with its reject reason (NULL when it is a JSON object)."""
    return validate_messages(read_messages(spark, folder))


def archive_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write the messages an archive refuses to a table, with the reason and the original bytes."""
    return write_table(spark, rejected_messages(read_messages(spark, folder)), "rejects")


def enriched_events(spark: SparkSession, folder: str) -> DataFrame:
    """One wide enriched record per message, bad and repeated ones included."""
    return E.enriched_events(spark, folder)


def ip_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct visitor address text with its place and location key."""
    lookups = E.Lookups.load(spark, folder, places=True, agents=False)
    ips = decode_messages(read_messages(spark, folder), fields=["ip"]).select("ip").where(
        F.col("ip").isNotNull()).distinct()
    return geo.with_places(ips, "ip", lookups.buckets, lookups.broadcast_ranges, lookups.range_levels).select("ip", "country", "region", "city", "location_id")


def agent_families(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct user-agent text with its operating-system and browser family."""
    rules = agent_ops.load_rules(read_table(spark, folder, "ua_rules"))
    agents = decode_messages(read_messages(spark, folder), fields=["user_agent"])
    return agent_ops.agent_families(agents, rules).select("user_agent", "os_name", "browser_name")


def duplicate_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids carried by two or more messages, with how many distinct payloads they have."""
    rows = decode_messages(read_messages(spark, folder), keep=("timestamp", "value"), fields=["_id"])
    rows = rows.where(F.col("_id").isNotNull())
    # Payloads are compared through a 128-bit digest so the distinct count combines map-side on
    # fixed-size values instead of whole documents.
    digest = F.md5(F.coalesce(F.col("value"), F.lit(b"")))
    return (rows.groupBy(F.col("_id").alias("event_id"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct(digest).alias("payloads"),
                 F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
            .where(F.col("messages") >= 2))


def shared_events(spark: SparkSession, folder: str, parts: tuple[str, ...],
                  lookups: E.Lookups | None = None) -> DataFrame:
    """Enriched attributes of every message plus the copy order (timestamp, partition, offset),
    decoded once and checkpointed to the session's checkpoint folder, for jobs that derive
    several tables from them: each reads the checkpoint instead of decoding the messages again."""
    if lookups is None and ("place" in parts or "agent" in parts):
        lookups = E.Lookups.load(spark, folder, places="place" in parts, agents="agent" in parts)
    rows = E.decoded(spark, folder, parts, keep=("timestamp",))
    enriched = E.enrich(rows, lookups, parts, keep=("topic", "timestamp", "partition", "offset"))
    shared_root(spark)
    return enriched.checkpoint(eager=True)


def first_copy_facts(shared: DataFrame) -> DataFrame:
    """Fact rows (one per event id, earliest copy) from ``shared_events``."""
    return E.first_copies(shared, id_col="event_id")


def all_events(spark: SparkSession, folder: str, parts: tuple[str, ...],
               lookups: E.Lookups | None = None) -> DataFrame:
    """Enriched attributes of every message (bad and repeated ones included)."""
    return E.enrich(E.decoded(spark, folder, parts, keep=()), lookups, parts)


def product_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension computed from every message in one pass."""
    return S.dim_product(all_events(spark, folder, ("product", "product_name")))


def time_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The time dimension computed from every message in one pass."""
    return S.dim_time(all_events(spark, folder, ("time", "event_time")))


def backfill_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension rebuilt from the whole history, written over the product table."""
    return write_table(spark, product_dimension(spark, folder), "product", mode="overwrite")


def backfill_dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """The time dimension rebuilt from the whole history, written over the time table."""
    return write_table(spark, time_dimension(spark, folder), "time", mode="overwrite")


def load_dim_store(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Appends the store dimension: one row per leniently read store number. Like every load, it goes to
    the table under ``root``, or to a new one."""
    return write_dimension(spark, S.dim_store(all_events(spark, folder, ("store",))), "store", ("store_id",), root)


def load_dim_referrer(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Appends the referrer dimension: one row per referring origin, hashed."""
    return write_dimension(spark, S.dim_referrer(all_events(spark, folder, ("referrer",))), "referrer",
                           ("referrer_id",), root)


def load_dim_location(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Appends the location dimension from each event's place."""
    lookups = E.Lookups.load(spark, folder, places=True, agents=False)
    rows = S.dim_location(all_events(spark, folder, ("place",), lookups))
    return write_dimension(spark, rows, "location", ("location_id",), root)


def load_dim_time(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Appends the time dimension: one row per raw local-time text."""
    return write_dimension(spark, time_dimension(spark, folder), "time", ("time_id",), root)


def load_dim_os(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Appends the operating-system dimension: one row per family."""
    lookups = E.Lookups.load(spark, folder, places=False, agents=True)
    return write_dimension(spark, S.dim_os(all_events(spark, folder, ("agent",), lookups)), "os", ("os_id",), root)


def load_dim_browser(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Appends the browser dimension: one row per family."""
    lookups = E.Lookups.load(spark, folder, places=False, agents=True)
    rows = S.dim_browser(all_events(spark, folder, ("agent",), lookups))
    return write_dimension(spark, rows, "browser", ("browser_id",), root)


def load_dim_product(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Appends the product dimension: one row per product id, named from its page URL."""
    return write_dimension(spark, product_dimension(spark, folder), "product", ("product_id",), root)


FACT_PARTS = ("store", "referrer", "place", "agent", "time", "product")


def load_fact_event(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The event fact: one row per distinct event id from its earliest copy. Messages without an
    id go to a rejects table, with the columns that the fact would have had."""
    shared = shared_events(spark, folder, FACT_PARTS)
    out = write_dimension(spark, S.fact_event(first_copy_facts(shared)), "fact_event", ("event_id",), root)
    rejects = shared.where(F.col("event_id").isNull())
    write_dimension(spark, rejects.select("topic", "partition", "offset", *S.FACT_COLUMNS),
                    "fact_event_rejects", ("topic", "partition", "offset"), root)
    return out


def fact_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Facts whose foreign keys have no dimension row, with the star built from the whole input."""
    every = shared_events(spark, folder, E.ALL_PARTS, E.Lookups.load(spark, folder))
    fact = S.fact_event(first_copy_facts(every))
    dims = {
        "time_id": (S.dim_time(every), "time_id"),
        "product_id": (S.dim_product(every), "product_id"),
        "store_id": (S.dim_store(every), "store_id"),
        "location_id": (S.dim_location(every), "location_id"),
        "referrer_id": (S.dim_referrer(every), "referrer_id"),
        "browser_id": (S.dim_browser(every), "browser_id"),
        "os_id": (S.dim_os(every), "os_id"),
    }
    return R.fact_orphan_keys(fact, dims)


def enrichment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many facts lack each enrichment, and their share."""
    return R.enrichment_coverage(E.facts(spark, folder, (*FACT_PARTS, "event_time")))


def arrival_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of broker arrival minus event time over the facts."""
    return R.arrival_delay_quantiles(E.facts(spark, folder, ("event_time",), keep=("timestamp",)))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The most viewed products from a bounded-memory frequent-items sketch."""
    return R.approx_top_products(E.facts(spark, folder, ("product",)))


def approx_distinct_devices_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct devices per store from mergeable HLL sketches."""
    rows = decode_messages(read_messages(spark, folder), fields=["store_id", "device_id"])
    rows = rows.select(lenient_int("store_id").alias("store_id"), "device_id")
    return R.approx_distinct(rows, "store_id", "device_id", "devices")


def approx_distinct_ips_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct visitor addresses per country from HLL sketches."""
    lookups = E.Lookups.load(spark, folder, places=True, agents=False)
    rows = decode_messages(read_messages(spark, folder), fields=["ip"])
    placed = geo.with_places(rows, "ip", lookups.buckets, lookups.broadcast_ranges, lookups.range_levels)
    return R.approx_distinct(placed, "country", "ip", "addresses")
