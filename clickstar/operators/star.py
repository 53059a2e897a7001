"""Star-schema builders: seven dimensions and the event fact from enriched events.

Each dimension is deduplicated on its key first and derives its remaining columns afterwards,
so the expensive work runs once per key instead of once per event. Given names of further columns
(``by``), a dimension has the rows of each of their values apart, as if each had been built alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.columns import UNKNOWN, blank_to_unknown, hash_key, nullable_hash_key, store_label
from clickstar.functions.times import calendar_columns, parse_local_time


def dim_store(enriched: DataFrame, *by: str) -> DataFrame:
    """One row per non-NULL store id: store_id, store_name."""
    ids = enriched.select("store_id", *by).where(F.col("store_id").isNotNull()).distinct()
    return ids.select("store_id", store_label("store_id").alias("store_name"), *by)


def dim_referrer(enriched: DataFrame, *by: str) -> DataFrame:
    """One row per referring origin, including a NULL-named row for events without one."""
    names = enriched.select("referrer_name", *by).distinct()
    return names.select(nullable_hash_key("referrer_name").alias("referrer_id"), "referrer_name", *by)


def dim_location(enriched: DataFrame, *by: str) -> DataFrame:
    """One row per location_id; places whose keys collide keep any one of them."""
    return (enriched.select("location_id", "city", "region", "country", *by)
            .groupBy("location_id", *by)
            .agg(F.first(F.struct("city", "region", "country")).alias("p"))
            .select("location_id", "p.city", "p.region", "p.country", *by))


def time_rows(time_ids: DataFrame, *by: str) -> DataFrame:
    """Calendar columns for rows of (time_id, timestamp)."""
    parsed = time_ids.select("time_id", "timestamp", *by, F.inline(F.array(F.struct(
        parse_local_time("time_id").alias("local_ts")))))
    parts = calendar_columns("local_ts")
    return parsed.select("time_id", "timestamp", *[c.alias(n) for n, c in parts.items()], *by)


def dim_time(enriched: DataFrame, *by: str) -> DataFrame:
    """One row per raw local-time key with the earliest event instant and calendar parts."""
    keys = enriched.groupBy("time_id", *by).agg(F.min("event_ts").alias("timestamp"))
    return time_rows(keys, *by)


def dim_os(enriched: DataFrame, *by: str) -> DataFrame:
    names = enriched.select("os_name", *by).distinct()
    return names.select(hash_key("os_name").alias("os_id"), "os_name", *by)


def dim_browser(enriched: DataFrame, *by: str) -> DataFrame:
    names = enriched.select("browser_name", *by).distinct()
    return names.select(hash_key("browser_name").alias("browser_id"), "browser_name", *by)


def dim_product(enriched: DataFrame, *by: str) -> DataFrame:
    """One row per product id with a deterministic name.

    Only events whose raw product id is neither NULL nor empty count (``product_ref``). The name
    is the smallest real name (neither 'Unknown' nor NULL) in binary order, else 'Unknown' if any
    row gives it, else NULL. The aggregate combines map-side, so a product present in a tenth of
    all events costs no more than any other.
    """
    real = F.when(F.col("product_name") != UNKNOWN, F.col("product_name"))
    agg = (enriched.where(F.col("product_ref").isNotNull())
           .groupBy(F.col("product_ref").alias("product_id"), *by)
           .agg(F.min(real).alias("_real"), F.max(F.col("product_name") == UNKNOWN).alias("_unknown")))
    name = F.coalesce("_real", F.when(F.col("_unknown"), F.lit(UNKNOWN)))
    return agg.select("product_id", name.alias("product_name"), *by)


def dim_campaign(enriched: DataFrame, *by: str) -> DataFrame:
    """One row per campaign source and medium, 'Unknown' where an event names none; colliding ids keep any one."""
    named = lambda field: blank_to_unknown(F.col(f"fields.{field}")).alias(field)
    pairs = enriched.select(named("utm_source"), named("utm_medium"), *by).distinct()
    return pairs.select(F.md5(F.concat_ws("_", "utm_source", "utm_medium")).alias("id"), "utm_source", "utm_medium", *by).dropDuplicates(["id", *by])


FACT_COLUMNS = ["event_id", "time_id", "product_id", "store_id", "location_id", "referrer_id",
                "browser_id", "os_id", "collection"]
# What finding the first copies of the facts takes: their columns and the order of their messages.
COPY_COLUMNS = ["timestamp", "partition", "offset", *FACT_COLUMNS]


def fact_event(enriched_first_copies: DataFrame) -> DataFrame:
    """The fact's columns from enriched first copies (one row per event id)."""
    return enriched_first_copies.select(*FACT_COLUMNS)


@dataclass(frozen=True)
class StarTable:
    """A star table: its name, key columns and builder from enriched events.

    ``fields`` names decoded event fields that the builder reads besides the enriched columns. They
    come in a column of their own, as ``fields.utm_source``. ``source_key`` names the enriched columns that
    become the key, where their names differ. ``reads`` names all enriched columns that the builder reads;
    without it, it may read any. ``takes_by`` says that the builder also takes names of further columns, as
    the dimensions here do.
    """

    name: str
    key: tuple[str, ...]
    build: Callable[..., DataFrame]
    fields: tuple[str, ...] = ()
    source_key: tuple[str, ...] | None = None
    reads: tuple[str, ...] | None = None
    takes_by: bool = False


# Tables in write order: dimensions before the fact.
DIMENSIONS = (
    StarTable("store", ("store_id",), dim_store, reads=("store_id",), takes_by=True),
    StarTable("referrer", ("referrer_id",), dim_referrer, reads=("referrer_id", "referrer_name"), takes_by=True),
    StarTable("location", ("location_id",), dim_location, reads=("location_id", "city", "region", "country"), takes_by=True),
    StarTable("time", ("time_id",), dim_time, reads=("time_id", "event_ts"), takes_by=True),
    StarTable("os", ("os_id",), dim_os, reads=("os_id", "os_name"), takes_by=True),
    StarTable("browser", ("browser_id",), dim_browser, reads=("browser_id", "browser_name"), takes_by=True),
    StarTable("product", ("product_id",), dim_product, source_key=("product_ref",), reads=("product_ref", "product_name"), takes_by=True),
)
FACT = StarTable("fact_event", ("event_id",), fact_event)
STAR_TABLES = (*DIMENSIONS, FACT)
# A further dimension that a star load may take along.
CAMPAIGN = StarTable("campaign", ("id",), dim_campaign, fields=("utm_source", "utm_medium"), reads=(), takes_by=True)
