"""Traffic reports over the fact rows of the whole message history (one per event id)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.operators import enrich as E
from clickstar.operators import identities as I
from clickstar.operators.decode import decode_messages
from clickstar.operators import reports as R
from clickstar.operators import sales as SA
from clickstar.operators import sessions as SE
from clickstar.operators import star as S
from clickstar.plans.events import first_copy_facts, shared_events
from clickstar.session import shared_root
from clickstar.sinks_io import write_table
from clickstar.sources.tables import read_messages


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most viewed products with their names (named as the product dimension does,
    from every message). Messages are decoded once for both the views and the names."""
    shared = shared_events(spark, folder, ("product", "product_name"))
    return R.top_products(first_copy_facts(shared), S.dim_product(shared))


def geo_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Events per visitor-local day and place (country, region, city)."""
    return R.geo_trends(E.facts(spark, folder, ("place", "time")))


def store_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Events and share of all events per store site (the unknown store is one row)."""
    return R.store_traffic(E.facts(spark, folder, ("store",)))


def top_products_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's five most viewed products."""
    facts = E.facts(spark, folder, ("store", "product"))
    return R.top_products_per(facts.where("store_id IS NOT NULL"), "store_id")


def top_products_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """The five most viewed products per visitor country."""
    return R.top_products_per(E.facts(spark, folder, ("place", "product")), "country")


def geo_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Events per city with subtotals per region, per country and overall."""
    return R.geo_rollup(E.facts(spark, folder, ("place",)))


def store_hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's events by visitor-local hour, with the hour's share of the store."""
    return R.store_hourly_traffic(E.facts(spark, folder, ("store", "time")))


def weekday_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Events per visitor-local day of the week, with weekend flag and share."""
    return R.weekday_traffic(E.facts(spark, folder, ("time",)))


def daily_event_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Events per visitor-local day and event type."""
    return R.daily_event_trend(E.facts(spark, folder, ("time",)))


def store_daily_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Events per store and visitor-local day."""
    return R.store_daily_traffic(E.facts(spark, folder, ("store", "time")))


def product_daily_views(spark: SparkSession, folder: str) -> DataFrame:
    """Views per product and visitor-local day."""
    return R.product_daily_views(E.facts(spark, folder, ("product", "time")))


def referrer_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Events and share per referring origin, including events without one."""
    return R.referrer_traffic(E.facts(spark, folder, ("referrer",)))


def browser_os_share(spark: SparkSession, folder: str) -> DataFrame:
    """Events and share per operating-system and browser family pair."""
    return R.browser_os_share(E.facts(spark, folder, ("agent",)))


def event_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events and share per event type, compared exactly."""
    return R.event_type_counts(E.facts(spark, folder, ()))


def product_event_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, events of each product event type (views, options, recommendations)."""
    return R.product_event_mix(E.facts(spark, folder, ("product",)))


def store_country_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Per store, events from each visitor country and their share of the store."""
    return R.store_country_matrix(E.facts(spark, folder, ("store", "place")))


def store_event_type_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Events by store and event type with all subtotals, flagged."""
    return R.store_event_type_cube(E.facts(spark, folder, ("store",)))


def device_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Visitor sessions per device: fact rows (one per event id) with a device and an event
    instant, split where the device was idle for more than 30 minutes."""
    return SE.sessions(device_facts(spark, folder, ("event_time",)))


def wide_facts(spark: SparkSession, folder: str, parts: tuple[str, ...], fields: tuple[str, ...]) -> DataFrame:
    """All fact rows with ``parts``, the decoded ``fields`` and the order of their messages."""
    wanted = list(dict.fromkeys([*E.fields_for(parts), *fields]))
    facts = E.first_copies(decode_messages(read_messages(spark, folder), keep=("timestamp",), fields=wanted))
    return E.enrich(facts, None, parts, keep=("timestamp", "partition", "offset", *fields))


def device_facts(spark: SparkSession, folder: str, parts: tuple[str, ...], fields: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows of the events that name a device, with ``parts``, the decoded ``fields`` and the
    order of their messages. Of a page's address only what precedes its query is kept."""
    rows = decode_messages(read_messages(spark, folder), keep=("timestamp",),
                           fields=[*E.fields_for(parts), "device_id", *fields])
    if "current_url" in fields:
        rows = rows.withColumn("current_url", F.regexp_replace("current_url", r"(?s)[?#].*", ""))
    facts = E.first_copies(rows).where("device_id != ''")
    return E.enrich(facts, None, parts, keep=("device_id", "timestamp", "partition", "offset", *fields))


def session_entry_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each device session with the pages it began and ended on, and how many sessions began there."""
    facts = device_facts(spark, folder, ("event_time",), ("current_url",))
    return R.entry_pages(SE.sessions(facts, measures={
        "first": (F.min, F.struct(*SE.ORDER, "current_url")),
        "last": (F.max, F.struct(*SE.ORDER, "current_url")),
    }))


def abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Device sessions that used the cart but placed no order, with the last cart step and contents."""
    facts = device_facts(spark, folder, ("event_time", "store"), ("cart_products",))
    step = F.col("collection").isin(*R.CART_EVENTS)
    found = SE.sessions(facts, measures={
        "step": (F.max, F.when(step, F.struct(*SE.ORDER, "collection", "store_id"))),
        "cart": (F.max, F.when(step & F.col("cart_products").isNotNull(), F.struct(*SE.ORDER, "cart_products"))),
        "ordered": (F.max, F.coalesce(F.col("collection") == R.ORDER_EVENT, F.lit(False))),
    })
    return found.where("step IS NOT NULL AND NOT ordered").select(
        "device_id", F.col("session_start").alias("start_ts"), F.col("step.collection").alias("last_step"),
        F.col("step.event_ts").alias("last_step_ts"), "step.store_id", "cart.cart_products")


def funnel_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and visitor-local day, devices that viewed it, then chose an option, then followed a
    recommendation, with the rates from step to step."""
    return R.funnel_conversion(device_facts(spark, folder, ("product", "time")))


def referrer_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Events per referring origin, and the share of them that are product views."""
    return R.referrer_conversion(E.facts(spark, folder, ("referrer",)))


def visitor_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Each device with the visitor it belongs to, found through shared accounts and e-mail addresses."""
    return I.visitor_identities(decode_messages(read_messages(spark, folder), fields=I.IDENTITY_FIELDS))


def next_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products that visitors most often view after each product."""
    return R.next_products(device_facts(spark, folder, ("event_time", "product")))


def recommendation_performance(spark: SparkSession, folder: str) -> DataFrame:
    """How often each recommended product is shown, noticed and clicked at each position."""
    return R.recommendation_performance(wide_facts(spark, folder, (), ("recommendation_product_id", "recommendation_product_position")))


def search_demand(spark: SparkSession, folder: str) -> DataFrame:
    """What visitors search for, and how often a search leads on to a product."""
    return R.search_demand(wide_facts(spark, folder, ("event_time",), ("device_id", "key_search")))


def daily_sales(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Orders, units and revenue per day, store, product and currency.

    Carts and lines that can't be read go to the table ``sales_rejects`` under ``root`` (a new folder if None).
    """
    lines = SA.sold_lines(wide_facts(spark, folder, ("store", "time"), ("order_id", "cart_products")))
    write_table(spark, SA.rejected_lines(lines), "sales_rejects", root=root)
    return SA.daily_sales(lines)


def facts_and_visitors(spark: SparkSession, folder: str, parts: tuple[str, ...], fields: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """All fact rows, as ``wide_facts`` gives them, and the visitors of their devices, from messages decoded once."""
    fields = ("device_id", *fields)
    wanted = list(dict.fromkeys([*E.fields_for(parts), *fields, *I.IDENTITY_FIELDS]))
    shared_root(spark)
    events = decode_messages(read_messages(spark, folder), keep=("timestamp",), fields=wanted).checkpoint()
    facts = E.enrich(E.first_copies(events), None, parts, keep=("timestamp", "partition", "offset", *fields))
    return facts, I.visitor_identities(events)


def visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each week's new visitors come back in later weeks, on any of their devices."""
    return I.retention(*facts_and_visitors(spark, folder, ("event_time",)))


def order_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per campaign that last brought the visitor to the shop."""
    return SA.order_attribution(*facts_and_visitors(
        spark, folder, ("store", "time", "event_time"), ("order_id", "cart_products", "utm_source", "utm_medium")))
