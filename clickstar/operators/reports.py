"""Traffic reports over fact rows (one per event id, with enriched attributes).

Every report is a grouped aggregation that combines map-side. Shares divide by a total taken with
a window over the already-aggregated rows (partitioned by the group for shares within a group),
so no report gathers raw events in one task. Origins and pages are free text and grow with the
traffic, so their counts are stored once and totalled apart.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstar.functions.columns import PRODUCT_EVENT_TYPES, UNKNOWN, VIEW_EVENT
from clickstar.operators import sessions as SE
from clickstar.session import shared_root

TOP_N = 10
TOP_N_PER_GROUP = 5
# Event types of the steps after a product view, of the cart and of an order.
OPTION_EVENTS = ("select_product_option", "select_product_option_quality")
RECOMMENDATION_EVENT = "product_detail_recommendation_clicked"
CART_EVENTS = ("add_to_cart_action", "view_shopping_cart", "checkout")
ORDER_EVENT = "checkout_success"
SEARCH_EVENT = "search_box_action"
SHOWN_EVENTS = {"visible": "product_detail_recommendation_visible", "noticed": "product_detail_recommendation_noticed",
                "clicked": RECOMMENDATION_EVENT}


def views(facts: DataFrame) -> DataFrame:
    """Product views: facts of type exactly 'view_product_detail' with a known product."""
    return facts.where((F.col("collection") == VIEW_EVENT) & (F.col("product_id") != UNKNOWN))


def local_date(facts: DataFrame) -> DataFrame:
    """Adds local_date, the date of the parsed visitor wall clock (NULL when unparsed)."""
    return facts.withColumn("local_date", F.to_date("local_ts"))


def with_share(counts: DataFrame, count_col: str = "events", within: list[str] | None = None,
               name: str = "share") -> DataFrame:
    """Adds ``count_col`` divided by its total, per ``within`` group or over all rows.

    The total is a window over the already-aggregated rows (one per store, origin or family):
    it reads them once more in place, whereas a separate total query would decode the events
    a second time."""
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    return counts.withColumn(name, F.col(count_col) / F.sum(count_col).over(w))


def ranked(counts: DataFrame, group: list[str], n: int, count_col: str = "views") -> DataFrame:
    """Top ``n`` rows per group by count, ties to the smaller product_id; rank 1..n."""
    w = Window.partitionBy(*group).orderBy(F.col(count_col).desc(), F.col("product_id").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def top_products(facts: DataFrame, products: DataFrame, n: int = TOP_N) -> DataFrame:
    """The n most viewed products with names, ranked 1..n (ties to the smaller product_id)."""
    counts = views(facts).groupBy("product_id").agg(F.count(F.lit(1)).alias("views"))
    # A global top-n: each task keeps its own n best, then one small final sort.
    top = counts.orderBy(F.col("views").desc(), F.col("product_id").asc()).limit(n)
    top = top.withColumn("rank", F.row_number().over(
        Window.partitionBy().orderBy(F.col("views").desc(), F.col("product_id").asc())))
    named = top.join(products, "product_id", "left")
    return named.select(F.col("rank").cast("int"), "product_id", "product_name", "views")


def top_products_per(facts: DataFrame, group: str, n: int = TOP_N_PER_GROUP) -> DataFrame:
    counts = views(facts).groupBy(group, "product_id").agg(F.count(F.lit(1)).alias("views"))
    return ranked(counts, [group], n).select(group, F.col("rank").cast("int"), "product_id", "views")


def geo_trends(facts: DataFrame) -> DataFrame:
    return (local_date(facts).groupBy("local_date", "country", "region", "city")
            .agg(F.count(F.lit(1)).alias("events")))


def store_traffic(facts: DataFrame) -> DataFrame:
    counts = facts.groupBy("store_id").agg(F.count(F.lit(1)).alias("events"))
    counts = counts.withColumn("store_name", F.concat(F.lit("store_"), F.col("store_id").cast("string")))
    return with_share(counts).select("store_id", "store_name", "events", "share")


def geo_rollup(facts: DataFrame) -> DataFrame:
    """Events per city with subtotals per region, per country and overall (places never NULL)."""
    agg = facts.rollup("country", "region", "city").agg(
        F.count(F.lit(1)).alias("events"), F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, "city").when(F.col("_g") == 1, "region")
             .when(F.col("_g") == 3, "country").otherwise("all"))
    return agg.select(level.alias("level"), "country", "region", "city", "events")


def store_hourly_traffic(facts: DataFrame) -> DataFrame:
    counted = facts.where(F.col("local_ts").isNotNull())
    counts = counted.groupBy("store_id", "hour").agg(F.count(F.lit(1)).alias("events"))
    return with_share(counts, within=["store_id"]).select("store_id", "hour", "events", "share")


def weekday_traffic(facts: DataFrame) -> DataFrame:
    counted = facts.where(F.col("local_ts").isNotNull())
    counts = counted.groupBy("day_of_week", "is_weekend").agg(F.count(F.lit(1)).alias("events"))
    return with_share(counts).select("day_of_week", "is_weekend", "events", "share")


def daily_event_trend(facts: DataFrame) -> DataFrame:
    return local_date(facts).groupBy("local_date", "collection").agg(F.count(F.lit(1)).alias("events"))


def store_daily_traffic(facts: DataFrame) -> DataFrame:
    return local_date(facts).groupBy("store_id", "local_date").agg(F.count(F.lit(1)).alias("events"))


def product_daily_views(facts: DataFrame) -> DataFrame:
    return local_date(views(facts)).groupBy("product_id", "local_date").agg(F.count(F.lit(1)).alias("views"))


def referrer_traffic(facts: DataFrame) -> DataFrame:
    counts = facts.groupBy("referrer_id").agg(F.first("referrer_name", ignorenulls=True).alias("referrer_name"),
                                              F.count(F.lit(1)).alias("events"))
    shared_root(facts.sparkSession)
    counts = counts.checkpoint()
    total = counts.agg(F.sum("events")).first()[0]
    return counts.select("referrer_id", "referrer_name", "events", (F.col("events") / F.lit(total)).alias("share"))


def referrer_conversion(facts: DataFrame) -> DataFrame:
    """Per referring origin, its events and the product views among them."""
    counts = facts.groupBy("referrer_id").agg(
        F.first("referrer_name", ignorenulls=True).alias("referrer_name"), F.count("*").alias("events"),
        F.count_if(F.col("collection") == VIEW_EVENT).alias("product_views"))
    return counts.withColumn("view_share", F.col("product_views") / F.col("events"))


def entry_pages(sessions: DataFrame) -> DataFrame:
    """Sessions (with ``first`` and ``last`` events) and how many of all sessions share their first page."""
    shared_root(sessions.sparkSession)
    pages = sessions.select(
        "device_id", F.col("session_start").alias("start_ts"), F.col("session_end").alias("end_ts"), "events",
        F.col("first.current_url").alias("entry_page"), F.col("last.current_url").alias("exit_page")).checkpoint()
    counts = pages.groupBy(F.col("entry_page").alias("page")).agg(F.count("*").alias("entry_sessions"))
    return pages.join(counts, F.col("entry_page").eqNullSafe(F.col("page")), "left").drop("page")


def funnel_conversion(facts: DataFrame) -> DataFrame:
    """Devices per product and day by how far they went: view, option, clicked recommendation, in this order.

    A device's option times are whole seconds of one day, so their set stays small.
    """
    known = local_date(facts).where((F.col("product_id") != UNKNOWN) & F.col("local_ts").isNotNull())
    at = lambda *types: F.when(F.col("collection").isin(*types), F.col("local_ts"))
    devices = known.groupBy("product_id", "local_date", "device_id").agg(
        F.min(at(VIEW_EVENT)).alias("viewed"), F.collect_set(at(*OPTION_EVENTS)).alias("options"),
        F.max(at(RECOMMENDATION_EVENT)).alias("clicked")).where("viewed IS NOT NULL")
    chosen = F.array_min(F.filter("options", lambda option: option >= F.col("viewed")))
    steps = devices.select("product_id", "local_date", "clicked", chosen.alias("chosen")).groupBy("product_id", "local_date").agg(
        F.count("*").alias("viewers"), F.count("chosen").alias("selectors"),
        F.count_if(F.col("clicked") >= F.col("chosen")).alias("clickers"))
    return steps.select("*", (F.col("selectors") / F.col("viewers")).alias("select_rate"),
                        F.try_divide("clickers", "selectors").alias("click_rate"))


def browser_os_share(facts: DataFrame) -> DataFrame:
    counts = facts.groupBy("os_name", "browser_name").agg(F.count(F.lit(1)).alias("events"))
    return with_share(counts).select("os_name", "browser_name", "events", "share")


def event_type_counts(facts: DataFrame) -> DataFrame:
    counts = facts.groupBy("collection").agg(F.count(F.lit(1)).alias("events"))
    return with_share(counts).select("collection", "events", "share")


def product_event_mix(facts: DataFrame) -> DataFrame:
    rows = facts.where(F.col("collection").isin(*PRODUCT_EVENT_TYPES) & (F.col("product_id") != UNKNOWN))
    return rows.groupBy("product_id", "collection").agg(F.count(F.lit(1)).alias("events"))


def store_country_matrix(facts: DataFrame) -> DataFrame:
    counts = facts.groupBy("store_id", "country").agg(F.count(F.lit(1)).alias("events"))
    return with_share(counts, within=["store_id"]).select("store_id", "country", "events", "share")


def store_event_type_cube(facts: DataFrame) -> DataFrame:
    """Events by store and event type with all subtotals; flags mark the subtotal rows, since
    both columns may also be NULL in the data."""
    agg = facts.cube("store_id", "collection").agg(
        F.count(F.lit(1)).alias("events"),
        F.grouping("store_id").cast("boolean").alias("all_stores"),
        F.grouping("collection").cast("boolean").alias("all_types"))
    return agg.select("store_id", "collection", "all_stores", "all_types", "events")


def enrichment_coverage(facts: DataFrame) -> DataFrame:
    """How many facts lack each enrichment, as eight (attribute, unknown_facts, share) rows."""
    unknown = F.lit(UNKNOWN)
    checks = {
        "store": F.col("store_id").isNull(),
        "location": (F.col("country") == unknown) & (F.col("region") == unknown) & (F.col("city") == unknown),
        "os": F.col("os_name") == unknown,
        "browser": F.col("browser_name") == unknown,
        "product": F.col("product_id") == unknown,
        "time": F.col("local_ts").isNull(),
        "event_time": F.col("event_ts").isNull(),
        "referrer": F.col("referrer_name").isNull(),
    }
    sums = [F.count_if(cond).alias(name) for name, cond in checks.items()]
    totals = facts.agg(F.count(F.lit(1)).alias("_facts"), *sums)
    stack = ", ".join(f"'{name}', `{name}`" for name in checks)
    long = totals.selectExpr("_facts", f"stack({len(checks)}, {stack}) as (attribute, unknown_facts)")
    return long.select("attribute", F.col("unknown_facts").cast("bigint"),
                       (F.col("unknown_facts") / F.col("_facts")).alias("share"))


def fact_orphan_keys(fact: DataFrame, dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Facts whose foreign key is NULL or missing from its dimension, per key column.

    ``dims`` maps a fact column to (dimension table, key column). Facts are counted per key first, so
    a frequent key is one row in the join to the dimension's distinct keys. A NULL key never matches.
    """
    parts = []
    for fk, (dim, key) in dims.items():
        keys = dim.select(F.col(key).alias("_k")).distinct()
        joined = fact.groupBy(fk).agg(F.count("*").alias("n")).join(keys, F.col(fk) == F.col("_k"), "left")
        parts.append(joined.agg(F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("n"))), F.lit(0)).alias("orphan_facts"),
                                F.coalesce(F.sum("n"), F.lit(0)).alias("facts"))
                     .select(F.lit(fk).alias("fk_column"), "orphan_facts", "facts"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def arrival_delay_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Broker arrival minus event instant, in seconds, over facts with an instant."""
    delay = (F.unix_micros("timestamp") - F.unix_micros("event_ts")) / F.lit(1_000_000.0)
    rows = facts.where(F.col("event_ts").isNotNull()).select(delay.alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    agg = rows.agg(F.count(F.lit(1)).alias("facts"), q.alias("q"), F.max("delay").alias("max_delay"))
    return agg.select("facts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"), "max_delay")


def approx_top_products(facts: DataFrame, n: int = TOP_N, tracked: int = 10000) -> DataFrame:
    """Most viewed products from a mergeable frequent-items sketch (bounded memory per task), of those
    with at least a fiftieth of all views."""
    sketch = views(facts).agg(F.expr(f"approx_top_k(product_id, {n}, {tracked})").alias("top"),
                              F.count("*").alias("views"))
    items = sketch.select("views", F.posexplode("top").alias("pos", "item")).where("50 * item.count >= views")
    return items.select((F.col("pos") + 1).cast("int").alias("rank"),
                        F.col("item.item").alias("product_id"),
                        F.col("item.count").cast("bigint").alias("est_views"))


def approx_distinct(rows: DataFrame, group: str, value: str, out: str, lg_k: int = 14) -> DataFrame:
    """Distinct non-NULL, non-empty ``value`` texts per group from mergeable HLL sketches.

    Sketches are exact while a group holds few values and about 0.8% off beyond that.
    """
    present = F.when(F.col(value) != "", F.col(value))
    return rows.groupBy(group).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(present, lg_k)), F.lit(0)).cast("bigint").alias(out))


def next_products(facts: DataFrame, n: int = TOP_N) -> DataFrame:
    """Per product, the ``n`` products that visitors most often view next in the same session."""
    viewed = F.when((F.col("collection") == VIEW_EVENT) & (F.col("product_id") != UNKNOWN), F.col("product_id"))
    counts = with_share(SE.moves(facts, viewed), "moves", within=["item"])
    best = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("moves"), "next_item"))
    return counts.withColumn("rank", best).where(F.col("rank") <= n).select(
        F.col("item").alias("product_id"), "rank", F.col("next_item").alias("next_product_id"), "moves", "share")


def recommendation_performance(facts: DataFrame) -> DataFrame:
    """How often each recommended product was shown, noticed and clicked at each position."""
    shown = facts.where(F.col("collection").isin(*SHOWN_EVENTS.values()) & (F.col("recommendation_product_id") != ""))
    counts = shown.groupBy("recommendation_product_id", F.col("recommendation_product_position").alias("position")).agg(
        *[F.count_if(F.col("collection") == event).alias(name) for name, event in SHOWN_EVENTS.items()])
    return counts.select("*", F.try_divide("clicked", "visible").alias("click_rate"))


@F.pandas_udf(T.StringType())
def _composed(texts: pd.Series) -> pd.Series:
    return texts.str.normalize("NFC")


def search_term(text: Column) -> Column:
    """A search as one term whatever its case, blanks and the way its accents are written."""
    return F.trim(F.regexp_replace(_composed(F.lower(text)), r"(?U)\s+", " "))


def search_demand(facts: DataFrame) -> DataFrame:
    """Per term, its searches, the devices that made them, and how many led on to a product view.

    Only searches pass through Python, for the composed form of their accents.
    """
    search = F.coalesce((F.col("collection") == SEARCH_EVENT) & F.col("key_search").isNotNull(), F.lit(False))
    view = F.coalesce(F.col("collection") == VIEW_EVENT, F.lit(False))
    shared_root(facts.sparkSession)
    facts = facts.select("device_id", *SE.ORDER, "collection", F.when(search, F.col("key_search")).alias("key_search")).checkpoint()
    termed = lambda rows: rows.select("*", search_term(F.col("key_search")).alias("term")).where("term != ''")
    made = termed(facts.where(search)).groupBy("term").agg(
        F.count("*").alias("searches"), F.count_distinct(F.when(F.col("device_id") != "", F.col("device_id"))).alias("devices"))
    led = termed(SE.followed(facts, search, view, {"key_search": F.col("key_search")})).groupBy("term").agg(F.count("*").alias("led"))
    return made.join(led, "term", "left").select("term", "searches", "devices", F.coalesce("led", F.lit(0)).cast("bigint").alias("led_to_view"))
