"""Sales from completed orders: the lines of their carts, priced exactly."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstar.functions.columns import UNKNOWN
from clickstar.functions.payload import text_value
from clickstar.operators.identities import last_before
from clickstar.operators.reports import ORDER_EVENT
from clickstar.session import shared_root

LINE_FIELDS = ("product_id", "amount", "price", "currency")
# Whole prices: plain; with points between thousands; with commas between thousands.
PRICE = r"^(?:[0-9]{1,12}(?:[.,][0-9]{1,2})?|[0-9]{1,3}(?:\.[0-9]{3}){1,3}(?:,[0-9]{1,2})?|[0-9]{1,3}(?:,[0-9]{3}){1,3}(?:\.[0-9]{1,2})?)\z"
CENTS = r"[.,]([0-9]{1,2})\z"
# What utm_source says when no campaign brought the visitor.
NO_CAMPAIGN = "false"


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in ("text", *LINE_FIELDS)])))
def cart_lines(carts: pd.Series) -> pd.Series:
    """The lines of carts, JSON arrays of objects, with their members as texts; NULL for any other cart.

    A line that is no object has its JSON text only. Numbers keep the form that the event record gives them.
    """
    def lines(cart):
        try:
            found = json.loads(cart) if cart else None
        except ValueError:
            return None
        if not isinstance(found, list):
            return None
        members = lambda line: {name: text_value(line.get(name)) if isinstance(line, dict) else None for name in LINE_FIELDS}
        return [{"text": text_value(line) or "null", **members(line)} for line in found]

    return carts.map(lines)


def price(text: Column) -> Column:
    """A price text as decimal, NULL if it is none. The last point or comma before one or two digits parts the cents."""
    whole = F.regexp_replace(F.regexp_replace(text, CENTS, ""), "[.,]", "")
    return F.when(text.rlike(PRICE), F.concat(whole, F.lit("."), F.rpad(F.regexp_extract(text, CENTS, 1), 2, "0")).cast("decimal(14,2)"))


def orders(facts: DataFrame) -> DataFrame:
    """Completed orders. Facts that share an order id are one order, the earliest; those without are one each."""
    done = facts.where(F.col("collection") == ORDER_EVENT)
    number = F.when(F.col("order_id") != "", F.concat(F.lit("order "), F.col("order_id"))).otherwise(F.concat(F.lit("event "), F.col("event_id")))
    first = F.min_by(F.struct("event_id", "order_id", "local_ts", "store_id", "cart_products"), F.struct("timestamp", "partition", "offset"))
    return done.groupBy(number.alias("number")).agg(first.alias("first")).select("first.*")


def sold_lines(facts: DataFrame) -> DataFrame:
    """The lines of all orders with ``units`` and ``price``, and a ``reason`` where a cart or line can't be read.

    The result is stored, so that sales and rejects are taken from the same lines.
    """
    shared_root(facts.sparkSession)
    carts = orders(facts).withColumn("lines", cart_lines("cart_products"))
    rows = carts.select("event_id", "order_id", F.to_date("local_ts").alias("local_date"), "store_id", "cart_products", F.col("lines").isNull().alias("unread"),
                        F.posexplode_outer("lines").alias("line", "of_line"))
    rows = rows.select("*", F.when(F.col("of_line.amount").rlike(r"^[0-9]{1,9}\z"), F.col("of_line.amount").cast("int")).alias("units"), price(F.col("of_line.price")).alias("price"))
    reason = (F.when(F.col("unread"), "cart")
              .when(F.coalesce(F.col("of_line.product_id"), F.lit("")) == "", "product_id")
              .when(F.coalesce("units", F.lit(0)) == 0, "amount")
              .when(F.col("price").isNull(), "price"))
    return rows.where(F.col("unread") | F.col("line").isNotNull()).select(
        "event_id", "order_id", "local_date", "store_id", "line", "of_line.product_id", "of_line.currency", "units", "price", reason.alias("reason"),
        F.when(F.col("unread"), F.col("cart_products")).otherwise(F.col("of_line.text")).alias("text")).checkpoint()


def revenue() -> Column:
    return F.sum(F.col("units").cast("decimal(9,0)") * F.col("price")).cast("decimal(38,2)").alias("revenue")


def daily_sales(lines: DataFrame) -> DataFrame:
    """Orders, units and revenue per visitor-local day, store, product and currency."""
    return lines.where("reason IS NULL").groupBy("local_date", "store_id", "product_id", "currency").agg(
        F.count_distinct("event_id").alias("orders"), F.sum("units").alias("units"), revenue())


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Carts and lines that can't be read: the order, the line's place in the cart, what is wrong and the text."""
    return lines.where("reason IS NOT NULL").select("event_id", "order_id", "line", "reason", "text")


def order_attribution(facts: DataFrame, identities: DataFrame) -> DataFrame:
    """Orders and revenue per campaign and currency.

    An order belongs to the campaign that last brought its visitor to the shop, on any device and however
    long ago. Orders without one, or without a visitor or an instant, belong to the unknown campaign.
    """
    shared_root(facts.sparkSession)
    named = F.col("utm_source").isNotNull() & ~F.col("utm_source").isin("", NO_CAMPAIGN)
    ordered = F.coalesce(F.col("collection") == ORDER_EVENT, F.lit(False))
    facts = facts.where(named | ordered).checkpoint()
    medium = F.when(F.col("utm_medium") != "", F.col("utm_medium")).otherwise(UNKNOWN)
    touched = last_before(facts, identities, ordered, F.when(named, F.struct("utm_source", medium.alias("utm_medium"))))
    lines = sold_lines(facts).where("reason IS NULL").join(touched, "event_id", "left")
    part = lambda name: F.coalesce(F.col("found")[name], F.lit(UNKNOWN)).alias(name)
    return lines.groupBy(part("utm_source"), part("utm_medium"), "currency").agg(F.count_distinct("event_id").alias("orders"), revenue())
