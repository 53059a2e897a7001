"""Visitors behind devices: devices that share an account or an e-mail address are one visitor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.operators.graphs import components, with_totals, with_values
from clickstar.operators.monitors import utc_date
from clickstar.operators.sessions import DEFAULT_CHUNK_SECONDS, ORDER
from clickstar.session import shared_root

IDENTITY_FIELDS = ["device_id", "user_id_db", "email_address"]
BLANKS = " \t\n\x0b\f\r"


def known(value: Column) -> Column:
    """``value``, with NULL for an empty one."""
    return F.when(value != "", value)


def address_key(address: Column) -> Column:
    """An e-mail address as it is compared: without surrounding blanks, whatever its case."""
    return known(F.lower(F.btrim(address, F.lit(BLANKS))))


def visitor_identities(events: DataFrame) -> DataFrame:
    """``device_id, visitor_id, devices`` for every device of decoded events.

    A visitor's id is the smallest of its device ids. Accounts are compared exactly, addresses without
    surrounding blanks and whatever their case; missing and empty ones link nothing. Devices that share
    a value are each linked with the least of them, so a value of a million devices makes a million links.
    """
    shared_root(events.sparkSession)
    account, address = known(F.col("user_id_db")), address_key(F.col("email_address"))
    seen = events.where("device_id != ''").select("device_id", F.concat(F.lit("account "), account).alias("account"), F.concat(F.lit("address "), address).alias("address"))
    seen = seen.distinct().checkpoint()
    shared = seen.select("device_id", F.explode(F.array("account", "address")).alias("value")).where("value IS NOT NULL").distinct()
    links = with_totals(shared, "value", least=F.min("device_id")).select(F.col("device_id").alias("a"), F.col("least").alias("b"))
    found = seen.select("device_id").distinct().join(components(links).withColumnRenamed("node", "device_id"), "device_id", "left")
    visitors = found.select("device_id", F.coalesce("component", "device_id").alias("visitor_id")).checkpoint()
    return with_totals(visitors, "visitor_id", devices=F.count("*"))


def retention(facts: DataFrame, identities: DataFrame) -> DataFrame:
    """Of the visitors first seen in a week, how many were active in each later week, and their share.

    Weeks begin on Monday, in UTC. Only the weeks of a device are joined with its visitor, not its events.
    """
    day = utc_date("event_ts")
    weeks = facts.where("event_ts IS NOT NULL").select("device_id", F.date_sub(day, F.weekday(day)).alias("week")).distinct()
    visitors = weeks.join(identities.select("device_id", "visitor_id"), "device_id").groupBy("visitor_id").agg(F.collect_set("week").alias("weeks"))
    active = visitors.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")).groupBy("cohort_week", "week").agg(F.count("*").alias("active"))
    size = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("active"))).over(Window.partitionBy("cohort_week"))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int")
    return active.select("cohort_week", later.alias("weeks_later"), size.alias("visitors"), "active", (F.col("active") / size).alias("share"))


def last_before(facts: DataFrame, identities: DataFrame, asked: Column, found: Column, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """(event_id, found): for each ``asked`` fact, the last non-NULL ``found`` of its visitor up to and with that fact.

    Facts need a device and an instant. A window covers a visitor's facts of one hour; between hours only the
    last value of each is carried, so a visitor with very many facts is spread over many tasks.
    """
    shared_root(facts.sparkSession)
    at = F.struct(*ORDER)
    rows = facts.where("device_id != '' AND event_ts IS NOT NULL").select(
        "device_id", "event_id", at.alias("at"), asked.alias("asked"), F.when(found.isNotNull(), F.struct(at.alias("at"), found.alias("found"))).alias("last"),
        F.floor(F.unix_micros("event_ts") / (chunk_seconds * 1_000_000)).alias("chunk")).where("asked OR last IS NOT NULL").checkpoint()
    rows = with_values(rows, identities.select("device_id", "visitor_id"), "device_id").checkpoint()
    chunk = ["visitor_id", "chunk"]
    within = rows.select(*chunk, "event_id", "asked", F.max("last").over(Window.partitionBy(*chunk).orderBy("at")).alias("last")).where("asked")
    earlier = Window.partitionBy("visitor_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*chunk).agg(F.max("last").alias("latest")).select(*chunk, F.max("latest").over(earlier).alias("carried"))
    return within.join(carried, chunk).select("event_id", F.coalesce("last", "carried")["found"].alias("found"))
