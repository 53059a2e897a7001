"""Correcting the places of loaded facts after the geolocation data changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.functions.payload import with_decoded
from clickstar.operators import geo
from clickstar.operators.enrich import Lookups
from clickstar.operators.star import dim_location
from clickstar.session import shared_root
from clickstar.sources.tables import small_side


def moved_facts(facts: DataFrame, archive: DataFrame, lookups: Lookups) -> DataFrame:
    """Facts whose place is another under ``lookups``: event_id, both location ids and the new place.

    Facts hold no address, so it is read from the archived document (doc_id, document) of the event, unless
    the archive comes with the decoded ``ip``.
    """
    if "ip" not in archive.columns:
        archive = with_decoded(archive.select("doc_id", F.col("document").cast("binary").alias("value")), ["ip"])
    addresses = archive.select(F.col("doc_id").alias("event_id"), "ip")
    placed = geo.with_places(addresses, "ip", lookups.buckets, lookups.broadcast_ranges, lookups.range_levels)
    placed = placed.select("event_id", F.col("location_id").alias("new_location_id"), "city", "region", "country")
    return facts.select("event_id", F.col("location_id").alias("old_location_id")).join(placed, "event_id").where("old_location_id != new_location_id")


def restate_places(spark: SparkSession, star: str, out: str, archive: DataFrame, lookups: Lookups) -> DataFrame:
    """Write the fact and location tables of ``star`` with the places of ``lookups`` to the new folder ``out``,
    and return the facts that moved: event_id, old_location_id, new_location_id.

    The old tables stay as they are until their owner retires them, so readers always find a whole star.
    """
    shared_root(spark)
    facts, places = spark.read.parquet(f"{star}/fact_event"), spark.read.parquet(f"{star}/location")
    moved = moved_facts(facts, archive, lookups).checkpoint()
    added = dim_location(moved.withColumnRenamed("new_location_id", "location_id")).join(places, "location_id", "left_anti")
    places.unionByName(added).write.parquet(f"{out}/location")
    changes = small_side(moved.select("event_id", "new_location_id"))
    place = F.coalesce("new_location_id", "location_id").alias("location_id")
    facts.join(changes, "event_id", "left").select(*[place if c == "location_id" else c for c in facts.columns]).write.parquet(f"{out}/fact_event")
    return moved.select("event_id", "old_location_id", "new_location_id")
