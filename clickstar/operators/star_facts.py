"""Report-ready fact rows from loaded star tables.

Reports need each fact's attributes (place, families, calendar, referrer). Reading them back from
the star tables avoids decoding the raw messages again: the fact joins its dimensions on their
keys. Dimensions are broadcast while their bytes are few, as those of places and families stay;
one that has grown with the data, such as time, is joined by shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickstar.functions.times import parse_local_time
from clickstar.operators.star import STAR_TABLES
from clickstar.sources.tables import small_side

# Attribute group -> (dimension, key, dimension columns it adds).
_JOINS = {
    "place": ("location", "location_id", ["country", "region", "city"]),
    "agent": [("os", "os_id", ["os_name"]), ("browser", "browser_id", ["browser_name"])],
    "referrer": ("referrer", "referrer_id", ["referrer_name"]),
    "time": ("time", "time_id", ["year", "quarter", "month", "week", "day", "hour", "day_of_week", "is_weekend"]),
}


def read_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The star tables under ``root`` by name."""
    return {t.name: spark.read.parquet(f"{root}/{t.name}") for t in STAR_TABLES}


def star_facts(tables: dict[str, DataFrame], parts: tuple[str, ...]) -> DataFrame:
    """Fact rows with the attributes of ``parts`` (any of place, agent, referrer, time, store,
    product), as the reports read them. ``local_ts`` is rebuilt from the time key."""
    out = tables["fact_event"]
    for part in parts:
        specs = _JOINS.get(part)
        if specs is None:
            continue
        for dim_name, key, cols in specs if isinstance(specs, list) else [specs]:
            out = out.join(small_side(tables[dim_name].select(key, *cols)), key, "left")
        if part == "time":
            out = out.withColumn("local_ts", parse_local_time("time_id"))
    return out
