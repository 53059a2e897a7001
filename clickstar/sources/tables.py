"""Batch readers for the engine's input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_COLUMNS = ["topic", "partition", "offset", "value", "timestamp"]
ENVELOPE_SCHEMA = "topic STRING, partition INT, offset BIGINT, value BINARY, timestamp TIMESTAMP"
# Largest table, in bytes of data, that joins broadcast.
BROADCAST_BYTES = 64 << 20
# An input of fewer splits than this is spread over more tasks, so at most this many splits of data move.
FEW_SPLITS = 64


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_messages(spark: SparkSession, folder: str, name: str = "event_messages") -> DataFrame:
    """Message envelopes (topic, partition, offset, value, timestamp) at rest, spread over
    the cores if the scan has few splits (decoding is CPU-bound)."""
    return spread(read_table(spark, folder, name).select(*MESSAGE_COLUMNS))


def spread(df: DataFrame) -> DataFrame:
    """``df`` over the default parallelism, or ``FEW_SPLITS`` partitions where that is more.

    An input of a few Parquet row groups is spread round-robin, so CPU-heavy decoding uses every core.
    One of ``FEW_SPLITS`` splits or more is never shuffled, however many cores there are.
    """
    if df.isStreaming:
        return df
    target = min(df.sparkSession.sparkContext.defaultParallelism, FEW_SPLITS)
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the data of ``df``, of plain columns, is small enough to send to every executor."""
    sizes = [F.coalesce(F.octet_length(f.name), F.lit(0)) if isinstance(f.dataType, (T.StringType, T.BinaryType)) else F.lit(0)
             for f in df.schema.fields]
    size = df.agg(F.sum(sum(sizes, F.lit(16 * len(sizes))).cast("long"))).first()[0]
    return (size or 0) <= BROADCAST_BYTES


def small_side(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if it fits; otherwise the join shuffles."""
    return F.broadcast(df) if fits_broadcast(df) else df
