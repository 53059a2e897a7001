"""Byte-balanced shards of indivisible groups by Karmarkar-Karp differencing."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstar.llm.storage import stored
from clickstar.sources.tables import read_table

#: Partial partitions that one task combines at a time.
FAN_IN = 20_000
#: Slices that number the rows of a shard side by side.
SLICES = 1024


def difference(sums: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Combine n partial partitions of up to ``shards`` parts each into one.

    ``sums`` is n x parts. The two partitions with the largest spread are joined again and again,
    the larger parts of one on the smaller parts of the other. Returns the place (n x parts) that
    each part ends up in, and the sum of each place.
    """
    n, parts = sums.shape
    heap = []
    for i, row in enumerate(sums.tolist()):
        pairs = sorted(((s, i * parts + j) for j, s in enumerate(row)), reverse=True)
        pairs += [(0, None)] * (shards - parts)
        low = pairs[-1][0]
        heap.append((low - pairs[0][0], i, [(s - low, leaf) for s, leaf in pairs]))
    heapq.heapify(heap)
    for i in range(n, 2 * n - 1):
        _, _, a = heapq.heappop(heap)
        _, _, b = heap[0]
        joined = [(s + t, x if y is None else y if x is None else (x, y)) for (s, x), (t, y) in zip(a, reversed(b))]
        joined.sort(key=lambda pair: -pair[0])
        low = joined[-1][0]
        if low:
            joined = [(s - low, x) for s, x in joined]
        heapq.heapreplace(heap, (-joined[0][0], i, joined))
    places, totals = np.zeros(n * parts, np.int32), np.zeros(shards, np.int64)
    for place, (_, tree) in enumerate(heap[0][2]):
        stack, leaves = [tree], []
        while stack:
            node = stack.pop()
            if isinstance(node, tuple):
                stack.extend(node)
            elif node is not None:
                leaves.append(node)
        places[leaves] = place
        totals[place] = sums.reshape(-1)[leaves].sum()
    return places.reshape(n, parts), totals


def place_groups(groups: DataFrame, shards: int, fan_in: int = FAN_IN) -> DataFrame:
    """Shard of each indivisible group: ``group_key, bytes`` (one row per key) to ``group_key, shard``.

    Groups are dealt by key into buckets of about ``fan_in``; a task combines each bucket, and the
    buckets' partial partitions are combined in the same way until one is left. No task and no
    driver step holds more than a bucket.
    """

    def combine(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("id")
        places, totals = difference(np.array(frame["sums"].tolist(), dtype=np.int64), shards)
        bucket = frame["bucket"].iloc[0]
        rows = pd.DataFrame({"bucket": bucket, "id": frame["id"].astype("Int64"), "places": list(places), "sums": None})
        total = pd.DataFrame({"bucket": [bucket], "id": pd.array([None], "Int64"), "places": [None], "sums": [totals]})
        return pd.concat([rows, total], ignore_index=True)

    nodes = groups.select(F.col("group_key").alias("id"), F.array("bytes").alias("sums"))
    count, levels = groups.count(), []
    while True:
        buckets = max(1, -(-count // fan_in))
        dealt = nodes.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)))
        level = stored(
            dealt.groupBy("bucket").applyInPandas(combine, "bucket long, id long, places array<int>, sums array<long>"),
            "partitions",
        )
        levels.append(level.where("id is not null").select("bucket", "id", "places"))
        if buckets == 1:
            break
        nodes = level.where("id is null").select(F.col("bucket").alias("id"), "sums")
        count = buckets
    placed = levels.pop()
    while levels:
        upper = placed.select(F.col("id").alias("bucket"), F.col("places").alias("upper"))
        placed = levels.pop().join(upper, "bucket").select(
            "id", F.transform("places", lambda place: F.get("upper", place)).alias("places")
        )
    return placed.select(F.col("id").alias("group_key"), F.get("places", F.lit(0)).alias("shard"))


def text_key(text) -> F.Column:
    """Key of equal texts; null counts as empty. Texts whose keys collide only stay together."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def text_bytes(text) -> F.Column:
    """UTF-8 bytes of a text plus one for its end; null has no bytes."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def with_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` with the columns ``group_key, bytes`` gains ``shard`` (0 to ``shards`` - 1).

    Rows with the same key stay together and the shards' bytes come as near to each other as whole
    groups allow. An empty table stays empty; repeated rows count each.
    """
    groups = stored(docs.groupBy("group_key").agg(F.sum("bytes").alias("bytes")), "groups")
    return docs.join(place_groups(groups, shards), "group_key")


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` as a column ``document`` beside ``file`` and ``row``, which ascend in the order of its rows.

    A table that is just read has its order in its files; anything else is written first.
    """
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
    read = docs._jdf.queryExecution().analyzed().children().isEmpty() and docs.inputFiles()
    packed = F.struct("*").alias("document")
    return docs.select(packed, *place) if read else stored(docs.select(packed), "ordered").select("document", *place)


def sharded(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``docs`` with the shard of each document, equal texts together, and its ``slot``: the rows of a
    shard are numbered from 0 in the order of ``docs``. Columns ``shard`` and ``slot`` are replaced."""
    rows, text = numbered(docs), F.col("document.text")
    sized = stored(rows.select("file", "row", text_key(text).alias("group_key"), text_bytes(text).alias("bytes")), "sizes")
    placed = with_slots(stored(with_shards(sized, shards), "placed"), ["row"], F.col("file"))
    columns = [F.col(f"document.`{c}`") for c in docs.columns if c not in ("shard", "slot")]
    return rows.join(placed.select("file", "row", "shard", "slot"), ["file", "row"]).select(*columns, "shard", "slot")


def with_slots(placed: DataFrame, order: list[str], piece: Column | None = None, slices: int = SLICES) -> DataFrame:
    """Number the rows of each shard from 0 without a gap, as column ``slot``.

    Rows are numbered within (shard, slice) pieces, and each piece starts where the ones before it end.
    The slices are the values of ``piece``, in their order, or else dealt by hash.
    """
    dealt = placed.withColumn("slice", F.pmod(F.xxhash64(*order), F.lit(slices)) if piece is None else piece)
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "slice").count().select(
        "shard", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")
    )
    within = F.row_number().over(Window.partitionBy("shard", "slice").orderBy(*order))
    return (
        dealt.withColumn("nth", within)
        .join(starts, ["shard", "slice"])
        .withColumn("slot", F.col("start") + F.col("nth") - 1)
        .drop("slice", "nth", "start")
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Eight shards of near equal bytes for the whole ``documents`` table, equal texts together."""
    docs = read_table(spark, folder, "documents")
    sized = stored(
        docs.select(
            "doc_id",
            text_key(F.col("text")).alias("group_key"),
            text_bytes(F.col("text")).alias("bytes"),
            F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        ),
        "sizes",
    )
    placed = stored(with_shards(sized, shards), "placed")
    return with_slots(placed, ["doc_id", "group_key"]).select(
        "doc_id",
        F.col("bytes").alias("size"),
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
