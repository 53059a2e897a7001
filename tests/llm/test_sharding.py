from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from clickstar.llm import sharding


def test_differencing_beats_greedy_on_a_known_case():
    places, totals = sharding.difference(np.array([[8], [7], [6], [5], [4]]), 2)
    assert sorted(totals.tolist()) == [14, 16]
    assert sorted(np.bincount(places[:, 0], weights=[8, 7, 6, 5, 4]).tolist()) == [14, 16]


def test_partial_partitions_keep_their_parts_apart():
    sums = np.array([[9, 1, 0], [5, 5, 2], [7, 0, 0]])
    places, totals = sharding.difference(sums, 3)
    assert all(sorted(row) == [0, 1, 2] for row in places.tolist())
    assert sum(totals) == sums.sum()


def test_many_levels_give_even_bytes_and_whole_groups(spark):
    docs = spark.range(3000).select(
        (F.col("id") % 900).alias("group_key"), (F.col("id") * 7919 % 1000 + 1).alias("bytes"), "id"
    )
    groups = docs.groupBy("group_key").agg(F.sum("bytes").alias("bytes"))
    placed = docs.join(sharding.place_groups(groups, 5, fan_in=20), "group_key")
    totals, shard_of = defaultdict(int), defaultdict(set)
    for r in sharding.with_slots(placed, ["id"], slices=7).collect():
        totals[r.shard] += r.bytes
        shard_of[r.group_key].add(r.shard)
    assert len(totals) == 5 and max(totals.values()) - min(totals.values()) <= 5
    assert all(len(s) == 1 for s in shard_of.values())


def test_slots_have_no_gap_and_odd_rows_count(spark, odd_docs):
    sized = odd_docs.select(
        "doc_id", sharding.text_key(F.col("text")).alias("group_key"), sharding.text_bytes(F.col("text")).alias("bytes")
    )
    out = sharding.with_slots(sharding.with_shards(sized, 3), ["doc_id", "group_key"]).collect()
    assert len(out) == odd_docs.count()
    slots = defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in out if r.doc_id in (2, 3)}) == 1  # null and empty are equal texts
    assert sharding.with_shards(sized.limit(0), 3).count() == 0


def test_shards_keep_the_order_of_their_input(spark):
    docs = spark.range(400).selectExpr("id", "id * 7919 % 400 as position", "concat('text ', id % 150) as text").repartition(5)
    ordered = docs.orderBy("position")
    for given in (ordered, sharding.stored(ordered, "ordered")):
        shards = defaultdict(list)
        for r in sharding.sharded(given, 3).orderBy("slot").collect():
            assert r.slot == len(shards[r.shard])
            shards[r.shard].append(r.position)
        assert sum(map(len, shards.values())) == 400 and all(s == sorted(s) for s in shards.values())


def test_partitioned_tables_keep_their_rows(spark, tmp_path):
    docs = spark.range(20).selectExpr("id as doc_id", "concat('text ', id) as text", "if(id % 2 = 0, 'en', 'de') as lang")
    docs.coalesce(1).write.partitionBy("lang").parquet(f"{tmp_path}/docs")  # both folders hold a file of the same name
    out = sharding.sharded(spark.read.parquet(f"{tmp_path}/docs"), 2).collect()
    assert sorted(r.doc_id for r in out) == list(range(20))
