"""Connected components of an edge table, by joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.storage import stored


def _hung_on_least(edges: DataFrame) -> DataFrame:
    """Every ``to`` of a node moves to the least of the node and its neighbours."""
    least = edges.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
    return edges.join(least, "node")


def components(edges: DataFrame) -> DataFrame:
    """``a, b`` (64-bit ids, null-free) to ``node, component``: the least node that links lead to.

    Large-star and small-star steps alternate until nothing changes, which takes a number of rounds
    that grows with the logarithm of the longest path. Each step hangs neighbours on the least one,
    so a node of very many links is aggregated and joined, never gathered.
    """
    links = stored(edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct(), "links")
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        large = _hung_on_least(both).where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        small = _hung_on_least(large)
        small = small.select(F.explode(F.array(F.struct("node", F.col("least").alias("to")), F.struct(F.col("to").alias("node"), F.col("least").alias("to")))).alias("link"))
        links = stored(small.select("link.*").where("node != to").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("to").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select("node", F.col("to").alias("component")).unionByName(roots)
