"""Connected components of a graph given as rows, and joins that no frequent key can hold up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.session import shared_root

# A key with more than this share of all rows is joined apart. Fewer than 1000 keys can have that many.
HOT_SHARE = 1 / 1000


def with_totals(rows: DataFrame, key: str, **totals) -> DataFrame:
    """``rows`` with aggregates over all rows of the same ``key`` (never NULL).

    The aggregate combines map-side. Its join back would gather a frequent key in one task; so keys
    with over a thousandth of all rows, at most a thousand, are broadcast, and only the others shuffle.
    """
    shared_root(rows.sparkSession)
    per_key = rows.groupBy(key).agg(F.count("*").alias("_rows"), *[c.alias(name) for name, c in totals.items()]).checkpoint()
    return _with_keyed(rows, per_key, key, list(totals))


def with_values(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` with the other columns of ``table``, which has each ``key`` once; rows without a match go.

    Frequent keys are broadcast, as in ``with_totals``.
    """
    shared_root(rows.sparkSession)
    per_key = rows.groupBy(key).agg(F.count("*").alias("_rows")).join(table, key).checkpoint()
    return _with_keyed(rows, per_key, key, [c for c in table.columns if c != key])


def _with_keyed(rows: DataFrame, per_key: DataFrame, key: str, added: list[str]) -> DataFrame:
    every = per_key.agg(F.sum("_rows")).first()[0] or 0
    hot = F.col("_rows") > max(1000, every * HOT_SHARE)
    wanted = [*rows.columns, *added]
    if per_key.where(hot).isEmpty():
        return rows.join(per_key, key).select(*wanted)
    apart = F.broadcast(per_key.where(hot))
    rest = rows.join(apart.select(key), key, "left_anti").join(per_key.where(~hot), key)
    return rows.join(apart, key).select(*wanted).unionByName(rest.select(*wanted))


def components(links: DataFrame) -> DataFrame:
    """``a, b`` (texts, never NULL) to ``node, component``: the least node that links lead to.

    Every step hangs the neighbours of a node on the least of them, first the larger neighbours, then the
    smaller ones. Paths shorten by half or more each time, so a chain of a million links takes some
    twenty steps. Nodes without links, or linked only with themselves, are left out.
    """
    shared_root(links.sparkSession)
    edges = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        hung = with_totals(both, "node", least=F.least("node", F.min("to"))).where("to > node")
        larger = hung.select(F.col("to").alias("node"), F.col("least").alias("to")).distinct().checkpoint()
        hung = with_totals(larger, "node", least=F.min("to"))
        smaller = hung.select("node", F.col("least").alias("to")).unionByName(hung.select(F.col("to").alias("node"), F.col("least").alias("to")))
        edges = smaller.where("node != to").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("to").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select("node", F.col("to").alias("component")).unionByName(roots)
