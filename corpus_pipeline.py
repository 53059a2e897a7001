"""From raw documents to training shards, stage by stage.

1. ``language``: documents in which no language can be told, or none leads clearly, go.
2. ``near_copies``: of documents that share four fifths of their five-word shingles, one stays.
3. ``benchmarks``: documents that repeat ten consecutive words of a benchmark item go.
4. ``mix``: sources are taken to their target weights, in training order; a document stands as often
   as the mix takes it.
5. ``shards``: documents are dealt to eight shards of near equal bytes, equal texts together; ``slot``
   numbers a shard's documents in training order.

``run(spark, folder)`` applies them to the folder's ``documents`` table and returns the last result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickstar.llm import decontamination, jaccard_join, language_id, mixing, sharding
from clickstar.llm.storage import stored
from clickstar.sources.tables import read_table


def language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return language_id.in_known_language(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return jaccard_join.without_near_copies(docs)


def benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.decontaminated(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.curriculum(docs)


def shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return sharding.sharded(docs)


STAGES = [("language", language), ("near_copies", near_copies), ("benchmarks", benchmarks), ("mix", mix), ("shards", shards)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
