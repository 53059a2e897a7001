"""Toxicity of documents by a chain of linear classifiers over their words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstar.llm.words import LETTERS, hashed_words
from clickstar.sources.tables import read_table

#: Labelled documents learned from, about; each is a row of word numbers on the driver.
SAMPLE = 10_000
#: Slots of the hashed words. A word counts if it is in so many labelled documents, and if the share of
#: them in the category is so many standard deviations from that of all.
SLOTS, LEAST_DOCS, LEAST_SIGN = 1 << 18, 8, 4.5
FOLDS = 4
PIECE_BYTES = 4 << 20


def word_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, slot) of each distinct word of each text."""
    words, offsets = hashed_words(texts, LETTERS)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    pairs = np.unique(text * SLOTS + (words % np.uint64(SLOTS)).astype(np.int64))
    return pairs // SLOTS, pairs % SLOTS


@dataclass
class Linear:
    """Logistic regression over the presence of words and the probabilities of earlier categories."""

    words: np.ndarray
    earlier: np.ndarray
    bias: float

    def predict(self, rows: np.ndarray, slots: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        score = np.bincount(rows, self.words[slots], len(earlier)) + earlier @ self.earlier + self.bias
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))

    @classmethod
    def fit(cls, rows: np.ndarray, slots: np.ndarray, earlier: np.ndarray, truth: np.ndarray, use: np.ndarray,
            steps: int = 200, rate: float = 0.4, shrink: float = 0.03) -> Linear:
        """Fit to the documents that ``use`` marks, by adaptive gradient steps with shrinking weights."""
        kept = use[rows]
        rows, slots = rows[kept], slots[kept]
        share = np.clip(truth[use].mean(), 1e-3, 1 - 1e-3)
        count = np.bincount(slots, minlength=SLOTS)
        sign = (np.bincount(slots, truth[rows], SLOTS) - count * share) / np.sqrt(np.maximum(count, 1) * share * (1 - share))
        telling = (count >= LEAST_DOCS) & (np.abs(sign) >= LEAST_SIGN)
        rows, slots = rows[telling[slots]], slots[telling[slots]]
        model = cls(np.zeros(SLOTS), np.zeros(earlier.shape[1]), float(np.log(share / (1 - share))))
        seen, seen_earlier, seen_bias = np.full(SLOTS, 1.0), np.full(earlier.shape[1], 1.0), 1.0
        for _ in range(steps):
            error = np.where(use, truth - model.predict(rows, slots, earlier), 0.0)
            step = np.bincount(slots, error[rows], SLOTS) - shrink * model.words
            step_earlier, step_bias = error @ earlier, error.sum()
            seen, seen_earlier, seen_bias = seen + step**2, seen_earlier + step_earlier**2, seen_bias + step_bias**2
            model.words += rate * step / np.sqrt(seen)
            model.earlier += rate * step_earlier / np.sqrt(seen_earlier)
            model.bias += rate * step_bias / np.sqrt(seen_bias)
        return model


@dataclass
class Chain:
    """One model per category; each sees the probabilities of the categories before it."""

    categories: list[str]
    models: list[Linear]

    @classmethod
    def fit(cls, categories: list[str], rows: np.ndarray, slots: np.ndarray, truth: np.ndarray, folds: int = FOLDS) -> Chain:
        """``truth`` is documents x categories. Later models learn from out-of-fold probabilities: each
        document's comes from a model that hasn't seen it, as it will be with new documents."""
        count, fold = len(truth), np.arange(len(truth)) % folds
        earlier, models = np.zeros((count, 0)), []
        for c in range(len(categories)):
            models.append(Linear.fit(rows, slots, earlier, truth[:, c], np.ones(count, bool)))
            if c + 1 < len(categories):
                unseen = np.zeros(count)
                for k in range(folds):
                    part = Linear.fit(rows, slots, earlier, truth[:, c], fold != k)
                    unseen = np.where(fold == k, part.predict(rows, slots, earlier), unseen)
                earlier = np.column_stack([earlier, unseen])
        return cls(categories, models)

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Probability of each category: texts x categories."""
        rows, slots = word_slots(texts)
        earlier = np.zeros((len(texts), 0))
        for model in self.models:
            earlier = np.column_stack([earlier, model.predict(rows, slots, earlier)])
        return earlier


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], sample: int = SAMPLE) -> Chain:
    """Learn from about ``sample`` documents of ``labels`` (``doc_id`` and a 0/1 column per category),
    drawn by hash of doc_id. Only their ids are broadcast and only their word numbers reach the driver."""
    known = labels.select("doc_id", *(F.col(c).cast("double") for c in categories)).dropna()
    share = min(1.0, sample / max(1, known.count()))
    drawn = F.pmod(F.xxhash64(F.lit("draw"), "doc_id"), F.lit(1 << 20)) < share * (1 << 20)
    few = known.where(drawn).dropDuplicates(["doc_id"])
    labelled = docs.select("doc_id", "text").join(F.broadcast(few), "doc_id")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, slots = word_slots(batch.column("text"))
            bounds = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(slots.astype(np.int32)))
            yield batch.set_column(1, "text", lists)

    schema = "doc_id long, text array<int>, " + ", ".join(f"`{c}` double" for c in categories)
    table = labelled.select(F.col("doc_id").cast("long"), "text", *categories).mapInArrow(number, schema).toArrow().sort_by("doc_id")
    lists = table.column("text").combine_chunks()
    truth = np.column_stack([table.column(c).to_numpy() for c in categories]) if len(table) else np.zeros((1, len(categories)))
    return Chain.fit(categories, pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists).to_numpy().astype(np.int64), truth)


def with_toxicity(docs: DataFrame, chain: Chain) -> DataFrame:
    """``docs`` as a column ``document`` beside ``found``, the probability of each category.

    A text without words, null included, gets each category's base rate.
    """
    sent = docs.sparkSession.sparkContext.broadcast(chain)
    found = T.StructType([T.StructField(c, T.DoubleType()) for c in chain.categories])
    packed = docs.select(F.struct("*").alias("document"), F.lit(None).cast(found).alias("found"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(1, int(len(batch) * PIECE_BYTES / max(1, batch.column("document").nbytes)))
            for at in range(0, len(batch), rows):
                part = batch.slice(at, rows)
                chances = sent.value.predict(pc.struct_field(part.column("document"), "text"))
                fields = list(part.schema.field("found").type)
                yield part.set_column(1, "found", pa.StructArray.from_arrays([pa.array(c) for c in chances.T], fields=fields))

    return packed.mapInArrow(score, packed.schema)


def toxic_documents(spark: SparkSession, folder: str, least: float = 0.5) -> DataFrame:
    """Chance of low quality and of toxicity of all ``documents``, learned from ``labels``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    found = with_toxicity(docs, fit_chain(docs, labels, ["low_quality", "toxic"]))
    return found.select(
        "document.doc_id", "found.low_quality", F.col("found.toxic").alias("toxicity"), (F.col("found.toxic") >= least).alias("toxic")
    )
