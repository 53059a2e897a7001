"""Benchmark passages in training documents, found through an FM-index of each piece of the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstar.llm.fm_index import FMIndex
from clickstar.llm.storage import stored
from clickstar.llm.words import LETTERS, hashed_words
from clickstar.sources.tables import read_table

#: Consecutive words that make a match.
WINDOW = 10
#: Words of benchmark text searched at a time: bounds what each task gets (about 12 MB).
BLOCK_WORDS = 200_000
#: UTF-8 bytes of documents that one index covers at least, if there are so many.
SHARD_BYTES = 8 << 20

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.LongType())),
    T.StructField("items", T.ArrayType(T.StringType())),
])


@dataclass
class Phrases:
    """Distinct windows of benchmark items as numbers of a vocabulary of word hashes."""

    vocabulary: np.ndarray  # sorted
    backwards: np.ndarray  # window x words, last word first, 0 beyond the end
    lengths: np.ndarray
    starts: np.ndarray  # of each window's items in ``items``
    items: list[str]

    @classmethod
    def of(cls, ids: list[str], words: list[np.ndarray], window: int) -> Phrases:
        vocabulary = np.unique(np.concatenate(words))
        rows, owners = [], []
        for owner, item in enumerate(words):
            numbers = np.searchsorted(vocabulary, item).astype(np.int32) + 1
            size = min(window, len(item))
            cut = np.lib.stride_tricks.sliding_window_view(numbers, size)[:, ::-1]
            rows.append(np.pad(cut, ((0, 0), (0, window - size))))
            owners.append(np.full(len(cut), owner))
        backwards, of = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        pairs = np.unique(np.stack([of.ravel(), np.concatenate(owners)], axis=1), axis=0)
        starts = np.searchsorted(pairs[:, 0], np.arange(len(backwards) + 1))
        return cls(vocabulary, backwards, (backwards > 0).sum(axis=1), starts, [ids[o] for o in pairs[:, 1]])


def phrase_blocks(benchmark: DataFrame, window: int, block_words: int) -> Iterator[Phrases]:
    """The benchmark's windows, block by block; the driver holds one block. Long items are cut into
    overlapping pieces, and items without words have no window."""
    ids, words, total = [], [], 0
    for row in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        item, _ = hashed_words(pa.array([row[1]], pa.string()), LETTERS)
        for at in range(0, max(len(item) - window, 0) + 1, block_words):
            piece = item[at : at + block_words + window - 1]
            if len(piece):
                ids.append(row[0])
                words.append(piece)
                total += len(piece)
            if total >= block_words:
                yield Phrases.of(ids, words, window)
                ids, words, total = [], [], 0
    if ids:
        yield Phrases.of(ids, words, window)


def occurrences(words: np.ndarray, offsets: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, word position) of every benchmark window in the documents' words.

    Runs of benchmark vocabulary that are shorter than the shortest window can't hold one, so the
    index is built over the other runs, whole.
    """
    number = np.searchsorted(phrases.vocabulary, words)
    known = phrases.vocabulary[np.minimum(number, len(phrases.vocabulary) - 1)] == words
    edges = np.zeros(len(words) + 1, bool)
    edges[offsets] = True
    begins = np.flatnonzero(known & (edges[:-1] | ~np.concatenate([[False], known[:-1]])))
    ends = np.flatnonzero(known & (edges[1:] | ~np.concatenate([known[1:], [False]]))) + 1
    long = ends - begins >= phrases.lengths.min()
    begins, ends = begins[long], ends[long]
    if not len(begins):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    sizes = ends - begins + 1  # with the zero that ends each run
    shifted = np.cumsum(sizes) - sizes
    origin = np.arange(sizes.sum()) + np.repeat(begins - shifted, sizes)
    text = np.zeros(len(origin), np.int32)
    inside = np.ones(len(origin), bool)
    inside[shifted + sizes - 1] = False
    text[inside] = number[origin[inside]] + 1
    index = FMIndex(text, len(phrases.vocabulary))
    phrase, at = index.locate(*index.search(phrases.backwards, phrases.lengths))
    return phrase, origin[at]


def merged(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Union of word spans as begin, end, begin, end ..."""
    if not len(begins):
        return np.zeros(0, np.int64)
    order = np.argsort(begins)
    begins, ends = begins[order], np.maximum.accumulate(ends[order])
    apart = np.flatnonzero(begins[1:] > ends[:-1]) + 1
    return np.stack([begins[np.r_[0, apart]], ends[np.r_[apart - 1, len(ends) - 1]]], axis=1).ravel()


def search_shard(texts: pa.Array, earlier: list, phrases: Phrases) -> list[dict]:
    words, offsets = hashed_words(texts, LETTERS)
    phrase, at = occurrences(words, offsets, phrases)
    doc = np.searchsorted(offsets, at, side="right") - 1
    order = np.argsort(doc, kind="stable")
    phrase, at, doc = phrase[order], at[order], doc[order]
    bounds = np.searchsorted(doc, np.arange(len(texts) + 1))
    out = []
    for i, old in enumerate(earlier):
        cut, start = slice(bounds[i], bounds[i + 1]), offsets[i]
        spans, items = np.zeros(0, np.int64), set()
        if bounds[i] < bounds[i + 1]:
            begins = at[cut] - start
            spans = merged(begins, begins + phrases.lengths[phrase[cut]])
            for p in np.unique(phrase[cut]):
                items.update(phrases.items[phrases.starts[p] : phrases.starts[p + 1]])
        if old is not None and old["spans"]:
            both = np.concatenate([np.array(old["spans"]).reshape(-1, 2), spans.reshape(-1, 2)])
            spans, items = merged(both[:, 0], both[:, 1]), items | set(old["items"])
        out.append({"n_words": int(offsets[i + 1] - start), "spans": spans.tolist(), "items": sorted(items)})
    return out


def with_benchmark_spans(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                         block_words: int = BLOCK_WORDS, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``docs`` as a column ``document`` beside what is found of ``benchmark`` in its text, ``found``.

    ``found`` holds the number of words, the merged word spans that benchmark windows cover (begin,
    end, begin, end ...) and the sorted ids of the items they come from. A window is ``window``
    consecutive words, or a whole shorter item. A null or wordless text has no words and no spans;
    an item with a null id counts under an empty one.
    """
    out = docs.select(F.struct("*").alias("document"), F.lit(None).cast(FOUND).alias("found"))
    schema = out.schema
    blocks = 0
    for phrases in phrase_blocks(benchmark, window, block_words):
        sent = docs.sparkSession.sparkContext.broadcast(phrases)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = max(1, int(len(batch) * shard_bytes / max(1, batch.column("document").nbytes)))
                for at in range(0, len(batch), rows):
                    part = batch.slice(at, rows)
                    texts = pc.struct_field(part.column("document"), "text")
                    found = search_shard(texts, part.column("found").to_pylist(), sent.value)
                    yield part.set_column(1, "found", pa.array(found, part.schema.field("found").type))

        out = (stored(out, "spans") if blocks else out).mapInArrow(search, schema)
        blocks += 1
    if not blocks:
        words = F.regexp_count(F.lower("document.text"), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"))
        none = F.struct(F.coalesce(words, F.lit(0)).cast("long").alias("n_words"), F.array().cast("array<bigint>").alias("spans"),
                        F.array().cast("array<string>").alias("items"))
        out = out.withColumn("found", none)
    return out


def decontaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no window of the benchmark, as they are."""
    return with_benchmark_spans(docs, benchmark, window).where(F.size("found.spans") == 0).select("document.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of all ``documents`` that repeat ten consecutive words of a ``benchmark`` item."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = with_benchmark_spans(docs, read_table(spark, folder, "benchmark"))
    hit = F.aggregate(
        F.transform("found.spans", lambda at, i: F.when(i % 2 == 0, -at).otherwise(at)), F.lit(0).cast("long"), lambda n, at: n + at
    )
    return found.select(
        "document.doc_id",
        "found.n_words",
        hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
