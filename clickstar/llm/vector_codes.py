"""Compression of vectors to one byte per part, with the nearest code found by equal-average search.

Each part position has a codebook of up to 256 entries, refined on all vectors by a fixed number of
rounds. A squared distance is never below the squared gap of the component sums over the number of
components. So entries stand in order of their sum, and a search that moves outward from a part's own sum
ends as soon as that bound is above the best distance found.

All arithmetic is in whole numbers, so results do not depend on how the rows are spread.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm.storage import stored
from clickstar.sources.tables import read_table, small_side

#: Steps per unit to which components are rounded down.
STEPS = 1024
PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Parts that search together, next to each other by sum, and entries they look at per step outward.
TOGETHER, OUTWARD = 256, 32


def whole_parts(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can be used, and these as whole numbers, vector by part by component.

    Null vectors, those with null or non-finite components and those of another length cannot. Numbers
    too large for distances of 64 bits count as the largest that is not (over 100,000 for 64 components).
    """
    usable = pc.fill_null(pc.equal(pc.list_value_length(column), length), False).to_numpy(zero_copy_only=False)
    flat = pc.list_flatten(column.filter(pa.array(usable))).cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, length)
    finite = np.isfinite(flat).all(axis=1)
    usable[usable] = finite
    most = math.isqrt((1 << 62) // length) // 2
    return usable, np.clip(np.floor(flat[finite] * STEPS), -most, most).astype(np.int64).reshape(-1, PARTS, length // PARTS)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the entry nearest to each part, the lower of equally near ones, and its squared distance."""
    width = parts.shape[1]
    largest = max(int(np.abs(parts).max(initial=0)), int(np.abs(entries).max(initial=0)))
    kind = np.float64 if 4 * width * largest**2 < 1 << 53 else np.int64  # both exact, the first faster
    by_sum = np.argsort(entries.sum(axis=1), kind="stable")
    entry_sums, part_sums = entries.sum(axis=1)[by_sum], parts.sum(axis=1)
    entries, norms = entries.astype(kind), (entries.astype(kind) ** 2).sum(axis=1)
    index, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    in_order = np.argsort(part_sums, kind="stable")
    for at in range(0, len(parts), TOGETHER):
        rows = in_order[at : at + TOGETHER]
        own, sums = parts[rows].astype(kind), part_sums[rows].astype(np.float64)
        best, found = np.full(len(rows), np.inf if kind is np.float64 else np.iinfo(np.int64).max, kind), np.full(len(rows), len(entries))
        low = high = int(np.searchsorted(entry_sums, part_sums[rows[len(rows) // 2]]))

        def open_at(gap: np.ndarray) -> bool:
            """Whether an entry this far off by sum, or further, may still be as near as the best one."""
            return bool((np.maximum(gap, 0.0) ** 2 <= best.astype(np.float64) * width * (1 + 1e-12)).any())

        while True:
            down = low > 0 and open_at(sums - entry_sums[low - 1])
            up = high < len(entries) and open_at(entry_sums[high] - sums)
            if not down and not up:
                break
            begin, end = low, high
            low, high = max(0, low - OUTWARD * down), min(len(entries), high + OUTWARD * up)
            seen = np.sort(np.concatenate([by_sum[low:begin], by_sum[end:high]]))  # so that the lower index wins a tie
            squared = norms[seen] - 2 * (own @ entries[seen].T)
            first = squared.argmin(axis=1)
            squared = squared[np.arange(len(rows)), first] + (own**2).sum(axis=1)
            nearer = (squared < best) | ((squared == best) & (seen[first] < found))
            best, found = np.where(nearer, squared, best), np.where(nearer, seen[first], found)
        index[rows], distance[rows] = found, best
    return index, distance


@dataclass(frozen=True)
class Codebooks:
    """``entries``: part by entry by component."""

    entries: np.ndarray

    @property
    def length(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def codes(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index per vector and part, and the squared distances."""
        found = [nearest(parts[:, p], self.entries[p]) for p in range(len(self.entries))]
        return np.stack([index for index, _ in found], axis=1), np.stack([distance for _, distance in found], axis=1)


def first_entries(vectors: DataFrame, order: Column) -> Codebooks | None:
    """The parts of the first usable vectors in ``order``; None without any. The first one sets the length."""
    rows = vectors.select(order.alias("at"), F.col("vector").cast("array<double>").alias("vector"))
    rows = rows.where((F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)))
    first = lambda few: few.orderBy(F.col("at").asc_nulls_last(), "vector").limit(ENTRIES).toArrow().column("vector").combine_chunks()
    found = first(rows)
    if not len(found):
        return None
    length = len(found[0])
    if length % PARTS:
        raise ValueError(f"vectors of {length} components cannot be cut into {PARTS} equal parts")
    if pc.any(pc.not_equal(pc.list_value_length(found), length)).as_py():
        found = first(rows.where(F.size("vector") == length))
    return Codebooks(whole_parts(found, length)[1].transpose(1, 0, 2))


def refined(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry becomes the mean, rounded down, of the parts nearest to it; unused ones stay.

    A task sends one sum per entry and component, whatever its rows.
    """
    sent, shape = vectors.sparkSession.sparkContext.broadcast(books), books.entries.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        for batch in batches:
            _, parts = whole_parts(batch.column("vector"), sent.value.length)
            codes, _ = sent.value.codes(parts)
            for p in range(shape[0]):
                np.add.at(total[p], codes[:, p], parts[:, p])
                count[p] += np.bincount(codes[:, p], minlength=shape[1])
        used = np.flatnonzero(np.repeat(count.ravel(), shape[2]))
        yield pa.RecordBatch.from_pydict({"cell": used, "total": total.ravel()[used], "n": count.ravel()[used // shape[2]]})

    table = vectors.select("vector").mapInArrow(sums, "cell long, total long, n long").groupBy("cell").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()
    entries = books.entries.copy().ravel()
    entries[table.column("cell").to_numpy()] = table.column("total").to_numpy() // table.column("n").to_numpy()
    return Codebooks(entries.reshape(shape))


def fit_codebooks(vectors: DataFrame, order: Column, rounds: int = ROUNDS) -> Codebooks | None:
    """Codebooks for the column ``vector``, started from the first vectors in ``order`` and refined on all.

    Only entries and their sums reach the driver, never vectors beyond the first 256. Equal ``order``
    values are told apart by the vectors themselves; null ones come last.
    """
    books = first_entries(vectors, order)
    for _ in range(rounds if books else 0):
        books = refined(vectors, books)
    return books


def with_codes(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """The usable rows of ``vectors`` as a column ``row`` beside ``code`` and ``error``.

    ``code`` has two hex digits per part; ``error`` is the squared distance to what the code stands for.
    """
    sent = vectors.sparkSession.sparkContext.broadcast(books)
    packed = vectors.select(F.struct("*").alias("row"), F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, parts = whole_parts(pc.struct_field(batch.column("row"), "vector"), sent.value.length)
            codes, distances = sent.value.codes(parts)
            digits, size = codes.astype(np.uint8).tobytes().hex(), 2 * codes.shape[1]
            texts = [digits[at : at + size] for at in range(0, len(digits), size)]
            rows = batch.column("row").filter(pa.array(usable))
            yield pa.RecordBatch.from_arrays([rows, pa.array(texts, pa.string()), pa.array(distances.sum(axis=1))], schema=batch.schema)

    return packed.mapInArrow(work, packed.schema)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes and errors of all usable ``embeddings``, with the error of each label and the codebooks' digest."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "label", F.col("embedding").alias("vector"))
    books = fit_codebooks(vectors, F.col("vec_id"))
    if books is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    coded = stored(with_codes(vectors, books).select("row.vec_id", "row.label", "code", "error"), "codes")
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(small_side(totals), F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256")
    )
