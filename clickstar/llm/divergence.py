"""How far the word use of the sources of a language lies apart.

Per language, the counts of terms by source form a sparse matrix. It is cut by term into tiles of bounded
size. A tile becomes a K²-tree: each level parts every square that holds a count into two by two. Pairs of
sources are compared by walking down the tree from two sets of rows at once. Squares that are empty on both
sides hold the same two shares in every cell and are priced by one multiplication; where a side holds counts
the walk goes on, down to single cells.

All arithmetic is in whole numbers: shares are parts per billion.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstar.llm.bpe import pieces
from clickstar.llm.storage import stored
from clickstar.sources.tables import read_table, small_side

#: Documents of a language that must hold a term, and terms listed per source.
LEAST_DOCUMENTS, LISTED = 10, 10
BILLION = 1_000_000_000
#: Distinct terms that a task counts before it passes the counts on.
COUNTED = 1 << 18
#: Counts in a tile, on average, and pairs of squares that are walked at once.
TILE_CELLS, WALKED = 1 << 18, 1 << 21
#: A-Z lowered and everything that is no term made a blank, in UTF-8.
TERM_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, count, documents`` of ``docs`` (``text, lang, source``), null read as empty.

    Terms are runs of letters A-Z, lowered, and of anything beyond ASCII. Tasks add up before the shuffle,
    so a frequent term or a large source is only a few rows. A group without terms has a row with the
    empty term and count 0.
    """
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    schema = "lang string, source string, term string, count long, documents long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), (counts, documents) in groups.items():
                terms = pa.array([b"", *counts], pa.binary()).cast(pa.string())
                columns = [pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), terms, pa.array([0, *counts.values()], pa.int64()), pa.array([0, *(documents[t] for t in counts)], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "count", "documents"])
            groups.clear()

        held = 0
        for batch in batches:
            for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
                counts, documents = groups.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
                before, seen = len(counts), set()
                for piece in pieces(text.as_py().encode()):
                    terms = piece.translate(TERM_BYTES).split()
                    counts.update(terms)
                    seen.update(terms)
                documents.update(seen)
                held += len(counts) - before
                if held > COUNTED:
                    yield from counted()
                    held = 0
        yield from counted()

    return rows.mapInArrow(count, schema).groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """Parts per billion of a term, rounded down, plus one; every term counts two occurrences more. Exact."""
    wide = lambda c: c.cast("decimal(19,0)")
    return F.call_function("div", (wide(count) + 2) * F.lit(BILLION), wide(total) + 2 * wide(terms)) + 1


def apart(p, q):
    """Squared gap of two shares over their sum, rounded down; for arrays."""
    return (p - q) ** 2 // (p + q)


def pair_sums(rows: np.ndarray, columns: np.ndarray, shares: np.ndarray, empty: np.ndarray) -> np.ndarray:
    """Sum of ``apart`` over all columns for each pair of rows ``a < b``, as a matrix.

    ``rows, columns, shares`` are the cells with a count, columns numbered without gaps; ``empty`` is the share
    of each row where it has none.
    """
    high, wide = len(empty), int(columns.max(initial=-1)) + 1
    depth = max(1, high - 1, wide - 1).bit_length()
    keys = (rows.astype(np.int64) << 32) | columns
    order = np.argsort(keys)
    keys, shares = keys[order], np.append(shares[order], 0)
    halved = lambda key, level: ((key >> 32 >> level) << 32) | ((key & 0xFFFFFFFF) >> level)
    tree = [np.unique(halved(keys, level)) for level in range(depth + 1)]  # squares with a count, by level

    def found(level: int, row: np.ndarray, column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = (row << 32) | column
        at = np.minimum(np.searchsorted(tree[level], key), len(tree[level]) - 1)
        return at, tree[level][at] == key

    sums = np.zeros((high, high), np.int64)
    blank = [np.zeros(((high - 1 >> level) + 1,) * 2, np.int64) for level in range(depth + 1)]  # columns empty on both sides
    start = np.zeros(1, np.int64)
    open_squares = [(depth, start, start, start)] if len(keys) else []
    while open_squares:
        level, a, b, column = open_squares.pop()
        if len(a) > WALKED:
            half = len(a) // 2
            open_squares += [(level, a[:half], b[:half], column[:half]), (level, a[half:], b[half:], column[half:])]
            continue
        level -= 1
        a, b, column = (np.concatenate([2 * x + (i >> bit & 1) for i in range(8)]) for bit, x in enumerate((a, b, column)))
        inside = (a <= b) & (b << level < high) & (column << level < wide)
        if level == 0:
            inside &= a < b
        a, b, column = a[inside], b[inside], column[inside]
        (at_a, in_a), (at_b, in_b) = found(level, a, column), found(level, b, column)
        none = ~(in_a | in_b)
        np.add.at(blank[level], (a[none], b[none]), np.minimum(wide - (column[none] << level), 1 << level))
        a, b, column = a[~none], b[~none], column[~none]
        if level:
            open_squares.append((level, a, b, column))
        else:
            p = np.where(in_a, shares[at_a], 0)[~none]
            q = np.where(in_b, shares[at_b], 0)[~none]
            np.add.at(sums, (a, b), apart(np.where(p > 0, p, empty[a]), np.where(q > 0, q, empty[b])))
    a, b = np.triu_indices(high, 1)
    empties = sum(count[a >> level, b >> level] for level, count in enumerate(blank))
    sums[a, b] += empties * apart(empty[a], empty[b])
    return sums


def _tile_pairs(cells: pa.Table, groups: pa.Table) -> pa.Table:
    """Sums of one tile for each ordered pair of sources."""
    groups = groups.sort_by("number")
    terms = cells.column("term").combine_chunks().dictionary_encode().indices.to_numpy()
    # Terms of many sources first, so that empty cells lie together.
    place = np.empty(terms.max(initial=-1) + 1, np.int64)
    place[np.argsort(-np.bincount(terms), kind="stable")] = np.arange(len(place))
    sums = pair_sums(cells.column("number").to_numpy(), place[terms], cells.column("p").to_numpy(), groups.column("empty").to_numpy())
    a, b = np.triu_indices(len(groups), 1)
    names, value = groups.column("source").combine_chunks(), sums[a, b]
    one, other = np.concatenate([a, b]), np.concatenate([b, a])
    lang = pa.repeat(groups.column("lang")[0], len(one))
    return pa.table({"lang": lang, "source": names.take(pa.array(one)), "item": names.take(pa.array(other)), "value": np.concatenate([value, value])})


def divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, listed: int = LISTED) -> DataFrame:
    """How far sources differ: ``lang, source, part, item, value, rank``.

    Part ``pair`` has every other source of the language with the sum over all terms; part ``term`` the
    terms that the source uses more than its language does, the ``listed`` strongest. Terms count if at
    least ``least`` documents of the language hold them; a language without any has pairs of value 0.
    ``docs`` needs ``text, lang, source``; null counts as empty in each, and other columns are ignored.
    """
    counts = stored(term_counts(docs), "counts")
    of_term = Window.partitionBy("lang", "term")
    cells = counts.where("term != ''").withColumn("in_lang", F.sum("count").over(of_term)).withColumn("documents", F.sum("documents").over(of_term))
    cells = stored(cells.where(F.col("documents") >= least).drop("documents"), "cells")

    by_lang = cells.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("count").alias("lang_total"), F.count("*").alias("cells"))
    by_group = cells.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = counts.where("term = ''").select("lang", "source").join(by_group, ["lang", "source"], "left").join(by_lang, "lang", "left").na.fill(0)
    groups = stored(groups.select(
        "*", (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("number"),
        F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1).alias("empty"),
        F.greatest(F.lit(1), F.ceil(F.col("cells") / TILE_CELLS)).cast("int").alias("tiles"),
    ), "groups")

    priced = cells.join(small_side(groups), ["lang", "source"]).select(
        "lang", "source", "number", "term", F.pmod(F.xxhash64("term"), "tiles").cast("int").alias("tile"),
        share(F.col("count"), F.col("total"), F.col("terms")).alias("p"), share(F.col("in_lang"), F.col("lang_total"), F.col("terms")).alias("q"),
    )
    tiles = groups.select(*(F.col(c).alias(c) for c in ("lang", "source", "number", "empty")), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"))
    pairs = priced.select("lang", "tile", "number", "term", "p").groupBy("lang", "tile").cogroup(tiles.groupBy("lang", "tile")).applyInArrow(
        _tile_pairs, "lang string, source string, item string, value long"
    ).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    gap = F.col("p") - F.col("q")
    terms = priced.where("p > q").select("lang", "source", F.col("term").alias("item"), F.call_function("div", gap * gap, F.col("p") + F.col("q")).alias("value"))
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    strongest = terms.select("*", ranked).where(F.col("rank") <= listed)
    part = lambda rows, name: rows.select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank")
    return part(pairs.select("*", ranked), "pair").unionByName(part(strongest, "term"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of all ``documents`` differ in each language."""
    return divergence(read_table(spark, folder, "documents"))
