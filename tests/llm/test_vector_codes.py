import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickstar.llm import vector_codes as V


def direct(vectors):
    """Codes, errors and codebooks of a list of (id, vector), one vector and entry at a time."""
    kept = sorted((i, [math.floor(1024 * x) for x in v]) for i, v in vectors if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 4
    cut = [[v[p * width : p * width + width] for _, v in kept] for p in range(4)]
    books = [parts[:256] for parts in cut]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    choose = lambda: [[min((far(part, e), i) for i, e in enumerate(books[p])) for part in cut[p]] for p in range(4)]
    for _ in range(4):
        for p, chosen in enumerate(choose()):
            for i in range(len(books[p])):
                own = [part for part, (_, c) in zip(cut[p], chosen) if c == i]
                if own:
                    books[p][i] = [sum(xs) // len(xs) for xs in zip(*own)]
    final = choose()
    return {i: ("".join(f"{final[p][n][1]:02x}" for p in range(4)), sum(final[p][n][0] for p in range(4))) for n, (i, _) in enumerate(kept)}, books


@pytest.mark.parametrize("scale", [1, 30, 1 << 26])
def test_nearest_entry_with_ties(scale):
    rng = np.random.default_rng(2)
    parts, entries = (rng.integers(-9, 9, (n, 5)) * scale for n in (3000, 200))
    entries[150:] = entries[:50]
    index, distance = V.nearest(parts, entries)
    every = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (index == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert [len(x) for x in V.nearest(parts[:0], entries)] == [0, 0]


@pytest.mark.parametrize("rows", [40, 700])
def test_codes_equal_a_direct_computation(spark, rows):
    rng = np.random.default_rng(rows)
    vectors = [(i, rng.normal(size=8).round(1 if i % 2 else 3).tolist()) for i in range(5, 5 + rows)]
    vectors[7:9] = [(12, vectors[0][1]), (13, vectors[0][1])]
    odd = [(0, None), (1, []), (2, [None] + [1.0] * 7), (3, [math.nan] * 8), (4, [math.inf] * 8)]
    wanted, books = direct(vectors + odd)
    table = spark.createDataFrame(vectors + odd, "id long, vector array<float>").select("id", "vector", F.lit(None).cast("string").alias("code"), F.lit("x").alias("error"))
    wanted, books = direct([(r.id, r.vector) for r in table.collect()])
    found = V.fit_codebooks(table.repartition(5), F.col("id"))
    assert found.entries.tolist() == books
    out = V.with_codes(table, found)
    assert out.select("row.*").columns == table.columns
    assert {r.row.id: (r.code, r.error) for r in out.collect()} == wanted


def test_tables_without_usable_vectors(spark):
    schema = "id long, vector array<double>"
    assert V.fit_codebooks(spark.createDataFrame([], schema), F.col("id")) is None
    assert V.fit_codebooks(spark.createDataFrame([(1, None), (2, [None])], schema), F.col("id")) is None
    mixed = spark.createDataFrame([(2, [1.0] * 8), (1, [0.5] * 4), (None, [0.25] * 4)], schema)
    books = V.fit_codebooks(mixed, F.col("id"))
    assert books.length == 4 and {r.row.id for r in V.with_codes(mixed, books).collect()} == {1, None}
    with pytest.raises(ValueError):
        V.fit_codebooks(spark.createDataFrame([(1, [1.0] * 6)], schema), F.col("id"))
