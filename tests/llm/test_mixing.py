import re

import pytest
from pyspark.sql import functions as F

from clickstar.llm import mixing


def filled(sizes, budget, repeats):
    """Targets by sharing again and again what is above a source's limit."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5.0, 2.0, 1.0)[i % 3] for i, s in enumerate(names)}
    total, full = budget * sum(sizes.values()), {}
    while True:
        rest = [s for s in names if s not in full]
        share = {s: (total - sum(full.values())) * weight[s] / sum(weight[r] for r in rest) for s in rest}
        above = {s: repeats * sizes[s] for s in rest if share[s] > repeats * sizes[s]}
        if not above:
            return full | share
        full |= above


def test_sources_meet_their_targets(spark):
    docs = spark.range(2000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 50 != 1, F.concat(F.lit("s"), (F.col("id") % 7).cast("string"))).alias("source"),
        (F.col("id") * 7919 % 500).alias("size"),
    )
    out = mixing.scheduled(docs, slices=16).toPandas()
    sizes = {None if isinstance(s, float) else s: int(g["size"].sum()) for s, g in out.groupby("source", dropna=False)}
    want = filled(sizes, 1.5, 2)
    for source, rows in out.groupby("source", dropna=False):
        name = None if isinstance(source, float) else source
        assert rows["target"].iloc[0] == pytest.approx(want[name])
        assert rows["taken"].sum() == pytest.approx(want[name], abs=1)
        assert rows["source_size"].iloc[0] == sizes[name]
    assert (out["taken"] <= 2 * out["size"]).all()


def test_position_inverts_the_integrated_schedule(spark):
    schedule = F.array(*map(F.lit, (2.0, 1.0, 0.0, 3.0)))
    demand = spark.range(101).select((F.col("id") / 100).alias("demand"))
    rows = demand.select("demand", mixing.position_of(F.col("demand"), mixing.integrated(schedule)).alias("at")).collect()

    def reached(t, steps=3000):
        at = lambda x: [2.0, 1.0, 0.0, 3.0, 3.0][int(x * 3)] * (1 - x * 3 % 1) + [1.0, 0.0, 3.0, 3.0][int(x * 3)] * (x * 3 % 1)
        grid = [(i + 0.5) / steps for i in range(steps)]
        return sum(at(x) for x in grid if x < t) / sum(at(x) for x in grid)

    assert all(reached(r["at"]) == pytest.approx(r.demand, abs=2e-3) for r in rows)


def test_words_and_odd_rows(spark, odd_docs):
    counted = {(r.doc_id, r.text): r.n for r in odd_docs.select("doc_id", "text", mixing.word_count(F.col("text")).alias("n")).collect()}
    assert all(n == len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for (_, text), n in counted.items())
    out = mixing.curriculum(odd_docs)
    assert out.columns == odd_docs.columns and out.count() > 0
    assert mixing.curriculum(odd_docs.limit(0)).count() == 0
    again = [tuple(r) for r in mixing.curriculum(odd_docs).collect()]
    assert again == [tuple(r) for r in out.collect()]
