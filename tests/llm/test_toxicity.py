import random

import numpy as np
import pyarrow as pa

from clickstar.llm import toxicity as X

RUDE = ["blorp", "snarg", "fleeb", "grunk"]  # made-up insults


def text(rng, rude):
    words = [f"w{rng.randrange(300)}" for _ in range(rng.randint(10, 80))]
    for _ in range(3 * rude):
        words.insert(rng.randrange(len(words)), rng.choice(RUDE))
    return " ".join(words)


def test_later_categories_see_earlier_ones():
    rng = np.random.default_rng(4)
    first = rng.random(800) < 0.4
    rows, slots = np.flatnonzero(first), np.full(first.sum(), 7)
    chain = X.Chain.fit(["one", "two"], rows, slots, np.column_stack([first, first]).astype(float))
    assert chain.models[1].earlier[0] > 0
    assert len(chain.models[0].earlier) == 0


def test_held_out_documents_are_told_apart(spark, odd_docs):
    rng = random.Random(9)
    rows = [(i, text(rng, i % 4 == 0), int(i % 4 == 0), int(i % 8 == 0)) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, severe int")
    chain = X.fit_chain(docs.select("doc_id", "text"), docs.where("doc_id < 800").select("doc_id", "toxic", "severe"), ["toxic", "severe"])
    found = X.with_toxicity(docs.where("doc_id >= 800"), chain).collect()
    assert np.mean([(r.found.toxic >= 0.5) == (r.document.toxic == 1) for r in found]) > 0.97
    odd = X.with_toxicity(odd_docs, chain).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.found.toxic < 0.5 for r in odd)
    assert X.with_toxicity(odd_docs.limit(0), chain).count() == 0


def test_no_labels_give_no_toxic_documents(spark, odd_docs):
    chain = X.fit_chain(odd_docs, spark.createDataFrame([], "doc_id long, toxic int"), ["toxic"])
    assert chain.predict(pa.array(["any text", None])).max() < 0.5
