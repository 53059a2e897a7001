import random

import numpy as np
from pyspark.sql import functions as F

from clickstar.llm import repeated_passages as R


def stripped(rows):
    """Kept bytes and removed runs by trying every string in order of doc_id."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data, own = (text or "").encode(), set()
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            own.add(data[at : at + 50])
            if data[at : at + 50] in seen:
                gone[at : at + 50] = b"\1" * 50
        seen |= own
        out[doc_id] = (bytes(b for b, g in zip(data, gone) if not g), len(gone.replace(b"\0", b" ").split()))
    return out


def test_passages_match_a_direct_search(spark, monkeypatch):
    monkeypatch.setattr(R, "RANGE_BYTES", 2000)
    rng = random.Random(5)
    passage = lambda n: "".join(rng.choices("abcdé 漢🙂", k=n))
    shared = [passage(n) for n in (20, 49, 60, 150)] + ["ab" * 60, "z" * 200]
    rows = [(0, None), (1, ""), (2, "short")]
    for i in range(3, 60):
        rows.append((i, "".join(rng.choice([passage(rng.randrange(40)), rng.choice(shared)[rng.randrange(20) :]]) for _ in range(6))))
    rows.append((60, rows[9][1]))
    rng.shuffle(rows)
    found = R.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = stripped(rows)
    assert {r.doc_id: (bytes(r.kept), r.n_spans) for r in found} == want
    assert all(r.n_bytes == r.n_removed + len(r.kept) for r in found)


def test_equal_strings_of_the_least_length_get_a_closer_look():
    rng = np.random.default_rng(3)
    for _ in range(200):
        shared = rng.integers(97, 97 + rng.choice([2, 26]), R.LEAST).astype(np.uint8)
        found = []
        for doc in range(2):
            before, after = (rng.integers(65, 91, rng.integers(0, 40)).astype(np.uint8) for _ in range(2))
            text = np.concatenate([before, shared, after])
            names, starts, ends, at = R.fragments(text, np.array([0, len(text)]))
            holds = (starts <= len(before)) & (ends >= len(before) + R.LEAST)
            assert holds.sum() == 1
            found.append((names.astype(np.uint32), R.marks(text, starts, ends), np.full(len(names), doc), *R.besides(text, starts, ends, at), holds))
        *columns, holds = (np.concatenate(c) for c in zip(*found))
        whole = len(np.unique(columns[1][holds])) == 1  # equal fragments are told without a closer look
        assert whole or R.may_match(*columns)[holds].all()


def test_a_passage_of_many_documents_is_searched_in_pieces(spark, monkeypatch):
    for name, value in {"RANGE_BYTES": 2000, "BLOCK_BYTES": 1000, "MANY": 20, "SAMPLED": 2}.items():
        monkeypatch.setattr(R, name, value)
    rng = random.Random(7)
    text = lambda n: "".join(rng.choices("abcdé 漢", k=n))
    passage, near = text(120), text(30)
    rows = [(i, text(rng.randrange(60)) + rng.choice(["", near]) + passage + text(rng.randrange(60))) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert len(R.common_names(docs.withColumnRenamed("doc_id", "place")))
    stored_tables, stored = [], R.stored
    monkeypatch.setattr(R, "stored", lambda df, name: stored_tables.append(df.columns) or stored(df, name))
    assert {r.doc_id: (bytes(r.kept), r.n_spans) for r in R.without_repeats(docs).collect()} == stripped(rows)
    assert not any("text" in columns for columns in stored_tables)  # texts take no query of their own
    ranges = R.compared(docs.withColumnRenamed("doc_id", "place")).where(f"name != {R.SETTLED}")
    total = "sum(end - first) as size"
    assert ranges.groupBy("name").agg(F.expr(total)).agg(F.max("size")).first()[0] > 5000
    assert R.in_pieces(ranges).groupBy("name", "piece").agg(F.expr(total)).agg(F.max("size")).first()[0] < 3000


def test_odd_rows(spark, odd_docs):
    out = R.without_repeats(odd_docs).collect()
    assert len(out) == odd_docs.count() and all(r.n_removed == 0 for r in out)
    assert R.without_repeats(odd_docs.limit(0)).count() == 0
