import random
import re

import numpy as np
import pytest

from clickstar.llm import decontamination as D
from clickstar.llm.fm_index import FMIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    runs = [rng.integers(1, 5, size) for size in (1, 40, 200, 7)] + [np.full(90, 2)]
    text = np.concatenate([np.append(r, 0) for r in runs]).astype(np.int32)
    index = FMIndex(text, 9)
    phrases = [text[a : a + k] for a in range(0, 200, 3) for k in (1, 3, 5) if 0 not in text[a : a + k]] + [np.array([7, 9])]
    back = np.array([np.pad(p[::-1], (0, 5 - len(p))) for p in phrases])
    which, at = index.locate(*index.search(back, np.array([len(p) for p in phrases])))
    for i, phrase in enumerate(phrases):
        expected = [a for a in range(len(text)) if np.array_equal(text[a : a + len(phrase)], phrase)]
        assert sorted(at[which == i].tolist()) == expected


@pytest.mark.parametrize("block_words", [10_000, 12])
def test_spans_match_a_direct_search(spark, odd_docs, block_words):
    rng = random.Random(3)
    vocabulary = "alpha Beta gamma delta été 漢字 x1 fox".split()
    make = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, make(n)) for i, n in enumerate([14, 30, 9, 3, 1])] + [(7, None), (8, "?!"), (None, "red fox runs over"), (9, "wort wort")]
    rows = [(100 + i, make(60) + ", " + items[i % 5][1].upper() + " " + make(20)) for i in range(40)]
    docs = odd_docs.unionByName(spark.createDataFrame(rows, "doc_id long, text string"), allowMissingColumns=True)
    windows = {}
    for item, text in items:
        w = words(text)
        for at in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[at : at + 10]), set()).add("" if item is None else str(item))
    found = D.with_benchmark_spans(docs, spark.createDataFrame(items, "item_id long, text string"), block_words=block_words)
    for row in found.collect():
        w, hit, ids = words(row.document.text), set(), set()
        for size in {len(x) for x in windows}:
            for at in range(len(w) - size + 1):
                if tuple(w[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    ids |= windows[tuple(w[at : at + size])]
        spans = row.found.spans
        assert row.found.n_words == len(w)
        assert {i for a, b in zip(spans[::2], spans[1::2]) for i in range(a, b)} == hit
        assert row.found["items"] == sorted(ids)


def test_only_clean_documents_stay(spark, odd_docs):
    benchmark = spark.createDataFrame([(1, "THE red fox runs, over the hill")], "item_id long, text string")
    clean = D.decontaminated(odd_docs, benchmark)
    assert clean.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in clean.collect()) == [0, 2, 3, 4, 5, 6]
    assert D.decontaminated(odd_docs, benchmark.limit(0)).count() == odd_docs.count()
    assert D.decontaminated(odd_docs.limit(0), benchmark).count() == 0
