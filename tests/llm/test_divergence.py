import random
import re
from collections import Counter

import numpy as np
import pytest

from clickstar.llm import divergence as D

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def direct(rows, least):
    """Expected rows from plain counting."""
    docs = [(lang or "", source or "", TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))) for text, lang, source in rows]
    out = set()
    for lang in {d[0] for d in docs}:
        spread = Counter(t for l, _, terms in docs if l == lang for t in set(terms))
        kept = {t for t, n in spread.items() if n >= least}
        counts = {s: Counter() for l, s, _ in docs if l == lang}
        for l, s, terms in docs:
            if l == lang:
                counts[s].update(t for t in terms if t in kept)
        shares = lambda c: {t: 1 + 1_000_000_000 * (c[t] + 2) // (c.total() + 2 * len(kept)) for t in kept}
        whole = shares(sum(counts.values(), Counter()))
        far = lambda p, q: (p - q) ** 2 // (p + q)
        for s, c in counts.items():
            p = shares(c)
            pairs = [(sum(far(p[t], q[t]) for t in kept), o) for o, q in ((o, shares(counts[o])) for o in counts if o != s)]
            terms = [(far(p[t], whole[t]), t) for t in kept if c[t] and p[t] > whole[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                items = sorted(items, key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(items if part == "pair" else items[:10])}
    return out


@pytest.mark.parametrize("high, wide, filled", [(1, 3, 2), (2, 1, 1), (5, 40, 60), (33, 7, 50), (20, 300, 4000)])
def test_tree_walk_equals_all_cells(high, wide, filled, monkeypatch):
    monkeypatch.setattr(D, "WALKED", 50)
    rng = np.random.default_rng(high)
    empty, full = rng.integers(1, 10**9, high), np.zeros((high, wide), np.int64)
    full.flat[rng.permutation(high * wide)[:filled]] = rng.integers(1, 10**9, min(filled, high * wide))
    full[0, -1] = 5
    rows, columns = np.nonzero(full)
    sums = D.pair_sums(rows, columns, full[rows, columns], empty)
    cells = np.where(full > 0, full, empty[:, None])
    for a in range(high):
        for b in range(a + 1, high):
            assert sums[a, b] == D.apart(cells[a], cells[b]).sum()


@pytest.mark.parametrize("least, tile", [(3, 1 << 18), (2, 9), (10_000, 5)])
def test_divergence_equals_plain_counting(spark, odd_docs, least, tile, monkeypatch):
    monkeypatch.setattr(D, "TILE_CELLS", tile)
    monkeypatch.setattr(D, "COUNTED", 7)
    rng = random.Random(least)
    vocabulary = ["fox", "Fox", "éTÉ", "漢字", "a1b", "red", "the", "THE", "hill", "over"] + [f"w{c}" for c in "abcdefghij"]
    rows = [(" ".join(rng.choices(vocabulary, k=rng.randrange(12))), rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "é", "Z", None])) for _ in range(300)]
    rows += [(None, "xx", "a"), ("only here", "yy", "b")]
    docs = odd_docs.unionByName(spark.createDataFrame(rows, "text string, lang string, source string"), allowMissingColumns=True)
    wanted = direct([(r.text, r.lang, r.source) for r in docs.collect()], least)
    found = [tuple(r) for r in D.divergence(docs.repartition(3), least).collect()]
    assert len(found) == len(set(found)) and set(found) == wanted


def test_empty_table(spark, odd_docs):
    assert D.divergence(odd_docs.limit(0)).count() == 0
