import random
import re

import pytest

from clickstar.llm import jaccard_join as J
from clickstar.llm.components import components


def groups(rows, n, percent):
    """Least doc_id of each group, comparing every pair."""
    sets = {}
    for doc_id, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()
    least = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and least[b] < least[a]:
                    least[a], changed = least[b], True
    return {d: (len(sets[d]), least[d]) for d in sets}


@pytest.mark.parametrize(("n", "percent", "tile"), [(3, 90, (512, 10**6)), (3, 90, (4, 10**6)), (5, 80, (100, 300)), (2, 80, (3, 500))])
def test_groups_match_all_pairs(spark, n, percent, tile, monkeypatch):
    monkeypatch.setattr(J.near_links, "__defaults__", (tile,))
    rng = random.Random(n * percent)
    vocabulary = [f"w{i}" for i in range(60)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "ONE"), (5, "one two"), (6, "One two")]
    for base in range(14):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([4, 12, 25, 80, 200]))]
        for _ in range(rng.choice([1, 5, 12])):
            copy = list(words)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((100 + len(rows), " ".join(copy[: len(copy) - rng.randrange(3)])))
    rng.shuffle(rows)
    out = J.near_groups(spark.createDataFrame(rows, "doc_id long, text string"), n, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out.collect()} == groups(rows, n, percent)


def test_one_of_each_group_stays(spark, odd_docs):
    out = J.without_near_copies(odd_docs)
    assert out.columns == odd_docs.columns
    assert sorted((r.doc_id or 0) for r in out.collect()) == [0, 1, 2, 3, 4, 5, 6]
    assert J.without_near_copies(odd_docs.limit(0)).count() == 0


def test_long_paths_are_one_component(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in (100, 101, 102)}


def test_boilerplate_brings_no_sets_together(spark, monkeypatch):
    # made-up documents that each share three of four paragraphs with the next
    paragraph = lambda i: " ".join(f"w{i}x{j}" for j in range(75))
    rows = [(i, " ".join(paragraph(i + k) for k in range(4))) for i in range(60)]
    tables = {}
    keep = J.stored
    monkeypatch.setattr(J, "stored", lambda df, name: tables.setdefault(name, keep(df, name)))
    groups = J.near_groups(spark.createDataFrame(rows, "doc_id long, text string"), n=5, percent=80)
    assert groups.where("doc_id != component_id").count() == 0
    assert tables["members"].count() == 0
