import random

from pyspark.sql import functions as F

from clickstar.llm import fingerprints as P


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


def test_likeness_follows_the_edits():
    rng = random.Random(2)
    for size in (60, 400, 3000):
        a, b = prose(rng, size), prose(rng, size)
        one = P.fingerprint(a)
        assert P.likeness(one, P.fingerprint(a)) == 1.0
        assert P.likeness(one, P.fingerprint(a[:100] + "?" + a[101:])) > 0.85
        half = P.likeness(one, P.fingerprint(a[: len(a) // 2] + b[len(a) // 2 :]))
        assert 0.25 < half < 0.8
        assert P.likeness(one, P.fingerprint(b)) < 0.2


def test_edit_distance_matches_the_plain_algorithm():
    rng = random.Random(3)
    for _ in range(50):
        a, b = ("".join(rng.choices("abc", k=rng.randint(4, 30))) for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            row = [0, *(v for v in _next(row, x, b))]
        assert P._alike(a, b) in (0.0, 2 * row[-1] / (len(a) + len(b)))


def _next(row, x, b):
    left = 0
    for j, y in enumerate(b):
        left = row[j] + 1 if x == y else max(left, row[j + 1])
        yield left


def test_odd_texts(spark, odd_docs):
    rows = odd_docs.select("text", P.fingerprint_of(F.col("text")).alias("p")).withColumn("same", P.likeness_of(F.col("p"), F.col("p"))).collect()
    assert all(r.p == P.fingerprint(r.text) and r.same == 1.0 for r in rows)
    assert P.fingerprint(None) == P.fingerprint("") == "3::"
