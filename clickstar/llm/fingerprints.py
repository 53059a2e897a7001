"""Context-triggered piecewise hashing: fingerprints whose likeness follows that of the texts."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickstar.llm.words import mix

#: Bytes that decide whether a piece ends, and the length that signatures aim at.
CONTEXT, LENGTH = 7, 64
#: Smallest block size; each further one is twice the last.
SMALLEST = 3
#: Characters in a row that two signatures must share to be alike at all.
COMMON = 4
_DIGITS = np.frombuffer((string.ascii_letters + string.digits + "+/").encode(), np.uint8)
_BASE, _INVERSE = 0x5851F42D4C957F2D, pow(0x5851F42D4C957F2D, -1, 1 << 64)


def _signature(total: np.ndarray, ends: np.ndarray, size: int) -> str:
    """One character for each piece, from its hash; ``total`` has the running sums of the bytes' terms."""
    ends = np.append(ends[ends < size], size) if size else ends[:0]
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    unshift = np.array([pow(_INVERSE, int(s), 1 << 64) for s in starts], np.uint64)
    pieces = mix((total[ends] - total[starts]) * unshift)
    return _DIGITS[(pieces >> np.uint64(58)).astype(np.int64)].tobytes().decode()


def fingerprint(text: str | None) -> str:
    """``block size:signature:signature at twice the size``; null counts as empty.

    A piece ends where a hash of the last seven bytes is right for the block size, so an edit only
    changes the pieces near it.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8).astype(np.uint64) + np.uint64(1)
    size = len(data)
    rolling = np.zeros(size, np.uint64)
    for k in range(min(CONTEXT, size)):
        rolling[k:] = rolling[k:] + data[: size - k] * np.uint64(0x9E3779B97F4A7C15 >> 8 * k | 1)
    rolling = (mix(rolling) >> np.uint64(16)).astype(np.int64)
    powers = np.full(size, _BASE, np.uint64)
    powers[:1] = 1
    total = np.zeros(size + 1, np.uint64)
    np.cumsum(data * np.multiply.accumulate(powers), out=total[1:])
    block = SMALLEST
    while block * LENGTH < size:
        block *= 2
    while True:
        ends = np.flatnonzero(rolling % block == block - 1) + 1
        if block == SMALLEST or len(ends) >= LENGTH // 2:
            break
        block //= 2
    double = ends[rolling[ends - 1] % (2 * block) == 2 * block - 1]
    return f"{block}:{_signature(total, ends, size)}:{_signature(total, double, size)}"


def _alike(a: str, b: str) -> float:
    """1 less the share of characters to insert and delete to turn one signature into the other."""
    if a == b:
        return 1.0
    least = min(COMMON, len(a), len(b))
    if not least or not {a[i : i + least] for i in range(len(a) - least + 1)} & {b[i : i + least] for i in range(len(b) - least + 1)}:
        return 0.0
    where: dict[str, int] = {}
    for i, c in enumerate(a):
        where[c] = where.get(c, 0) | 1 << i
    row = full = (1 << len(a)) - 1  # zeros mark where the longest common subsequence grows
    for c in b:
        matched = row & where.get(c, 0)
        row = ((row + matched) | (row - matched)) & full
    return 2 * (len(a) - row.bit_count()) / (len(a) + len(b))


def likeness(a: str, b: str) -> float:
    """Likeness of two fingerprints from 0 to 1, by edit distance of signatures of the same block size;
    0 when they have none in common, 1 when they are equal."""
    one, a1, a2 = a.split(":")
    two, b1, b2 = b.split(":")
    if one == two:
        return 1.0 if a == b else max(_alike(a1, b1), _alike(a2, b2))
    if int(one) == 2 * int(two):
        return _alike(a1, b2)
    return _alike(a2, b1) if int(two) == 2 * int(one) else 0.0


def fingerprint_of(text: Column) -> Column:
    return F.pandas_udf(lambda texts: texts.map(fingerprint, na_action=None), "string")(F.coalesce(text, F.lit("")))


def likeness_of(a: Column, b: Column) -> Column:
    def compare(ones: pd.Series, others: pd.Series) -> pd.Series:
        return pd.Series([likeness(one, other) for one, other in zip(ones, others)], dtype=float)

    return F.pandas_udf(compare, "double")(a, b)
