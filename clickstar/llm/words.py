"""Vectorised words of Arrow text columns: one 64-bit hash per word, no Python object per word."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; only a longer single word makes a piece longer.
PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


def _table(separators: set[int]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Bytes of words that white space (space, tab to carriage return) ends.
SPACED = _table({0x20, *range(0x09, 0x0E)})
#: Bytes of words of ASCII digits, lower-case letters and anything beyond ASCII.
LETTERS = _table({*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)})
#: A-Z lowered, other bytes as they are.
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the n+1 offsets of the texts; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every output bit depends on all input bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def hashed_words(column: pa.Array, alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, A-Z lowered, and the n+1 word offsets of the texts.

    A word is a longest run of bytes that ``alphabet`` (256 flags) marks; none spans two texts.
    """
    data, offsets = utf8(column)
    begins = np.unique(offsets[:-1])
    hashes, firsts, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(data):
        end = min(at + PIECE, len(data))
        while end < len(data) and alphabet[data[end]]:  # a piece ends where a word does
            gap = np.flatnonzero(~alphabet[data[end : end + PIECE]])
            end = end + int(gap[0]) if len(gap) else min(end + PIECE, len(data))
        piece = LOWER[data[at:end]]
        inside = alphabet[piece]
        cuts = begins[np.searchsorted(begins, at) : np.searchsorted(begins, end)] - at
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        first[cuts] = inside[cuts]
        cuts = cuts[cuts > 0] - 1
        last[cuts] = inside[cuts]
        first, last = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = powers(max(PIECE, 1 << int(len(piece)).bit_length()))
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * up[: len(piece)], out=total[1:])
        hashes.append(mix((total[last] - total[first]) * down[first]))
        firsts.append(first + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(firsts), offsets)
