"""Removing byte strings that an earlier document holds already, wherever they stand."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstar.llm.storage import stored
from clickstar.llm.words import mix, powers, utf8
from clickstar.sources.tables import read_table

#: Bytes that make a match, and bytes of the grams whose least hash names a match.
LEAST, GRAM = 50, 20
#: A match reaches at least so far beyond its least gram, to the left or to the right.
BESIDE = (LEAST - GRAM) // 2
#: Text bytes whose fragments one task compares, about, and bytes cut into fragments at a time.
RANGE_BYTES, BATCH_BYTES = 8 << 20, 12 << 20
#: Bytes hashed at a time and bytes sorted at a time; a longer document or more strings of one name make more.
PIECE_BYTES, BLOCK_BYTES = 1 << 18, 1 << 20
#: Fragments that make a name common, about, and the part of the documents in which they are counted.
MANY, SAMPLED = 1 << 18, 64
#: Place of rows without doc_id, and name of ranges that need no more comparing.
NOWHERE, SETTLED = -(1 << 63), -1
_BASE = 0x9E3779B97F4A7C15


def grams(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each place on, put together from lengths that double."""
    power, width, done = data.astype(np.uint64) + np.uint64(1), 1, 0
    out, count = np.zeros(len(data) - length + 1, np.uint64), len(data) - length + 1
    while done < length:
        if length & width:
            out = out * np.uint64(pow(_BASE, width, 1 << 64)) + power[done : done + count]
            done += width
        if done < length:
            power = power[:-width] * np.uint64(pow(_BASE, width, 1 << 64)) + power[width:]
            width *= 2
    return mix(out)


def fragments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(name, first byte, end, place of the least gram) of runs of ``LEAST``-byte strings with the same least gram hash.

    Equal strings have equal names, so strings need comparing only within a name.
    """
    count = len(data) - LEAST + 1
    if count < 1:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    hashes, width, window = grams(data, GRAM), 1, LEAST - GRAM + 1
    lowest = hashes
    while 2 * width <= window:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[:count], lowest[window - width : window - width + count])
    fresh = np.ones(count, bool)
    fresh[1:] = lowest[1:] != lowest[:-1]
    fresh[offsets[offsets < count]] = True
    starts = np.flatnonzero(fresh)
    ends = np.minimum(np.append(starts[1:], count) + LEAST - 1, offsets[np.searchsorted(offsets, starts, side="right")])
    whole = ends - starts >= LEAST
    names, starts, ends = lowest[starts[whole]], starts[whole], ends[whole]
    return names, starts, ends, least_grams(hashes, names, starts, ends)


def least_grams(lowest: np.ndarray, names: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where each fragment's least gram stands, -1 if it stands there several times. ``lowest`` has all gram hashes."""
    first, last = np.full((2, len(names)), -1)
    for step in range(LEAST - GRAM, -1, -1):
        for place, found in ((starts + step, first), (ends - GRAM - step, last)):
            hit = lowest[place] == names
            found[hit] = place[hit]
    return np.where(first == last, first, -1)


def besides(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of each fragment's least gram with the ``BESIDE`` bytes to its left, and to its right.

    Equal strings of ``LEAST`` bytes have one of both in common. Zero stands for a side that is too short, and
    on both sides for a fragment whose least gram stands there several times.
    """
    found, out = np.flatnonzero(at >= 0), []
    for first in (at[found] - BESIDE, at[found]):
        last = first + GRAM + BESIDE
        within = (first >= starts[found]) & (last <= ends[found])
        side = np.zeros(len(at), np.uint32)
        side[found[within]] = (marks(data, first[within], last[within]) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        out.append(side)
    return out[0], out[1]


def several(groups: np.ndarray, hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether each fragment's group has several texts in several documents."""
    if not len(groups):
        return np.zeros(0, bool)
    order = np.argsort(groups)
    fresh = np.append(True, np.diff(groups[order]) != 0)
    at, out = np.flatnonzero(fresh), np.empty(len(groups), bool)
    differ = lambda x: np.minimum.reduceat(x[order], at) < np.maximum.reduceat(x[order], at)
    out[order] = (differ(hashes) & differ(docs))[np.cumsum(fresh) - 1]
    return out


def may_match(names: np.ndarray, hashes: np.ndarray, docs: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether each fragment may hold a string of another document's fragment of its name, told by ``besides``."""
    out = np.isin(names, names[(left == 0) & (right == 0)])
    for side in (left, right):
        long = np.flatnonzero(side)
        out[long] |= several((names[long].astype(np.uint64) << np.uint64(32)) | side[long], hashes[long], docs[long])
    return out


def marks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each range of ``data``; the ranges ascend."""
    out, at = np.zeros(len(starts), np.uint64), 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + PIECE_BYTES)))
        base, piece = starts[at], data[starts[at] : ends[at:to].max()].astype(np.uint64) + np.uint64(1)
        up, down = powers(max(2 * PIECE_BYTES, 1 << len(piece).bit_length()))
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * up[: len(piece)], out=total[1:])
        first, last = starts[at:to] - base, ends[at:to] - base
        out[at:to] = mix((total[last] - total[first]) * down[first])
        at = to
    return out


def bounded_order(text: np.ndarray, least: int) -> np.ndarray:
    """The suffixes of ``text`` (bytes) in the order of their first ``least`` bytes or more."""
    key = np.append(text, np.zeros(8, np.uint8)).astype(np.uint64)
    for width in (1, 2, 4):
        key = (key[:-width] << np.uint64(8 * width)) | key[width:]
    key, depth = key[: len(text)], 8
    while True:
        order = np.argsort(key)
        if depth >= least:
            return order
        ordered = key[order]
        rank = np.zeros(len(text), np.uint64)
        rank[order[1:]] = np.cumsum(ordered[1:] != ordered[:-1])
        key = rank << np.uint64(32)
        key[:-depth] |= rank[depth:]
        depth *= 2


def equal_strings(text: np.ndarray, least: int = LEAST) -> np.ndarray:
    """A class for each place of ``text``, where zeros end the strings: equal for places where the same
    ``least`` bytes start. Places with fewer bytes left before a zero have classes of no meaning.

    All intervals of the Burrows-Wheeler transform are extended backwards by one symbol at a time,
    breadth first. A border between neighbours that appears in a step tells their common prefix, shorter
    ones first; neighbours without one when the length is reached have at least that much in common.
    """
    order = bounded_order(text, least)
    before = text[order - 1]  # the Burrows-Wheeler transform
    source = np.argsort(before, kind="stable")  # the row that, extended backwards, becomes this row
    border = np.zeros(len(text), bool)
    border[0] = True
    border[1:] = np.diff(before[source]) != 0
    open_ = np.flatnonzero(~border)
    above, below = source[open_ - 1], source[open_]
    for _ in range(least - 1):
        interval = np.cumsum(border, dtype=np.int32)
        split = interval[above] != interval[below]
        if not split.any():
            break
        border[open_[split]] = True
        open_, above, below = open_[~split], above[~split], below[~split]
    out = np.empty(len(text), np.int64)
    out[order] = np.cumsum(border) - 1
    return out


def first_holders(names: np.ndarray, hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by name and hash, and in that order: the least document of the fragment's text, and
    whether its name has several texts in several documents."""
    order = np.lexsort((docs, hashes, names))
    name, text, doc = names[order], hashes[order], docs[order]
    new_name = np.ones(len(order), bool)
    new_name[1:] = name[1:] != name[:-1]
    new_text = new_name.copy()
    new_text[1:] |= text[1:] != text[:-1]
    least = doc[np.flatnonzero(new_text)][np.cumsum(new_text) - 1]
    at = np.flatnonzero(new_name)
    mixed = (np.add.reduceat(new_text.astype(np.int64), at) > 1) & (np.minimum.reduceat(doc, at) < np.maximum.reduceat(doc, at))
    return order, least, mixed[np.cumsum(new_name) - 1]


def holders(data: np.ndarray, size: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each place of ``data``, where zeros end the fragments: its document, whether ``LEAST`` bytes
    start there, and the least document of those that hold them."""
    left = np.repeat(np.cumsum(size) - 1, size) - np.arange(size.sum())
    classes, owner, whole = equal_strings(data), np.repeat(docs, size), left >= LEAST
    holder = np.full(len(left), np.iinfo(np.int64).max)
    np.minimum.at(holder, classes[whole], owner[whole])
    return owner, whole, holder[classes]


def hit_ranges(hit: np.ndarray, size: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Rows (document, first byte, end) of the strings that start at the places ``hit``."""
    turns = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
    first, last = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
    begins = np.cumsum(size) - size
    of = np.searchsorted(begins, first, side="right") - 1
    shift = starts[of] - begins[of]
    return np.stack([docs[of], first + shift, last + shift + LEAST - 1])


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts as one, with zeros at their ends, and their sizes with these."""
    data = np.frombuffer(b"\xff".join([*texts, b""]), np.uint8) + np.uint8(1)  # no UTF-8 holds 255
    return data, np.fromiter(map(len, texts), np.int64, len(texts)) + 1


def repeated(names: np.ndarray, docs: np.ndarray, starts: np.ndarray, texts: list[bytes]) -> Iterator[np.ndarray]:
    """Rows (document, first byte, end) of the strings in fragments that an earlier document holds too.

    The fragments ascend by name.
    """
    data, sizes = joined(texts)
    ends, at = np.cumsum(sizes), 0
    while at < len(texts):
        to = min(int(np.searchsorted(ends, ends[at] + BLOCK_BYTES)), len(texts) - 1)
        to = int(np.searchsorted(names, names[to], side="right"))  # no name is torn
        owner, whole, holder = holders(data[ends[at] - sizes[at] : ends[to - 1]], sizes[at:to], docs[at:to])
        yield hit_ranges(whole & (holder < owner), sizes[at:to], docs[at:to], starts[at:to])
        at = to


def runs(places: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The ranges (place, first, end), ascending, with those that touch made one."""
    fresh = np.ones(len(places), bool)
    fresh[1:] = (places[1:] != places[:-1]) | (first[1:] > end[:-1])
    at = np.flatnonzero(fresh)
    return np.stack([places[at], first[at], end[np.append(at[1:], len(places))[: len(at)] - 1]])


def packed(values: np.ndarray) -> bytes:
    data = values.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpacked(column: Iterable[bytes | None], kind: type) -> np.ndarray:
    parts = [pa.decompress(x[8:], int.from_bytes(x[:8], "little"), "zstd", asbytes=True) for x in column if x]
    return np.frombuffer(b"".join(parts), kind)


def batch_fragments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The ``fragments`` of some texts, cut a piece at a time."""
    parts, at = [(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)], 0
    while at < len(offsets) - 1:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PIECE_BYTES, side="right")) - 1)
        name, start, end, gram = fragments(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        parts.append((name, start + offsets[at], end + offsets[at], np.where(gram < 0, -1, gram + offsets[at])))
        at = to
    return tuple(np.concatenate(c) for c in zip(*parts))


def common_names(docs: DataFrame) -> np.ndarray:
    """Names of ``MANY`` fragments or more, ascending, as far as a sample of the documents tells."""

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            name, count = np.unique(batch_fragments(*utf8(batch.column("text")))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(name.view(np.int64)), pa.array(count)], names=["name", "n"])

    sample = docs.where(F.pmod(F.xxhash64("place"), F.lit(SAMPLED)) == 0).select("text")
    counts = sample.mapInArrow(names, "name long, n long").groupBy("name").agg(F.sum("n").alias("n"))
    return np.sort(np.array([r.name for r in counts.where(F.col("n") >= MANY / SAMPLED).collect()], np.int64).view(np.uint64))


def compared(docs: DataFrame) -> DataFrame:
    """``place, first, end, name`` of the byte ranges that need removing (name ``SETTLED``) or a closer look.

    Only hashes of fragments are shuffled. A fragment that stands in an earlier document as a whole goes;
    one needs a closer look if another text of its name goes on alike beside the least gram. What an earlier
    document of the same batch holds is settled there, so that a passage of many documents leaves a batch
    once. Fragments of common names are dealt out by their texts and all get a closer look, so no task has
    all of such a name.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = np.uint64(max(1, -(-total // RANGE_BYTES)))
    common = common_names(docs) if total >= MANY * LEAST else np.zeros(0, np.uint64)
    kinds = {"range": pa.int64()} | dict.fromkeys(("names", "hashes", "left", "right", "docs", "starts", "sizes", "settled"), pa.binary())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = max(1, int(len(batch) * BATCH_BYTES / max(1, batch.nbytes)))
            for at in range(0, len(batch), count):
                rows = list(hashed(batch.slice(at, count)))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds.values())], names=list(kinds))

    def hashed(batch: pa.RecordBatch) -> Iterator[tuple]:
        data, offsets = utf8(batch.column("text"))
        names, starts, ends, at = batch_fragments(data, offsets)
        if not len(names):
            return
        hashes, doc = marks(data, starts, ends), np.searchsorted(offsets, starts, side="right") - 1
        places, within, sizes = batch.column("place").to_numpy()[doc], starts - offsets[doc], ends - starts
        left, right = besides(data, starts, ends, at)
        order, least, _ = first_holders(names, hashes, places)
        again = places[order] > least
        known, order = np.sort(order[again]), np.sort(order[~again])
        yield int(names[0] % ranges), *[None] * 7, packed(runs(places[known], within[known], (within + sizes)[known]).T)
        short = (names // ranges).astype(np.uint32)  # with the range, enough to tell names apart
        ranged = names % ranges
        if len(common):
            nth = np.minimum(np.searchsorted(common, names), len(common) - 1)
            of_many = common[nth] == names
            short[of_many], ranged[of_many] = nth[of_many], hashes[of_many] % ranges
        of = ranged[order].astype(np.int64)
        by_range = np.argsort(of, kind="stable")
        order, of = order[by_range], of[by_range]
        for mine in np.split(order, np.flatnonzero(np.diff(of)) + 1):
            steps = np.diff(places[mine], prepend=0)
            yield int(ranged[mine[0]]), *(packed(x[mine]) for x in (short, hashes, left, right)), packed(steps), packed(within[mine].astype(np.int32)), packed(sizes[mine].astype(np.int32)), None

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        known = unpacked(group["settled"], np.int64).reshape(-1, 3).T
        found = [np.vstack([known, np.full(known.shape[1], SETTLED)])]
        names, hashes = unpacked(group["names"], np.uint32), unpacked(group["hashes"], np.uint64)
        if len(names):
            docs = np.concatenate([np.cumsum(unpacked([x], np.int64)) for x in group["docs"] if x])
            starts, sizes = (unpacked(group[c], np.int32).astype(np.int64) for c in ("starts", "sizes"))
            left, right = (unpacked(group[c], np.uint32) for c in ("left", "right"))
            order, least, mixed = first_holders(names, hashes, docs)
            again = docs[order] > least
            mixed &= ~again
            mixed[mixed] = may_match(*(x[order[mixed]] for x in (names, hashes, docs, left, right)))
            name = names[order].astype(np.int64)
            of_many = name < len(common)
            of = np.where(of_many, SETTLED - 1 - name, name * int(ranges) + int(group["range"].iloc[0]))
            of[again] = SETTLED
            take = again | mixed | of_many
            order = order[take]
            found.append(np.stack([docs[order], starts[order], starts[order] + sizes[order], of[take]]))
        return pd.DataFrame(np.concatenate(found, axis=1).T, columns=["place", "first", "end", "name"])

    fields = ", ".join(f"{name} {'long' if name == 'range' else 'binary'}" for name in kinds)
    return docs.mapInArrow(cut, fields).groupBy("range").applyInPandas(compare, "place long, first long, end long, name long")


def in_pieces(ranges: DataFrame) -> DataFrame:
    """``ranges`` with ``piece``: null, but for names of more than ``BLOCK_BYTES`` the number of one of
    the pieces of about that size that their fragments are dealt to."""
    sizes = ranges.groupBy("name").agg(F.sum(F.col("end") - F.col("first")).alias("size")).where(F.col("size") > BLOCK_BYTES)
    count = F.ceil(F.col("size") / BLOCK_BYTES)
    return ranges.join(stored(sizes, "large_names"), "name", "left").select(
        "place", "first", "end", "name", F.pmod(F.xxhash64("place", "first"), count).alias("piece")
    )


def closer_look(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """``place, first, end`` of what earlier documents hold of the ``ranges`` that share a name.

    It belongs to the query that removes the passages, so that both take ``texts`` from one shuffle.
    """
    dealt = stored(in_pieces(ranges), "dealt")

    def taken(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for place, text, *of in frame.itertuples(index=False):
                data = text.encode()
                rows += [(n, p, place, a, data[a:b]) for a, b, n, p in zip(*(x.tolist() for x in of))]
            yield pd.DataFrame(rows, columns=["name", "piece", "place", "start", "text"])

    def indexed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("name")
        found = repeated(*(group[c].to_numpy() for c in ("name", "place", "start")), group["text"].tolist())
        return pd.DataFrame(np.concatenate(list(found), axis=1).T, columns=["place", "first", "end"])

    def pieces(some: DataFrame) -> DataFrame:
        wanted = some.groupBy("place").agg(F.collect_list(F.struct("first", "end", "name", F.coalesce("piece", F.lit(-1)).alias("piece"))).alias("ranges"))
        held = texts.join(wanted, "place").select("place", "text", "ranges.first", "ranges.end", "ranges.name", "ranges.piece")
        return held.mapInPandas(taken, "name long, piece long, place long, start long, text binary")

    small, large = dealt.where("piece is null"), dealt.where("piece is not null")
    groups = 1 + (small.agg(F.sum(F.col("end") - F.col("first"))).first()[0] or 0) // BLOCK_BYTES
    found = pieces(small).groupBy(F.pmod(F.xxhash64("name"), F.lit(groups))).applyInPandas(indexed, "place long, first long, end long")
    return found if large.isEmpty() else found.union(across_pieces(pieces(large)))


def across_pieces(pieces: DataFrame) -> DataFrame:
    """``place, first, end`` of what earlier documents hold of fragments whose names have several pieces.

    Each piece tells the least document of each of its strings. The least of all pieces comes back to
    those that have a later one. Between pieces, strings are told by name and a hash of 64 bits.
    """

    def searched(group: pd.DataFrame) -> tuple:
        data, size = joined(group["text"].tolist())
        docs = group["place"].to_numpy()
        owner, whole, holder = holders(data, size, docs)
        marked = np.zeros(len(data), np.int64)
        marked[: len(data) - LEAST + 1] = grams(data, LEAST).view(np.int64)
        return size, docs, owner, whole, holder, marked

    def strings(group: pd.DataFrame) -> pd.DataFrame:
        _, _, _, whole, holder, marked = searched(group)
        mark, at = np.unique(marked[whole], return_index=True)
        return pd.DataFrame({"name": group["name"].iloc[0], "piece": group["piece"].iloc[0], "mark": mark, "place": holder[whole][at]})

    def settled(group: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        columns = ["place", "first", "end"]
        if not len(group):
            return pd.DataFrame(columns=columns)
        size, docs, owner, whole, holder, marked = searched(group)
        if len(known):
            known = known.sort_values("mark")
            mark, least = known["mark"].to_numpy(), known["least"].to_numpy()
            at = np.minimum(np.searchsorted(mark, marked), len(mark) - 1)
            holder = np.where(mark[at] == marked, np.minimum(holder, least[at]), holder)
        return pd.DataFrame(hit_ranges(whole & (holder < owner), size, docs, group["start"].to_numpy()).T, columns=columns)

    told = pieces.groupBy("name", "piece").applyInPandas(strings, "name long, piece long, mark long, place long")
    least = F.min("place").over(Window.partitionBy("name", "mark"))
    known = told.withColumn("least", least).where("least < place").select("name", "piece", "mark", "least")
    return pieces.groupBy("name", "piece").cogroup(known.groupBy("name", "piece")).applyInPandas(settled, "place long, first long, end long")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of each document, ``kept`` being the bytes left.

    A byte goes if 50 bytes around it also stand in a document with a smaller doc_id. Rows of one doc_id
    count as one document; a row without doc_id stays whole and takes nothing from others. A null text
    counts as empty.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NOWHERE)).alias("place"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = stored(compared(texts.where(F.col("place") != NOWHERE)), "ranges")
    settled = F.col("name") == SETTLED
    found = ranges.where(settled).drop("name").union(closer_look(texts, ranges.where(~settled)))
    spans = found.groupBy("place").agg(F.sort_array(F.collect_list(F.struct("first", "end"))).alias("spans"))

    def strip(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for place, text, first, end in frame.itertuples(index=False):
                data, kept, at, n_spans = text.encode(), [], 0, 0
                if first is not None:
                    reach = np.maximum.accumulate(end)
                    fresh = np.flatnonzero(np.append(True, first[1:] > reach[:-1]))
                    for a, b in zip(first[fresh].tolist(), reach[np.append(fresh[1:], len(first)) - 1].tolist()):
                        kept.append(data[at:a])
                        at, n_spans = b, n_spans + 1
                kept = b"".join([*kept, data[at:]])
                rows.append((place, len(data), len(data) - len(kept), n_spans, kept))
            yield pd.DataFrame(rows, columns=["place", "n_bytes", "n_removed", "n_spans", "kept"])

    kept = texts.join(spans, "place", "left").select("place", "text", "spans.first", "spans.end")
    kept = kept.mapInPandas(strip, "place long, n_bytes long, n_removed long, n_spans long, kept binary")
    return kept.select(F.when(F.col("place") != NOWHERE, F.col("place")).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all ``documents`` without the passages of earlier ones."""
    return without_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
