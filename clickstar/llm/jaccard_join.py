"""N-gram Jaccard self-join of documents, complete up to chance, as connected groups."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm.components import components
from clickstar.llm.storage import stored
from clickstar.llm.words import SPACED, hashed_words, mix
from clickstar.sources.tables import read_table, small_side

#: Documents and shingles per tile, about.
TILE_DOCS, TILE_SHINGLES = 4096, 1 << 20
#: Least bits of a set's bitmap; a large set has twice as many as members, or more.
BITS = 1024
#: Documents and bytes handled at a time; 12 bits number the documents of a piece.
PIECE_DOCS, PIECE_BYTES = 1 << 12, 8 << 20
#: Classes of a set that are looked at, and how many of them it must show. Hashing spreads the
#: differences of a matching pair over as many classes as there are at most, so that all of 48 are
#: hit with a chance of (1 - 1/e)**48, under one in a billion; sets of fewer classes show enough to be sure.
MOST_CLASSES, MOST_SHOWN = 64, 48


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-word shingles of each text as sorted 52-bit hashes, one text after the other, and
    the offsets of the texts. A text of fewer words has one shingle, the whole of it."""
    words, offsets = hashed_words(texts, SPACED)
    counts = np.diff(offsets)
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    start = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + offsets[owner]
    shingle = np.full(len(start), n, np.uint64)
    for k in range(n):
        inside = start + k < offsets[owner + 1]
        step = mix(words[np.minimum(start + k, len(words) - 1)] + np.uint64(k)) if len(words) else shingle
        shingle = np.where(inside, (shingle ^ step) * np.uint64(0x100000001B3), shingle)
    keys = np.sort((owner.astype(np.uint64) << np.uint64(52)) | (mix(shingle) >> np.uint64(12)))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    bounds = np.searchsorted(keys, np.arange(len(sizes) + 1, dtype=np.uint64) << np.uint64(52))
    return keys & np.uint64((1 << 52) - 1), bounds


def pieces(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    rows = min(PIECE_DOCS, max(1, int(len(batch) * PIECE_BYTES / max(1, batch.column(column).nbytes))))
    for at in range(0, len(batch), rows):
        yield batch.slice(at, rows)


@lru_cache(maxsize=4)
def size_bands(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower ends of size bands that grow by two fifths, into how many classes the sets of a band are
    split, and how many of the classes a set must show.

    Two sets of the band (or one from below) with enough overlap differ in fewer shingles than they
    show classes, so they agree in one of these at least. There are some classes to spare, so that
    sparse ones needn't be shown.
    """
    ends = [1]
    while ends[-1] < 1 << 40:
        ends.append(max(ends[-1] + 1, ends[-1] * 7 // 5))
    ends = np.array(ends, dtype=np.int64)
    shown = 2 * (ends[1:] - 1) * (100 - percent) // (100 + percent) + 1
    return ends[:-1], shown + shown * 3 // 20, shown


def signatures(sets: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A key for each whole set, and signatures of its classes with the document each belongs to.

    A set shows its classes of three members or more; if these are too few, those that aren't empty;
    if these are too few as well, all. Of two sets, the one that shows more kinds shows whatever the
    other does where they agree.
    """
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    scrambled = mix(sets + np.uint64(1))
    low, high = (scrambled & np.uint64(0xFFFFFFFF)).astype(float), (scrambled >> np.uint64(32)).astype(float)

    def summed(place: np.ndarray, of: np.ndarray | slice, length: int) -> np.ndarray:  # exact below 2**21 members
        one, two = (np.bincount(place, weights=half[of], minlength=length).astype(np.uint64) for half in (low, high))
        return mix(one + two * np.uint64(0x9E3779B97F4A7C15))

    keys = mix(summed(owner, slice(None), len(sizes)) + sizes.astype(np.uint64))
    ends, classes, shown = size_bands(percent)
    band = np.searchsorted(ends, np.maximum(sizes, 1), side="right") - 1
    found, owners = [], []
    for above in range(3):  # sets also meet those of the bands above that they can match
        home = band + above
        fits = (sizes > 0) & (100 * sizes >= percent * ends[home])
        split = np.where(fits, np.minimum(classes[home], MOST_CLASSES), 0)
        first = np.cumsum(split) - split
        kind = (sets % classes[home][owner].astype(np.uint64)).astype(np.int64)
        of = np.flatnonzero(kind < split[owner])
        place = first[owner[of]] + kind[of]
        total = summed(place, of, int(split.sum()))
        doc = np.repeat(np.arange(len(sizes)), split)
        nth = np.arange(len(doc)) - first[doc]
        members = np.bincount(place, minlength=len(doc))
        enough = [np.bincount(doc[members >= least], minlength=len(sizes)) >= np.minimum(shown[home], MOST_SHOWN) for least in (3, 1)]
        show = members >= np.where(enough[0], 3, np.where(enough[1], 1, 0))[doc]
        found.append(mix(total ^ mix((home[doc] * (1 << 40) + nth).astype(np.uint64)))[show])
        owners.append(doc[show])
    return keys, np.concatenate(found), np.concatenate(owners)


def fingerprinted(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``doc_id, text_key, n_shingles, node, bits, signatures`` of each document; ``node`` is the key of its
    set, null when it has no words, and ``bits`` its bitmap."""
    schema = "doc_id long, text_key long, n_shingles long, node long, bits binary, signatures array<long>"

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text"):
                sets, bounds = shingle_sets(batch.column("text"), n)
                keys, found, owner = signatures(sets, bounds, percent)
                order = np.argsort(owner, kind="stable")
                sizes = np.diff(bounds)
                offsets = np.searchsorted(owner[order], np.arange(len(batch) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    pa.array(sizes),
                    pa.array(keys.view(np.int64), mask=sizes == 0),
                    pa.array([bitmap(sets[a:b]) for a, b in zip(bounds, bounds[1:])], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(found[order].view(np.int64))),
                ], names=["doc_id", "text_key", "n_shingles", "node", "bits", "signatures"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(sign, schema)


def bitmap(members: np.ndarray) -> bytes:
    """The parity of a set's members per hashed place. Two bitmaps differ in at most as many bits as
    their sets do in members."""
    width = max(BITS, 1 << (2 * len(members) - 1).bit_length()) if len(members) else BITS
    return np.packbits((np.bincount((members & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1).astype(np.uint8)).tobytes()


def aligned(bits: list[bytes]) -> np.ndarray:
    """Bitmaps as rows of the least width among them; the halves of a wider one are laid over each other."""
    width = min(map(len, bits))
    rows = np.empty((len(bits), width // 8), np.uint64)
    for i, row in enumerate(bits):
        rows[i] = np.bitwise_xor.reduce(np.frombuffer(row, np.uint64).reshape(-1, width // 8), axis=0)
    return rows


def tile_links(nodes: np.ndarray, side: np.ndarray, sizes: np.ndarray, bits: np.ndarray, percent: int,
               sets: list[np.ndarray] | None = None) -> list[tuple[int, int]]:
    """Links that connect the sets of a pair of tiles as all their links would.

    ``side`` is 0 for sets of the first tile, 1 for the second; equal tiles are all 0. Pairs that
    links found so far connect aren't compared again. Without ``sets``, all pairs are linked that may match by
    their sizes and bitmaps.
    """
    group, crossing, links = np.arange(len(nodes)), side.any(), []
    for i in range(len(nodes)):
        later = np.flatnonzero(group[i + 1 :] != group[i]) + i + 1
        if crossing:
            later = later[side[later] != side[i]]
        apart = np.bitwise_count(bits[later] ^ bits[i]).sum(axis=1, dtype=np.int64)
        both = sizes[later] + sizes[i]
        # overlap is at most (both - apart) / 2, and union is what is left of both; nor is it more than the smaller set
        fits = 100 * np.minimum(sizes[later], sizes[i]) >= percent * np.maximum(sizes[later], sizes[i])
        likely = later[fits & (100 * (both - apart) >= percent * (both + apart))]
        while len(likely):
            j, likely = likely[0], likely[1:]
            if sets is not None:
                a, b = sets[i], sets[j]
                place = np.searchsorted(a, b)
                shared = int((a[np.minimum(place, len(a) - 1)] == b).sum())
                if 100 * shared < percent * (len(a) + len(b) - shared):
                    continue
            links.append((int(nodes[i]), int(nodes[j])))
            group[group == group[j]] = group[i]
            likely = likely[group[likely] != group[i]]
    return links


def likely_links(signed: DataFrame, percent: int, most: int = TILE_DOCS) -> DataFrame:
    """``a, b``: links that connect all different sets that agree in a signature and may match by their bitmaps.

    Sets that share boilerplate agree in some signature too, and chains of them grow with the table until they span
    much of it. So sets are compared only within a pool, those of one signature, and pools of the same
    sets count once. A pool of more than ``most`` sets is split, each pair of its parts being a task of its own.
    """
    shown = signed.select("node", F.explode("signatures").alias("signature")).repartition("signature")
    total = F.try_sum(F.shiftrightunsigned(F.xxhash64("node"), 24))
    pools = shown.groupBy("signature").agg(F.min("node").alias("least"), F.max("node").alias("most"), total.alias("total")).where("least != most")
    pools = shown.join(pools, "signature").select("node", F.xxhash64("least", "most", "total").alias("pool")).distinct()
    pools = stored(pools, "pools")
    parts = pools.groupBy("pool").agg(F.ceil(F.count("*") / most).cast("int").alias("parts"))
    known = signed.where("node is not null").groupBy("node").agg(F.first("n_shingles").alias("size"), F.first("bits").alias("bits"))
    part, other = F.pmod("node", "parts"), F.col("other")
    pairs = pools.join(parts, "pool").select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")).select(
        F.xxhash64("pool", F.least(part, other), F.greatest(part, other)).alias("pair"), (part > other).cast("int").alias("side"), "node"
    ).join(known, "node").select("pair", "side", "node", "size", "bits")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for table in grouped(batches, "pair"):
            node, side, size = (table.column(c).to_numpy() for c in ("node", "side", "size"))
            found += tile_links(node, side, size, aligned(table.column("bits").to_pylist()), percent)
            if len(found) >= 1 << 16:
                yield linked(found)
                found = []
        if found:
            yield linked(found)

    return pairs.repartition("pair").sortWithinPartitions("pair").mapInArrow(link, "a long, b long")


def linked(found: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*found)
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def near_links(docs: DataFrame, signed: DataFrame, n: int, percent: int,
               tile: tuple[int, int] = (TILE_DOCS, TILE_SHINGLES)) -> DataFrame:
    """``a, b``: links between different sets, enough to connect all that are linked.

    Sets that likely links connect are gathered in clusters; every link lies within one. A large cluster's
    sets are dealt by size band into tiles of about ``tile`` (sets, shingles), and each pair of tiles whose sizes can
    match is a task of its own, however large the cluster. One that fits a tile isn't split.
    """
    clusters = components(likely_links(signed, percent))
    ends = size_bands(percent)[0]
    band = F.size(F.filter(F.array(*(F.lit(int(e)) for e in ends)), lambda e: e <= F.col("n_shingles"))) - 1
    members = stored(
        signed.where("node is not null").groupBy("node")
        .agg(F.min(F.struct("text_key", "doc_id")).alias("of"), F.max("n_shingles").alias("n_shingles"))
        .join(clusters, "node")
        .select("node", "component", "of.*", "n_shingles", band.alias("band")),
        "members",
    )
    tiled = F.greatest(F.count("*") / tile[0], F.sum("n_shingles") / tile[1])
    small = members.groupBy("component").agg(tiled.alias("tiles")).where("tiles <= 1").select("component", F.lit(0).alias("one_band"))
    members = stored(members.join(small, "component", "left").withColumn("band", F.coalesce("one_band", "band")).drop("one_band"), "banded")
    counts = members.groupBy("component", "band").agg(F.ceil(tiled).cast("int").alias("slices"))
    tiles = counts.select("component", "band", "slices", F.explode(F.sequence(F.lit(1), "slices")).alias("slice"))
    one, two = tiles.alias("one"), tiles.alias("two")
    least = F.array(*(F.lit(int(e)) for e in ends))
    pairs = one.join(two, "component").where(
        ((F.col("one.band") < F.col("two.band")) | ((F.col("one.band") == F.col("two.band")) & (F.col("one.slice") <= F.col("two.slice"))))
        & (100 * (F.get(least, F.col("one.band") + 1) - 1) >= percent * F.get(least, F.col("two.band")))
    ).select(
        "component",
        F.xxhash64("component", "one.band", "one.slice", "two.band", "two.slice").alias("pair"),
        F.array_distinct(F.array(
            F.struct(F.col("one.band").alias("band"), F.col("one.slice").alias("slice"), F.lit(0).alias("side")),
            F.struct(F.col("two.band").alias("band"), F.col("two.slice").alias("slice"),
                     F.when((F.col("one.band") == F.col("two.band")) & (F.col("one.slice") == F.col("two.slice")), 0).otherwise(1).alias("side")),
        )).alias("sides"),
    ).select("component", "pair", F.explode("sides").alias("of")).select("component", "pair", "of.*")
    placed = members.join(counts, ["component", "band"]).withColumn("slice", (F.pmod("node", F.col("slices")) + 1).cast("int"))
    wanted = placed.join(pairs, ["component", "band", "slice"]).groupBy("doc_id", "text_key", "node").agg(
        F.collect_list(F.struct("pair", "side")).alias("pairs")
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key"), "text")
    texts = texts.join(small_side(stored(wanted, "wanted")), F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")))

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text"):
                sets, bounds = shingle_sets(batch.column("text"), n)
                packed = pa.array([sets[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("pairs"), packed], names=["node", "pairs", "members"])

    sets = texts.select("node", "pairs", "text").mapInArrow(
        read_sets, "node long, pairs array<struct<pair:long,side:int>>, members binary"
    ).select("node", "members", F.explode("pairs").alias("of")).select("of.pair", "of.side", "node", "members")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches, "pair"):
            nodes, at = np.unique(table.column("node").to_numpy(), return_index=True)
            members = table.column("members")
            sets = [np.frombuffer(members[int(i)].as_py(), np.uint64) for i in at]
            found = tile_links(nodes, table.column("side").to_numpy()[at], np.array([len(s) for s in sets]),
                               aligned([bitmap(s) for s in sets]), percent, sets)
            if found:
                yield linked(found)

    return sets.repartition("pair").sortWithinPartitions("pair").mapInArrow(link, "a long, b long")


def grouped(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of ``key`` from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and len(keys) and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(np.r_[0, cuts], np.r_[cuts, len(keys)]):
            if a:
                yield pa.Table.from_batches(held)
                held = []
            if b > a:
                held.append(batch.slice(int(a), int(b - a)))
    if held:
        yield pa.Table.from_batches(held)


def near_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id`` of each document.

    Two documents are linked when their sets of distinct n-word shingles have at least ``percent``
    hundredths of their union in common; ``component_id`` is the least doc_id that links lead to.
    Sets are compared exactly; the chance to miss a link is under one in a billion. A document without words is linked with nothing; a null doc_id is no least one.
    Sets are told apart by 64-bit keys.
    """
    signed = stored(fingerprinted(docs, n, percent), "signatures")
    groups = components(near_links(docs, signed, n, percent))
    # Copies are made one row before any join, and the least ids are a table of their own, so that Spark can
    # split a set or group of very many documents.
    nodes = signed.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("own"))
    labelled = stored(nodes.join(groups, "node", "left").select("node", "own", F.coalesce("component", "node").alias("label")), "labelled")
    least = stored(labelled.groupBy("label").agg(F.min("own").alias("component_id")), "least")
    known = labelled.join(least, "label").select("node", "component_id")
    return signed.join(known, "node", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def without_near_copies(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One document of each near-duplicate group, the one with the least doc_id; columns as they are.

    Of rows that repeat a doc_id and its text, one stays. Documents without words stay.
    """
    kept = near_groups(docs, n, percent).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = kept.select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key")).distinct()
    # Plain equality on the same columns lets one shuffle of the texts serve the join and the removal of copies.
    keys = lambda doc_id, key: [F.coalesce(doc_id, F.lit(0)).alias("id"), doc_id.isNull().alias("no_id"), key.alias("key")]
    packed = docs.select(F.struct("*").alias("document"), *keys(F.col("doc_id").cast("long"), F.xxhash64("text")))
    joined = packed.join(kept.select(*keys(F.col("kept_id"), F.col("kept_key"))), ["id", "no_id", "key"])
    return joined.dropDuplicates(["id", "no_id", "key"]).select("document.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all ``documents`` that share nine tenths of their three-word shingles."""
    docs = read_table(spark, folder, "documents")
    return near_groups(docs, n=3, percent=90).select("doc_id", "n_shingles", "component_id")
