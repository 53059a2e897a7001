"""Language of texts, word by word, by a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstar.llm.words import LETTERS, LOWER, mix, utf8
from clickstar.sources.tables import read_table

#: Words of a chain; a longer text is labelled as one chain after another.
CHAIN = 64
#: Labelled chains learned from per language, about.
SAMPLE = 1500
#: Characters of a labelled chain at most, for texts without white space.
CHAIN_CHARS = 100 * CHAIN
#: Share of a text's words that its language must hold, for the text to count as written in it.
LEAST_SCORE = 1 / 3
#: Slots of the hashed features.
SLOTS = 1 << 17
#: UTF-8 bytes of text labelled at a time.
PIECE_BYTES = 1 << 20

FOUND = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])


@dataclass
class Words:
    """Features of the words of some texts: per word the affixes and the word itself (a lexicon entry
    of its own), per byte the n-gram of three that starts there."""

    affixes: np.ndarray  # words x 7 slots
    grams: np.ndarray  # slot of each byte's n-gram
    first: np.ndarray  # byte range of each word's n-grams
    last: np.ndarray
    offsets: np.ndarray  # first word of each text

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, begins = utf8(texts)
        data = np.concatenate([LOWER[data], np.zeros(3, np.uint8)])
        inside = LETTERS[data]
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        cuts = begins[:-1]
        starts[cuts] = inside[cuts]
        ends[cuts[cuts > 0] - 1] = inside[cuts[cuts > 0] - 1]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
        wide = data.astype(np.uint64)
        grams = wide[:-2] | wide[1:-1] << np.uint64(8) | wide[2:] << np.uint64(16)
        size = ends - starts + 1
        led = np.concatenate([np.zeros(2, np.uint64), wide])
        front, back = grams[starts], led[ends] | led[ends + 1] << np.uint64(8) | led[ends + 2] << np.uint64(16)
        total = np.zeros(len(grams) + 1, np.uint64)
        np.cumsum(mix(grams), out=total[1:])
        kinds = []
        for k in (1, 2, 3):
            whole = np.minimum(size, k).astype(np.uint64) * np.uint64(8)
            kinds.append(front & ((np.uint64(1) << whole) - np.uint64(1)))
            kinds.append(back >> (np.uint64(24) - whole))
        kinds.append(mix(total[np.maximum(ends - 1, starts)] - total[starts]) + kinds[-2])
        affixes = np.stack([slot(kind, i + 1) for i, kind in enumerate(kinds)], axis=1)
        return cls(affixes, slot(grams, 0), starts, np.maximum(ends - 1, starts), np.searchsorted(starts, begins))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Summed feature weights: words x languages."""
        total = np.zeros((len(self.grams) + 1, weights.shape[1]))
        np.cumsum(weights[self.grams], axis=0, out=total[1:])
        out = total[self.last] - total[self.first]
        for kind in self.affixes.T:
            out += weights[kind]
        return out


def slot(values: np.ndarray, kind: int) -> np.ndarray:
    return (mix(values ^ np.uint64(kind << 56)) >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)


def chains(offsets: np.ndarray, length: int = CHAIN) -> np.ndarray:
    """Word numbers by chain and place, -1 beyond a chain's end; no chain spans two texts."""
    sizes = np.diff(offsets)
    pieces = -(-sizes // length)
    text = np.repeat(np.arange(len(sizes)), pieces)
    first = offsets[text] + (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
    grid = first[:, None] + np.arange(length)
    return np.where(grid < offsets[text + 1][:, None], grid, -1)


def marginals(scores: np.ndarray, switches: np.ndarray, grid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all chains at once: the probability of each word's languages, and the
    expected number of times that one language follows another."""
    here = np.where(grid[:, :, None] >= 0, scores[grid], 0.0)
    here = np.exp(here - here.max(axis=2, keepdims=True))
    move = np.exp(switches - switches.max())
    forward, backward = np.empty_like(here), np.ones_like(here)
    forward[:, 0] = here[:, 0] / here[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, grid.shape[1]):
        forward[:, t] = forward[:, t - 1] @ move * here[:, t]
        forward[:, t] /= forward[:, t].sum(axis=1, keepdims=True)
    for t in range(grid.shape[1] - 2, -1, -1):
        ahead = (backward[:, t + 1] * here[:, t + 1]) @ move.T
        backward[:, t] = np.where(grid[:, t + 1, None] >= 0, ahead / ahead.sum(axis=1, keepdims=True), 1.0)
    both = forward * backward
    both /= both.sum(axis=2, keepdims=True)
    pairs = np.zeros_like(move)
    for t in range(1, grid.shape[1]):  # one place of all chains at a time
        inside = grid[:, t] >= 0
        ahead = (here[:, t] * backward[:, t])[inside]
        behind = forward[inside, t - 1]
        pairs += (behind / ((behind @ move) * ahead).sum(axis=1, keepdims=True)).T @ ahead * move
    out = np.empty_like(scores)
    out[grid[grid >= 0]] = both[grid >= 0]
    return out, pairs


@dataclass
class Tagger:
    """A trained chain: languages, feature weights and the weights of switching between languages."""

    languages: list[str]
    weights: np.ndarray
    switches: np.ndarray

    @classmethod
    def fit(cls, texts: list[str], labels: list[str], passes: int = 6, batch: int = 256, rate: float = 0.3, seed: int = 7) -> Tagger:
        """Maximise the chains' likelihood by adaptive gradient steps. Every other chain is made of two
        texts, so that switches between languages are learned too."""
        languages = sorted(set(labels))
        k, rng = len(languages), np.random.default_rng(seed)
        weights, switches = np.zeros((SLOTS, k), np.float32), np.zeros((k, k))
        seen, seen_switch = np.full((SLOTS, k), 1e-3, np.float32), np.full((k, k), 1e-3)
        number = np.array([languages.index(label) for label in labels])
        for _ in range(passes):
            for rows in np.array_split(rng.permutation(len(texts)), -(-len(texts) // batch)):
                words = Words.of(pa.array([texts[i] for i in rows]))
                truth = np.repeat(number[rows], np.diff(words.offsets))
                joined = np.unique(np.concatenate([words.offsets[:-1][np.arange(len(rows)) % 2 == 0], words.offsets[-1:]]))
                grid = chains(joined, 2 * CHAIN)
                belief, pairs = marginals(words.scores(weights), switches, grid)
                error = -belief
                error[np.arange(len(truth)), truth] += 1
                span = np.zeros((len(words.grams) + 1, k))
                np.add.at(span, words.first, error)
                np.subtract.at(span, words.last, error)
                by_gram = np.cumsum(span, axis=0)[:-1]
                step = np.stack([
                    np.bincount(words.grams, by_gram[:, j], SLOTS)
                    + np.bincount(words.affixes.ravel(), np.repeat(error[:, j], words.affixes.shape[1]), SLOTS)
                    for j in range(k)
                ], axis=1)
                seen += step**2
                weights += rate * step / np.sqrt(seen)
                follows = (grid[:, 1:] >= 0) & (grid[:, :-1] >= 0)
                counted = np.zeros((k, k))
                np.add.at(counted, (truth[grid[:, :-1][follows]], truth[grid[:, 1:][follows]]), 1)
                seen_switch += (counted - pairs) ** 2
                switches += rate * (counted - pairs) / np.sqrt(seen_switch)
        return cls(languages, weights, switches)

    def word_languages(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities of every word, and the word offsets of the texts."""
        words = Words.of(texts)
        if not words.offsets[-1]:
            return np.zeros((0, len(self.languages))), words.offsets
        return marginals(words.scores(self.weights), self.switches, chains(words.offsets))[0], words.offsets

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(language number, share of the words' probability) of each text; -1 without words."""
        belief, offsets = self.word_languages(texts)
        total = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(belief, axis=0)])
        share = (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)[:, None]
        return np.where(np.diff(offsets) > 0, share.argmax(axis=1), -1), np.clip(share.max(axis=1), 0, 1)


def training_part(doc_id: Column) -> Column:
    """True for the four fifths of the documents that may be learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 != 0, F.lit(False))


def fit_tagger(docs: DataFrame, sample: int = SAMPLE) -> Tagger:
    """Learn from about ``sample`` chains per language: a run of words from anywhere in a text.

    The sample is drawn by hash of doc_id, so it is the same each time. It is all that reaches the driver.
    Every language with a label is learned; the model takes half a megabyte for each.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & training_part(F.col("doc_id")))
    counts = labelled.groupBy("lang").count().orderBy("lang").collect()
    if not counts:
        return Tagger([], np.zeros((SLOTS, 0)), np.zeros((0, 0)))
    share = F.create_map(*(F.lit(x) for row in counts for x in (row["lang"], sample / row["count"])))
    drawn = F.pmod(F.xxhash64(F.lit("draw"), "doc_id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    words = F.split("text", r"\s+")
    start = F.pmod(F.xxhash64(F.lit("start"), "doc_id"), F.greatest(F.size("words") - CHAIN, F.lit(1))).cast("int") + 1
    rows = (
        labelled.where(drawn < share[F.col("lang")]).select("lang", "doc_id", words.alias("words"))
        .select("doc_id", "lang", F.substring(F.array_join(F.slice("words", start, F.lit(CHAIN)), " "), 1, CHAIN_CHARS).alias("piece"))
        .collect()
    )
    rows.sort(key=lambda row: (row.doc_id, row.lang, row.piece))
    return Tagger.fit([row.piece for row in rows], [row.lang for row in rows])


def with_language(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``docs`` as a column ``document`` beside ``found``: the language of most of the text's words and
    its share of their probability. Null texts and texts without a letter get ``und`` and 0."""
    sent = docs.sparkSession.sparkContext.broadcast(tagger)
    packed = docs.select(F.struct("*").alias("document"), F.lit(None).cast(FOUND).alias("found"))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*sent.value.languages, "und"], pa.string())
        for batch in batches:
            rows = max(1, int(len(batch) * PIECE_BYTES / max(1, batch.column("document").nbytes)))
            for at in range(0, len(batch), rows):
                part = batch.slice(at, rows)
                texts = pc.struct_field(part.column("document"), "text")
                lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                best, score = sent.value.predict(texts) if len(names) > 1 else (np.full(len(part), -1), np.zeros(len(part)))
                best = np.where(lettered, best, -1)
                lang = names.take(pa.array(np.where(best < 0, len(names) - 1, best)))
                found = pa.StructArray.from_arrays([lang, pa.array(np.where(best < 0, 0.0, score))], fields=list(part.schema.field("found").type))
                yield part.set_column(1, "found", found)

    return packed.mapInArrow(label, packed.schema)


def in_known_language(docs: DataFrame, sample: int = SAMPLE, least: float = LEAST_SCORE) -> DataFrame:
    """The documents whose language can be told, as they are. Texts without a letter go, and those in which no
    language has a score of ``least``, such as codes and word lists of many languages. Where no label is there
    to learn from, all texts with a letter stay."""
    tagger = fit_tagger(docs, sample)
    if not tagger.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return with_language(docs, tagger).where((F.col("found.lang") != "und") & (F.col("found.score") >= least)).select("document.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of all ``documents``, learned from four fifths of those with a known one."""
    docs = read_table(spark, folder, "documents")
    found = with_language(docs.select("doc_id", "text"), fit_tagger(docs))
    return found.select(
        "document.doc_id",
        (~training_part(F.col("document.doc_id"))).alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
    )
