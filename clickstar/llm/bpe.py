"""Byte-pair encoding and decoding of whole texts by dynamic programming over prefixes.

Merging pairs in order of rank gives every prefix of a word one encoding, and that of a longer prefix
ends in a single token behind the encoding of what precedes it. So one pass over a word is enough: an
automaton reports the tokens that end at each letter, the one that is compatible with the last token of
the prefix before it is stored, and the ids come from following these tokens back from the end.

Texts pass through their tasks without a shuffle. Tokens are stored as little-endian unsigned
32-bit integers, the form that training jobs read.
"""

from __future__ import annotations

import json
import math
import os
import re
import string
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickstar.sources.tables import read_table

#: Bytes of a text split into words at a time; only a longer word makes a piece longer.
PIECE = 1 << 20
#: Bytes of rows worked on at a time.
PIECE_BYTES = 4 << 20
#: Words and token pairs remembered in a Python process, and the longest word remembered.
REMEMBERED, REMEMBERED_BYTES = 1 << 18, 64
#: Added to the last letter of a word where the vocabulary marks word ends.
LAST = 0x10000
_SPACE = re.compile(rb"[ \t-\r]")


class Bpe:
    """The pair merges of a ``tokenizer.json`` with a byte-level alphabet."""

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        if model["type"] != "BPE" or model.get("dropout") or model.get("continuing_subword_prefix") or model.get("ignore_merges"):
            raise ValueError("only plain byte-pair encodings are supported")
        self.rules = Tokenizer.from_str(definition)
        special = {t.content: i for i, t in self.rules.get_added_tokens_decoder().items()}
        self.special = {content.encode(): array("I", [i]).tobytes() for content, i in special.items()}
        self.cuts = re.compile(b"(" + b"|".join(re.escape(c) for c in sorted(self.special, key=len, reverse=True)) + b")") if special else None
        self.names = {i: token for token, i in self.rules.get_vocab(with_added_tokens=True).items()}
        # Where blanks only part words, they can be cut off before the rules see a word.
        self.spaced = [w for w, _ in self.rules.pre_tokenizer.pre_tokenize_str("a b")] == ["a", "b"]
        letters = string.ascii_letters
        #: Whether a run of ASCII letters is one word and only loses its capitals; such runs need no rules.
        self.lowers = self.spaced and self._parted(letters) == [letters.lower()]
        self.ends = model.get("end_of_word_suffix") or ""
        self._learn(model["vocab"], [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]])
        self.words = _Remembered(self._chunk)

    def _learn(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]) -> None:
        letters = {c: c for c in vocabulary if len(c) == 1}
        if self.ends:
            letters |= {c + self.ends: chr(ord(c) + LAST) for c in letters if c + self.ends in vocabulary}
        text = {vocabulary[name]: letter for name, letter in letters.items()}
        self.merged: dict[tuple[int, int], int] = {}  # rank of a pair
        #: For a token, what stands at its first and at its last letter as it is built, each with the rank at which it is merged away.
        self.left = {t: [(t, math.inf)] for t in text}
        self.right = dict(self.left)
        usable = set(text)
        for rank, (a, b) in enumerate(merges):
            x, y, whole = vocabulary[a], vocabulary[b], vocabulary[a + b]
            self.merged[x, y] = rank
            if whole in text:
                raise ValueError(f"two merges make {a + b!r}")
            text[whole] = text[x] + text[y]
            self.left[whole] = self.left[x][:-1] + [(x, rank), (whole, math.inf)]
            self.right[whole] = self.right[y][:-1] + [(y, rank), (whole, math.inf)]
            if x in usable and y in usable and self._first_merge(x, y) == (x, y):
                usable.add(whole)
        self.automaton = ahocorasick.Automaton()
        self.letters = {letter: token for token, letter in text.items() if len(letter) == 1}
        for token in usable:  # others are never made, as another merge comes first
            if len(text[token]) > 1:
                self.automaton.add_word(text[token], (token, len(text[token])))
        self.automaton.make_automaton()
        self.fits = _Remembered(lambda pair: self._first_merge(*pair) is None)

    def _first_merge(self, a: int, b: int) -> tuple[int, int] | None:
        """The first merge across the border of neighbours ``a`` and ``b``, if any.

        Both are built from their letters in order of rank. At each moment the parts that touch the
        border are known; they merge if their pair ranks before the merges that take either away. Of
        equal pairs the left one merges first.
        """
        lefts, rights = self.right[a], self.left[b]
        i = j = 0
        while True:
            (x, x_goes), (y, y_goes) = lefts[i], rights[j]
            rank = self.merged.get((x, y))
            if rank is not None and rank < x_goes and rank <= y_goes:
                return x, y
            if x_goes == y_goes == math.inf:
                return None
            if x_goes <= y_goes:
                i += 1
            else:
                j += 1

    def word(self, word: str) -> array:
        """Ids of one word in the byte-level alphabet."""
        if self.ends:
            word = word[:-1] + chr(ord(word[-1]) + LAST)
        tokens, sizes = [self.letters[c] for c in word], [1] * len(word)  # where no longer token fits, the letter does
        for end, (token, size) in self.automaton.iter(word):
            if sizes[end] == 1 and (size > end or self.fits[tokens[end - size], token]):
                tokens[end], sizes[end] = token, size
        ids, at = array("I"), len(word) - 1
        while at >= 0:
            ids.append(tokens[at])
            at -= sizes[at]
        ids.reverse()
        return ids

    def _parted(self, text: str) -> list[str]:
        """The words of a text by the file's own rules, in the byte-level alphabet."""
        text = self.rules.normalizer.normalize_str(text) if self.rules.normalizer else text
        return [word for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(text)]

    def _chunk(self, chunk: bytes) -> bytes:
        if self.lowers and chunk.isalpha():
            return self.word(chunk.lower().decode()).tobytes()
        out = []
        for part in self.cuts.split(chunk) if self.cuts else [chunk]:
            if part in self.special:
                out.append(self.special[part])
            elif part:
                out += [self.word(w).tobytes() for w in self._parted(part.decode())]
        return b"".join(out)

    def encode(self, text: bytes) -> bytes:
        """Ids of a UTF-8 text as little-endian unsigned 32-bit integers."""
        if not self.spaced:
            return self._chunk(text)
        return b"".join(b"".join(map(self.words.__getitem__, piece.split())) for piece in pieces(text))

    def decode(self, ids: bytes) -> str:
        """The text of such ids, special tokens included; unknown ids give nothing."""
        names = [self.names[i] for i in memoryview(ids).cast("I") if i in self.names]
        return self.rules.decoder.decode(names) if self.rules.decoder else " ".join(names)


class _Remembered(dict):
    """Results of a function, forgotten together when they become many."""

    def __init__(self, function):
        self.function = function

    def __missing__(self, key):
        value = self.function(key)
        if len(key) <= REMEMBERED_BYTES:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = value
        return value


def pieces(text: bytes) -> Iterator[bytes]:
    """A text in pieces of about ``PIECE`` bytes that end at white space."""
    at = 0
    while at < len(text):
        cut = _SPACE.search(text, at + PIECE)
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end


@lru_cache(maxsize=2)
def _built(definition: str) -> Bpe:
    return Bpe(definition)


def _beside(docs: DataFrame, tokenizer: str, columns: dict[str, str], work: Callable[[Bpe, pa.StructArray], list[pa.Array]]) -> DataFrame:
    """``docs`` as a column ``document`` beside new ``columns``, worked out from a few MB of rows at a time."""
    with open(tokenizer, encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())  # a few MB, whatever the data
    packed = docs.select(F.struct("*").alias("document"), *(F.lit(None).cast(kind).alias(name) for name, kind in columns.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _built(sent.value)
        for batch in batches:
            rows = max(1, int(len(batch) * PIECE_BYTES / max(1, batch.nbytes)))
            for at in range(0, len(batch), rows):
                part = batch.slice(at, rows)
                yield pa.RecordBatch.from_arrays([part.column(0), *work(bpe, part.column(0))], schema=part.schema)

    return packed.mapInArrow(run, packed.schema)


def tokenized(docs: DataFrame, tokenizer: str, decode: bool = False) -> DataFrame:
    """``docs`` as a column ``document`` beside ``tokens``, the ids of ``text`` as binary.

    With ``decode`` there is also ``decoded``, the text that these ids give. Null counts as an empty text,
    which has no tokens. Special tokens written in a text count as such. ``tokenizer`` is the path of a
    ``tokenizer.json`` that the driver can open.
    """

    def work(bpe: Bpe, document: pa.StructArray) -> list[pa.Array]:
        tokens = [bpe.encode((t.as_py() or "").encode()) for t in pc.struct_field(document, "text")]
        return [pa.array(tokens, pa.binary())] + ([pa.array(map(bpe.decode, tokens), pa.string())] if decode else [])

    return _beside(docs, tokenizer, {"tokens": "binary"} | ({"decoded": "string"} if decode else {}), work)


def detokenized(rows: DataFrame, tokenizer: str) -> DataFrame:
    """``rows`` as a column ``document`` beside ``decoded``, the text of their ``tokens``; null gives an empty text."""
    return _beside(rows, tokenizer, {"decoded": "string"}, lambda bpe, row: [
        pa.array([bpe.decode(t.as_py() or b"") for t in pc.struct_field(row, "tokens")], pa.string())
    ])


def tokenized_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of the tokens of all ``documents`` and of the texts decoded from them.

    ``tokenizer`` defaults to the word-level file in the folder that TOKENIZER_DIR names.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return tokenized(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), decode=True).select(
        "document.doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
