import os
import random
from array import array

import pytest
from tokenizers import Tokenizer

from clickstar.llm import bpe

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
#: Made-up texts: special tokens inside words, odd blanks, accents in both forms, final sigmas, control characters.
ODD = [
    "", " ", "a", "Hello WORLD's don't I'LL", "x<|endoftext|>y <|startoftext|><|endoftext|> <|endoftext", "aaaaaaaaaaaaa" * 30, "ΣΊΣΥΦΟΣ ΣΑΣ İstanbul",
    "café café ́x 가", "a\x1cb\x1fc\x85d\xa0e f　g", "tab\tline\r\n\x0b\x0c end ", "漢字🙂👩‍👩‍👧 ½ ² ٣", "\x00\x01�", "</w> a</w>b",
    "qwertzuiop" * 4000, "0123456789" * 50, "!?!?...---===" * 40,
]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", FILES)
def test_ids_and_texts_equal_those_of_the_tokenizers_library(name):
    with open(tokenizer(name), encoding="utf-8") as file:
        ours = bpe.Bpe(file.read())
    theirs = Tokenizer.from_file(tokenizer(name))
    rng = random.Random(5)
    vocabulary = [t.replace("</w>", "") for t in theirs.get_vocab()]
    texts = ODD + ["".join(rng.choices("aeinrst h'", k=60)) for _ in range(2000)] + ["".join(rng.choices(vocabulary, k=9)) for _ in range(3000)]
    texts += ["".join(chr(c) for c in range(a, a + 64) if not 0xD800 <= c < 0xE000) for a in range(0, 0x20000, 64)]
    for text, wanted in zip(texts, theirs.encode_batch(texts, add_special_tokens=False)):
        ids = ours.encode(text.encode())
        assert array("I", ids).tolist() == wanted.ids, text[:80]
        assert ours.decode(ids) == theirs.decode(wanted.ids, skip_special_tokens=False), text[:80]


def test_long_texts_are_cut_at_white_space(monkeypatch):
    monkeypatch.setattr(bpe, "PIECE", 7)
    text = "one  two\tthree " * 20 + "x" * 50
    assert b"".join(bpe.pieces(text.encode())) == text.encode()
    assert all(p[:1].isspace() for p in list(bpe.pieces(text.encode()))[1:])


def test_odd_rows(spark, odd_docs):
    theirs = Tokenizer.from_file(tokenizer(FILES[0]))
    out = bpe.tokenized(odd_docs, tokenizer(FILES[0]), decode=True)
    assert out.select("document.*").columns == odd_docs.columns
    assert out.count() == odd_docs.count()
    for row in out.collect():
        wanted = theirs.encode(row.document.text or "", add_special_tokens=False).ids
        assert array("I", bytes(row.tokens)).tolist() == wanted
        assert row.decoded == theirs.decode(wanted, skip_special_tokens=False)
    again = bpe.detokenized(out.select("tokens", "decoded"), tokenizer(FILES[0]))
    assert again.where("decoded != document.decoded").count() == 0
    assert bpe.tokenized(odd_docs.limit(0), tokenizer(FILES[0])).count() == 0
