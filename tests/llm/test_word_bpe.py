"""Word-piece encoding and decoding against the tokenizers library. All texts are made up."""

from __future__ import annotations

import os
import random
import sys

import pytest
from tokenizers import Tokenizer

from tidemark.llm import word_bpe

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no tokenizers")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def texts() -> list[str | None]:
    draw = random.Random(11)
    mixed = ["".join(draw.choice(["a", "b", "th", "e", " ", "'s", "!", "\n", "<|endoftext|>", "é", "漢", "1", "ing", "\xa0"])
                     for _ in range(draw.randint(0, 60))) for _ in range(500)]
    return [None, "", " \n\t ", "<|endoftext|>", "a<|startoftext|><|endoftext|>b", "<|endof text|>", "ΑΣ ΟΔΟΣ İ ß ẞ",
            "it'S WE'RE don't", "\x1c\x1d a\x85b\xa0c　d", "\x00a", "é ́x", "漢字" * 300, "x" * 3000,
            "the theatre " * 5000, "same text", "same text"] + mixed


def test_every_character(library):
    own = word_bpe.WordBpe(PATH)
    letters = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    every = ["a" + "".join(letters[i:i + 16]) + "b" for i in range(0, 0x30000, 16)] + [f"x {c}B {c}́" for c in letters[:0x3000]]
    expected = library.encode_batch(every, add_special_tokens=False)
    assert [t for t, e, f in zip(every, expected, own.encode(every)) if e.ids != f.tolist()] == []


def test_round_trip(spark, library):
    given = texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(given)], "doc_id long, text string, IDS string").repartition(3)
    found = word_bpe.decode(word_bpe.encode(docs, PATH), PATH)
    assert found.columns == ["doc_id", "text", "ids", "decoded"]
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(given)
    for i, text in enumerate(given):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].ids == ids and rows[i].decoded == library.decode(ids, skip_special_tokens=False)
    assert sorted(word_bpe.encode_and_decode(docs, PATH).collect()) == sorted(rows.values())
    assert word_bpe.encode(docs.limit(0), PATH).count() == 0


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        word_bpe.WordBpe(os.path.join(os.path.dirname(PATH), "byte_bpe_50k.json"))
