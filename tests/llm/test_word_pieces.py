"""The token automaton against the tokenizers library."""

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cartwise.llm import word_pieces

ODD = ["", " ", "\n" * 50_000, "It's THE dog's", "İstanbul ΣΑΣ", "é é ́", "a\x1cb\x85c\xa0d　e", "x<|endoftext|>y <|startoftext|>",
       "<|endof text|>", "o" * 21, "." * 5000, "漢字かな交じり", "😀😀 a😀", "12345 ½ ①", "\x00a", "'s's'll 'LL", "the " * 2000, "w" * 30_000]


@pytest.fixture(scope="module")
def file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as f:
        return f.read()


def test_ids_and_texts_equal_the_library(file):
    """Made-up strings over small alphabets, so that many tokens compete, and odd ones."""
    draw = random.Random(6)
    alphabets = ["ab ", "the ing ", "aeiou\n ", "éèê ñ", "0123 ,.", "漢字 a", "'sldmtv e", "oopps. ", "haHA "]
    texts = ODD + ["".join(draw.choices(draw.choice(alphabets), k=draw.randrange(60))) for _ in range(5000)]
    codec, library = word_pieces.word_pieces(file), Tokenizer.from_buffer(file)
    ids = codec.encode_batch(pa.array(texts))
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    for text, got, want in zip(texts, ids.to_pylist(), expected):
        assert got == want, repr(text[:80])
    assert codec.decode_batch(ids).to_pylist() == [library.decode(i, skip_special_tokens=False) for i in expected]


def test_long_texts_are_split_into_blocks(file, monkeypatch):
    codec = word_pieces.WordPieces(file)
    text = pa.array([None, "one two  three\tfour " * 9, "", "five"])
    whole = codec.encode_batch(text).to_pylist()
    monkeypatch.setattr(word_pieces, "BLOCK_BYTES", 7)
    monkeypatch.setattr(word_pieces, "CACHED_WORDS", 2)
    assert codec.encode_batch(text).to_pylist() == whole and [len(x) for x in whole] == [0, 36, 0, 1]


def test_columns(spark, file):
    rows = spark.createDataFrame([(1, "The end", 5), (1, "The end", 5), (2, None, 6)], "doc_id long, text string, ids int")
    both = rows.select("doc_id", word_pieces.round_trip(file)("text").alias("found")).select("doc_id", "found.*")
    assert sorted(map(tuple, both.collect())) == [(1, [518, 806], "the</w> end</w>")] * 2 + [(2, [], "")]
    alone = rows.select(word_pieces.encoder(file)("text").alias("found")).select(word_pieces.decoder(file)("found"))
    assert sorted(r[0] for r in alone.collect()) == ["", "the</w> end</w>", "the</w> end</w>"]
    assert rows.limit(0).select(word_pieces.encoder(file)("text")).count() == 0
