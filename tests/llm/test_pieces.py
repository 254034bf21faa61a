"""The prefix-table codec against the sentencepiece library."""

import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from cartwise.llm.pieces import piece_table

ODD = ["", " ", "  ", " a", "a  b ", "a\nb", "▁a", "a▁▁b", "x　y", "ﬁ ½", "😀 a😀", "\x00a", "a\tb", "<s> </s><unk>",
       "<0x0A>", "aaaaaaaaaaaaaaa", "   indented\n\n\n   more", "ééé ÈÈÈ", "привет мир", "漢字かな交じり", "a" * 3000,
       "\U000e0001", "é", "…—“”", " 12345 67 8.9", "\r\n\r\n", "hello hello  hello"]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def random_texts(count):
    """Made-up strings over a small alphabet, so that many tokens compete."""
    draw = random.Random(5)
    alphabets = ["ab ", "the inго ", "aeiou\n ", "éèê ñ▁a", "0123 ,.", "漢字 a", "<>/s u"]
    return ["".join(draw.choices(draw.choice(alphabets), k=draw.randrange(60))) for _ in range(count)]


def test_ids_and_texts_equal_the_library(model):
    table, library = piece_table(model), SentencePieceProcessor(model_proto=model)
    texts = ODD + random_texts(4000)
    ids = table.encode_batch(pa.array(texts))
    expected = library.encode(texts)
    for text, got, want in zip(texts, ids.to_pylist(), expected):
        assert got == want, repr(text)
    assert table.decode_batch(ids).to_pylist() == [library.decode(i) for i in expected]


def test_null_text_has_no_ids(model):
    ids = piece_table(model).encode_batch(pa.array([None, "a", None], pa.string()))
    assert [len(i) for i in ids.to_pylist()] == [0, 1, 0]
    assert piece_table(model).decode_batch(ids).to_pylist() == ["", "a", ""]
