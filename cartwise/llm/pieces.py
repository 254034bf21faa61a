"""SentencePiece encoding and decoding with a merge-type (BPE) model.

Each prefix of a text has one encoding, so it has one last token. An automaton
finds the tokens that end at each position; the one that fits behind the last
token of the prefix before it, meaning that the two together encode to exactly
these two, is the last token there. Walking back over those last tokens gives
the ids. No priority queue of merges runs over the text.

A null or empty text has no ids. Models are expected to leave texts unchanged
except for the blank that stands before the first word.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

BLANK = "▁"
CACHED_WORDS = 600_000  # words whose ids a worker remembers; then it starts anew
CACHED_PAIRS = 400_000
LONGEST_CACHED = 48


class PieceTable:
    """The tokens of one model, and the encoding of words by last tokens of prefixes."""

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        size = library.vocab_size()
        self.names = [library.id_to_piece(k) for k in range(size)]
        merged = [k for k in range(size) if not (library.is_byte(k) or library.is_control(k) or library.is_unknown(k)
                                                 or library.is_unused(k))]
        self.rank = {self.names[k]: (-library.get_score(k), k) for k in merged}
        self.size = [len(name) for name in self.names]
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.fits: dict[int, dict[int, bool]] = {k: {} for k in merged}
        self.pairs = 0
        self.automaton = ahocorasick.Automaton()
        for k in merged:
            self.automaton.add_word(self.names[k], (self.size[k], k, self.fits[k]))
        self.automaton.make_automaton()
        #: No token joins a word to a blank after it, so words are encoded one by one.
        self.by_word = not any(re.search(f"[^{BLANK}]{BLANK}", self.names[k]) for k in merged)
        self.words = _Words(self)
        surface = [n.replace(BLANK, " ").encode() for n in self.names]
        for k in range(size):
            if library.is_control(k):
                surface[k] = b""
            elif library.is_unknown(k):
                surface[k] = " ⁇ ".encode()
        for value, k in enumerate(self.bytes):
            if library.is_byte(k):
                surface[k] = bytes([value])
        first = [s[1:] if n.startswith(BLANK) else s for s, n in zip(surface, self.names)]
        self.surface = pa.array(surface + first, pa.binary())  # the second half is for a text's first token

    def _merged(self, text: str) -> list[str]:
        """What merging the best pair again and again leaves of a short text."""
        parts = list(text)
        while True:
            found = [(self.rank[p][0], k) for k in range(len(parts) - 1) if (p := parts[k] + parts[k + 1]) in self.rank]
            if not found:
                return parts
            k = min(found)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def _fit(self, left: int, right: int) -> bool:
        """Whether two tokens side by side stay as they are; remembered by the right one."""
        if self.pairs >= CACHED_PAIRS:
            self.pairs = 0
            for known in self.fits.values():
                known.clear()
        self.pairs += 1
        pair = [self.names[left], self.names[right]]
        known = self.fits[right][left] = self._merged("".join(pair)) == pair
        return known

    def encode_word(self, word: str) -> list[int]:
        """Ids of a text whose blanks are written out, from the last token of each prefix."""
        last = [-1] * (len(word) + 1)  # -1: the text's start, or a character without a token
        for end, (size, token, fits) in self.automaton.iter(word):
            if last[end + 1] < 0:
                before = last[end + 1 - size]
                if before < 0 or (fits[before] if before in fits else self._fit(before, token)):
                    last[end + 1] = token
        ids, at = [], len(word)
        while at:
            token = last[at]
            if token < 0:
                ids += [self.bytes[b] for b in reversed(word[at - 1].encode())]
                at -= 1
            else:
                ids.append(token)
                at -= self.size[token]
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """Ids as 32-bit integers."""
        if not text:
            return b""
        if self.by_word and "  " not in text and text[0] != " " and BLANK not in text:
            return b"".join(map(self.words.__getitem__, text.split(" ")))
        whole = BLANK + text.replace(" ", BLANK)
        words = re.findall(f"{BLANK}+[^{BLANK}]*", whole) if self.by_word else [whole]
        return b"".join(array("i", self.encode_word(w)).tobytes() for w in words)

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        parts = [self.encode(t) if t else b"" for t in texts.to_pylist()]
        offsets = np.cumsum([0] + [len(p) // 4 for p in parts]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(parts), np.int32)))

    def decode_batch(self, ids: pa.ListArray) -> pa.Array:
        """Texts of id lists; bytes that are no UTF-8 become U+FFFD."""
        values = ids.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        counts = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        starts = np.concatenate([[0], np.cumsum(counts)])
        values[starts[:-1][counts > 0]] += len(self.names)
        joined = self.surface.take(pa.array(values))
        ends = np.frombuffer(joined.buffers()[1], np.int32)[: len(values) + 1][starts] if len(values) else np.zeros(len(ids) + 1, np.int32)
        data = joined.buffers()[2] or pa.py_buffer(b"")
        texts = pa.StringArray.from_buffers(len(ids), pa.py_buffer(np.ascontiguousarray(ends)), data)
        try:
            texts.validate(full=True)
            return texts
        except pa.ArrowInvalid:
            raw = data.to_pybytes()
            return pa.array([raw[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])])


class _Words(dict):
    """Ids of words met before."""

    def __init__(self, table: PieceTable):
        self.table = table

    def __missing__(self, word: str) -> bytes:
        ids = array("i", self.table.encode_word(BLANK + word)).tobytes()
        if len(word) <= LONGEST_CACHED:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


@functools.lru_cache(2)
def piece_table(model: bytes) -> PieceTable:
    """One table for each model and Python worker."""
    return PieceTable(model)


def encoder(model: bytes) -> Callable[[str], Column]:
    """A function from a text column's name to its array of ids."""
    return F.arrow_udf(lambda texts: piece_table(model).encode_batch(texts), "array<int>")


def decoder(model: bytes) -> Callable[[str], Column]:
    """A function from the name of a column of id arrays to its texts."""
    return F.arrow_udf(lambda ids: piece_table(model).decode_batch(ids), "string")


def round_trip(model: bytes) -> Callable[[str], Column]:
    """A function from a text column's name to its ids and the text they decode to, encoding once."""

    def both(texts: pa.Array) -> pa.Array:
        ids = piece_table(model).encode_batch(texts)
        return pa.StructArray.from_arrays([ids, piece_table(model).decode_batch(ids)], ["ids", "decoded"])

    return F.arrow_udf(both, "struct<ids: array<int>, decoded: string>")
