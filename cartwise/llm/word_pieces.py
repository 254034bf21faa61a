"""Byte-pair encoding and decoding with a compiled automaton over tokens.

The vocabulary is one whose words end in marked tokens (``the</w>``); text is
lower-cased and white space dropped. Each merge of the vocabulary changes a
deterministic automaton, whose arcs are tokens, so that in the end it accepts
just the token sequences that merging would give. A word is then encoded by
following the only path that spells it, and ids are decoded by writing out the
labels of their arcs. No merges run over the text.

A null or empty text, and one of white space alone, has no ids.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import NFC, Lowercase, Sequence

CACHED_WORDS = 600_000  # words whose ids a worker remembers; then it starts anew
BLOCK_BYTES = 4_000_000  # text split into words at once


class ArcTable:
    """Which tokens may follow which: one state for each token that can stand before another.

    A bit says whether the automaton has the row's token as an arc from the
    column's state. Tokens with the same arcs share a row, states with the same
    arcs a column, until a merge tells them apart.
    """

    def __init__(self, size: int, tokens: list[int], states: list[int]):
        """The automaton before any merge: one state, with an arc for each of ``tokens``."""
        self.bits = np.zeros((32, 256), np.uint8)  # eight columns to a byte, by row
        self.bits[0, 0] = 1
        self.row, self.column = np.full(size, -1), np.full(size, -1)  # by token
        self.row[tokens], self.column[states] = 0, 0
        self.row_users, self.column_users = [len(tokens)], [len(states)]

    def has(self, state, token):
        """Whether ``token`` may come next after ``state``; both may be arrays."""
        column = self.column[state]
        return self.bits[column >> 3, self.row[token]] >> (column & 7) & 1 == 1

    def _own_row(self, token: int) -> None:
        old, new = self.row[token], len(self.row_users)
        if self.row_users[old] > 1:
            if new == self.bits.shape[1]:
                self.bits = np.concatenate([self.bits, np.zeros_like(self.bits)], axis=1)
            self.bits[:, new] = self.bits[:, old]
            self.row[token] = new
            self.row_users[old] -= 1
            self.row_users.append(1)

    def _own_column(self, state: int) -> None:
        old, new = int(self.column[state]), len(self.column_users)
        if self.column_users[old] > 1:
            if new == 8 * len(self.bits):
                self.bits = np.concatenate([self.bits, np.zeros_like(self.bits)])
            self.bits[new >> 3] |= (self.bits[old >> 3] >> (old & 7) & 1) << (new & 7)
            self.column[state] = new
            self.column_users[old] -= 1
            self.column_users.append(1)

    def merge(self, left: int, right: int, joined: int, ends_word: bool) -> None:
        """Put one arc for ``joined`` in place of each arc for ``left`` that one for ``right`` follows."""
        if not self.has(left, right):
            return  # an earlier merge already takes one of the two away
        self.row[joined] = self.row[left]
        self.row_users[self.row[left]] += 1
        if not ends_word:
            self.column[joined] = self.column[right]
            self.column_users[self.column[right]] += 1
        self._own_column(left)
        column = int(self.column[left])
        # Of three tokens alike, the first two are joined, so the joined one can't follow either.
        for token in {right, joined} if left == right else {right}:
            self._own_row(token)
            self.bits[column >> 3, self.row[token]] &= 255 ^ (1 << (column & 7))


def _byte_letters() -> str:
    """The letter that stands for each byte: itself if visible, else the next one from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return "".join(chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256))


BYTE_LETTERS = _byte_letters()


class WordPieces:
    """Encoder and decoder of one vocabulary file.

    A word is a row of letters: its bytes, the last one with 256 added. A special
    token, which the text names in full, is one letter of its own from 512 on.
    """

    def __init__(self, file: bytes):
        library, saved = Tokenizer.from_buffer(file), json.loads(file)
        self.plain = Sequence([NFC(), Lowercase()]).normalize_str
        self.split_words = library.pre_tokenizer.pre_tokenize_str
        special = {t["content"]: t["id"] for t in saved["added_tokens"]}
        self.special = {name: 512 + k for k, name in enumerate(special)}
        longest_first = sorted(map(re.escape, special), key=len, reverse=True)
        self.find_special = re.compile("(" + ("|".join(longest_first) or "(?!)") + ")")
        vocabulary = {**saved["model"]["vocab"], **special}
        names = dict(zip(vocabulary.values(), vocabulary))
        self.names = pa.array([names.get(k, "") for k in range(max(names) + 1)])
        self.byte_of = np.zeros(512, np.int64)
        self.byte_of[[ord(letter) for letter in BYTE_LETTERS]] = np.arange(256)
        self._compile(vocabulary, saved["model"])
        self.words: dict[bytes, bytes] = {}  # ids of runs without white space met before

    def _compile(self, vocabulary: dict[str, int], model: dict) -> None:
        end = model["end_of_word_suffix"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        spelled = {name: (letter,) for name, letter in self.special.items()}
        for b, letter in enumerate(BYTE_LETTERS):
            spelled[letter], spelled[letter + end] = (b,), (b + 256,)
        self.table = ArcTable(len(self.names), [vocabulary[n] for n in spelled],
                              [vocabulary[n] for n, path in spelled.items() if path[0] < 256])
        for a, b in merges:
            self.table.merge(vocabulary[a], vocabulary[b], vocabulary[a + b], b.endswith(end))
            spelled[a + b] = spelled[a] + spelled[b]
        # The labels as a tree: (node, letter) leads to a node, which may complete a token.
        steps: dict[int, int] = {}
        token_of = {0: -1}
        for name, path in spelled.items():
            if self.table.row[vocabulary[name]] >= 0:
                node = 0
                for letter in path:
                    node = steps.setdefault(node << 10 | letter, len(steps) + 1)
                token_of[node] = vocabulary[name]
        keys = np.array([*steps, 1 << 60])
        order = np.argsort(keys)
        self.steps, self.next_node = keys[order], np.array([*steps.values(), 0])[order]
        self.token_of = np.array([token_of.get(k, -1) for k in range(len(steps) + 1)])

    def _labels(self, letters: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, length, token) of each token's label found in the letters; none goes beyond its word's stop."""
        found, at, node, size = [], np.arange(len(letters)), np.zeros(len(letters), np.int64), 0
        while len(at):
            key = node << 10 | letters[at + size]
            step = np.searchsorted(self.steps, key)
            known = self.steps[step] == key
            at, node, size = at[known], self.next_node[step[known]], size + 1
            token = self.token_of[node]
            found.append((at[token >= 0], np.full(np.count_nonzero(token >= 0), size), token[token >= 0]))
            more = at + size < stops[at]
            at, node = at[more], node[more]
        return tuple(map(np.concatenate, zip(*found)))

    def encode_words(self, letters: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many words, one after the other, and how many each word has.

        All words take the arcs from their first letters, then those from their
        second letters, and so on. Each beginning of a word is spelled by one
        path only, so one arc leads to each place, and the way back is known.
        """
        if not len(letters):
            return letters, lengths
        first = np.cumsum(lengths) - lengths
        inside = np.arange(len(letters)) - np.repeat(first, lengths)
        start, size, token = self._labels(letters, np.repeat(first + lengths, lengths))
        order = np.argsort(inside[start], kind="stable")
        start, size, token = start[order], size[order], token[order]
        reached, taken = np.zeros(len(letters), np.int64), np.zeros(len(letters), np.int64)  # by last letter
        at = 0
        for step, n in enumerate(np.bincount(inside[start]).tolist()):
            s, z, t = start[at : at + n], size[at : at + n], token[at : at + n]
            at += n
            if step:
                follows = self.table.has(reached[s - 1], t)
                s, z, t = s[follows], z[follows], t[follows]
            reached[s + z - 1], taken[s + z - 1] = t, z
        ends, last, begin = np.zeros(len(letters), bool), first + lengths - 1, first
        while len(last):
            ends[last] = True
            last = last - taken[last]
            more = last >= begin
            last, begin = last[more], begin[more]
        return reached[ends], np.add.reduceat(ends, first, dtype=np.int64)

    def _learn(self, runs: list[bytes]) -> None:
        """Encode runs of text without white space and remember their ids."""
        letters, lengths, owner, line = [], [], [], 0
        for part in self.find_special.split(b"\n".join(runs).decode()):
            if part in self.special:
                letters.append([self.special[part]])
                lengths.append([1])
                owner.append([line])
                continue
            plain = self.plain(part)
            breaks = np.flatnonzero(np.frombuffer(plain.encode("utf-32-le"), np.uint32) == 10)
            words = self.split_words(plain)
            if words:
                names, places = zip(*words)
                size = np.fromiter(map(len, names), np.int64, len(names))
                own = self.byte_of[np.frombuffer("".join(names).encode("utf-32-le"), np.uint32)]
                own[np.cumsum(size) - 1] += 256
                letters.append(own)
                lengths.append(size)
                owner.append(line + np.searchsorted(breaks, [a for a, _ in places]))
            line += len(breaks)
        if letters:
            ids, counts = self.encode_words(np.concatenate(letters), np.concatenate(lengths))
            ends = np.cumsum(np.bincount(np.concatenate(owner), counts, len(runs)).astype(np.int64)) * 4
            packed = ids.astype(np.int32).tobytes()
            self.words.update(zip(runs, (packed[a:b] for a, b in zip([0, *ends], ends))))
        else:
            self.words.update(dict.fromkeys(runs, b""))

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        parts = [[] for _ in range(len(texts))]
        for held in _blocks(texts):
            if len(self.words) > CACHED_WORDS:
                self.words.clear()
            new = set().union(*(runs for _, runs in held)).difference(self.words)
            if new:
                self._learn(list(new))
            for k, runs in held:
                parts[k].append(b"".join(map(self.words.__getitem__, runs)))
        parts = list(map(b"".join, parts))
        offsets = np.cumsum([0] + [len(p) // 4 for p in parts]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(parts), np.int32)))

    def decode_batch(self, ids: pa.ListArray) -> pa.Array:
        """Token names joined by blanks, as a vocabulary without a decoder gives them."""
        names = pa.ListArray.from_arrays(ids.offsets, self.names.take(ids.values))
        return pc.fill_null(pc.binary_join(names, " "), "")


def _blocks(texts: pa.Array) -> Iterator[list[tuple[int, list[bytes]]]]:
    """Runs without white space of about ``BLOCK_BYTES`` of text at a time, with their text's number."""
    held, size = [], 0
    for k, text in enumerate(texts):
        whole, at = memoryview(text.as_buffer() or b"") if text.is_valid else b"", 0
        while at < len(whole):
            stop = min(len(whole), at + BLOCK_BYTES)
            while stop < len(whole) and whole[stop] not in b" \t\n\v\f\r":
                stop += 1
            held.append((k, bytes(whole[at:stop]).split()))
            size += stop - at
            at = stop
            if size >= BLOCK_BYTES:
                yield held
                held, size = [], 0
    if held:
        yield held


@functools.lru_cache(2)
def word_pieces(file: bytes) -> WordPieces:
    """One codec for each vocabulary and Python worker."""
    return WordPieces(file)


def encoder(file: bytes) -> Callable[[str], Column]:
    """A function from a text column's name to its array of ids."""
    return F.arrow_udf(lambda texts: word_pieces(file).encode_batch(texts), "array<int>")


def decoder(file: bytes) -> Callable[[str], Column]:
    """A function from the name of a column of id arrays to its texts."""
    return F.arrow_udf(lambda ids: word_pieces(file).decode_batch(ids), "string")


def round_trip(file: bytes) -> Callable[[str], Column]:
    """A function from a text column's name to its ids and the text they decode to, encoding once."""

    def both(texts: pa.Array) -> pa.Array:
        ids = word_pieces(file).encode_batch(texts)
        return pa.StructArray.from_arrays([ids, word_pieces(file).decode_batch(ids)], ["ids", "decoded"])

    return F.arrow_udf(both, "struct<ids: array<int>, decoded: string>")
