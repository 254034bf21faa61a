"""Language identification of whole texts and of the spans inside mixed ones.

A word's script leaves only the languages written in it. Each remaining one
scores the word by the byte trigrams it has learnt, and a Viterbi pass over the
words, with a penalty for every change of language, labels the spans.

A text that is null or has no letter is ``und`` with score 0 and has no spans.
Learning ignores rows without a language; if none has one, every text is ``und``.
"""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.words import LOWER, WORDS, text_bytes, word_starts

UNKNOWN = "und"
GRAMS = 1 << 16
SWITCH_PENALTY = 12.0  # log-likelihood that a change of language must gain
BLOCK_BYTES = 4_000_000

#: First code point of each range of scripts: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, South Asian
#: scripts, Thai and neighbours, Georgian, Hangul, other, Latin, other, Han, kana, Han, other, Hangul, other.
SCRIPT_STARTS = np.array([0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0xE00, 0x10A0, 0x1100, 0x1200,
                          0x2000, 0x2C00, 0x3000, 0x3040, 0x3400, 0xA000, 0xAC00, 0xD7B0])
SCRIPTS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 1, 11, 13, 12, 13, 11, 10, 11], np.uint8)
SCRIPT_COUNT = 14


@functools.cache
def _script_table() -> np.ndarray:
    """The script of every code point, 0 for what is no letter; long enough for any four bytes."""
    letters = [k for k in range(sys.maxunicode + 1) if unicodedata.category(chr(k))[0] == "L"]
    table = np.zeros(1 << 21, np.uint8)
    table[letters] = SCRIPTS[np.searchsorted(SCRIPT_STARTS, letters, "right") - 1]
    return table


def _scripts(data: np.ndarray) -> np.ndarray:
    """The script of each character at its first byte, 0 where there is no letter."""
    out = ((LOWER[data] >= 97) & (LOWER[data] <= 122)).astype(np.uint8)
    at = np.flatnonzero(data >= 0xC0)
    if len(at):
        tail = np.concatenate([data, np.zeros(3, np.uint8)])
        a, b, c, d = (tail[at + k].astype(np.int32) & 63 for k in range(4))
        lead = data[at]
        point = np.where(lead < 0xE0, (a & 31) << 6 | b,
                         np.where(lead < 0xF0, (a & 15) << 12 | b << 6 | c, (a & 7) << 18 | b << 12 | c << 6 | d))
        out[at] = _script_table()[point]
    return out


def _grams(data: np.ndarray) -> np.ndarray:
    """Bucket of the trigram around each byte; white space of any kind counts as a blank."""
    b = np.where(WORDS[data] > 0, LOWER[data], 32).astype(np.uint32)
    padded = np.concatenate([[np.uint32(32)], b, [np.uint32(32)]])
    return ((padded[:-2] << 16 | b << 8 | padded[2:]) * np.uint32(2654435761)) >> np.uint32(16)


def _blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first document, bytes, document starts and end, word starts) of blocks of whole documents."""
    data, offsets = text_bytes(texts)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        block, docs = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        yield first, block, docs, word_starts(block, docs)
        first = last


def _counter(languages: list[str]) -> Callable:
    """Count trigrams and scripts by language over a partition; its output has a fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = GRAMS + SCRIPT_COUNT
        total = np.zeros(width * len(languages), np.int64)
        for batch in batches:
            row = pc.index_in(batch.column(1), pa.array(languages)).to_numpy(zero_copy_only=False).astype(np.int64) * width
            for first, data, docs, starts in _blocks(batch.column(0)):
                if len(starts):
                    base = np.repeat(row[first : first + len(docs) - 1], np.diff(docs))
                    total += np.bincount((base + _grams(data))[WORDS[data] > 0], minlength=len(total))
                    script = np.maximum.reduceat(_scripts(data), starts)
                    total += np.bincount(base[starts] + GRAMS + script, minlength=len(total))
        counts = total.reshape(len(languages), width)
        cells = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), *[pa.array(c[cells]) for c in counts]],
                                         names=["cell", *[f"n{k}" for k in range(len(languages))]])

    return count


class Model:
    """Log-likelihood of every trigram by language, and which languages use which script."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        grams, scripts = counts[:, :GRAMS] + 0.5, counts[:, GRAMS:]
        logs = np.log(grams / grams.sum(axis=1, keepdims=True))
        self.grams = np.ascontiguousarray(logs - logs.max(axis=0, initial=-np.inf), np.float32)
        share = scripts / np.maximum(scripts.sum(axis=1, keepdims=True), 1)  # of a language's own words, however few
        self.barred = np.where((share < 0.001) & (share.max(axis=0, initial=0) >= 0.001), -1e4, 0).astype(np.float32)
        self.barred[:, 0] = 0

    def word_scores(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score of every (word, language), 0 for words without a letter, and letters per word."""
        letters = _scripts(data)
        script = np.maximum.reduceat(letters, starts)
        grams, inside = _grams(data), WORDS[data] > 0
        scores = np.empty((len(starts), len(self.languages)), np.float32)
        for k, table in enumerate(self.grams):
            scores[:, k] = np.add.reduceat(np.where(inside, table[grams], np.float32(0)), starts) + self.barred[k][script]
        scores[script == 0] = 0
        return scores, np.add.reduceat((letters > 0).astype(np.int32), starts)

    def label(self, texts: pa.Array) -> pa.StructArray:
        """Language, score and spans of each text."""
        best = np.full(len(texts), -1)
        share = np.zeros(len(texts))
        spans: list[tuple[np.ndarray, ...]] = []
        for first, data, docs, starts in _blocks(texts):
            if not len(starts) or not self.languages:
                continue
            scores, letters = self.word_scores(data, starts)
            words = np.searchsorted(starts, docs)
            labels = _viterbi(scores, words)
            doc = np.repeat(np.arange(len(docs) - 1), np.diff(words))
            size = len(self.languages)
            held = np.bincount(doc * size + labels, letters, (len(docs) - 1) * size).reshape(-1, size)
            total = held.sum(axis=1)
            rows = np.flatnonzero(total)
            best[first + rows] = held[rows].argmax(axis=1)
            share[first + rows] = held[rows].max(axis=1) / total[rows]
            change = np.flatnonzero((np.diff(labels, prepend=-1) != 0) | (np.diff(doc, prepend=-1) != 0))
            change = change[total[doc[change]] > 0] if len(rows) < len(total) else change
            ends = np.minimum(np.append(change[1:], len(labels)), words[doc[change] + 1])
            spans.append((first + doc[change], labels[change], change - words[doc[change]], ends - words[doc[change]]))
        names = pa.array([*self.languages, UNKNOWN])
        row, lang, start, end = (np.concatenate(x) for x in zip(*spans)) if spans else (np.zeros(0, int),) * 4
        offsets = pa.array(np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32))
        items = pa.StructArray.from_arrays([names.take(pa.array(lang)), pa.array(start.astype(np.int32)),
                                            pa.array(end.astype(np.int32))], ["lang", "first_word", "end_word"])
        return pa.StructArray.from_arrays([names.take(pa.array(best % len(names))), pa.array(share),
                                           pa.ListArray.from_arrays(offsets, items)], ["lang", "score", "spans"])


def _viterbi(scores: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Best language of every word; all documents of the block advance one word at a time."""
    counts = np.diff(words)
    order = np.argsort(-counts, kind="stable")
    starts, counts = words[:-1][order], counts[order]
    active = np.searchsorted(-counts, -np.arange(counts[0]), "left")  # documents longer than t
    value = np.zeros((len(order), scores.shape[1]), np.float32)
    came = np.zeros(len(scores), np.min_scalar_type(scores.shape[1]))  # the language a switch comes from
    stayed = np.zeros(scores.shape, bool)
    for t in range(counts[0]):
        n = active[t]
        v, at = value[:n], starts[:n] + t
        top = v.argmax(axis=1)
        switch = v[np.arange(n), top] - SWITCH_PENALTY
        came[at], stayed[at] = top, v >= switch[:, None]
        v[:] = np.maximum(v, switch[:, None]) + scores[at]
    labels = np.zeros(len(scores), np.int64)
    now = value.argmax(axis=1)
    for t in range(counts[0] - 1, -1, -1):
        n = active[t]
        at = starts[:n] + t
        labels[at] = now[:n]
        now[:n] = np.where(stayed[at, now[:n]], now[:n], came[at])
    return labels


def fit(docs: DataFrame) -> Model:
    """Learn from the text and lang of every row that has both."""
    known = docs.where("lang is not null and text is not null").select("text", "lang")
    languages = sorted(r[0] for r in known.select("lang").distinct().collect())  # as many as there are languages
    if not languages:
        return Model([], np.zeros((0, GRAMS + SCRIPT_COUNT)))
    columns = [f"n{k}" for k in range(len(languages))]
    parts = known.mapInArrow(_counter(languages), "cell int, " + ", ".join(f"{c} long" for c in columns))
    counts = np.zeros((len(languages), GRAMS + SCRIPT_COUNT))
    for row in parts.groupBy("cell").agg(*[F.sum(c).alias(c) for c in columns]).toLocalIterator():
        counts[:, row[0]] = row[1:]
    return Model(languages, counts)


def labels(model: Model) -> Callable[[str], Column]:
    """A function from a text column's name to its struct of lang, score and spans."""
    return F.arrow_udf(lambda texts: model.label(texts),
                       "struct<lang:string,score:double,spans:array<struct<lang:string,first_word:int,end_word:int>>>")
