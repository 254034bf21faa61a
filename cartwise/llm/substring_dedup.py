"""Removal of passages that occur earlier in the corpus, found by recompression.

Recompression rewrites a text round by round. Each symbol's name puts it in a
left or right class, and a left symbol merges with a right one after it into a
symbol named by the pair. Names are hashes of what they stand for, so all tasks
agree on them, and merging looks only at neighbours. Equal passages therefore
hold equal symbols, except within a few words of their ends.

So each window of ``WINDOW`` words is represented by one interior symbol, told
apart from others of its name by the words close around it. Only windows whose
symbol occurs elsewhere can repeat; those alone are compared as wholes. A word is removed if it lies in a window whose words also start earlier:
in a smaller doc_id, or before in the same document.

A null text has no words. Rows with the same doc_id count as one document, so
passages they share stay; rows without a doc_id come last, ordered by a hash of
their text. Extra columns are not read. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.words import hashed_blocks, mix, runs
from cartwise.session import Workspace

WINDOW = 20
ROUNDS = 2
#: Symbols of ROUNDS rounds span 2**ROUNDS words at most and depend on this many words around them.
MARGIN = 2**ROUNDS - 1
assert WINDOW - 2 * MARGIN >= 2 ** (ROUNDS + 1) - 1, "a window must hold a whole symbol"

_PAIR, _DOC = np.uint64(0xD6E8FEB86659FD93), np.uint64(0x9E3779B97F4A7C15)


def symbols(words: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names and first words of the symbols that the rounds leave."""
    names, starts = words, np.arange(len(words))
    ends_doc = np.zeros(len(words) + 1, bool)
    ends_doc[docs] = True
    for turn in range(ROUNDS):
        left = (names >> np.uint64(11 + turn)) & np.uint64(1) == 1
        merge = left[:-1] & ~left[1:] & ~ends_doc[starts[1:]]
        joined = np.flatnonzero(merge)
        names = names.copy()
        names[joined] = mix(names[joined] * _PAIR + names[joined + 1])
        keep = np.ones(len(names), bool)
        keep[joined + 1] = False
        names, starts = names[keep], starts[keep]
    return names, starts


def window_symbols(words: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each window's start, document and symbol (the least name inside), and all symbols as (document, name)."""
    doc = np.repeat(np.arange(len(docs) - 1), np.diff(docs))
    at = np.flatnonzero(doc[: len(words) - WINDOW + 1] == doc[WINDOW - 1 :]) if len(words) >= WINDOW else np.zeros(0, int)
    if not len(at):
        return at, at, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    names, starts = symbols(words, docs)
    near = runs(words, 2 * MARGIN + 1)  # the words from MARGIN before a symbol's first to MARGIN after it
    known = np.flatnonzero((starts >= MARGIN) & (starts - MARGIN < len(near)))
    names = names.copy()
    names[known] = mix(names[known] * _PAIR + near[starts[known] - MARGIN])
    before = np.zeros(len(words) + 2, np.int64)  # symbols that start before each word
    before[starts + 1] = 1
    before[-1] = 1  # the end of the block ends the last symbol
    before = np.cumsum(before)
    low, high = before[at + MARGIN], before[at + WINDOW - MARGIN + 1] - 1
    least, spans, step = names, [names], 1
    while 2 * step <= WINDOW - 2 * MARGIN:  # least name of 1, 2, 4, ... symbols from each one on
        least = np.minimum(least[: len(least) - step], least[step:]) if len(least) > step else least[:0]
        spans.append(least)
        step *= 2
    picked = np.empty(len(at), np.uint64)
    size = np.floor(np.log2(high - low)).astype(int)
    for k in np.unique(size):
        rows = np.flatnonzero(size == k)
        picked[rows] = np.minimum(spans[k][low[rows]], spans[k][high[rows] - (1 << k)])
    return at, doc[at], picked, _of_doc(names, doc[starts])


def _of_doc(names: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """One value for each (document of the block, name)."""
    return mix(names + (doc.astype(np.uint64) + np.uint64(1)) * _DOC)


def _picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(symbol, id, places) for the symbols that stand for windows; places is 2 if the document has it again."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for first, words, docs in hashed_blocks(batch.column(1)):
            at, doc, names, every = window_symbols(words, docs)
            if len(at):
                change = np.flatnonzero(np.append(True, (names[1:] != names[:-1]) | (doc[1:] != doc[:-1])))
                keys, one = np.unique(_of_doc(names[change], doc[change]), return_index=True)
                every.sort()
                again = np.searchsorted(every, keys, "right") - np.searchsorted(every, keys) > 1
                rows = change[one]
                yield pa.RecordBatch.from_arrays([pa.array(names[rows].view(np.int64)), pa.array(ids[first + doc[rows]]),
                                                  pa.array(1 + again.astype(np.int32))], names=["symbol", "id", "places"])


def _candidates(words: np.ndarray, docs: np.ndarray, shared: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, document and hash of the windows whose symbol is among their document's shared ones."""
    at, doc, names, _ = window_symbols(words, docs)
    known = _of_doc(shared.flatten().to_numpy().view(np.uint64), _rows(shared))
    hit = np.isin(_of_doc(names, doc), known)
    return at[hit], doc[hit], runs(words, WINDOW)[at[hit]] if hit.any() else np.zeros(0, np.uint64)


def _rows(lists: pa.Array) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(window, id) once for each document that holds the window."""
    for batch in batches:
        ids, shared = batch.column("id").to_numpy(), batch.column("shared")
        some = np.flatnonzero(shared.is_valid().to_numpy(zero_copy_only=False))
        texts, shared, ids = batch.column("text").take(pa.array(some)), shared.take(pa.array(some)), ids[some]
        for first, words, docs in hashed_blocks(texts):
            at, doc, window = _candidates(words, docs, shared.slice(first, len(docs) - 1))
            if len(at):
                _, one = np.unique(_of_doc(window, doc), return_index=True)
                yield pa.RecordBatch.from_arrays([pa.array(window[one].view(np.int64)), pa.array(ids[first + doc[one]])],
                                                 names=["window", "id"])


def _strip(texts: pa.Array, shared: pa.Array, firsts: pa.Array) -> pa.Array:
    """Words, removed words and kept text of each document, given which windows it holds first."""
    counts, removed, kept = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64), []
    for first, words, docs in hashed_blocks(texts):
        n = len(docs) - 1
        at, doc, window = _candidates(words, docs, shared.slice(first, n))
        gone = np.zeros(len(words) + 1, np.int32)
        if len(at):
            own = firsts.slice(first, n)
            key = _of_doc(window, doc)
            earliest = np.zeros(len(at), bool)
            earliest[np.unique(key, return_index=True)[1]] = True
            earliest &= np.isin(key, _of_doc(own.flatten().to_numpy().view(np.uint64), _rows(own)))
            np.add.at(gone, at[~earliest], 1)
            np.add.at(gone, at[~earliest] + WINDOW, -1)
        gone = np.cumsum(gone[:-1]) > 0
        counts[first : first + n] = np.diff(docs)
        removed[first : first + n] = np.diff(np.concatenate([[0], np.cumsum(gone)])[docs])
        for k, text in enumerate(texts.slice(first, n).to_pylist()):
            parts = (text or "").encode().split()  # bytes split at ASCII white space only
            if removed[first + k]:
                parts = [w for w, g in zip(parts, gone[docs[k] : docs[k + 1]].tolist()) if not g]
            kept.append(b" ".join(parts).decode())
    return pa.StructArray.from_arrays([pa.array(counts), pa.array(removed), pa.array(kept, pa.string())],
                                      ["n_words", "n_removed", "kept"])


def document_order(doc_id: str = "doc_id", text: str = "text") -> Column:
    """doc_id, or for a null one a number above all real ids, made from the text."""
    high = 1 << 62
    return F.coalesce(F.col(doc_id).cast("long"), F.xxhash64(text).bitwiseAND(F.lit(high - 1)) + F.lit(high))


def _found(docs: DataFrame) -> DataFrame:
    """Each document as ``text``, ``rest`` (its other columns) and ``repeats``."""
    rest = [c for c in docs.columns if c != "text"]
    texts = docs.select(document_order().alias("id"), "text", F.struct(*rest).alias("rest"))
    picked = texts.select("id", "text").mapInArrow(_picked, "symbol long, id long, places int")
    several = picked.groupBy("symbol").agg(F.sum("places").alias("n")).where("n > 1").select("symbol")
    shared = picked.join(several, "symbol").groupBy("id").agg(F.collect_set("symbol").alias("shared"))
    shared = Workspace(docs.sparkSession, "repeats").write(shared, "shared")

    # Both uses below read the same columns, so the texts are shuffled once.
    marked = texts.join(shared, "id", "left")
    windows = marked.mapInArrow(_windows, "window long, id long")
    firsts = (windows.groupBy("window").agg(F.min("id").alias("id"))
              .groupBy("id").agg(F.collect_list("window").alias("firsts")))
    strip = F.arrow_udf(_strip, "struct<n_words:long,n_removed:long,kept:string>")
    return marked.join(firsts, "id", "left").select("rest", "text", strip("text", "shared", "firsts").alias("repeats"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The documents' columns with ``repeats``: n_words, n_removed and kept, the words left joined by one space.

    A column that is called ``repeats`` already is replaced.
    """
    return _found(docs.drop("repeats")).select("rest.*", "text", "repeats")


def drop_repeats(docs: DataFrame) -> DataFrame:
    """The documents without their repeated passages; texts that have none stay as they are."""
    left = F.when(F.col("repeats.n_removed") > 0, F.col("repeats.kept")).otherwise(F.col("text"))
    return _found(docs).select(*[(left if c == "text" else F.col("rest")[c]).alias(c) for c in docs.columns])
