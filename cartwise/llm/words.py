"""Words of Arrow text columns as 64-bit hashes, a block of text at a time.

Hashes depend only on a word's bytes, so equal words agree in every task. A
block holds whole documents and about ``BLOCK_BYTES`` of text; one longer
document is read in pieces cut at white space, so memory follows the number of
its words, not a multiple of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2_000_000
_rng = np.random.default_rng(20_240_501)
_BYTE = _rng.integers(0, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)

#: Byte classes. Class 0 is the white space \x20 \x09-\x0D; a word is a run of one other class.
WORDS = np.ones(256, np.uint8)
WORDS[[9, 10, 11, 12, 13, 32]] = 0
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over the others."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text array and where each text starts; null counts as empty."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], width)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, width)
    data = texts.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets.astype(np.int64)


def word_starts(data: np.ndarray, docs: np.ndarray, classes: np.ndarray = WORDS) -> np.ndarray:
    """Where words start; one also starts at each document's first byte."""
    kind = classes[data]
    first = kind > 0
    first[1:] &= kind[1:] != kind[:-1]
    at = docs[docs < len(data)]
    first[at] = kind[at] > 0
    return np.flatnonzero(first)


def _hashes(data: np.ndarray, docs: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    starts = word_starts(data, docs, classes)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    inside = classes[data] > 0
    letters = data[inside]
    packed = np.cumsum(inside, dtype=np.int32)[starts] - 1
    lengths = np.diff(packed, append=len(letters))
    if lengths.max() > len(_powers):
        _powers = np.cumprod(np.full(2 * lengths.max(), 0xD1342543DE82EF95, np.uint64))
    place = np.arange(len(letters), dtype=np.int32) - np.repeat(packed, lengths)
    return mix(np.add.reduceat(_BYTE[letters] * _powers[place], packed)), starts


def hashed_blocks(texts: pa.Array, classes: np.ndarray = WORDS, lower: bool = False,
                  limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first document, word hashes, where each document's words start and the last one's end)."""
    data, offsets = text_bytes(texts)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        block = data[offsets[first] : offsets[last]]
        docs = offsets[first : last + 1] - offsets[first]
        if last == first + 1 and len(block) > 2 * limit:
            parts, at = [], 0
            while at < len(block):
                stop = min(len(block), at + limit)
                while stop < len(block) and classes[block[stop]]:
                    stop += 1
                part = LOWER[block[at:stop]] if lower else block[at:stop]
                parts.append(_hashes(part, np.zeros(1, np.int64), classes)[0])
                at = stop
            hashes = np.concatenate(parts)
            yield first, hashes, np.array([0, len(hashes)])
        else:
            hashes, starts = _hashes(LOWER[block] if lower else block, docs, classes)
            yield first, hashes, np.searchsorted(starts, docs)
        first = last


def runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` consecutive words from each position on (shorter by width - 1)."""
    parts, step, whole, at = [], 1, hashes, 0
    while width:
        if width & 1:
            parts.append((at, whole))
            at += step
        width >>= 1
        if width:
            whole = mix(whole[:-step] * np.uint64(0xA24BAED4963EE407) + whole[step:]) if len(whole) > step else whole[:0]
            step *= 2
    n = max(0, len(hashes) - at + 1)
    out = np.zeros(n, np.uint64)
    for start, part in parts:
        out = mix(out * np.uint64(0x9FB21C651E98DF25) + part[start : start + n])
    return out
