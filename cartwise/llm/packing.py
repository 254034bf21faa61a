"""Packing tokenised documents into as few fixed-length sequences as possible.

Each document is its byte-pair ids and an end id. Only documents longer than a
sequence are cut: full pieces from the end, what is left over first. Pieces are
packed in groups of bounded size. In each group they fill bins, largest first, and
a local search exchanges up to two documents of any underfull bin for up to two
of another. Each exchange raises the sum of squared fills, so nearly empty bins
run dry. The emptiest bins of all groups are packed together in the end. There,
where no exchange helps any more, they are mixed with some full ones and searched
again, until no packing could have fewer bins or many mixtures have saved none.

A null or empty text is the end id alone. Repeated rows are packed as often as
they occur.
"""

from __future__ import annotations

import functools
import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.word_pieces import BYTE_LETTERS
from cartwise.session import Workspace

CAPACITY = 2048
END_ID = 0
GROUP_PIECES = 32_768
MIXED_BINS = 40  # underfull ones, and as many full ones
FRUITLESS_MIXES = 100  # in a row, after which the search gives up
CACHED_WORDS = 300_000
LONGEST_CACHED = 48

#: How the vocabulary splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BETWEEN_BLANKS = re.compile(r"[\s\x85] [\s\x85]")
_LONG_RUN = re.compile(r"\s{2000}|\S{2000}")


class ByteTokenizer:
    """Byte-pair ids of texts, remembering those of recent words.

    A blank always starts a new split, unless white space stands on both sides
    of it, so words can be encoded one by one; such a text is encoded whole.
    """

    def __init__(self, file: bytes):
        saved, byte_of = json.loads(file), {letter: b for b, letter in enumerate(BYTE_LETTERS)}
        special = {t["content"] for t in saved["added_tokens"]}
        table = {bytes(map(byte_of.__getitem__, name)): k for name, k in saved["model"]["vocab"].items() if name not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.any_length = Tokenizer.from_buffer(file)
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self.words = _Words(self)

    def ids(self, text: str) -> bytes:
        if len(text) >= 2000 and _LONG_RUN.search(text):  # its time grows with the square of a run's length
            return np.array(self.any_length.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as 32-bit little-endian integers; special tokens that the text names get their own ids."""
        if self.special.search(text):
            return np.array(self.any_length.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if _BETWEEN_BLANKS.search(text):
            return self.ids(text)
        first, *rest = text.split(" ")
        return self.ids(first) + b"".join(map(self.words.__getitem__, rest))


class _Words(dict):
    """Ids of a blank and the word after it, for words met before."""

    def __init__(self, tokenizer: ByteTokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        ids = self.tokenizer.ids(" " + word)
        if len(word) <= LONGEST_CACHED:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


@functools.lru_cache(2)
def byte_tokenizer(file: bytes) -> ByteTokenizer:
    """One tokenizer for each vocabulary file and Python worker."""
    return ByteTokenizer(file)


def pieces(file: bytes, capacity: int = CAPACITY) -> Callable[[str], Column]:
    """A function from a text column's name to its array of (piece, start, ids), ids being packed integers."""

    def cut(texts: pa.Array) -> pa.Array:
        tokenizer, counts, starts, parts = byte_tokenizer(file), [0], [], []
        end = np.array([END_ID], "<u4").tobytes()
        for text in texts.to_pylist():
            ids = tokenizer.encode(text or "") + end
            n = len(ids) // 4
            cuts = [0, *range(n % capacity or capacity, n, capacity)] if n > capacity else [0]
            starts += cuts
            parts += [ids[4 * a : 4 * b] for a, b in zip(cuts, [*cuts[1:], n])]
            counts.append(len(parts))
        offsets = np.array(counts, np.int32)
        place = np.arange(len(parts), dtype=np.int32) - np.repeat(offsets[:-1], np.diff(offsets))
        rows = pa.StructArray.from_arrays([pa.array(place), pa.array(starts, pa.int64()), pa.array(parts, pa.binary())],
                                          ["piece", "start", "ids"])
        return pa.ListArray.from_arrays(pa.array(offsets), rows)

    return F.arrow_udf(cut, "array<struct<piece:int,start:long,ids:binary>>")


def _fill(lengths: list[int], capacity: int) -> list[tuple[int, ...]]:
    """Put each length, as they come, into the fullest bin that has room."""
    held: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    levels = 0  # marks the room sizes that exist
    for size in lengths:
        fitting = levels >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                levels ^= 1 << room
        else:
            room, at = capacity, len(held)
            held.append([])
        held[at].append(size)
        if room > size:
            by_room.setdefault(room - size, []).append(at)
            levels |= 1 << (room - size)
    return [tuple(sorted(kind)) for kind in held]


class Exchanges:
    """Local search over all underfull bins; those that hold the same lengths are one kind and are tried once.

    Taking up to two documents out of a bin leaves a base. Of two bins, the one
    with the larger base should get the larger part, if that fits. So it is
    enough to know the smallest part beside each base.
    """

    def __init__(self, bins: Iterable[tuple[int, ...]], capacity: int):
        self.capacity = capacity
        self.counts: dict[tuple[int, ...], int] = {}
        self.parts: dict[tuple[int, ...], dict[int, tuple[int, ...]]] = {}  # of underfull kinds: documents by their sum
        self.by_fill: dict[int, dict[tuple[int, ...], None]] = defaultdict(dict)
        self.beside = np.zeros((capacity + 1, capacity + 1), np.int32)  # kinds by base and part
        self.smallest = np.full(capacity + 1, capacity + 1)
        for kind, n in Counter(bins).items():
            self._add(kind, n)

    def _add(self, kind: tuple[int, ...], n: int) -> None:
        before = self.counts.get(kind, 0)
        self.counts[kind] = before + n
        fill = sum(kind)
        if not before and 0 < fill < self.capacity:
            twice = [x for k, x in enumerate(kind) if k < 2 or kind[k - 2] != x]
            self.parts[kind] = {sum(x): x for size in range(3) for x in combinations(twice, size)}
            self.by_fill[fill][kind] = None
            self._index(kind, 1)
        if not self.counts[kind]:
            del self.counts[kind]
            if kind in self.parts:
                self._index(kind, -1)
                del self.parts[kind], self.by_fill[fill][kind]

    def _index(self, kind: tuple[int, ...], change: int) -> None:
        part = np.array(list(self.parts[kind]))
        base = sum(kind) - part
        self.beside[base, part] += change
        if change > 0:
            self.smallest[base] = np.minimum(self.smallest[base], part)
        else:
            base = base[(self.beside[base, part] == 0) & (self.smallest[base] == part)]
            left = self.beside[base] > 0
            self.smallest[base] = np.where(left.any(axis=1), left.argmax(axis=1), self.capacity + 1)

    def run(self, least: int) -> None:
        """Exchange until nothing raises the sum of squared fills or only ``least`` bins are in use."""
        used, found = sum(self.counts.values()), True
        while found:
            found = False
            for kind in sorted(self.parts, key=sum):
                while used > least and kind in self.parts and (emptied := self._improve(kind)) is not None:
                    used, found = used - emptied, True
                if used <= least:
                    return

    def _improve(self, kind: tuple[int, ...]) -> int | None:
        """Make the best exchange that gives a larger part away, in all bins alike; how many bins it empties."""
        alone = self.counts[kind] == 1
        if alone:  # a bin has no exchange with itself
            self._index(kind, -1)
        parts, base = np.sort(list(self.parts[kind])), np.arange(self.capacity + 1)
        part = parts[np.searchsorted(parts, self.capacity - base, "right") - 1]  # the largest that fits
        rise = np.where(part > self.smallest, (part - self.smallest) * (base + part - sum(kind)), 0)
        at = int(rise.argmax())
        given, taken = int(part[at]), int(self.smallest[at])
        if alone:
            self._index(kind, 1)
        if rise[at] <= 0:
            return None
        other = next(k for k in self.by_fill[at + taken] if taken in self.parts[k] and not (alone and k == kind))
        n = self.counts[kind] // 2 if other == kind else min(self.counts[kind], self.counts[other])
        out, back = self.parts[kind][given], self.parts[other][taken]
        poorer, richer = _swap(kind, out, back), _swap(other, back, out)
        for k, change in ((kind, -n), (other, -n), (richer, n), *([(poorer, n)] if poorer else [])):
            self._add(k, change)
        return 0 if poorer else n


def _swap(kind: tuple[int, ...], out: tuple[int, ...], back: tuple[int, ...]) -> tuple[int, ...]:
    held = [*kind, *back]
    for x in out:
        held.remove(x)
    return tuple(sorted(held))


def _least_bins(lengths: np.ndarray, capacity: int) -> int:
    """No packing has fewer: documents longer than half a bin can't share one."""
    return max(-(-int(lengths.sum()) // capacity), int(np.count_nonzero(2 * lengths > capacity)))


def _search(lengths: np.ndarray, capacity: int) -> Counter[tuple[int, ...]]:
    """Exchange documents from a plain filling on; how many bins there are of each kind."""
    search = Exchanges(_fill(lengths.tolist(), capacity), capacity)
    search.run(_least_bins(lengths, capacity))
    return Counter(search.counts)


def _fewest_bins(lengths: np.ndarray, capacity: int, mixes: int) -> Counter[tuple[int, ...]]:
    """Search all bins, then mixtures of some while fewer may be possible, until ``mixes`` in a row save none."""
    draw = np.random.default_rng(0)
    bins, least, fruitless = _search(np.sort(lengths)[::-1], capacity), _least_bins(lengths, capacity), 0
    while bins.total() > least and fruitless < mixes:
        kinds = sorted((kind for kind in bins if sum(kind) < capacity), key=sum)
        mixed = [kind for kind in kinds for _ in range(min(bins[kind], MIXED_BINS))][:MIXED_BINS]
        full = [kind for kind, n in bins.items() if sum(kind) == capacity and len(kind) > 1 for _ in range(min(n, MIXED_BINS))]
        mixed += [full[k] for k in draw.permutation(len(full))[:MIXED_BINS]]
        found = _search(draw.permutation(np.concatenate(mixed)), capacity)
        fruitless = 0 if found.total() < len(mixed) else fruitless + 1
        if found.total() <= len(mixed):
            bins = bins - Counter(mixed) + found
    return bins


def pack_lengths(lengths: np.ndarray, capacity: int = CAPACITY, mixes: int = FRUITLESS_MIXES) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length and its offset there."""
    alike = defaultdict(list)
    for k, size in enumerate(lengths.tolist()):
        alike[size].append(k)
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for at, kind in enumerate(_fewest_bins(lengths, capacity, mixes).elements()):
        inside = [alike[size].pop() for size in kind]
        number[inside] = at
        offset[inside] = np.cumsum(kind) - kind
    return number, offset


def pack(rows: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add sequence_id and offset to rows with a length of at most ``capacity``.

    Groups are dealt by a hash of all columns and hold about ``group_pieces``
    rows, so a task's memory does not grow with the table. The emptiest
    sequences of all groups are packed again together, which is a small part of
    the rows; so only the last group can leave one partly filled for want of rows.
    """
    space, turn, done = Workspace(rows.sparkSession, "packing"), 0, None
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    while True:
        groups = -(-rows.count() // group_pieces) or 1
        dealt = rows.withColumn("pack_group", F.pmod(F.xxhash64(*rows.columns, F.lit(turn)), F.lit(groups)).cast("int"))
        packed = dealt.groupBy("pack_group").applyInPandas(
            functools.partial(_pack_group, capacity=capacity, groups=groups, turn=turn),
            f"{schema}, sequence_id long, offset long, again boolean")
        packed = space.write(packed, f"turn-{turn}")
        settled = packed.where("not again").drop("again")
        done = settled if done is None else done.unionByName(settled)
        if groups == 1:
            return done
        rows, turn = packed.where("again").select(rows.columns), turn + 1


def _pack_group(frame: pd.DataFrame, capacity: int, groups: int, turn: int) -> pd.DataFrame:
    """Pack one group; of several, the emptiest sequences are marked to be packed again.

    Mixing is left to the last group, which holds what the others could not fill.
    """
    lengths = frame["length"].to_numpy()
    number, offset = pack_lengths(lengths, capacity, FRUITLESS_MIXES if groups == 1 else 0)
    fill = np.bincount(number, lengths)
    emptiest = np.zeros(len(fill), bool)
    if groups > 1:
        emptiest[np.argsort(fill, kind="stable")[: min(MIXED_BINS, len(fill) // 4)]] = True  # most must stay, or it never ends
    numbers = (number * groups + frame["pack_group"]) * 32 + turn
    return frame.assign(sequence_id=numbers, offset=offset, again=emptiest[number]).drop(columns="pack_group")
