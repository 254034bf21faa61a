"""Exact top-k scoring of every left row against every right row, in blocks.

Recommenders that rank the whole catalog for each customer need the best of
all customer x product scores, but never all of them. The right rows (products)
are written to shared storage once, in blocks of rows that are alike in length
and in their heaviest positions. Each task holds one batch of left rows
(customers or requests), starts with the blocks that promise most, and reads a
block only if it can still change a list: a left row skips every block whose
best possible score is below its k-th score so far. Within a block the same test
is made for small groups of neighbouring rows, which have few positions and so
close bounds. A share of the products is kept out of that order, in blocks of
their own that are read first: they give each list a good k-th score early. So no
product is shuffled to a batch, and results are the same as without skipping.

Vectors are sparse: an array of int positions and an array of double values
over a space of ``dim`` positions. Ranking: score rounded to nine decimals,
descending, then right key ascending.

A task's memory holds its batch, the pairs barred for it and one block, and for
each block the range of values at each position that occurs in it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import Workspace, arrow_store

BLOCK_ROWS = 4096
GROUP_ROWS = 64
MIXED = 32  # one right row of so many is stored apart from those like it
BATCH_CELLS = 8_000_000  # left rows in a task, times their width
SCORE_CELLS = 4_000_000  # scores held before they are merged into the lists
OUTPUT_ROWS = 500_000
LARGEST_BATCH = 16_384
SMALLEST_BATCH = 256
ROUNDING = 2e-9  # scores closer than this may be equal after rounding
NO_KEY = np.iinfo(np.int64).max


def _lists(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row number and value of every element of a list column."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(column)), lengths), column.flatten().to_numpy(zero_copy_only=False)


class Box(NamedTuple):
    """What bounds the scores of a block: its longest vector and the range of values at each position."""

    block: int
    length: float
    positions: np.ndarray
    high: np.ndarray
    low: np.ndarray


class Group(NamedTuple):
    """Neighbouring right rows of a block, as the rows of a dense matrix over the positions that occur in them."""

    start: int
    places: np.ndarray  # in the block's positions
    matrix: np.ndarray


class Block(NamedTuple):
    """Right rows in groups, with the longest vector and the range of values at each position for each group."""

    keys: np.ndarray
    positions: np.ndarray
    groups: list[Group]
    length: np.ndarray
    high: np.ndarray
    low: np.ndarray


BLOCK_SCHEMA = ("block int, length double, positions array<int>, high array<double>, low array<double>, keys array<long>, "
                "row array<int>, place array<int>, value array<double>")


def pack(rows: pa.Table) -> pa.RecordBatch:
    """Right rows of one block as a single row of :data:`BLOCK_SCHEMA`."""
    row, at = _lists(rows["_idx"])
    value = _lists(rows["_val"])[1]
    positions, place = np.unique(at, return_inverse=True)
    high, low = np.zeros(len(positions)), np.zeros(len(positions))
    np.maximum.at(high, place, value)
    np.minimum.at(low, place, value)
    length = math.sqrt(np.bincount(row, value * value, 1).max())
    parts = [(rows["_block"][0].as_py(), pa.int32()), (length, pa.float64()), (positions, pa.list_(pa.int32())), (high, pa.list_(pa.float64())),
             (low, pa.list_(pa.float64())), (rows["_rk"].to_numpy(), pa.list_(pa.int64())), (row, pa.list_(pa.int32())),
             (place, pa.list_(pa.int32())), (value, pa.list_(pa.float64()))]
    names = [column.split()[0] for column in BLOCK_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([part], kind) for part, kind in parts], names=names)


def unpack(block: pa.Table) -> Block:
    keys, positions, row, place, value = (_lists(block[name])[1] for name in ("keys", "positions", "row", "place", "value"))
    matrix = np.zeros((len(positions), len(keys)))
    matrix[place, row] = value
    starts = np.arange(0, len(keys), GROUP_ROWS)
    groups = []
    for start in starts:
        part = matrix[:, start:start + GROUP_ROWS]
        places = np.flatnonzero(part.any(axis=1))
        groups.append(Group(int(start), places, np.ascontiguousarray(part[places].T)))
    length = np.sqrt(np.maximum.reduceat(np.einsum("ij,ij->j", matrix, matrix), starts))
    high, low = np.maximum.reduceat(matrix, starts, axis=1), np.minimum.reduceat(matrix, starts, axis=1)
    return Block(keys, positions, groups, length, np.maximum(high, 0), np.minimum(low, 0))


def boxes(blocks: pa.Table) -> list[Box]:
    lists = [blocks[name] for name in ("positions", "high", "low")]
    return [Box(block, length, *(column[k].values.to_numpy() for column in lists))
            for k, (block, length) in enumerate(zip(blocks["block"].to_pylist(), blocks["length"].to_pylist()))]


def keep_best(scores: np.ndarray, keys: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The best k entries of each row, in any order; of equal scores the smallest keys stay."""
    if scores.shape[1] <= k:
        return scores, keys
    rounded = np.round(scores, 9)
    cut = np.partition(rounded, -k, axis=1)[:, -k][:, None]
    keep, tied = rounded > cut, rounded == cut
    wanted = k - keep.sum(axis=1)
    many = np.flatnonzero(tied.sum(axis=1) > wanted)
    if len(many):
        ids = np.where(tied[many], keys[many], NO_KEY)
        last = np.sort(ids, axis=1)[np.arange(len(many)), wanted[many] - 1]
        first = tied[many] & (ids <= last[:, None])
        tied[many] = first & (np.cumsum(first, axis=1) <= wanted[many][:, None])  # empty places share a key
    keep |= tied
    return scores[keep].reshape(-1, k), keys[keep].reshape(-1, k)


class Batch:
    """Left rows of one task with their best right rows so far."""

    def __init__(self, left: pa.Table, barred: pa.Table, dim: int):
        left = left.sort_by("_lk")
        self.keys = left["_lk"].to_numpy()
        self.k = left["_k"].to_numpy()
        row, at = _lists(left["_idx"])
        self.vectors = np.zeros((len(self.keys), dim))
        self.vectors[row, at] = _lists(left["_val"])[1]
        widest = int(self.k.max())
        self.scores = np.full((len(self.keys), widest), -np.inf)
        self.found = np.full((len(self.keys), widest), NO_KEY)
        self.floor = np.full(len(self.keys), -np.inf)  # lower scores can't enter a row's list
        self.entering: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # rows, keys and scores to merge
        self.n_entering, self.most_entering = 0, min(SCORE_CELLS, len(self.keys) * max(widest // 2, 16))
        barred = barred.sort_by("_rk")
        at = np.searchsorted(self.keys, barred["_lk"].to_numpy())
        known = np.append(self.keys, NO_KEY)[at] == barred["_lk"].to_numpy()
        self.barred_row, self.barred_key = at[known], barred["_rk"].to_numpy()[known]

    def bounds(self, box: Box) -> np.ndarray:
        """A score that no right row of the block exceeds, for each left row."""
        return self._bounds(self.vectors[:, box.positions], box.high, box.low, box.length)

    @staticmethod
    def _bounds(part: np.ndarray, high: np.ndarray, low: np.ndarray, length: float | np.ndarray) -> np.ndarray:
        by_range = np.maximum(part, 0) @ high
        if low.any():
            by_range += np.minimum(part, 0) @ low
        by_length = np.multiply.outer(np.sqrt(np.einsum("ij,ij->i", part, part)), length)
        bound = np.minimum(by_range, by_length)
        return bound + 1e-12 * np.abs(bound)

    def search(self, boxes: list[Box], read: Callable[[int], Block]) -> None:
        """Score the blocks, most promising first, each for the left rows whose lists it can change."""
        promise = [self.bounds(box).mean() for box in boxes]
        for at in np.argsort(promise)[::-1]:
            open_rows = np.flatnonzero(self.bounds(boxes[at]) >= self.floor)
            if len(open_rows):
                self._score(open_rows, read(boxes[at].block))
        self._merge()

    def _score(self, rows: np.ndarray, block: Block) -> None:
        vectors = self.vectors[np.ix_(rows, block.positions)]
        bounds = np.ascontiguousarray(self._bounds(vectors, block.high, block.low, block.length).T)
        vectors = np.ascontiguousarray(vectors.T)
        floor = self.floor[rows]
        start, end = (np.searchsorted(self.barred_key, block.keys, side) for side in ("left", "right"))
        for at in np.argsort(bounds.mean(axis=1))[::-1]:
            group = block.groups[at]
            here = np.flatnonzero(bounds[at] >= floor)
            if not len(here):
                continue
            if 2 * len(here) > len(rows):  # cheaper than to pick them out
                here = np.arange(len(rows))
                scores = group.matrix @ vectors[group.places]
                enters = scores >= floor
            else:
                scores = group.matrix @ vectors[np.ix_(group.places, here)]
                enters = scores >= floor[here]
            own = slice(group.start, group.start + GROUP_ROWS)
            self._bar(enters, rows[here], start[own], end[own])
            found = np.flatnonzero(enters)
            if len(found):
                column, row = np.divmod(found, len(here))
                self.entering.append((rows[here[row]], block.keys[own][column], scores.ravel()[found]))
                self.n_entering += len(found)
                if self.n_entering > self.most_entering:
                    self._merge()
                    floor = self.floor[rows]

    def _bar(self, enters: np.ndarray, rows: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        """Take out the barred pairs of some right rows, which lie between ``start`` and ``end``."""
        for column in np.flatnonzero(end > start):
            barred = self.barred_row[start[column]:end[column]]
            at = np.minimum(np.searchsorted(rows, barred), len(rows) - 1)
            enters[column, at[rows[at] == barred]] = False

    def _merge(self) -> None:
        """Put the scores found since the last time into the lists."""
        if not self.entering:
            return
        row, key, score = (np.concatenate(column) for column in zip(*self.entering))
        self.entering, self.n_entering = [], 0
        order = np.argsort(row.astype(np.min_scalar_type(len(self.keys))), kind="stable")  # small integers sort fastest
        row, key, score = row[order], key[order], score[order]
        changed, first, count = np.unique(row, return_index=True, return_counts=True)
        by_count = np.argsort(count)  # rows of about equal width together
        while len(by_count):
            width = count[by_count[-1]]
            part = by_count[-max(1, SCORE_CELLS // (width + self.scores.shape[1])):]
            part = part[2 * count[part] >= width]
            by_count = by_count[:-len(part)]
            rows, n = changed[part], count[part]
            line = np.repeat(np.arange(len(part)), n)
            column = np.arange(len(line)) - np.repeat(np.cumsum(n) - n, n)
            source = np.repeat(first[part], n) + column
            scores, keys = np.full((len(part), width), -np.inf), np.full((len(part), width), NO_KEY)
            scores[line, column], keys[line, column] = score[source], key[source]
            best, found = keep_best(np.hstack([self.scores[rows], scores]), np.hstack([self.found[rows], keys]), self.scores.shape[1])
            self.scores[rows], self.found[rows] = best, found
            lowest = best.min(axis=1)
            self.floor[rows] = lowest - ROUNDING - 1e-12 * np.abs(np.where(np.isfinite(lowest), lowest, 0))

    def ranked(self) -> Iterator[pa.RecordBatch]:
        step = max(1, OUTPUT_ROWS // self.scores.shape[1])
        for first in range(0, len(self.keys), step):
            part = slice(first, first + step)
            order = np.lexsort((self.found[part], -np.round(self.scores[part], 9)))
            scores, found = (np.take_along_axis(x[part], order, axis=1) for x in (self.scores, self.found))
            row, rank = np.nonzero(np.isfinite(scores) & (np.arange(scores.shape[1]) < self.k[part][:, None]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(self.keys[part][row]), pa.array(found[row, rank]), pa.array(scores[row, rank]),
                 pa.array(self.k[part][row].astype(np.int32)), pa.array((rank + 1).astype(np.int32))],
                names=["_lk", "_rk", "score", "_k", "rank"])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    frames = [batch for batch in batches if len(batch)]
    if frames:
        yield pack(pa.Table.from_batches(frames))


def _searcher(blocks: str, bounds: str, dim: int, slices: int):
    """Search of one partition: the left rows of a batch and the pairs barred for them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = list(batches)
        if not frames:
            return
        rows = pa.Table.from_batches(frames)
        is_left = pc.is_null(rows["_rk"])
        left = rows.filter(is_left)
        if not len(left):
            return
        own = left["_slice"][0].as_py()
        store, path = arrow_store(bounds)
        known = [box for box in boxes(pq.read_table(path, filesystem=store)) if box.block % slices == own]
        store, path = arrow_store(blocks)

        def read(block: int) -> Block:
            return unpack(pq.read_table(f"{path}/block={block}", filesystem=store, partitioning=None,
                                        columns=["keys", "positions", "row", "place", "value"]))

        batch = Batch(left, rows.filter(pc.invert(is_left)), dim)
        batch.search(known, read)
        yield from batch.ranked()
    return run


def _store(right: DataFrame, space: Workspace, block_rows: int) -> int:
    """Write the right rows in blocks, and what bounds the scores of each block; returns the number of rows."""
    n = right.count()
    if n:
        length = F.sqrt(F.aggregate("_val", F.lit(0.0), lambda total, x: total + x * x))
        by_weight = F.sort_array(F.arrays_zip(F.transform("_val", F.abs).alias("weight"), F.col("_idx").alias("at")), asc=False)
        heaviest = F.transform(F.slice(by_weight, 1, 3), lambda cell: cell["at"])
        near = F.when(F.pmod(F.xxhash64("_rk"), F.lit(MIXED)) > 0, heaviest)
        order = [F.col("_length").desc(), F.col("_near"), F.col("_rk")]
        ranged = (right.select("_rk", "_idx", "_val", F.round(length, 6).alias("_length"), near.alias("_near"))
                  .repartitionByRange(math.ceil(n / block_rows), *order).sortWithinPartitions(*order))
        packed = ranged.select("_rk", "_idx", "_val", F.spark_partition_id().alias("_block")).mapInArrow(_packed, BLOCK_SCHEMA)
        blocks = space.write(packed, "blocks", partition_by=["block"])
        space.write(blocks.select("block", "length", "positions", "high", "low"), "bounds")
    return n


def blocked_top_k(left: DataFrame, right: DataFrame, dim: int, k: int | None = None,
                  exclude: DataFrame | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Best k right rows per left row by dot product.

    left: (_lk long, _idx array<int>, _val array<double>), one row a key, and
    _k int where ``k`` is None. right: (_rk long, _idx, _val), one row a key.
    exclude: optional (_lk, _rk) pairs that must not be returned. Returns
    (_lk, _rk, score, rank) with rank 1..k.
    """
    if k is not None:
        left = left.withColumn("_k", F.lit(k))
    left = left.filter(F.col("_k") > 0)
    space = Workspace(left.sparkSession, "top-k")
    n_right = _store(right, space, block_rows)
    n_left, widest = left.agg(F.count(F.lit(1)), F.coalesce(F.max("_k"), F.lit(1))).first()
    if not n_left or not n_right:
        return left.sparkSession.createDataFrame([], "_lk long, _rk long, score double, rank int")
    widest = min(widest, n_right)
    cores = left.sparkSession.sparkContext.defaultParallelism
    largest = max(1, min(LARGEST_BATCH, BATCH_CELLS // max(dim, widest)))
    batches = max(1, math.ceil(n_left / largest), min(cores, n_left // SMALLEST_BATCH))
    # Where there are fewer batches than cores, the blocks are dealt to slices, whose winners are merged.
    slices = max(1, min(math.ceil(cores / batches), math.ceil(n_right / block_rows)))

    batch = F.pmod(F.xxhash64("_lk"), F.lit(batches)).cast("int").alias("_batch")
    every = F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("_slice")
    rows = left.select("_lk", F.lit(None).cast("long").alias("_rk"), "_idx", "_val",
                       F.least("_k", F.lit(widest)).cast("int").alias("_k"), batch, every)
    if exclude is not None:
        rows = rows.unionByName(exclude.dropna(subset=["_lk", "_rk"]).select("_lk", "_rk", batch, every), allowMissingColumns=True)
    best = (rows.repartitionById(batches * slices, F.col("_batch") * slices + F.col("_slice")).drop("_batch")
            .mapInArrow(_searcher(space.table_path("blocks"), space.table_path("bounds"), dim, slices),
                        "_lk long, _rk long, score double, _k int, rank int"))
    if slices > 1:
        by_score = Window.partitionBy("_lk").orderBy(F.round("score", 9).desc(), F.col("_rk").asc())
        best = best.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= F.col("_k"))
    return best.select("_lk", "_rk", "score", "rank")
