"""Vectors as short codes: each part of a vector is the number of its nearest codebook entry.

The codebooks are learnt in rounds over all vectors. Between rounds each vector
keeps a lower bound of its distance to each group of entries, stamped with the
round in which it was measured. All earlier codebooks are kept, so the bound
falls by just how far the group's entries lie from where they were then, not by
the sum of their moves. Only groups that a bound doesn't rule out are measured
again. All values are integers, so results don't depend on the order of sums.

Vectors that are null or hold null, NaN or infinite components are left out, and
so are those of another length than the one with the smallest id. Repeated rows
are coded as often as they occur. An empty table gives no rows. Components must
lie within 2**23 after scaling, where squared distances are exact; a larger one
is an error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.session import Workspace

GROUPS = 8
LARGEST = 2**23


def scaled(vector: str, factor: int) -> Column:
    """Components as floor(factor * x); null if the vector can't be coded."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: F.coalesce(x.cast("double") - x.cast("double") == 0, F.lit(False)) & ~F.isnan(x))
    return F.when(finite & (F.size(v) > 0), F.transform(v, lambda x: F.floor(x.cast("double") * factor)))


def _squared(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all entries, exact for integers."""
    return (x * x).sum(axis=1)[:, None] - 2 * (x @ entries.T) + (entries * entries).sum(axis=1)


class Book:
    """One part's codebook through all rounds so far."""

    def __init__(self, history: list[np.ndarray]):
        self.now, self.round = history[-1], len(history) - 1
        # Entries that start near each other form a group: the nearest of a few far apart ones leads it.
        first = history[0]
        leaders = [0]
        distance = _squared(first, first)
        while len(leaders) < min(GROUPS, len(first)):
            leaders.append(int(distance[leaders].min(axis=0).argmax()))
        group = distance[leaders].argmin(axis=0)
        self.groups = [np.flatnonzero(group == g) for g in range(GROUPS)]
        moved = [np.sqrt(((self.now - then) ** 2).sum(axis=1)) for then in history]
        #: By round and group: the furthest that an entry now lies from its place then.
        self.moved = np.array([[m[g].max(initial=0) for g in self.groups] for m in moved])

    def assign(self, x: np.ndarray, code: np.ndarray, low: np.ndarray, stamp: np.ndarray) -> np.ndarray:
        """Update codes, bounds and stamps in place; return squared distances to the entries chosen.

        ``low`` holds lower bounds for all entries of a group but the one chosen.
        """
        own = ((x - self.now[code]) ** 2).sum(axis=1)
        bound = low - self.moved[stamp, np.arange(GROUPS)]
        # The margin is for rounding; a tie must be measured, as the lower number wins it.
        open_ = bound <= np.sqrt(own)[:, None] * (1 + 1e-5) + 1e-3
        best, chosen = own.copy(), code.copy()
        measured = []
        for g, entries in enumerate(self.groups):
            rows = np.flatnonzero(open_[:, g])
            if len(rows) and len(entries):
                distance = _squared(x[rows], self.now[entries])
                at = distance.argmin(axis=1)
                nearest = distance[np.arange(len(rows)), at]
                distance[np.arange(len(rows)), at] = np.inf
                number = entries[at]
                measured.append((g, rows, number, nearest, distance.min(axis=1)))
                better = (nearest < best[rows]) | ((nearest == best[rows]) & (number < chosen[rows]))
                best[rows[better]], chosen[rows[better]] = nearest[better], number[better]
        changed = np.flatnonzero(chosen != code)
        left = np.array([next(g for g, e in enumerate(self.groups) if k in e) for k in range(len(self.now))])[code[changed]]
        low[changed, left] = np.minimum(bound[changed, left], np.sqrt(own[changed]))
        stamp[changed, left] = self.round
        for g, rows, number, nearest, second in measured:
            low[rows, g] = np.sqrt(np.where(number == chosen[rows], second, nearest))
            stamp[rows, g] = self.round
        code[:] = chosen
        return best


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    """A binary column or one of equal-length lists as a matrix that can be written to."""
    if pa.types.is_binary(column.type):
        return np.frombuffer(bytearray(b"".join(column.to_pylist())), dtype).reshape(len(column), -1)
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def _assign(rows: DataFrame, history: list[np.ndarray], parts: int) -> DataFrame:
    """The rows with each part's code, bounds and stamps brought up to date, and the vector's squared error."""

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Book([book[p] for book in history]) for p in range(parts)]
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch["vector"], np.float64)
            if np.abs(x).max() > LARGEST:
                raise ValueError(f"a vector component lies beyond {LARGEST} after scaling")
            codes, width = _matrix(batch["code"], np.uint8), x.shape[1] // parts
            low, stamp = (_matrix(batch[name], kind).reshape(-1, parts, GROUPS) for name, kind in (("low", np.float32), ("stamp", np.uint8)))
            error = np.zeros(len(x))
            for p, book in enumerate(books):
                code = codes[:, p].astype(np.int64)
                error += book.assign(x[:, p * width : (p + 1) * width], code, low[:, p], stamp[:, p])
                codes[:, p] = code
            new = {"code": codes, "low": low, "stamp": stamp}
            columns = [pa.array([r.tobytes() for r in new[n]], pa.binary()) if n in new
                       else pa.array(error.astype(np.int64)) if n == "error" else batch[n] for n in batch.schema.names]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return rows.mapInArrow(update, rows.schema)


def _means(rows: DataFrame, book: np.ndarray) -> np.ndarray:
    """Each entry as the floored mean of the parts coded by it; unused entries stay."""
    parts, entries, width = book.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(book.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            if len(batch):
                x, codes = _matrix(batch["vector"], np.int64).reshape(-1, parts, width), _matrix(batch["code"], np.uint8)
                for p in range(parts):
                    np.add.at(total[p], codes[:, p], x[:, p])
                    count[p] += np.bincount(codes[:, p], minlength=entries)
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "n": count[part, entry], "total": list(total[part, entry])})

    partial = rows.select("vector", "code").mapInArrow(sums, "part long, entry long, n long, total array<long>")
    new = book.copy()
    # At most one row for each entry of each part.
    for part, entry, n, *total in partial.groupBy("part", "entry").agg(F.sum("n"), *[F.sum(F.col("total")[k]) for k in range(width)]).collect():
        new[part, entry] = np.array(total, np.int64) // n
    return new


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Code every vector of (vec_id, vector, ...), the vector being an array of integers or null.

    Returns (row, code, error), where ``row`` holds the other columns, ``code``
    one byte for each part and ``error`` the squared distance to the entries;
    and the codebooks by part, entry and component. The codebooks start as the
    vectors with the smallest ids.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code of one byte needs 1 to 256 entries")
    space = Workspace(vectors.sparkSession, "vector-codes")
    bounds = parts * GROUPS
    rows = vectors.where("vector is not null").select(
        F.struct(*[c for c in vectors.columns if c != "vector"]).alias("row"), F.col("vector").cast("array<int>"),
        # Nothing is known yet: entry 0 and bounds of 0.
        F.lit(bytes(parts)).alias("code"), F.lit(bytes(4 * bounds)).alias("low"), F.lit(bytes(bounds)).alias("stamp"),
        F.lit(0).cast("long").alias("error"))
    rows = space.write(rows, "round-0")
    ordered = rows.select("row.vec_id", "vector").orderBy("vec_id", "vector")
    first = ordered.first()
    if first is None:
        return rows.select("row", "code", "error"), np.zeros((parts, 0, 0), np.int64)
    length = len(first.vector)
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    rows = rows.where(F.size("vector") == length)
    start = ordered.where(F.size("vector") == length).limit(entries).collect()
    book = np.array([r.vector for r in start], np.int64).reshape(-1, parts, length // parts).transpose(1, 0, 2)
    history = [book]
    for turn in range(1, rounds + 1):
        rows = space.write(_assign(rows, history, parts), f"round-{turn}")
        history.append(_means(rows, history[-1]))
    return space.write(_assign(rows, history, parts).select("row", "code", "error"), "coded"), history[-1]
