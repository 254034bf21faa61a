"""Blocked top-k against a plain matrix product, with small blocks, ties and barred pairs."""

import numpy as np
import pyarrow as pa
import pytest

from cartwise.operators import blocked

DIM = 6


def _sparse(matrix):
    at = [np.flatnonzero(row) for row in matrix]
    return [(i, p.tolist(), matrix[i][p].tolist()) for i, p in enumerate(at)]


def _vectors(spark, key, matrix, ks=None):
    rows = [r if ks is None else (*r, int(ks[r[0]])) for r in _sparse(matrix)]
    return spark.createDataFrame(rows, f"{key} long, _idx array<int>, _val array<double>" + (", _k int" if ks is not None else ""))


def _expected(left, right, ks, barred):
    scores = np.round(left @ right.T, 9)
    out = set()
    for i, row in enumerate(scores):
        order = sorted((j for j in range(len(row)) if (i, j) not in barred), key=lambda j: (-row[j], j))
        out |= {(i, j, rank) for rank, j in enumerate(order[:ks[i]], 1)}
    return out


@pytest.mark.parametrize("block_rows", [4096, 30, 7])
def test_best_rows_match_the_full_product(spark, block_rows):
    """k is larger than a block for some rows, and many scores tie across blocks."""
    random = np.random.default_rng(3)
    left, right = random.integers(0, 3, (15, DIM)).astype(float), random.integers(-1, 2, (90, DIM)).astype(float)
    right[7] = 0
    ks = random.integers(0, 100, 15)
    barred = {(int(i), int(j)) for i, j in zip(random.integers(0, 15, 300), random.integers(0, 95, 300))}
    exclude = spark.createDataFrame([*barred, *list(barred)[:5], (3, None), (99, 4)], "_lk long, _rk long")
    got = blocked.blocked_top_k(_vectors(spark, "_lk", left, ks), _vectors(spark, "_rk", right), DIM, exclude=exclude,
                                block_rows=block_rows)
    assert {(r._lk, r._rk, r.rank) for r in got.collect()} == _expected(left, right, ks, barred)


def _table(key, matrix):
    return pa.Table.from_pylist([dict(zip((key, "_idx", "_val"), r)) for r in _sparse(matrix)],
                                pa.schema([(key, pa.int64()), ("_idx", pa.list_(pa.int32())), ("_val", pa.list_(pa.float64()))]))


@pytest.mark.parametrize("kind", ["lengths", "topics"])
def test_blocks_are_skipped_but_never_too_early(kind):
    """Long vectors first, or blocks about different positions: few are read, and no better row is missed."""
    random = np.random.default_rng(5)
    right = random.normal(size=(2000, 40))
    if kind == "lengths":
        right *= (1 / np.arange(1, 2001))[:, None]
    else:
        right = np.abs(right) * (np.arange(40) // 4 == np.arange(2000)[:, None] // 200)
    left = random.normal(size=(30, 40)) if kind == "lengths" else np.abs(random.normal(size=(30, 40))) * (np.arange(40) < 4)
    rows, read = _table("_rk", right), []
    packed = [pa.Table.from_batches([blocked.pack(rows.slice(b * 100, 100).append_column("_block", pa.array([b] * 100)))]) for b in range(20)]
    boxes = blocked.boxes(pa.concat_tables(packed))

    def load(b):
        read.append(b)
        return blocked.unpack(packed[b])

    batch = blocked.Batch(_table("_lk", left).append_column("_k", pa.array([10] * 30, pa.int32())),
                          pa.table({"_lk": pa.array([], pa.int64()), "_rk": pa.array([], pa.int64())}), 40)
    for box in boxes:
        assert (batch.bounds(box) >= (left @ right[box.block * 100:box.block * 100 + 100].T).max(axis=1) - 1e-12).all()
    batch.search(boxes, load)
    got = {(r["_lk"], r["_rk"], r["rank"]) for part in batch.ranked() for r in part.to_pylist()}
    assert got == _expected(left, right, [10] * 30, set())
    assert len(read) <= 5


def test_no_rows_on_either_side(spark):
    some = np.eye(DIM)
    none = np.empty((0, DIM))
    for left, right in ((some, none), (none, some), (none, none)):
        assert blocked.blocked_top_k(_vectors(spark, "_lk", left), _vectors(spark, "_rk", right), DIM, 3).isEmpty()


def test_groups_of_a_block_are_skipped_but_never_too_early():
    """One block about ten topics: rows about other topics are not scored, and barred pairs stay out."""
    random = np.random.default_rng(8)
    topic = np.arange(2560) // 256
    right = np.abs(random.normal(size=(2560, 40))) * (np.arange(40) // 4 == topic[:, None])
    left = np.abs(random.normal(size=(30, 40))) * (np.arange(40) < 4)
    rows = _table("_rk", right)
    packed = pa.Table.from_batches([blocked.pack(rows.append_column("_block", pa.array([0] * 2560)))])
    block, scored = blocked.unpack(packed), []

    class Seen(np.ndarray):
        def __matmul__(self, other):
            scored.append(len(self))
            return np.asarray(self) @ other

    block = block._replace(groups=[g._replace(matrix=g.matrix.view(Seen)) for g in block.groups])
    barred = {(i, j) for i in range(0, 30, 3) for j in range(0, 256, 2)}
    batch = blocked.Batch(_table("_lk", left).append_column("_k", pa.array([10] * 30, pa.int32())),
                          pa.table({"_lk": [i for i, _ in barred], "_rk": [j for _, j in barred]}), 40)
    batch.search(blocked.boxes(packed), lambda _: block)
    got = {(r["_lk"], r["_rk"], r["rank"]) for part in batch.ranked() for r in part.to_pylist()}
    assert got == _expected(left, right, [10] * 30, barred)
    assert sum(scored) < 1280
