"""Vector codes against plain rounds of nearest entries and floored means."""

import numpy as np
import pytest

from cartwise.llm import vector_codes


def plain(x, entries, rounds):
    """Codes, squared distances and codebook of one part."""
    book = x[:entries].copy()
    for turn in range(rounds + 1):
        distance = ((x[:, None] - book[None]) ** 2).sum(axis=2)
        code = distance.argmin(axis=1)
        if turn < rounds:
            for k in set(code):
                book[k] = x[code == k].sum(axis=0) // np.count_nonzero(code == k)
    return code, distance.min(axis=1), book


@pytest.fixture(scope="module")
def vectors():
    """Made-up clusters with many ties and repeated vectors."""
    rng = np.random.default_rng(5)
    centres = rng.integers(-40, 40, (12, 8))
    return np.concatenate([centres[rng.integers(0, 12, 500)] + rng.integers(-3, 4, (500, 8)), np.repeat(centres[:2], 20, axis=0)])


def test_codes_equal_plain_rounds(spark, vectors):
    odd = [(900, None, 1), (901, [1] * 3, 1)]
    rows = spark.createDataFrame([(k, v, 1) for k, v in enumerate(vectors.tolist())] + odd, "vec_id long, vector array<long>, code int")
    coded, books = vector_codes.compress(rows.repartition(3), parts=2, entries=30, rounds=3)
    expected = [plain(vectors[:, 4 * p : 4 * p + 4], 30, 3) for p in range(2)]
    assert all((books[p] == expected[p][2]).all() for p in range(2))
    found = {r.row.vec_id: (list(r.code), r.error) for r in coded.collect()}
    assert found == {k: ([int(e[0][k]) for e in expected], int(sum(e[1][k] for e in expected))) for k in range(len(vectors))}
    none, books = vector_codes.compress(rows.limit(0))
    assert none.count() == 0 and books.size == 0


def test_bounds_hold_and_save_measuring(vectors, monkeypatch):
    """After each round no bound is above the true distance, and later rounds measure few groups."""
    x, history = vectors[:, :4].astype(float), [vectors[:40, :4].astype(float)]
    code, low = np.zeros(len(x), np.int64), np.zeros((len(x), vector_codes.GROUPS), np.float32)
    stamp, measured, squared = np.zeros_like(low, np.uint8), [], vector_codes._squared
    for _ in range(4):
        book, count = vector_codes.Book(history), [0]
        monkeypatch.setattr(vector_codes, "_squared", lambda a, b: count.__setitem__(0, count[0] + len(a) * len(b)) or squared(a, b))
        best = book.assign(x, code, low, stamp)
        monkeypatch.setattr(vector_codes, "_squared", squared)
        measured.append(count[0])
        distance = squared(x, book.now)
        assert (code == distance.argmin(axis=1)).all() and (best == distance.min(axis=1)).all()
        distance[np.arange(len(x)), code] = np.inf
        bound = low - book.moved[stamp, np.arange(vector_codes.GROUPS)]
        for g, entries in enumerate(book.groups):
            assert (bound[:, g] <= np.sqrt(distance[:, entries].min(axis=1)) * (1 + 1e-6)).all()
        history.append(np.array([x[code == k].mean(axis=0).round() if (code == k).any() else book.now[k] for k in range(40)]))
    assert measured[0] == len(x) * 40 and measured[-1] < measured[0] / 2


def test_components_that_cannot_be_coded(spark):
    odd = [(1, [0.5, -0.0009765]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [1.0, float("-inf")]), (6, [])]
    rows = spark.createDataFrame(odd, "vec_id long, embedding array<double>")
    found = rows.select("vec_id", vector_codes.scaled("embedding", 1024).alias("vector")).collect()
    assert {r.vec_id: r.vector for r in found} == {1: [512, -1], 2: None, 3: None, 4: None, 5: None, 6: None}
    huge = spark.createDataFrame([(1, [2**25, 1, 1, 1])], "vec_id long, vector array<long>")
    with pytest.raises(Exception, match="beyond"):
        vector_codes.compress(huge)
