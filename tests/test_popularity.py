"""Popular products outside excluded ones, and sketches of the log."""

import random

import pytest

from cartwise.operators import approx, popularity


@pytest.mark.parametrize("head", [0, 5, 1000])
def test_answers_skip_what_is_excluded(spark, head):
    draw = random.Random(4)
    ranking = [(100 + k, 50.0 - k, k + 1) for k in range(30)]
    sizes = {0: 3, 1: 10, 2: 0, 3: 99, 4: 5, 5: 4}
    excluded = {0: set(), 1: {100, 101, 102, 105, 129}, 2: {100}, 3: set(draw.sample(range(100, 130), 12)),
                4: set(range(100, 130)), 5: {7, 103}, 9: {101}}
    found = popularity.top_popular_excluding(
        spark.createDataFrame(list(sizes.items()), "customer_id long, topn int"),
        spark.createDataFrame(ranking, "product_id long, purchase_count double, rank int"),
        spark.createDataFrame([(c, p) for c, ps in excluded.items() for p in ps], "customer_id long, product_id long"),
        "customer_id", head)
    expected = set()
    for customer, topn in sizes.items():
        left = [(p, s) for p, s, _ in ranking if p not in excluded[customer]][:topn]
        expected |= {(customer, k + 1, p, s) for k, (p, s) in enumerate(left)}
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_sketches_of_days_merge(spark):
    lines = spark.range(40_000).selectExpr("id % 5000 AS customer_id", "id % 70 AS product_id",
                                           "timestamp'2024-01-01' + make_interval(0, 0, 0, cast(id % 9 AS int)) AS purchased_at")
    sketches = approx.daily_sketches(lines.unionByName(lines))
    assert sketches.count() == 9
    found = {r.measure: r.estimate for r in approx.approx_funnel_counts(sketches).collect()}
    assert found == pytest.approx({"buyers": 5000, "products": 70, "pairs": 35_000}, rel=0.02)
    assert {r.estimate for r in approx.approx_funnel_counts(sketches.limit(0)).collect()} == {0}
