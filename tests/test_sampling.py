"""Lists that are much longer than the purchases are made in place, and are those of the plain definition."""

import pytest

from cartwise.functions.hashing import stable_hash_py
from cartwise.operators import sampling

PRODUCTS = [3 * k - 7 for k in range(40)]
BOUGHT = {1: PRODUCTS[:5], 2: PRODUCTS[4:38], 3: PRODUCTS, 4: [PRODUCTS[0], 1000]}


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up baskets: customer 2 leaves few products, 3 none, and 4 has one outside the catalog."""
    catalog = spark.createDataFrame([(p,) for p in PRODUCTS], "product_id long")
    bought = spark.createDataFrame([(c, p) for c, basket in BOUGHT.items() for p in basket], "customer_id long, product_id long")
    return catalog, bought


def after_lists(df):
    """The part of the plan that handles the rows made by the last Python step."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan
    return plan.split("MapInArrow")[0]


def test_unpurchased_products_are_not_shuffled(spark, tables):
    asked = spark.createDataFrame([(c,) for c in (1, 1, 2, 3, 4, 5)], "customer_id long")
    found = sampling.unpurchased_products(asked, *tables)
    assert sorted(map(tuple, found.collect())) == sorted((c, p) for c, basket in BOUGHT.items() for p in PRODUCTS if p not in basket)
    assert "Exchange" not in after_lists(found) and "Join" not in after_lists(found)


def test_negative_samples_are_the_first_unbought_draws(tables, monkeypatch):
    monkeypatch.setattr(sampling, "HELD_OUT", 2)  # customers are dealt to several tasks
    catalog, bought = tables
    found = sampling.negative_samples(bought, bought, catalog, size=10)
    expected = set()
    for c, basket in BOUGHT.items():
        pool = [p for p in PRODUCTS if p not in basket]
        for p in basket:
            kept, draw = (pool, 0) if len(pool) < 10 else ([], 0)
            while len(kept) < min(10, len(pool)):
                drawn = PRODUCTS[stable_hash_py(p, draw) % len(PRODUCTS)]
                kept += [drawn] if drawn in pool and drawn not in kept else []
                draw += 1
            expected |= {(c, p, n, k + 1) for k, n in enumerate(kept)}
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == expected and len(rows) == len(expected)
    assert "Exchange" not in after_lists(found) and "Join" not in after_lists(found)
