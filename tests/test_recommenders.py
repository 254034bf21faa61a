"""Recommendations with category limits, for newcomers and from implicit feedback."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartwise.operators import content
from cartwise.plans import jobs
from cartwise.plans.context import PurchaseData
from cartwise.sources import tables


@pytest.fixture(scope="module")
def data(spark, small_dir):
    return PurchaseData(spark, small_dir, "recommender-tests")


def test_category_limit_matches_a_walk_down_the_whole_ranking(spark, small_dir, data):
    shelves = tables.shelf_categories(spark, small_dir)
    got = content.diverse_recommendations(data.profiles, data.vectors, data.catalog, data.vocabulary,
                                          data.interactions, shelves, first_depth=5)
    names = {r.product_id: (r.category or "").strip(" ").lower() or None for r in shelves.collect()}
    bought = {tuple(r) for r in data.interactions.select("customer_id", "product_id").collect()}
    similar = content.similar_products(data.profiles, data.vectors, data.catalog, data.vocabulary, data.n_products)
    expected, taken, seen = set(), Counter(), Counter()
    for r in similar.orderBy("customer_id", "rank").collect():
        if (r.customer_id, r.product_id) in bought or taken[r.customer_id] == 10:
            continue
        category = names.get(r.product_id)
        seen[r.customer_id, category] += 1
        if category is None or seen[r.customer_id, category] <= 3:
            taken[r.customer_id] += 1
            expected.add((r.customer_id, taken[r.customer_id], r.product_id, category))
    assert {tuple(r) for r in got.drop("score").collect()} == expected


def test_newcomers_get_unbought_products_of_the_saved_catalog(spark, small_dir, data):
    early = F.col("transaction_id") % 2 == 0
    old, new = data.raw.filter(early), data.raw.filter(~early)
    got = jobs.recommend_to_newcomers(spark, small_dir, old, new).toPandas()
    renamed = new.withColumns({"prod_name": F.lit("renamed"), "prod_attr": F.lit("other")})
    again = jobs.recommend_to_newcomers(spark, small_dir, old, renamed).toPandas()
    order = ["customer_id", "rank"]
    assert got.sort_values(order).drop(columns="score").values.tolist() == \
        again.sort_values(order).drop(columns="score").values.tolist()
    before = PurchaseData(spark, small_dir, "before", old)
    newcomers = {r.customer_id for r in data.eligible.join(before.eligible, "customer_id", "left_anti").collect()}
    assert len(got) and set(got["customer_id"]) <= newcomers
    assert set(got["product_id"]) <= {r.product_id for r in before.catalog.collect()}
    bought = {tuple(r) for r in data.interactions.select("customer_id", "product_id").collect()}
    assert not bought & set(zip(got["customer_id"], got["product_id"]))


def test_implicit_feedback_finds_held_out_purchases(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = jobs.implicit_feedback_recommendations(spark, folder)
    split = PurchaseData(spark, folder, "implicit-test")
    pair = ["customer_id", "product_id"]
    assert got.join(split.train, pair, "left_semi").isEmpty()
    assert split.test.join(got, pair, "left_semi").count() >= 0.05 * split.test.count()
