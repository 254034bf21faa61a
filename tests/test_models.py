"""Models and samplers that SQL cannot state, checked against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwise.operators import approx, factorization, sampling
from cartwise.plans.context import PurchaseData


@pytest.fixture(scope="module")
def data(spark, small_dir):
    return PurchaseData(spark, small_dir, "model-tests")


def _dense(matrix):
    rows = matrix.select("row_index", "col_index", "value").collect()
    a = np.zeros((max(r[0] for r in rows) + 1, max(r[1] for r in rows) + 1))
    for i, j, v in rows:
        a[i, j] = v
    return a


def test_truncated_svd_matches_numpy(data):
    a = _dense(data.matrix)
    expected = np.linalg.svd(a, compute_uv=False)[:factorization.RANK]
    np.testing.assert_allclose(data.factors.sigma, expected, rtol=1e-6)


def test_svd_scores_are_rank_k_reconstruction(data):
    a = _dense(data.matrix)
    u, s, vt = np.linalg.svd(a, full_matrices=False)
    k = factorization.RANK
    approx_a = (u[:, :k] * s[:k]) @ vt[:k]
    index = data.matrix.select("row_index", "col_index", "customer_id", "product_id").toPandas()
    pairs = data.matrix.select("customer_id", "product_id")
    got = factorization.svd_scores(data.factors, pairs).toPandas().merge(index, on=["customer_id", "product_id"])
    want = approx_a[got["row_index"].to_numpy(), got["col_index"].to_numpy()]
    np.testing.assert_allclose(got["score"].to_numpy(), want, atol=1e-6 * max(1.0, np.abs(a).max()))


def test_randomized_svd_close_to_exact(data):
    a = _dense(data.matrix)
    expected = np.linalg.svd(a, compute_uv=False)[:factorization.RANK]
    got = factorization.randomized_svd(data.matrix).sigma
    np.testing.assert_allclose(got[:3], expected[:3], rtol=1e-3)
    assert np.all(np.diff(got) <= 1e-9)


def test_randomized_svd_passes_over_the_customers_once_an_iteration(data):
    """Joining every cell with its factors, and each step's small products, took more than a hundred jobs."""
    context = data.matrix.sparkSession.sparkContext
    context.setJobGroup("randomized-svd", "one pass an iteration")
    try:
        found = factorization.randomized_svd(data.matrix)
        assert len(context.statusTracker().getJobIdsForGroup("randomized-svd")) < 60
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    a = _dense(data.matrix)
    v = np.array([r.v for r in found.products.orderBy("product_id").collect()])
    np.testing.assert_allclose(np.linalg.norm(a @ v[:, :3], axis=0), found.sigma[:3], rtol=1e-6)
    np.testing.assert_allclose(v.T @ v, np.eye(len(found.sigma)), atol=1e-9)


def test_negative_samples_are_unbought_distinct_and_full(data):
    negs = data.negatives.toPandas()
    bought = set(map(tuple, data.interactions.select("customer_id", "product_id").toPandas().to_numpy()))
    catalog = data.catalog.count()
    assert not any((c, n) in bought for c, n in zip(negs["customer_id"], negs["negative_id"]))
    per_pair = negs.groupby(["customer_id", "product_id"])
    assert (per_pair["negative_id"].nunique() == per_pair.size()).all()
    bought_n = data.interactions.groupBy("customer_id").count().toPandas().set_index("customer_id")["count"]
    sizes = per_pair.size().reset_index(name="n")
    want = np.minimum(sampling.SAMPLE_SIZE, catalog - sizes["customer_id"].map(bought_n))
    assert (sizes["n"].to_numpy() == want.to_numpy()).all()
    test_pairs = data.test.select("customer_id", "product_id").distinct().count()
    assert len(sizes) == test_pairs or (want == 0).any()


def test_negative_samples_are_repeatable(data):
    again = sampling.negative_samples(data.test, data.interactions, data.catalog)
    assert data.negatives.exceptAll(again).isEmpty() and again.exceptAll(data.negatives).isEmpty()


def test_products_per_customer_are_exact(data):
    est = approx.approx_products_per_customer(data.clean).toPandas().set_index("customer_id")["n_products_est"]
    exact = data.clean.toPandas().groupby("customer_id")["product_id"].nunique()
    assert (est.sort_index() == exact.sort_index()).all() and len(est) == len(exact)
