"""Recommendations learned from purchases as implicit feedback.

A purchase says that the customer is interested, the surer the more was
bought; a missing pair is weak evidence of the opposite. Alternating least
squares learns factors of customers and products from that, and the blocked
top-k ranks the products by them. Returns and cancelled purchases are no sign
of interest and are left out.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocked import blocked_top_k

RANK = 32
CONFIDENCE = 10.0  # weight of a purchase against a missing pair
REGULARISATION = 0.1


def fit(matrix: DataFrame, rank: int = RANK, seed: int = 42) -> ALSModel:
    """Factors of the train matrix (row_index, col_index, value), on the logarithm of the counts."""
    seen = matrix.filter(F.col("value") > 0).select(
        F.col("row_index").cast("int").alias("row_index"), F.col("col_index").cast("int").alias("col_index"),
        F.log1p("value").cast("float").alias("interest"))
    als = ALS(rank=rank, maxIter=10, regParam=REGULARISATION, alpha=CONFIDENCE, implicitPrefs=True, seed=seed,
              userCol="row_index", itemCol="col_index", ratingCol="interest")
    return als.fit(seen)


def recommend_unbought(model: ALSModel, matrix: DataFrame, topn: int = 10) -> DataFrame:
    """(customer_id, rank, product_id, score): the best products outside each customer's matrix row."""
    def vectors(factors: DataFrame, index: str, key: str, name: str) -> DataFrame:
        ids = matrix.select(F.col(index).alias("id"), F.col(key).alias(name)).distinct()
        return factors.join(ids, "id").select(name, F.sequence(F.lit(0), F.lit(model.rank - 1)).alias("_idx"),
                                              F.col("features").cast("array<double>").alias("_val"))

    bought = matrix.select(F.col("customer_id").alias("_lk"), F.col("product_id").alias("_rk"))
    best = blocked_top_k(vectors(model.userFactors, "row_index", "customer_id", "_lk"),
                         vectors(model.itemFactors, "col_index", "product_id", "_rk"), model.rank, topn, bought)
    return best.select(F.col("_lk").alias("customer_id"), "rank", F.col("_rk").alias("product_id"), "score")
