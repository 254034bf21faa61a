"""Exact-size hold-out split, stratified by customer, with a fixed seed.

With N interactions the test side gets ceil(test_size * N) rows. Customer c
with n_c rows gets the train quota floor(n_c * N_train / N); the leftover
train slots go one each to the customers with the largest remainders
(n_c * N_train mod N), ties by the customer's hash, then id. Inside a
customer, rows are ordered by the hash of (seed, customer, product) and the
first quota rows are train.

Both rankings are global dense indexes over range partitions, so neither a
hot customer nor the whole customer list lands in a single task. Products of
counts use 38-digit decimals, which cannot overflow.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import stable_hash
from .indexing import with_dense_index

TEST_SIZE = 0.3
SEED = 42

_WIDE = "decimal(38,0)"


def split_sizes(n: int, test_size: float = TEST_SIZE) -> tuple[int, int]:
    """(N_train, N_test) with N_test = ceil(test_size * N) in exact arithmetic."""
    frac = Fraction(str(test_size))
    n_test = -((-n * frac.numerator) // frac.denominator)
    return n - n_test, n_test


def holdout_split(interactions: DataFrame, test_size: float = TEST_SIZE, seed: int = SEED) -> DataFrame:
    """Label each interaction 'train' or 'test'; columns of interactions plus ``split``."""
    base = interactions.select("customer_id", "product_id", "purchase_count")
    hashed = base.withColumn("_h", stable_hash(F.lit(seed), F.col("customer_id"), F.col("product_id")))
    ordered = with_dense_index(hashed, [F.col("customer_id").asc(), F.col("_h").asc(), F.col("product_id").asc()],
                               "_pos")
    customers = (ordered.groupBy("customer_id")
                 .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_start")))
    n = customers.agg(F.sum("_n")).first()[0] or 0
    n_train, _ = split_sizes(int(n), test_size)
    share = F.col("_n").cast(_WIDE) * F.lit(n_train).cast(_WIDE)
    total = F.lit(max(int(n), 1)).cast(_WIDE)
    # Exact integer division: subtract the remainder first, so no rounding.
    quotas = (customers
              .withColumn("_rem", share % total)
              .withColumn("_quota", ((share - F.col("_rem")) / total).cast("long"))
              .withColumn("_hc", stable_hash(F.lit(seed), F.col("customer_id"))))
    leftover = n_train - (quotas.agg(F.sum("_quota")).first()[0] or 0)
    ranked = with_dense_index(quotas, [F.col("_rem").desc(), F.col("_hc").asc(), F.col("customer_id").asc()],
                              "_rank")
    final = ranked.select("customer_id", "_start",
                          (F.col("_quota") + F.when(F.col("_rank") < leftover, 1).otherwise(0)).alias("_train"))
    labelled = ordered.join(final, "customer_id")
    split = F.when(F.col("_pos") - F.col("_start") < F.col("_train"), F.lit("train")).otherwise(F.lit("test"))
    return labelled.select("customer_id", "product_id", "purchase_count", split.alias("split"))
