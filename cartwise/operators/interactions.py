"""Customer-product interactions: the cold-start filter and summed strengths.

Clean lines are first reduced to one row per (customer, product) pair, which
shrinks the data before anything keyed by customer alone. A customer's
distinct-product count is then the number of its pairs, so the cold-start
filter never shuffles raw lines, and a customer holding a large share of the
log is spread over many pair keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .indexing import with_dense_index

MIN_PRODUCTS = 5


def customer_product_pairs(clean: DataFrame) -> DataFrame:
    """One row per (customer, product) of the clean lines: summed count
    (null counts 0), first transaction id and number of lines."""
    return (clean.groupBy("customer_id", "product_id")
            .agg(F.sum(F.coalesce(F.col("purchase_count"), F.lit(0.0))).alias("purchase_count"),
                 F.min("transaction_id").alias("first_transaction_id"),
                 F.count(F.lit(1)).alias("n_lines")))


def customer_product_counts(pairs: DataFrame) -> DataFrame:
    """Distinct products and clean lines per customer."""
    return (pairs.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("n_products"), F.sum("n_lines").alias("n_lines")))


def eligible_customers(counts: DataFrame, min_products: int = MIN_PRODUCTS) -> DataFrame:
    """Cold-start filter: customers with at least ``min_products`` distinct products."""
    return counts.filter(F.col("n_products") >= min_products).select("customer_id", "n_products")


def eligible_purchases(clean: DataFrame, eligible: DataFrame) -> DataFrame:
    """Clean lines of eligible customers (a semi-join keeps each line once)."""
    return (clean.join(eligible.select("customer_id"), "customer_id", "left_semi")
            .select("transaction_id", "customer_id", "product_id", "purchase_count"))


def build_interactions(pairs: DataFrame, eligible: DataFrame) -> DataFrame:
    """Interactions: the summed pairs of eligible customers.

    Summing after the filter equals summing the eligible lines, because
    eligibility is a property of the whole customer.
    """
    return (pairs.join(eligible.select("customer_id"), "customer_id", "left_semi")
            .select("customer_id", "product_id", "purchase_count", "first_transaction_id"))


def interaction_row_index(interactions: DataFrame) -> DataFrame:
    """Number interactions 0..N-1 by customer, then product."""
    indexed = with_dense_index(interactions, [F.col("customer_id").asc(), F.col("product_id").asc()],
                               "row_index", start=0)
    return indexed.select("row_index", "customer_id", "product_id", "purchase_count")


def purchased_sets(interactions: DataFrame) -> DataFrame:
    """Each customer's bought products as an ascending array (at most one per catalog product)."""
    return (interactions.groupBy("customer_id")
            .agg(F.sort_array(F.collect_list("product_id")).alias("product_ids"))
            .select("customer_id", "product_ids", F.size("product_ids").cast("long").alias("n")))


def funnel_counts(raw: DataFrame, clean: DataFrame, pairs: DataFrame, eligible: DataFrame,
                  split: DataFrame) -> DataFrame:
    """Row counts at each stage, from raw lines to the train and test split."""
    raw_n = raw.agg(F.count(F.lit(1)).alias("n")).select(F.lit("raw_lines").alias("stage"), "n")
    lines = clean.agg(F.count(F.lit(1)).alias("n")).select(F.lit("lines").alias("stage"), "n")
    per_customer = pairs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("k"), F.sum("n_lines").alias("l"))
    flagged = per_customer.join(eligible.select("customer_id", F.lit(True).alias("ok")), "customer_id", "left")
    cust = flagged.agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count("ok").alias("eligible_buyers"),
        F.coalesce(F.sum(F.when(F.col("ok"), F.col("l"))), F.lit(0)).alias("eligible_lines"),
        F.coalesce(F.sum(F.when(F.col("ok"), F.col("k"))), F.lit(0)).alias("interactions"))
    cust = cust.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("stage"), F.col(name).cast("long").alias("n"))
        for name in ("buyers", "eligible_buyers", "eligible_lines", "interactions")])).alias("s")).select("s.*")
    sides = split.agg(F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).cast("long").alias("train_rows"),
                      F.sum(F.when(F.col("split") == "test", 1).otherwise(0)).cast("long").alias("test_rows"))
    sides = sides.select(F.explode(F.array(
        F.struct(F.lit("train_rows").alias("stage"), F.coalesce("train_rows", F.lit(0)).alias("n")),
        F.struct(F.lit("test_rows").alias("stage"), F.coalesce("test_rows", F.lit(0)).alias("n")))).alias("s")
    ).select("s.*")
    return raw_n.unionByName(lines).unionByName(cust).unionByName(sides)
