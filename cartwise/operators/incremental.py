"""Upserting a new batch of purchase lines into stored tables.

The stored state is the table itself plus what the next merge needs: the
transaction ids already applied (so a line repeated across batches counts
once), and for interactions the pairs of customers not yet eligible (so a
customer that reaches the threshold later enters with all its lines). A
merge reads only the new lines and the stored tables and writes new
versions; nothing is recomputed from the full history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import cleaning
from . import interactions as inter


def new_lines(batch: DataFrame, applied_ids: DataFrame) -> DataFrame:
    """Clean lines of the batch whose transaction id was not applied before."""
    clean = cleaning.clean_transactions(batch)
    return clean.join(applied_ids.select("transaction_id"), "transaction_id", "left_anti")


def merge_catalog(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """Insert unseen products; replace a product's description when the batch has an earlier line."""
    incoming = cleaning.item_catalog(lines).select(
        "product_id", F.col("prod_name").alias("_n"), F.col("prod_cat").alias("_c"),
        F.col("prod_attr").alias("_a"), F.col("first_transaction_id").alias("_t"))
    merged = catalog.join(incoming, "product_id", "full_outer")
    take_new = F.col("first_transaction_id").isNull() | (F.col("_t") < F.col("first_transaction_id"))
    return merged.select(
        "product_id",
        F.when(take_new, F.col("_n")).otherwise(F.col("prod_name")).alias("prod_name"),
        F.when(take_new, F.col("_c")).otherwise(F.col("prod_cat")).alias("prod_cat"),
        F.when(take_new, F.col("_a")).otherwise(F.col("prod_attr")).alias("prod_attr"),
        F.when(take_new, F.col("_t")).otherwise(F.col("first_transaction_id")).alias("first_transaction_id"))


def merge_pairs(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the batch's per-pair sums to the stored pair table (sums add, first ids take the minimum)."""
    incoming = inter.customer_product_pairs(lines).select(
        "customer_id", "product_id", F.col("purchase_count").alias("_s"),
        F.col("first_transaction_id").alias("_f"), F.col("n_lines").alias("_n"))
    merged = pairs.join(incoming, ["customer_id", "product_id"], "full_outer")
    return merged.select(
        "customer_id", "product_id",
        (F.coalesce("purchase_count", F.lit(0.0)) + F.coalesce("_s", F.lit(0.0))).alias("purchase_count"),
        F.least("first_transaction_id", "_f").alias("first_transaction_id"),
        (F.coalesce("n_lines", F.lit(0)) + F.coalesce("_n", F.lit(0))).alias("n_lines"))


def interactions_from_pairs(pairs: DataFrame, min_products: int = inter.MIN_PRODUCTS) -> DataFrame:
    eligible = inter.eligible_customers(inter.customer_product_counts(pairs), min_products)
    return inter.build_interactions(pairs, eligible)
