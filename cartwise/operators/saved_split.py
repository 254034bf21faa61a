"""Exporting a split, and reusing a split saved by an earlier run.

An export row carries the details of its interaction's first purchase line
and a count narrowed to float (ids stay 64-bit, since float would round ids
above 2^24). A saved split is reloaded with a declared schema and joined to
the clean lines by its row index, which an earlier run took from a row
number, so the audit reports how many indexes match no line and how many
matched lines disagree with the saved customer or product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def export_with_details(split: DataFrame, interactions: DataFrame, clean: DataFrame) -> DataFrame:
    """(transaction_id, purchase_count float, customer_id, product_id, prod_name, prod_cat, prod_attr, split)."""
    keyed = split.join(interactions.select("customer_id", "product_id", "first_transaction_id"),
                       ["customer_id", "product_id"])
    lines = clean.select(F.col("transaction_id").alias("first_transaction_id"),
                         F.col("customer_id").alias("_c"), F.col("product_id").alias("_p"),
                         "prod_name", "prod_cat", "prod_attr")
    joined = keyed.join(lines, "first_transaction_id", "left")
    return joined.select(F.col("first_transaction_id").alias("transaction_id"),
                         F.col("purchase_count").cast("float").alias("purchase_count"),
                         F.col("_c").alias("customer_id"), F.col("_p").alias("product_id"),
                         "prod_name", "prod_cat", "prod_attr", "split")


def saved_split_details(saved: DataFrame, clean: DataFrame) -> DataFrame:
    """One row per saved row, with the clean line whose transaction id is its row index."""
    lines = clean.select(F.col("transaction_id").alias("row_index"), "customer_id", "product_id",
                         "prod_name", "prod_cat", "prod_attr")
    joined = saved.select("row_index", "purchase_count", "split_name").join(lines, "row_index", "left")
    return joined.select(F.col("row_index").alias("transaction_id"), "purchase_count", "customer_id",
                         "product_id", "prod_name", "prod_cat", "prod_attr", "split_name")


def unmatched_count(details: DataFrame) -> DataFrame:
    """(n_rows, n_unmatched): saved rows whose index matches no clean line."""
    return details.agg(F.count(F.lit(1)).alias("n_rows"),
                       F.sum(F.when(F.col("customer_id").isNull(), 1).otherwise(0)).cast("long").alias("n_unmatched"))


def saved_split_audit(saved: DataFrame, clean: DataFrame) -> DataFrame:
    """Per split name and overall: rows, distinct pairs, repeats, cross pairs, unmatched, mismatched."""
    lines = clean.select(F.col("transaction_id").alias("row_index"), F.col("customer_id").alias("_lc"),
                         F.col("product_id").alias("_lp"), F.lit(True).alias("_matched"))
    rows = saved.join(lines, "row_index", "left")
    unmatched = F.when(F.col("_matched").isNull(), 1).otherwise(0)
    mismatched = F.when(F.col("_matched") & ((F.col("_lc") != F.col("customer_id"))
                                             | (F.col("_lp") != F.col("product_id"))), 1).otherwise(0)
    pair_sides = (saved.groupBy("customer_id", "product_id")
                  .agg(F.max(F.when(F.col("split_name") == "train", 1).otherwise(0)).alias("_tr"),
                       F.max(F.when(F.col("split_name") == "test", 1).otherwise(0)).alias("_te")))
    n_cross = pair_sides.agg(F.sum(F.col("_tr") * F.col("_te"))).first()[0] or 0
    pair = F.struct("customer_id", "product_id")

    def summary(df: DataFrame, name) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(pair).alias("n_pairs"),
                      F.sum(unmatched).cast("long").alias("n_unmatched"),
                      F.sum(mismatched).cast("long").alias("n_mismatched")).select(
            F.lit(name).alias("split_name") if isinstance(name, str) else name, "*")

    per_split = (rows.groupBy("split_name")
                 .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(pair).alias("n_pairs"),
                      F.sum(unmatched).cast("long").alias("n_unmatched"),
                      F.sum(mismatched).cast("long").alias("n_mismatched")))
    overall = summary(rows, "all")
    both = per_split.unionByName(overall).withColumn("n_cross_pairs", F.lit(int(n_cross)).cast("long"))
    return both.select("split_name", F.col("n_rows").cast("long"), F.col("n_pairs").cast("long"),
                       (F.col("n_rows") - F.col("n_pairs")).cast("long").alias("n_repeated"),
                       "n_cross_pairs", F.coalesce("n_unmatched", F.lit(0)).alias("n_unmatched"),
                       F.coalesce("n_mismatched", F.lit(0)).alias("n_mismatched"))
