"""From the raw purchase log to clean lines, quarantined lines and the catalog.

A clean line has a real customer and product: lines whose customer id is
null, NaN or infinite, or whose product id is null, are quarantined with a
reason. Repeated copies of a line (same transaction id) count once. A missing
attribute ('', 'NA' or null) becomes 'MISC'; every other value is kept byte
for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .indexing import with_dense_index

MISSING_ATTR = "MISC"
MISSING_ATTR_TOKENS = ("", "NA")

CLEAN_COLUMNS = ["transaction_id", "customer_id", "product_id", "purchase_count",
                 "prod_name", "prod_cat", "prod_attr", "purchased_at"]


def _customer_missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def _customer_infinite(c: Column) -> Column:
    return F.abs(c) == F.lit(float("inf"))


def reject_reason(raw: DataFrame) -> Column:
    """The first reason that applies to a raw line, or null for a clean one."""
    c = F.col("customer_id")
    return (F.when(_customer_missing(c), F.lit("customer_missing"))
            .when(_customer_infinite(c), F.lit("customer_infinite"))
            .when(F.col("product_id").isNull(), F.lit("product_missing")))


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per transaction id; repeated rows are exact copies."""
    return raw.dropDuplicates(["transaction_id"])


def fill_missing_attr(df: DataFrame, value: str = MISSING_ATTR) -> DataFrame:
    attr = F.col("prod_attr")
    filled = F.when(attr.isNull() | attr.isin(*MISSING_ATTR_TOKENS), F.lit(value)).otherwise(attr)
    return df.withColumn("prod_attr", filled)


def with_valid_keys(raw: DataFrame) -> DataFrame:
    """Raw lines, copies included, that name a real customer and product."""
    c = F.col("customer_id")
    valid = (~_customer_missing(c)) & (~_customer_infinite(c)) & F.col("product_id").isNotNull()
    return raw.filter(valid).withColumn("customer_id", c.cast("long"))


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Clean lines: valid keys, one row per transaction id, attribute filled."""
    kept = distinct_lines(with_valid_keys(raw))
    return fill_missing_attr(kept).select(*CLEAN_COLUMNS)


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Quarantined lines, one per transaction id, with the first failing reason."""
    valid = ~(_customer_missing(F.col("customer_id")) | _customer_infinite(F.col("customer_id"))
              | F.col("product_id").isNull())
    bad = distinct_lines(raw.filter(~valid))
    return bad.select("transaction_id", reject_reason(bad).alias("reason"), "customer_id", "product_id")


def item_catalog(clean: DataFrame) -> DataFrame:
    """One row per product, described by its line with the smallest transaction id.

    ``min_by`` is a mergeable aggregate, so a product sold everywhere is
    reduced map-side before the shuffle.
    """
    first = F.min_by(F.struct("prod_name", "prod_cat", "prod_attr"), F.col("transaction_id"))
    return (clean.groupBy("product_id")
            .agg(first.alias("d"), F.min("transaction_id").alias("first_transaction_id"))
            .select("product_id", "d.prod_name", "d.prod_cat", "d.prod_attr", "first_transaction_id"))


def catalog_row_index(catalog: DataFrame) -> DataFrame:
    """Number catalog products from 1 by first appearance in the log."""
    indexed = with_dense_index(catalog, [F.col("first_transaction_id").asc(), F.col("product_id").asc()],
                               "item_index", start=1)
    return indexed.select("item_index", "product_id", "prod_name", "prod_cat", "prod_attr")
