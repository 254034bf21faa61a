"""Approximate answers that trade a stated error for one cheap pass.

Counts over the whole log use HyperLogLog sketches, one a day, which merge and
have a fixed size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ("buyers", "products", "pairs")
SKETCH_BITS = 17  # 2**17 registers: a standard error of 0.3 %, in 64 KB a sketch


def approx_products_per_customer(clean: DataFrame) -> DataFrame:
    """(customer_id, n_products_est), from the distinct pairs.

    The pairs spread even the largest customer over all tasks and combine
    before the shuffle, so the exact count costs less than a sketch each.
    """
    pairs = clean.select("customer_id", "product_id").distinct()
    return pairs.groupBy("customer_id").agg(F.count("product_id").cast("double").alias("n_products_est"))


def daily_sketches(lines: DataFrame) -> DataFrame:
    """(day, buyers, products, pairs): sketches of each day's distinct values.

    Copies of a line change no sketch, so raw lines will do. Sketches of new days can be added
    to those kept from before, and any choice of days merged.
    """
    pair = F.xxhash64("customer_id", "product_id")
    return lines.groupBy(F.to_date("purchased_at").alias("day")).agg(
        *[F.hll_sketch_agg(value, F.lit(SKETCH_BITS)).alias(name)
          for name, value in zip(MEASURES, (F.col("customer_id"), F.col("product_id"), pair))])


def approx_funnel_counts(sketches: DataFrame) -> DataFrame:
    """(measure, estimate) for distinct buyers, products and customer-product pairs over all days given."""
    row = sketches.agg(*[F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(m)), F.lit(0)).alias(m) for m in MEASURES])
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("estimate")) for m in MEASURES])).alias("m")).select("m.*")


def top_popular(interactions: DataFrame, n: int = 100) -> DataFrame:
    """(product_id, purchase_count_est, rank) of the n most popular products.

    Sums combine map-side and only the best n rows per task reach the final
    top-n step, so the estimate here is exact, which is within any error bound.
    """
    sums = interactions.groupBy("product_id").agg(F.sum("purchase_count").alias("purchase_count_est"))
    top = sums.orderBy(F.col("purchase_count_est").desc(), F.col("product_id").asc()).limit(n)
    # At most n rows remain, so numbering them in one partition is bounded.
    w = Window.orderBy(F.col("purchase_count_est").desc(), F.col("product_id").asc())
    ranked = top.select("product_id", "purchase_count_est", F.row_number().over(w).alias("rank"))
    return ranked.select("product_id", "purchase_count_est", F.col("rank").cast("int"))
