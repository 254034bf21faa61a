"""The popularity model: products ranked by total interaction strength.

Popularity ignores who asks, so an answer is the ranking without the excluded
products. The places of a request's excluded products, in order, leave gaps, and
only the places in them that answer the request are listed: topn for each one,
however many products it excludes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .indexing import with_dense_index

MODEL_NAME = "Popularity"
RANKING_HEAD = 10_000  # products of the ranking that every task may hold


def product_popularity(interactions: DataFrame) -> DataFrame:
    """One row per product: summed strength and rank (strength desc, product asc)."""
    sums = interactions.groupBy("product_id").agg(F.sum("purchase_count").alias("purchase_count"))
    ranked = with_dense_index(sums, [F.col("purchase_count").desc(), F.col("product_id").asc()], "rank", start=1)
    return ranked.select("product_id", "purchase_count", F.col("rank").cast("int").alias("rank"))


def top_popular_excluding(requests: DataFrame, popularity: DataFrame, excluded: DataFrame, key: str,
                          head: int = RANKING_HEAD) -> DataFrame:
    """The best ``topn`` products of each request outside its excluded ones: (key, rank, product_id, score).

    ``requests`` has one row per ``key`` with its ``topn``; ``excluded`` has distinct
    (key, product_id) pairs. Where fewer products are left than asked for, the list is shorter.
    """
    n_products = popularity.agg(F.max("rank")).first()[0] or 0
    place = F.col("rank").cast("long").alias("_place")
    taken = (excluded.select(key, "product_id").join(popularity.select("product_id", place), "product_id")
             .select(key, "_place", F.lit(None).cast("long").alias("_topn")))
    end = requests.filter(F.col("topn") > 0).select(key, F.lit(n_products + 1).cast("long").alias("_place"),
                                                    F.col("topn").cast("long").alias("_topn"))
    of_key = Window.partitionBy(key)
    in_order = of_key.orderBy("_place")
    gaps = taken.unionByName(end).select(
        key, "_place", F.max("_topn").over(of_key).alias("_topn"),
        F.lag("_place", 1, 0).over(in_order).alias("_before"), (F.row_number().over(in_order) - 1).alias("_skipped"))
    # With s taken places before a gap, place p in it is answer p - s.
    last = F.least(F.col("_place") - 1, F.col("_topn") + F.col("_skipped"))
    free = (gaps.filter(F.col("_topn").isNotNull() & (last > F.col("_before")))
            .select(key, "_skipped", F.explode(F.sequence(F.col("_before") + 1, last)).alias("_place"))
            .select(key, "_place", (F.col("_place") - F.col("_skipped")).cast("int").alias("rank")))
    ranking = popularity.select(place, "product_id", F.col("purchase_count").alias("score"))
    # Nearly all answers lie in the head of the ranking, whose size is fixed; the rest have no common place.
    top = free.filter(F.col("_place") <= head).join(F.broadcast(ranking.filter(F.col("_place") <= head)), "_place")
    rest = free.filter(F.col("_place") > head).join(ranking.filter(F.col("_place") > head), "_place")
    return top.unionByName(rest).select(key, "rank", "product_id", "score")


def popular_unbought(eligible: DataFrame, interactions: DataFrame, popularity: DataFrame, catalog: DataFrame,
                     topn: int = 10) -> DataFrame:
    """The ``topn`` most popular products each eligible customer has not bought, with details."""
    customers = eligible.select("customer_id", F.lit(topn).alias("topn"))
    recs = top_popular_excluding(customers, popularity, interactions, "customer_id")
    details = catalog.select("product_id", "prod_name", "prod_cat", "prod_attr")
    return (recs.join(details, "product_id", "left")
            .select("customer_id", "rank", "product_id", F.col("score").alias("purchase_count"),
                    "prod_name", "prod_cat", "prod_attr"))


def recommend_popular(requests: DataFrame, popularity: DataFrame) -> DataFrame:
    """Answer valid popularity requests: top-n popular products outside each ignore list."""
    ignored = requests.select("request_id", F.explode("ignore_products").alias("product_id")).distinct()
    recs = top_popular_excluding(requests, popularity, ignored, "request_id")
    return (recs.join(requests.select("request_id", "customer_id"), "request_id")
            .select("request_id", "customer_id", "rank", "product_id", "score"))
