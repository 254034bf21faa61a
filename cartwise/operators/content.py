"""The content model: TF-IDF product vectors and strength-weighted customer profiles.

A product's text is its name immediately followed by its attribute. Text is
lower-cased and split into maximal runs of two or more letters, digits or
underscores; stop words are dropped before pairing neighbours into bigrams,
so a bigram may span a dropped word. Terms are kept by document frequency
(between ``min_df`` and ``max_df`` of all catalog products) and capped at
the ``max_features`` most frequent. Weights are count * (ln((1 + n) /
(1 + df)) + 1), scaled to unit length per product.

A customer's profile is the strength-weighted mean of the vectors of the
products it bought, scaled to unit length, so the cosine of a profile with a
product vector is their dot product.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.ordering import score_order
from .blocked import blocked_top_k

MODEL_NAME = "Content-Based"
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
MIN_DF = 0.003
MAX_DF = 0.5
MAX_FEATURES = 5000
TOP_SIMILAR = 1000
TOP_TERMS = 20
CANCELLED = 1e-12  # returns that cancel purchases leave no more than this share, from rounding


def item_text(catalog: DataFrame, sep: str = "") -> DataFrame:
    """(product_id, text): name immediately followed by attribute."""
    return catalog.select("product_id", F.concat_ws(sep, "prod_name", "prod_attr").alias("text"))


def item_terms(texts: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """(product_id, term, count) of unigrams and bigrams, bigrams joining words with stop words left out."""
    tokens = F.regexp_extract_all(F.lower(F.col("text")), F.lit(TOKEN_PATTERN), 0)
    stops = stop_terms.select(F.lower("term").alias("term")).distinct()
    kept = texts.select("product_id", F.posexplode(tokens).alias("_at", "term")).join(stops, "term", "left_anti")
    following = F.lead("term").over(Window.partitionBy("product_id").orderBy("_at"))
    pairs = kept.select("product_id", "term", following.alias("_next"))
    both = F.array_compact(F.array("term", F.when(F.col("_next").isNotNull(), F.concat("term", F.lit(" "), "_next"))))
    return (pairs.select("product_id", F.explode(both).alias("term"))
            .groupBy("product_id", "term").agg(F.count(F.lit(1)).alias("count")))


def term_vocabulary(terms: DataFrame, n_products: int, min_df: float = MIN_DF, max_df: float = MAX_DF,
                    max_features: int = MAX_FEATURES) -> DataFrame:
    """(term, term_index, doc_freq, idf) of the kept terms."""
    stats = terms.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"), F.sum("count").alias("_total"))
    kept = stats.filter((F.col("doc_freq") >= F.lit(min_df * n_products))
                        & (F.col("doc_freq") <= F.lit(max_df * n_products)))
    top = kept.orderBy(F.col("_total").desc(), F.col("term").asc()).limit(max_features)
    # At most max_features rows: numbering them in one partition is bounded.
    w = Window.orderBy("term")
    idf = F.log((F.lit(1.0) + F.lit(n_products)) / (F.lit(1.0) + F.col("doc_freq"))) + F.lit(1.0)
    return top.select("term", (F.row_number().over(w) - 1).cast("int").alias("term_index"),
                      F.col("doc_freq").cast("long"), idf.alias("idf"))


def tfidf_vectors(terms: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(product_id, term, weight): unit-length TF-IDF vectors."""
    raw = terms.join(F.broadcast(vocabulary.select("term", "idf")), "term").select(
        "product_id", "term", (F.col("count") * F.col("idf")).alias("_raw"))
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(Window.partitionBy("product_id")))
    return raw.select("product_id", "term", (F.col("_raw") / norm).alias("weight")).filter(F.col("weight") != 0)


def customer_profiles(interactions: DataFrame, vectors: DataFrame) -> DataFrame:
    """(customer_id, term, weight): unit-length, strength-weighted mean vectors.

    Dividing by the total strength S keeps the profile's sign when S is
    negative; customers with S = 0 or an all-zero sum have no profile.
    """
    totals = interactions.groupBy("customer_id").agg(F.sum("purchase_count").alias("_s"))
    sums = (interactions.join(vectors, "product_id")
            .groupBy("customer_id", "term")
            .agg(F.sum(F.col("purchase_count") * F.col("weight")).alias("_acc"),
                 F.sum(F.abs(F.col("purchase_count") * F.col("weight"))).alias("_size"))
            .filter(F.abs("_acc") > F.col("_size") * CANCELLED))
    raw = sums.join(totals.filter(F.col("_s") != 0), "customer_id").select(
        "customer_id", "term", (F.col("_acc") / F.col("_s")).alias("_raw"))
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(Window.partitionBy("customer_id")))
    profiles = raw.select("customer_id", "term", (F.col("_raw") / norm).alias("weight"))
    return profiles.filter((F.col("weight") != 0) & ~F.isnan("weight"))


def profile_top_terms(profiles: DataFrame, vocabulary: DataFrame, n: int = TOP_TERMS) -> DataFrame:
    """(customer_id, rank, term, relevance): the n most relevant vocabulary terms.

    Terms missing from a profile have relevance 0 and fill the list after the
    positive ones. Only the first (n + profile size) vocabulary terms can be
    needed as fillers, so each customer expands at most that many.
    """
    sizes = profiles.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_nnz"))
    v = vocabulary.count()
    fill = sizes.select("customer_id", F.explode(F.sequence(
        F.lit(0), F.least(F.lit(v - 1), F.col("_nnz") + F.lit(n - 1)).cast("int"))).alias("term_index"))
    fill = fill.join(F.broadcast(vocabulary.select("term_index", "term")), "term_index")
    fill = fill.join(profiles.select("customer_id", "term"), ["customer_id", "term"], "left_anti")
    cands = profiles.select("customer_id", "term", F.col("weight").alias("relevance")).unionByName(
        fill.select("customer_id", "term", F.lit(0.0).alias("relevance")))
    w = Window.partitionBy("customer_id").orderBy(*score_order("relevance", "term"))
    return (cands.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("customer_id", F.col("rank").cast("int"), "term", "relevance"))


def _sparse_rows(df: DataFrame, key: str, vocabulary: DataFrame) -> DataFrame:
    """(key -> _lk/_rk, _idx, _val) sparse vectors over vocabulary positions."""
    indexed = df.join(F.broadcast(vocabulary.select("term", "term_index")), "term")
    pairs = indexed.groupBy(key).agg(F.collect_list(F.struct("term_index", "weight")).alias("_p"))
    return pairs.select(key, F.transform("_p", lambda x: x["term_index"]).alias("_idx"),
                        F.transform("_p", lambda x: x["weight"]).alias("_val"))


def similar_products(profiles: DataFrame, vectors: DataFrame, catalog: DataFrame, vocabulary: DataFrame,
                     topn: int = TOP_SIMILAR, exclude: DataFrame | None = None) -> DataFrame:
    """(customer_id, rank, product_id, score): each profile's best ``topn`` catalog products.

    Every catalog product competes, including those sharing no term with the
    profile (score 0) and those without a vector, but for the (customer_id,
    product_id) pairs of ``exclude``.
    """
    dim = vocabulary.count()
    left = _sparse_rows(profiles, "customer_id", vocabulary).withColumnRenamed("customer_id", "_lk")
    product_vecs = _sparse_rows(vectors, "product_id", vocabulary)
    right = (catalog.select("product_id").join(product_vecs, "product_id", "left")
             .select(F.col("product_id").alias("_rk"),
                     F.coalesce("_idx", F.array().cast("array<int>")).alias("_idx"),
                     F.coalesce("_val", F.array().cast("array<double>")).alias("_val")))
    if exclude is not None:
        exclude = exclude.select(F.col("customer_id").alias("_lk"), F.col("product_id").alias("_rk"))
    top = blocked_top_k(left, right, max(dim, 1), topn, exclude)
    return top.select(F.col("_lk").alias("customer_id"), "rank", F.col("_rk").alias("product_id"), "score")


def similar_for(requests: DataFrame, profiles: DataFrame, vectors: DataFrame, catalog: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Similar products of the customers who ask, and of no others."""
    asked = profiles.join(requests.select("customer_id").distinct(), "customer_id", "left_semi")
    return similar_products(asked, vectors, catalog, vocabulary)


def alike_products(vectors: DataFrame, vocabulary: DataFrame, topn: int = 10) -> DataFrame:
    """(product_id, rank, alike_product_id, score): the products described most like each one.

    Products that share no term are not alike, so a list can be short or missing.
    """
    rows = _sparse_rows(vectors, "product_id", vocabulary)
    itself = vectors.select(F.col("product_id").alias("_lk"), F.col("product_id").alias("_rk")).distinct()
    top = blocked_top_k(rows.withColumnRenamed("product_id", "_lk"), rows.withColumnRenamed("product_id", "_rk"),
                        max(vocabulary.count(), 1), topn, itself)
    return top.filter(F.col("score") > 0).select(F.col("_lk").alias("product_id"), "rank", F.col("_rk").alias("alike_product_id"), "score")


def recommend_from_similar(requests: DataFrame, similar: DataFrame) -> DataFrame:
    """Answer requests from their customer's similar products, skipping each ignore list."""
    joined = requests.select("request_id", "customer_id", "topn", "ignore_products").join(
        similar.select("customer_id", F.col("rank").alias("_sim_rank"), "product_id", "score"), "customer_id")
    kept = joined.filter(~F.coalesce(F.array_contains("ignore_products", F.col("product_id")), F.lit(False)))
    w = Window.partitionBy("request_id").orderBy("_sim_rank")
    ranked = kept.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= F.col("topn"))
    return ranked.select("request_id", "customer_id", F.col("rank").cast("int"), "product_id", "score")


def recommendations_unbought(similar: DataFrame, interactions: DataFrame, topn: int = 10) -> DataFrame:
    """The first ``topn`` similar products each customer has not bought."""
    kept = similar.join(interactions.select("customer_id", "product_id"), ["customer_id", "product_id"],
                        "left_anti")
    w = Window.partitionBy("customer_id").orderBy(F.col("rank").asc())
    ranked = kept.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= topn)
    return ranked.select("customer_id", F.col("_r").cast("int").alias("rank"), "product_id", "score")


def shelf_names(categories: DataFrame) -> DataFrame:
    """(product_id, category) in lower case without outer spaces; blank ones are left out."""
    name = F.lower(F.trim("category"))
    return categories.select("product_id", name.alias("category")).filter(F.col("category") != "")


def diverse_recommendations(profiles: DataFrame, vectors: DataFrame, catalog: DataFrame, vocabulary: DataFrame,
                            interactions: DataFrame, categories: DataFrame, topn: int = 10, per_category: int = 3,
                            first_depth: int = 64) -> DataFrame:
    """The best ``topn`` unbought products of each profile, at most ``per_category`` of one category.

    The limits are applied to the first ``first_depth`` products. A customer
    whose list is then too short, because a few categories fill its top, is
    ranked again eight times as deep, down to the whole catalog if need be.
    Products without a category are never limited.
    """
    n_products = catalog.count()
    shelf = shelf_names(categories)
    todo, depth, done = profiles, first_depth, None
    of_category = Window.partitionBy("customer_id", "category").orderBy("_place")
    of_customer = Window.partitionBy("customer_id").orderBy("_place")
    while True:
        best = similar_products(todo, vectors, catalog, vocabulary, depth, interactions)
        placed = best.withColumnRenamed("rank", "_place").join(shelf, "product_id", "left")
        allowed = F.col("category").isNull() | (F.col("_same") <= per_category)
        picked = (placed.withColumn("_same", F.row_number().over(of_category)).filter(allowed)
                  .withColumn("rank", F.row_number().over(of_customer)).filter(F.col("rank") <= topn)
                  .select("customer_id", "rank", "product_id", "category", "score").checkpoint(eager=True))
        if depth >= n_products:
            return picked if done is None else done.unionByName(picked)
        full = picked.filter(F.col("rank") == topn).select("customer_id")
        rows = picked.join(full, "customer_id", "left_semi")
        done = rows if done is None else done.unionByName(rows)
        todo = todo.join(full, "customer_id", "left_anti")
        if todo.isEmpty():
            return done
        depth *= 8


@dataclass
class ContentModel:
    """A fitted content model: the catalog, the vocabulary and the product vectors over it."""

    catalog: DataFrame
    vocabulary: DataFrame
    vectors: DataFrame

    def save(self, path: str) -> None:
        for part in fields(self):
            getattr(self, part.name).write.parquet(f"{path}/{part.name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ContentModel:
        return cls(*[spark.read.parquet(f"{path}/{part.name}") for part in fields(cls)])

    def recommend_unbought(self, interactions: DataFrame, topn: int = 10) -> DataFrame:
        """Recommendations for the customers of ``interactions``, whose profiles are built from these vectors."""
        similar = similar_products(customer_profiles(interactions, self.vectors), self.vectors, self.catalog,
                                   self.vocabulary)
        return recommendations_unbought(similar, interactions, topn)
