"""Named jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

The data folder holds one Parquet table per input (``purchase_log``,
``labelled_buys``, ``holdout_rows``, ``rec_requests``, ``stop_terms``).
Jobs that publish tables write them under a fresh folder of the session's
shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import (also_bought, approx, cleaning, content, encoding, evaluation, factorization, implicit, incremental,
                         interactions as inter, popularity, requests, sampling, saved_split)
from ..sources.csv import csv_scan, csv_sink, purchase_log_csv
from ..sources import tables
from .context import PurchaseData
from .saved_models import SavedModels, load_models
from ..session import Workspace


# --- cleaning and interactions ---------------------------------------------

def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines, written as a table next to the quarantined lines."""
    d = PurchaseData(spark, data_dir, "clean_transactions")
    d.work.write(cleaning.rejected_lines(d.raw), "rejected_lines")
    return d.work.write(cleaning.clean_transactions(d.raw), "clean_lines")


def import_purchase_csv(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Load a purchase log kept as raw CSV files into clean, typed lines, written as a table."""
    lines = cleaning.clean_transactions(purchase_log_csv(spark, csv_dir)).drop("purchased_at")
    return Workspace(spark, "csv_import").write(lines, "clean_lines")


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the cleaning step drops, with the reason, written as their own table."""
    d = PurchaseData(spark, data_dir, "rejected_lines")
    return d.work.write(cleaning.rejected_lines(d.raw), "rejected_lines")


def item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    d = PurchaseData(spark, data_dir)
    return cleaning.item_catalog(cleaning.clean_transactions(d.raw)).drop("first_transaction_id")


def catalog_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    d = PurchaseData(spark, data_dir)
    return cleaning.catalog_row_index(d.catalog)


def customer_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    d = PurchaseData(spark, data_dir)
    return d.counts


def eligible_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    d = PurchaseData(spark, data_dir)
    return d.eligible


def eligible_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    d = PurchaseData(spark, data_dir)
    return inter.eligible_purchases(d.clean, d.eligible)


def build_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions of eligible customers, written as a table."""
    d = PurchaseData(spark, data_dir, "build_interactions")
    return d.interactions


def interaction_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    d = PurchaseData(spark, data_dir)
    return inter.interaction_row_index(d.interactions)


def purchased_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    d = PurchaseData(spark, data_dir)
    return inter.purchased_sets(d.interactions)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 70/30 split, written with train and test in folders of their own."""
    d = PurchaseData(spark, data_dir, "holdout_split")
    return d.split


def funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    d = PurchaseData(spark, data_dir)
    return inter.funnel_counts(d.raw, d.clean, d.pairs, d.eligible, d.split)


# --- popularity ----------------------------------------------------------------

def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    d = PurchaseData(spark, data_dir)
    return d.popularity


def popular_unbought_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most popular products each eligible customer has not bought yet."""
    d = PurchaseData(spark, data_dir)
    return popularity.popular_unbought(d.eligible, d.interactions, d.popularity, d.catalog, topn=10)


# --- sampling ------------------------------------------------------------------

def unpurchased_products(spark: SparkSession, data_dir: str) -> DataFrame:
    d = PurchaseData(spark, data_dir)
    asked = tables.rec_requests(spark, data_dir).select("customer_id").filter(F.col("customer_id").isNotNull())
    return sampling.unpurchased_products(asked, d.catalog, d.interactions)


def negative_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    d = PurchaseData(spark, data_dir)
    return d.negatives


def eval_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    d = PurchaseData(spark, data_dir)
    return d.candidates


# --- popularity evaluation -------------------------------------------------------

def _popularity_positions(d: PurchaseData, scores: DataFrame) -> DataFrame:
    scored = evaluation.score_by_product(d.candidates, scores.select("product_id",
                                                                     F.col("purchase_count").alias("score")))
    return evaluation.hit_positions(scored)


def popularity_hit_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    d = PurchaseData(spark, data_dir)
    return _popularity_positions(d, d.popularity)


def popularity_customer_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    d = PurchaseData(spark, data_dir)
    return evaluation.customer_recall(_popularity_positions(d, d.popularity))


def popularity_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job: clean, interactions, split, popularity fit and recall at 5 and 10."""
    d = PurchaseData(spark, data_dir, "popularity_evaluation")
    per_customer = d.work.write(evaluation.customer_recall(_popularity_positions(d, d.popularity)),
                                "customer_metrics")
    return d.work.write(evaluation.global_recall(per_customer, popularity.MODEL_NAME), "global_metrics")


def popularity_evaluation_train_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity fitted on train rows only, evaluated on the same candidates."""
    d = PurchaseData(spark, data_dir)
    train_pop = d.train.groupBy("product_id").agg(F.sum("purchase_count").alias("purchase_count"))
    per_customer = evaluation.customer_recall(_popularity_positions(d, train_pop))
    return evaluation.global_recall(per_customer, "Popularity (train only)")


# --- requests ------------------------------------------------------------------

def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised requests; the rejected ones are also written as a quarantine table."""
    d = PurchaseData(spark, data_dir, "request_validation")
    validated = d.work.write(requests.validate_requests(tables.rec_requests(spark, data_dir)), "validated")
    d.work.write(requests.rejected_requests(validated), "rejected_requests")
    return validated


def recommend_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    d = PurchaseData(spark, data_dir)
    valid = requests.valid_requests(requests.validate_requests(tables.rec_requests(spark, data_dir)),
                                    popularity.MODEL_NAME)
    return popularity.recommend_popular(valid, d.popularity)


# --- content model ---------------------------------------------------------------

def item_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return PurchaseData(spark, data_dir).texts


def item_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return PurchaseData(spark, data_dir).terms


def term_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return PurchaseData(spark, data_dir).vocabulary


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return PurchaseData(spark, data_dir).vectors


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return PurchaseData(spark, data_dir).profiles


def profile_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    d = PurchaseData(spark, data_dir)
    return content.profile_top_terms(d.profiles, d.vocabulary)


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return PurchaseData(spark, data_dir).similar


def text_alike_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the ten described most alike, so that new products have neighbours too."""
    d = PurchaseData(spark, data_dir)
    return content.alike_products(d.vectors, d.vocabulary)


def item_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored vectors of every product named in any request's ignore list."""
    d = PurchaseData(spark, data_dir)
    wanted = (tables.rec_requests(spark, data_dir)
              .select(F.explode("ignore_products").alias("product_id"))
              .filter(F.col("product_id").isNotNull()).distinct())
    return d.vectors.join(wanted, "product_id", "left_semi")


def recommend_content(spark: SparkSession, data_dir: str) -> DataFrame:
    d = PurchaseData(spark, data_dir)
    valid = requests.valid_requests(requests.validate_requests(tables.rec_requests(spark, data_dir)),
                                    content.MODEL_NAME)
    return content.recommend_from_similar(valid, d.similar_for(valid))


def content_recommendations_all(spark: SparkSession, data_dir: str) -> DataFrame:
    d = PurchaseData(spark, data_dir)
    return content.recommendations_unbought(d.similar, d.interactions)


def content_recommendations_diverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten content-based recommendations per customer, at most three of one store category."""
    d = PurchaseData(spark, data_dir)
    return content.diverse_recommendations(d.profiles, d.vectors, d.catalog, d.vocabulary, d.interactions,
                                           tables.shelf_categories(spark, data_dir))


def recommend_to_newcomers(spark: SparkSession, data_dir: str, old_batch: DataFrame, new_batch: DataFrame) -> DataFrame:
    """Recommendations for customers who became eligible with the new batch of raw lines.

    The content model is fitted on the old batch and saved; the newcomers'
    profiles are built on the saved vectors, without a new fit.
    """
    fitted = PurchaseData(spark, data_dir, "content_model_fit", old_batch)
    path = Workspace(spark, "content_model").path
    fitted.content_model.save(path)
    model = content.ContentModel.load(spark, path)
    now = PurchaseData(spark, data_dir, "newcomers", old_batch.unionByName(new_batch))
    bought = now.interactions.join(fitted.eligible, "customer_id", "left_anti")
    names = model.catalog.select("product_id", "prod_name")
    return (model.recommend_unbought(bought).join(names, "product_id", "left")
            .select("customer_id", "rank", "product_id", "score", "prod_name"))


def _content_positions(d: PurchaseData) -> DataFrame:
    return evaluation.hit_positions(evaluation.score_by_pair(d.candidates, d.similar))


def content_hit_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _content_positions(PurchaseData(spark, data_dir))


def content_customer_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.customer_recall(_content_positions(PurchaseData(spark, data_dir)))


def content_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job: fit the content model and measure recall at 5 and 10."""
    d = PurchaseData(spark, data_dir, "content_evaluation")
    per_customer = d.work.write(evaluation.customer_recall(_content_positions(d)), "customer_metrics")
    return d.work.write(evaluation.global_recall(per_customer, content.MODEL_NAME), "global_metrics")


# --- SVD model -----------------------------------------------------------------

def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return PurchaseData(spark, data_dir).matrix


def svd_singular_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return factorization.singular_values(PurchaseData(spark, data_dir).factors)


def svd_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return factorization.factor_table(PurchaseData(spark, data_dir).factors)


def randomized_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-10 factors by the distributed randomized method, in the same layout as svd_factors."""
    d = PurchaseData(spark, data_dir)
    return factorization.factor_table(factorization.randomized_svd(d.matrix))


def svd_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return PurchaseData(spark, data_dir).candidate_scores


def recommend_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    d = PurchaseData(spark, data_dir)
    valid = requests.valid_requests(requests.validate_requests(tables.rec_requests(spark, data_dir)),
                                    factorization.MODEL_NAME)
    return factorization.recommend_svd(d.factors, valid)


def svd_recommendations_all(spark: SparkSession, data_dir: str) -> DataFrame:
    d = PurchaseData(spark, data_dir)
    return factorization.recommend_unbought(d.factors, d.interactions, topn=10)


def _svd_positions(d: PurchaseData) -> DataFrame:
    return evaluation.hit_positions(factorization.score_candidates(d.factors, d.candidates))


def svd_hit_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _svd_positions(PurchaseData(spark, data_dir))


def svd_customer_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.customer_recall(_svd_positions(PurchaseData(spark, data_dir)))


def svd_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job: fit the SVD on train, write its factors, measure recall at 5 and 10."""
    d = PurchaseData(spark, data_dir, "svd_evaluation")
    d.work.write(factorization.singular_values(d.factors), "singular_values")
    d.work.write(factorization.factor_table(d.factors), "factors")
    per_customer = d.work.write(evaluation.customer_recall(_svd_positions(d)), "customer_metrics")
    return d.work.write(evaluation.global_recall(per_customer, factorization.MODEL_NAME), "global_metrics")


def implicit_feedback_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn tastes from purchases as implicit feedback; write the model and ten products per train customer."""
    d = PurchaseData(spark, data_dir, "implicit_feedback")
    model = implicit.fit(d.matrix)
    model.write().save(d.work.table_path("model"))
    return d.work.write(implicit.recommend_unbought(model, d.matrix), "recommendations")


# --- all models ------------------------------------------------------------------

def _models(d: PurchaseData) -> list[evaluation.Model]:
    pop_scores = d.popularity.select("product_id", F.col("purchase_count").alias("score"))
    return [
        evaluation.Model(popularity.MODEL_NAME, lambda c: evaluation.score_by_product(c, pop_scores)),
        evaluation.Model(content.MODEL_NAME, lambda c: evaluation.score_by_pair(c, d.similar)),
        evaluation.Model(factorization.MODEL_NAME, lambda c: factorization.score_candidates(d.factors, c)),
    ]


def evaluate_models(d: PurchaseData, models: list[evaluation.Model]) -> DataFrame:
    """Recall of any models on one split and one set of negatives; writes each one's customer metrics."""
    rows = None
    for model in models:
        written = d.work.write(evaluation.evaluate(model, d.candidates), f"customer_metrics_{model.name.lower().replace(' ', '_')}")
        row = evaluation.global_recall(written, model.name)
        rows = row if rows is None else rows.unionByName(row)
    return d.work.write(rows, "comparison")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall of the popularity, content and SVD models on one split and one set of negatives."""
    d = PurchaseData(spark, data_dir, "compare_models")
    return evaluate_models(d, _models(d))


def also_bought_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job: fit the model of products bought by the same customers on train, measure its recall."""
    d = PurchaseData(spark, data_dir, "also_bought_evaluation")
    found = also_bought.co_purchases(d.train)
    return evaluate_models(d, [evaluation.Model(also_bought.MODEL_NAME, lambda c: also_bought.score_candidates(found, c))])


def also_bought_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the ten most often bought by the same customers, as a product page shows them."""
    d = PurchaseData(spark, data_dir, "also_bought_products")
    return d.work.write(also_bought.also_bought(also_bought.co_purchases(d.interactions)), "also_bought")


def model_customer_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    d = PurchaseData(spark, data_dir)
    out = None
    for model in _models(d):
        ranked = evaluation.ranked_customers(evaluation.evaluate(model, d.candidates).checkpoint(eager=True), model.name)
        out = ranked if out is None else out.unionByName(ranked)
    return out


def recommendation_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve every valid request with its model; verbose requests get product details."""
    d = PurchaseData(spark, data_dir, "recommendation_batch")
    return _serve_batch(d.work, d, tables.rec_requests(spark, data_dir))


def serve_saved_models(spark: SparkSession, models_dir: str, asked: DataFrame) -> DataFrame:
    """Serve requests from models saved earlier by ``save_models``; no purchase line is read and nothing is fitted."""
    return _serve_batch(Workspace(spark, "saved_models_serving"), load_models(spark, models_dir), asked)


def _serve_batch(work: Workspace, models: PurchaseData | SavedModels, asked: DataFrame) -> DataFrame:
    validated = work.write(requests.validate_requests(asked), "requests")
    work.write(requests.rejected_requests(validated), "rejected_requests")
    return work.write(serve_requests(models, requests.valid_requests(validated)), "recommendations")


def serve_requests(d: PurchaseData | SavedModels, valid: DataFrame) -> DataFrame:
    """Answers of the three models to valid requests, with details when verbose."""
    parts = [
        (popularity.MODEL_NAME, lambda r: popularity.recommend_popular(r, d.popularity)),
        (content.MODEL_NAME, lambda r: content.recommend_from_similar(r, d.similar_for(r))),
        (factorization.MODEL_NAME, lambda r: factorization.recommend_svd(d.factors, r)),
    ]
    out = None
    for name, answer in parts:
        part = answer(valid.filter(F.col("model") == name)).withColumn("model", F.lit(name))
        out = part if out is None else out.unionByName(part)
    flags = valid.select("request_id", "verbose")
    details = d.catalog.select("product_id", "prod_name", "prod_cat", "prod_attr")
    joined = out.join(flags, "request_id").join(details, "product_id", "left")
    show = F.coalesce(F.col("verbose"), F.lit(False))
    return joined.select("request_id", "customer_id", "model", "rank", "product_id", "score",
                         *[F.when(show, F.col(c)).cast("string").alias(c) for c in ("prod_name", "prod_cat",
                                                                                     "prod_attr")])


# --- categorical encoding --------------------------------------------------------

def _fitted_encoding(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Labelled rows with the codes and frequency indexes fitted on them, both saved as tables."""
    work = Workspace(spark, job)
    labelled = tables.labelled_buys(spark, data_dir)
    codes = work.write(encoding.category_codes(labelled), "category_codes")
    index = work.write(encoding.frequency_index(encoding.with_codes(labelled, codes)), "frequency_index")
    return labelled, codes, index


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoding.category_codes(tables.labelled_buys(spark, data_dir))


def frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fitted_encoding(spark, data_dir, "frequency_index")[2]


def one_hot_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled, codes, index = _fitted_encoding(spark, data_dir, "one_hot_vectors")
    indexed = encoding.with_indexes(encoding.with_codes(labelled, codes), index)
    return encoding.one_hot_positions(indexed, encoding.one_hot_widths(index))


def labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole encoding job: write the examples, and the codes and indexes that encode later rows alike."""
    labelled, codes, index = _fitted_encoding(spark, data_dir, "labelled_examples_fit")
    return Workspace(spark, "labelled_examples").write(encoding.encode(labelled, codes, index), "examples")


def buy_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit buy ~ product + category + attribute on training rows; score the held-out rows."""
    d = PurchaseData(spark, data_dir, "buy_propensity_model")
    labelled = tables.labelled_buys(spark, data_dir)
    codes = encoding.category_codes(labelled).checkpoint(eager=True)
    model, scored = encoding.buy_propensity(labelled, codes)
    model.write().save(d.work.table_path("buy_model"))
    return scored


# --- exporting and reusing splits ------------------------------------------------

EXPORT_SCHEMA = "transaction_id long, purchase_count float, customer_id long, product_id long, " \
                "prod_name string, prod_cat string, prod_attr string"
SPLIT_CSV_SCHEMA = "customer_id long, product_id long, purchase_count double"


def split_export_with_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write train and test with first-line details as headed CSV folders; return them read back."""
    d = PurchaseData(spark, data_dir, "split_export")
    rows = saved_split.export_with_details(d.split, d.interactions, d.clean)
    out = None
    for side in ("train", "test"):
        path = d.work.table_path(f"{side}_csv")
        csv_sink(rows.filter(F.col("split") == side).drop("split"), path)
        back = csv_scan(spark, path, EXPORT_SCHEMA).withColumn("split", F.lit(side))
        out = back if out is None else out.unionByName(back)
    return out


def split_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write train and test as headed CSV (no index column) and read them back with a schema."""
    d = PurchaseData(spark, data_dir, "split_csv")
    out = None
    for side, rows in (("train", d.train), ("test", d.test)):
        path = d.work.table_path(side)
        csv_sink(rows.select("customer_id", "product_id", "purchase_count"), path)
        back = csv_scan(spark, path, SPLIT_CSV_SCHEMA).withColumn("split", F.lit(side))
        out = back if out is None else out.unionByName(back)
    return out


def saved_split_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload a saved split and attach purchase details by its row index; report unmatched indexes."""
    d = PurchaseData(spark, data_dir, "saved_split_details")
    details = saved_split.saved_split_details(tables.holdout_rows(spark, data_dir), d.clean)
    written = d.work.write(details, "details")
    d.work.write(saved_split.unmatched_count(written), "unmatched_report")
    return written


def saved_split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    d = PurchaseData(spark, data_dir)
    return saved_split.saved_split_audit(tables.holdout_rows(spark, data_dir), d.clean)


def saved_split_popularity_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity recall on a split saved by an earlier run, taken as saved."""
    d = PurchaseData(spark, data_dir)
    saved = tables.holdout_rows(spark, data_dir)
    test = saved.filter(F.col("split_name") == "test").select("customer_id", "product_id").distinct()
    train = saved.filter(F.col("split_name") == "train").select("customer_id", "product_id").distinct()
    bought = saved.select("customer_id", "product_id").distinct()
    pop = saved.groupBy("product_id").agg(F.sum("purchase_count").alias("score"))
    negatives = sampling.negative_samples(test, bought, d.catalog)
    candidates = sampling.eval_candidates(test, negatives)
    scored = evaluation.score_by_product(candidates, pop, ignore=train)
    per_customer = evaluation.customer_recall(evaluation.hit_positions(scored))
    return evaluation.global_recall(per_customer, popularity.MODEL_NAME)


# --- incremental merges ------------------------------------------------------------

def merge_catalog_batches(spark: SparkSession, old_batch: DataFrame, new_batch: DataFrame) -> DataFrame:
    """Write the catalog of the old batch of raw lines, then upsert the new batch into it."""
    work = Workspace(spark, "catalog_merge")
    old_clean = cleaning.clean_transactions(old_batch)
    applied = work.write(old_clean.select("transaction_id"), "applied_v1")
    catalog = work.write(cleaning.item_catalog(old_clean), "catalog_v1")
    lines = incremental.new_lines(new_batch, applied)
    merged = work.write(incremental.merge_catalog(catalog, lines), "catalog_v2")
    work.write(applied.unionByName(lines.select("transaction_id")), "applied_v2")
    return merged.drop("first_transaction_id")


def merge_interaction_batches(spark: SparkSession, old_batch: DataFrame, new_batch: DataFrame) -> DataFrame:
    """Write interactions of the old batch of raw lines, then upsert the new batch into them."""
    work = Workspace(spark, "interactions_merge")
    old_clean = cleaning.clean_transactions(old_batch)
    applied = work.write(old_clean.select("transaction_id"), "applied_v1")
    pairs = work.write(inter.customer_product_pairs(old_clean), "pairs_v1")
    work.write(incremental.interactions_from_pairs(pairs), "interactions_v1")
    lines = incremental.new_lines(new_batch, applied)
    merged_pairs = work.write(incremental.merge_pairs(pairs, lines), "pairs_v2")
    work.write(applied.unionByName(lines.select("transaction_id")), "applied_v2")
    return work.write(incremental.interactions_from_pairs(merged_pairs), "interactions_v2")


# --- approximate answers -------------------------------------------------------------

def approx_products_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_products_per_customer(PurchaseData(spark, data_dir).clean)


def approx_popular_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.top_popular(PurchaseData(spark, data_dir).interactions, 100)


def approx_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated buyers, products and pairs, from sketches of each day that are kept as a table."""
    d = PurchaseData(spark, data_dir, "approx_funnel_counts")
    return approx.approx_funnel_counts(d.work.write(approx.daily_sketches(cleaning.with_valid_keys(d.raw)), "daily_sketches"))


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profiled customer's ten most similar products.

    The blocked product with a running top ten costs less than a search for
    candidates that are scored again, so nothing is left out here.
    """
    d = PurchaseData(spark, data_dir)
    return content.similar_products(d.profiles, d.vectors, d.catalog, d.vocabulary, topn=10)
