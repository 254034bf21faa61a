"""Shared stages of the purchase-log jobs, computed once per job run.

Each stage is built on first use. Stages that several later steps read are
written once, as Parquet tables of the job's folder: later steps read only the
columns they need, and a lost executor repeats no more than the last stage.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, content, factorization, interactions as inter, popularity, sampling, split
from ..session import Workspace, shared_dir
from ..sources import tables


class PurchaseData:
    """The purchase log of one data folder, or other raw lines, and the stages derived from it."""

    def __init__(self, spark: SparkSession, data_dir: str, job: str = "job", raw: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.job = job
        shared_dir(spark)
        if raw is not None:
            self.raw = raw

    @cached_property
    def work(self) -> Workspace:
        return Workspace(self.spark, self.job)

    @cached_property
    def raw(self) -> DataFrame:
        return tables.purchase_log(self.spark, self.data_dir)

    @cached_property
    def clean(self) -> DataFrame:
        return self.work.write(cleaning.clean_transactions(self.raw), "clean_lines")

    @cached_property
    def pairs(self) -> DataFrame:
        return self.work.write(inter.customer_product_pairs(self.clean), "pairs")

    @cached_property
    def counts(self) -> DataFrame:
        return inter.customer_product_counts(self.pairs)

    @cached_property
    def eligible(self) -> DataFrame:
        return self.work.write(inter.eligible_customers(self.counts), "eligible")

    @cached_property
    def interactions(self) -> DataFrame:
        return self.work.write(inter.build_interactions(self.pairs, self.eligible), "interactions")

    @cached_property
    def catalog(self) -> DataFrame:
        return self.work.write(cleaning.item_catalog(self.clean), "catalog")

    @cached_property
    def split(self) -> DataFrame:
        return self.work.write(split.holdout_split(self.interactions), "split", partition_by=["split"])

    @cached_property
    def train(self) -> DataFrame:
        return self.split.filter(F.col("split") == "train").drop("split")

    @cached_property
    def test(self) -> DataFrame:
        return self.split.filter(F.col("split") == "test").drop("split")

    @cached_property
    def popularity(self) -> DataFrame:
        return self.work.write(popularity.product_popularity(self.interactions), "popularity")

    @cached_property
    def negatives(self) -> DataFrame:
        """Drawn again wherever they are read: they are a hundred rows for each test row, and cost less than storing them."""
        return sampling.negative_samples(self.test, self.interactions, self.catalog)

    @cached_property
    def candidates(self) -> DataFrame:
        return sampling.eval_candidates(self.test, self.negatives)

    # --- content model -------------------------------------------------------

    @cached_property
    def n_products(self) -> int:
        return self.catalog.count()

    @cached_property
    def texts(self) -> DataFrame:
        return content.item_text(self.catalog)

    @cached_property
    def terms(self) -> DataFrame:
        return self.work.write(content.item_terms(self.texts, tables.stop_terms(self.spark, self.data_dir)), "terms")

    @cached_property
    def vocabulary(self) -> DataFrame:
        return self.work.write(content.term_vocabulary(self.terms, self.n_products), "vocabulary")

    @cached_property
    def vectors(self) -> DataFrame:
        return self.work.write(content.tfidf_vectors(self.terms, self.vocabulary), "product_vectors")

    @cached_property
    def profiles(self) -> DataFrame:
        return self.work.write(content.customer_profiles(self.interactions, self.vectors), "customer_profiles")

    @cached_property
    def similar(self) -> DataFrame:
        return self.work.write(content.similar_products(self.profiles, self.vectors, self.catalog,
                                                        self.vocabulary), "similar")

    def similar_for(self, requests: DataFrame) -> DataFrame:
        """Similar products of the customers who ask, and of no others."""
        return content.similar_for(requests, self.profiles, self.vectors, self.catalog, self.vocabulary)

    # --- SVD model -----------------------------------------------------------

    @cached_property
    def matrix(self) -> DataFrame:
        return self.work.write(factorization.interaction_matrix(self.train), "matrix")

    @cached_property
    def content_model(self) -> content.ContentModel:
        return content.ContentModel(self.catalog, self.vocabulary, self.vectors)

    @cached_property
    def factors(self) -> factorization.Factors:
        f = factorization.truncated_svd(self.matrix)
        fixed = factorization.Factors(f.sigma, f.customers.checkpoint(eager=True),
                                      f.products.checkpoint(eager=True))
        f.release()
        return fixed

    @cached_property
    def candidate_scores(self) -> DataFrame:
        pairs = self.candidates.select("customer_id", F.col("candidate_id").alias("product_id"))
        return factorization.svd_scores(self.factors, pairs)
