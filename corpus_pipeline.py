"""From raw documents to packed training sequences, in five stages.

Documents of poor quality go; of equal texts, and of near-duplicates, one stays;
passages that occur earlier are cut out; what is left is packed into sequences.

Each stage takes (spark, docs, data_dir) and returns what it keeps, with the
columns of docs; the last one returns the placed pieces. Null and empty texts
are documents without words. Further columns are carried along, whatever their
names. An empty table gives no pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.llm import exact_dedup, jaccard_join, jobs, substring_dedup
from cartwise.session import Workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    score = jobs.quality_scorer(docs, jobs.read(spark, data_dir, "labels"))
    return docs.where(score("text") >= jobs.QUALITY_THRESHOLD)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return jaccard_join.drop_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return substring_dedup.drop_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return jobs.pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each to the written result of the one before."""
    space = Workspace(spark, "corpus")
    docs = jobs.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = space.write(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
