"""Declared schemas and readers for the input tables.

Each table is one Parquet file or folder named ``<table>.parquet`` inside a
data folder. Reading with a declared schema keeps column types fixed whatever
the writer inferred, and lets Spark push filters and column pruning into the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

PURCHASE_LOG = StructType([
    StructField("transaction_id", LongType()),
    StructField("customer_id", DoubleType()),
    StructField("product_id", LongType()),
    StructField("purchase_count", DoubleType()),
    StructField("prod_name", StringType()),
    StructField("prod_cat", StringType()),
    StructField("prod_attr", StringType()),
    StructField("purchased_at", TimestampType()),
])

LABELLED_BUYS = StructType([
    StructField("customer_id", LongType()),
    StructField("product_id", LongType()),
    StructField("prod_cat", StringType()),
    StructField("prod_attr", StringType()),
    StructField("buy", IntegerType()),
])

HOLDOUT_ROWS = StructType([
    StructField("row_index", LongType()),
    StructField("customer_id", LongType()),
    StructField("product_id", LongType()),
    StructField("purchase_count", DoubleType()),
    StructField("split_name", StringType()),
])

REC_REQUESTS = StructType([
    StructField("request_id", LongType()),
    StructField("customer_id", LongType()),
    StructField("model_name", StringType()),
    StructField("topn", IntegerType()),
    StructField("ignore_products", ArrayType(LongType())),
    StructField("verbose", BooleanType()),
    StructField("requested_at", TimestampType()),
])

SHELF_CATEGORIES = StructType([
    StructField("product_id", LongType()),
    StructField("category", StringType()),
])

STOP_TERMS = StructType([StructField("term", StringType())])

SCHEMAS = {
    "purchase_log": PURCHASE_LOG,
    "labelled_buys": LABELLED_BUYS,
    "holdout_rows": HOLDOUT_ROWS,
    "rec_requests": REC_REQUESTS,
    "shelf_categories": SHELF_CATEGORIES,
    "stop_terms": STOP_TERMS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def purchase_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchase_log")


def labelled_buys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_buys")


def holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_rows")


def rec_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rec_requests")


def stop_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_terms")


def shelf_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shelf_categories")
