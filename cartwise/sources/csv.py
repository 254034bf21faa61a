"""Headed CSV in and out, for purchase logs kept as CSV and for exchanging splits with other tools.

Text is quoted with doubled quotes, so names holding commas, quotes or line
breaks read back unchanged; white space is never trimmed. An empty text is
written as two quotes and a null as nothing, so each reads back as itself.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

FILE_ROWS = 500_000  # as texts may hold line breaks, a file is read by one task
EMPTY_MARK = "\x00"  # what a quoted empty text reads as, so that it isn't taken for a null

# Fields of a raw purchase log that stand for a missing value, besides the empty one.
MISSING_FIELDS = ("#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "N/A", "NA",
                  "NULL", "NaN", "n/a", "nan", "null")

# The header of each column of a raw purchase log; the line's number has none.
RAW_LOG = {"transaction_id": "", "customer_id": "customer_id", "product_id": "product_id", "purchase_count": "transaction",
           "prod_name": "prod_name", "prod_cat": "prod_cat", "prod_attr": "prod_attr"}

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def csv_sink(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write df as a folder of headed CSV files, none longer than :data:`FILE_ROWS`."""
    df.write.mode(mode).options(**CSV_OPTIONS, emptyValue='""', maxRecordsPerFile=FILE_ROWS).csv(path)


def csv_scan(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a folder of headed CSV files with a declared schema."""
    df = spark.read.schema(schema).options(**CSV_OPTIONS, emptyValue=EMPTY_MARK).csv(path)
    return df.select(*[F.when(F.col(f.name) == EMPTY_MARK, "").otherwise(F.col(f.name)).alias(f.name)
                       if isinstance(f.dataType, StringType) else f.name for f in df.schema])


def purchase_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw purchase lines from CSV files, in the columns and types of the purchase log table.

    Such files hold no time of purchase, so ``purchased_at`` is null. Numbers
    may be written as decimals (``101.0``), and ids lose what follows the point;
    a field that is no number is null. Columns are found by their headers, in any
    order; all files of the folder must have them in the same one.
    A file with line breaks inside texts is read by one task, so a long log
    should come as many files.
    """
    headers = ["" if re.fullmatch(rf"_c\d+|{EMPTY_MARK}", name) else name.strip().lower()
               for name in spark.read.options(**CSV_OPTIONS, emptyValue=EMPTY_MARK).csv(path).columns]
    absent = [header or "(blank)" for header in RAW_LOG.values() if header not in headers]
    if absent:
        raise ValueError(f"no column {', '.join(absent)} in {path}")
    lines = csv_scan(spark, path, ", ".join(f"_{k} string" for k in range(len(headers))))
    text = lines.select(*[F.col(f"_{headers.index(header)}").alias(name) for name, header in RAW_LOG.items()])
    present = text.select(*[F.when(~F.col(c).isin("", *MISSING_FIELDS), F.col(c)).alias(c) for c in text.columns])

    def whole(name: str):
        return F.col(name).try_cast("decimal(38,9)").try_cast("long").alias(name)

    def number(name: str):
        return F.col(name).try_cast("double").alias(name)

    return present.select(whole("transaction_id"), number("customer_id"), whole("product_id"), number("purchase_count"),
                          "prod_name", "prod_cat", "prod_attr", F.lit(None).cast("timestamp").alias("purchased_at"))
