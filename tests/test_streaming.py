"""The purchase stream, stopped and restarted, ends equal to the batch jobs."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from cartwise.operators import cleaning, interactions as inter, popularity
from cartwise.sources.tables import PURCHASE_LOG
from cartwise.streaming.purchases import PurchaseStreamTables, utc_day

from same_rows import assert_same_rows


def _lines():
    """Made-up lines for six customers, with copies, late lines and bad keys."""
    base = dt.datetime(2026, 3, 1, 23, 30)
    rows = []
    tid = 0
    for c in range(6):
        for k in range(3 + c):
            tid += 1
            late = dt.timedelta(days=20) if tid % 7 == 0 else dt.timedelta(0)
            rows.append((tid, float(c), 500 + (k * 3 + c) % 8, float(1 + tid % 3) if tid % 11 else None,
                         f"p{k}", "CAT", "NA" if k == 1 else "a",
                         None if tid % 13 == 0 else base + dt.timedelta(hours=tid) - late))
    rows.append((tid + 1, None, 500, 1.0, "p", "CAT", "a", base))
    rows.append((tid + 2, 2.0, None, 1.0, "p", "CAT", "a", base))
    return rows


def _arrive(spark, rows, folder):
    spark.createDataFrame(rows, PURCHASE_LOG).coalesce(1).write.mode("append").parquet(folder)


def test_retried_batch_does_not_double_count(spark, scratch):
    rows = _lines()
    tables = PurchaseStreamTables(spark, f"{scratch}/state")
    batch0 = spark.createDataFrame(rows[:20], PURCHASE_LOG).dropDuplicates(["transaction_id"])
    batch1 = spark.createDataFrame(rows[20:], PURCHASE_LOG).dropDuplicates(["transaction_id"])
    tables.apply_batch(batch0, 0)
    tables.apply_batch(batch1, 1)
    tables.apply_batch(batch1, 1)           # the same batch run again after a failure
    clean = cleaning.clean_transactions(spark.createDataFrame(rows, PURCHASE_LOG))
    pairs = inter.customer_product_pairs(clean)
    interactions = inter.build_interactions(pairs, inter.eligible_customers(inter.customer_product_counts(pairs)))
    assert_same_rows(tables.interactions().toPandas(), interactions.toPandas())
    assert_same_rows(tables.product_popularity().toPandas(),
                     popularity.product_popularity(interactions).toPandas())


def test_lost_state_is_an_error(spark, scratch):
    tables = PurchaseStreamTables(spark, f"{scratch}/state")
    lines = spark.createDataFrame(_lines(), PURCHASE_LOG)
    tables.apply_batch(lines, 0)
    for path in glob.glob(f"{scratch}/state/pairs/_batch=0/part-*"):
        os.remove(path)
    with pytest.raises(FileNotFoundError):
        tables.interactions()
    with pytest.raises(FileNotFoundError):
        tables.apply_batch(lines, 1)


def test_utc_day_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ts = dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
        day = spark.createDataFrame([(ts,)], "t timestamp").select(utc_day(F.col("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert day == dt.date(2026, 3, 1)
