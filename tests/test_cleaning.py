"""Cleaning, the cold-start filter and interactions on small hand-built logs."""

import datetime as dt

from cartwise.operators import cleaning, interactions as inter
from cartwise.sources.csv import csv_scan, csv_sink
from cartwise.sources.tables import PURCHASE_LOG

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)

# Made-up purchase lines: copies, bad keys, missing attributes and a return.
ROWS = [
    (1, 10.0, 100, 2.0, "Cable", "AUDIO", "", T0),
    (1, 10.0, 100, 2.0, "Cable", "AUDIO", "", T0),           # exact copy of line 1
    (2, 10.0, 101, None, "Plug", "audio", "NA", T0),
    (3, 10.0, 100, -1.0, "cable  ", "AUDIO", None, None),     # a return, no time
    (4, None, 102, 1.0, "Lamp", "HOME", "Red", T0),
    (5, float("nan"), 102, 1.0, "Lamp", "HOME", "Red", T0),
    (6, float("inf"), 102, 1.0, "Lamp", "HOME", "Red", T0),
    (7, 11.0, None, 1.0, "Lamp", "HOME", "Red", T0),
    (7, 11.0, None, 1.0, "Lamp", "HOME", "Red", T0),         # copy of a rejected line
    (8, 11.0, 103, 3.0, "Desk", None, "Oak", T0),
]


def _raw(spark):
    return spark.createDataFrame(ROWS, PURCHASE_LOG)


def test_clean_lines(spark):
    clean = {r.transaction_id: r for r in cleaning.clean_transactions(_raw(spark)).collect()}
    assert sorted(clean) == [1, 2, 3, 8]
    assert clean[1].prod_attr == "MISC" and clean[2].prod_attr == "MISC" and clean[3].prod_attr == "MISC"
    assert clean[8].prod_attr == "Oak" and clean[8].prod_cat is None
    assert clean[3].prod_name == "cable  " and clean[3].purchase_count == -1.0
    assert isinstance(clean[1].customer_id, int)


def test_rejected_lines(spark):
    reasons = {r.transaction_id: r.reason for r in cleaning.rejected_lines(_raw(spark)).collect()}
    assert reasons == {4: "customer_missing", 5: "customer_missing", 6: "customer_infinite",
                       7: "product_missing"}


def test_pairs_sum_nulls_as_zero(spark):
    pairs = {(r.customer_id, r.product_id): r
             for r in inter.customer_product_pairs(cleaning.clean_transactions(_raw(spark))).collect()}
    assert pairs[(10, 100)].purchase_count == 1.0          # 2 + (-1); the copy counts once
    assert pairs[(10, 100)].first_transaction_id == 1
    assert pairs[(10, 101)].purchase_count == 0.0


def test_eligibility_needs_five_products(spark):
    rows = [(i, 20.0, 200 + i % 5, 1.0, "x", "C", "a", T0) for i in range(10)]
    rows += [(100 + i, 21.0, 200 + i, 1.0, "x", "C", "a", T0) for i in range(4)]
    clean = cleaning.clean_transactions(spark.createDataFrame(rows, PURCHASE_LOG))
    eligible = inter.eligible_customers(inter.customer_product_counts(inter.customer_product_pairs(clean)))
    assert [(r.customer_id, r.n_products) for r in eligible.collect()] == [(20, 5)]


def test_csv_keeps_empty_and_missing_text_apart(spark, scratch):
    rows = [(1, ""), (2, None), (3, 'a "quoted", b\nline'), (4, " ")]
    df = spark.createDataFrame(rows, "k int, t string")
    csv_sink(df, f"{scratch}/csv")
    assert sorted(map(tuple, csv_scan(spark, f"{scratch}/csv", df.schema).collect())) == rows
