"""A raw purchase log kept as CSV, from import to popularity."""

import pytest

from cartwise.operators import interactions as inter
from cartwise.plans.context import PurchaseData
from cartwise.sources import csv
from cartwise.sources.csv import purchase_log_csv

# Made-up purchase lines with quoted names, missing attributes and unusable keys.
LOG = '''\
,customer_id,product_id,transaction,prod_name,prod_cat,prod_attr
0,1.0,101,1,Red TV,TV,HD
1,1.0,101,2,"Red 32"" TV, renamed",TV,HD
2,1.0,102,1,Blue TV,TV,HD
3,1.0,103,1,Red cable for the TV,ACC,
4,1.0,104,2,Blue cable,ACC,USB
5,1.0,105.0,1,Red phone,PHONE,4G
6,2.0,101,1,Red TV,TV,HD
7,2.0,103,4,Red cable for the TV,ACC,
8,2.0,105,1,Red phone,PHONE,4G
9,2.0,106,1,Red case,ACC,"NA"
10,2.0,107,2," Blue \\ phone
",PHONE,4G
11,4.0,101,9,Red TV,TV,HD
12,4.0,101,1,null,N/A,HD
13,4.0,102,1,Blue TV,TV,HD
14,,101,1,Red TV,TV,HD
15,inf,102,1,Blue TV,TV,HD
16,1.0,,1,Unknown,ACC,USB
'''


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("log")
    (folder / "lines.csv").write_text(LOG)
    return PurchaseData(spark, str(folder), "raw-log", purchase_log_csv(spark, str(folder)))


def test_fields_keep_their_text_or_are_missing(data):
    lines = {r.transaction_id: r for r in data.clean.collect()}
    assert sorted(lines) == list(range(14))
    assert lines[1].prod_name == 'Red 32" TV, renamed' and lines[1].purchase_count == 2.0
    assert lines[10].prod_name == " Blue \\ phone\n"
    assert lines[5].product_id == 105
    assert lines[12].prod_name is None and lines[12].prod_cat is None
    assert lines[3].prod_attr == lines[9].prod_attr == "MISC"


def test_interactions_and_popularity(data):
    assert {r.customer_id for r in inter.eligible_customers(data.counts).collect()} == {1, 2}
    strength = {(r.customer_id, r.product_id): r.purchase_count for r in data.interactions.collect()}
    assert len(strength) == 10 and strength[1, 101] == 3.0
    order = data.popularity.orderBy("purchase_count", ascending=False).first()
    assert (order.product_id, order.purchase_count) == (103, 5.0)


def test_columns_are_found_by_their_headers(spark, tmp_path):
    """Made-up lines with the columns in another order and one more."""
    (tmp_path / "lines.csv").write_text("prod_name,note,product_id,customer_id,,transaction,prod_attr,prod_cat\n"
                                        "Red TV,x,105.7,3.0,8,2,HD,TV\n")
    line = purchase_log_csv(spark, str(tmp_path)).first()
    assert (line.transaction_id, line.customer_id, line.product_id, line.purchase_count) == (8, 3.0, 105, 2.0)
    assert (line.prod_name, line.prod_cat, line.prod_attr) == ("Red TV", "TV", "HD")


def test_a_log_without_a_needed_column_is_refused(spark, tmp_path):
    (tmp_path / "lines.csv").write_text(",customer_id,transaction,prod_name,prod_cat,prod_attr\n1,1,1,a,b,c\n")
    with pytest.raises(ValueError, match="product_id"):
        purchase_log_csv(spark, str(tmp_path))


def test_a_long_table_is_saved_as_many_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv, "FILE_ROWS", 30)
    rows = spark.range(100, numPartitions=1).selectExpr("id", "concat('line\n', id) as text")
    csv.csv_sink(rows, str(tmp_path / "saved"))
    assert len(list((tmp_path / "saved").glob("*.csv"))) == 4
    back = csv.csv_scan(spark, str(tmp_path / "saved"), "id long, text string")
    assert sorted(tuple(r) for r in back.collect()) == [(k, f"line\n{k}") for k in range(100)]
