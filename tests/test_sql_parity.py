"""Every job that SQL can state gives the same rows as its reference SQL in DuckDB."""

from pathlib import Path

import duckdb
import pytest

from cartwise.plans import jobs

from same_rows import assert_same_rows

SQL_DIR = Path(__file__).resolve().parent.parent / "cartwise" / "plans" / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
TABLES = ("purchase_log", "labelled_buys", "holdout_rows", "rec_requests", "stop_terms")


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, small_dir, duck, name):
    got = getattr(jobs, name)(spark, small_dir).toPandas()
    expected = duck.execute((SQL_DIR / f"{name}.sql").read_text()).df()
    assert_same_rows(got, expected)
