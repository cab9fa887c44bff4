"""Table profile: counts against a column-by-column recount in DuckDB, and failure on an empty table."""

import os
import tempfile

import pytest

from shiprisk.plans.warehouse import EmptyTableError, profile_tables
from shiprisk.sources.schemas import RAW_TABLES
from tests.oracle import duck


def _recount(tables_dir: str) -> dict:
    want = {}
    for table in RAW_TABLES:
        cols = duck(tables_dir, f"DESCRIBE SELECT * FROM {table}")["column_name"].tolist()
        for c in cols:
            r = duck(tables_dir, f'SELECT count(*) AS n, count(*) - count("{c}") AS nulls, '
                                 f'count(DISTINCT "{c}") AS d FROM {table}').iloc[0]
            want[(table, c)] = (int(r["n"]), int(r["nulls"]), int(r["d"]))
    return want


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_profile_matches_a_recount(spark, name):
    tables_dir = f"{os.environ['TEST_DATA_DIR']}/{name}"
    got = {(r["table_name"], r["column_name"]): (r["rows"], r["nulls"], r["distinct_values"])
           for r in profile_tables(spark, tables_dir).collect()}
    want = _recount(tables_dir)
    assert {k: v for k, v in want.items() if k in got} == got
    assert {t for t, _ in got} == set(RAW_TABLES)


def test_profile_fails_on_an_empty_table(spark):
    src = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in RAW_TABLES:
        df = spark.read.parquet(f"{src}/{table}.parquet")
        (df.limit(0) if table == "merchants" else df).write.parquet(f"{out}/{table}.parquet")
    with pytest.raises(EmptyTableError, match="merchants"):
        profile_tables(spark, out)
