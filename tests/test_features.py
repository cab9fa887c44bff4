"""One made-up order with all 40 features worked out by hand, and checks of the jobs that build on such rows."""

import math

import pytest
from pyspark.sql import functions as F
from shiprisk.operators.evaluation import regression_report
from shiprisk.plans import training, warehouse
from shiprisk.sources.schemas import RAW_TABLES


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """An order 'late' and earlier ones of its seller: two delivered by its scan, one not yet, and one scanned at the same moment."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = {
        "purchases": [
            ("late", "c1", "delivered", "2022-03-10 09:00:00", "2022-03-12 11:00:00", "2022-03-14 23:00:00", "2022-03-25 08:00:00", "2022-03-22 00:00:00"),
            ("slow", "c2", "delivered", "2022-02-20 09:00:00", "2022-02-20 10:00:00", "2022-03-09 23:00:00", "2022-03-13 10:00:00", "2022-03-20 00:00:00"),
            ("quick", "c3", "delivered", "2022-02-01 09:00:00", "2022-02-01 10:00:00", "2022-02-02 23:00:00", "2022-02-05 10:00:00", "2022-02-20 00:00:00"),
            ("open", "c4", "delivered", "2022-03-13 09:00:00", "2022-03-13 10:00:00", "2022-03-13 23:00:00", "2022-04-10 10:00:00", "2022-03-30 00:00:00"),
            ("tie", "c5", "delivered", "2022-03-13 09:00:00", "2022-03-13 10:00:00", "2022-03-14 23:00:00", "2022-03-16 10:00:00", "2022-03-30 00:00:00")],
        "basket_lines": [
            ("late", 1, "toy", "s1", "2022-03-14 00:00:00", 30.0, 10.0), ("late", 2, "hose", "s2", "2022-03-16 00:00:00", 50.0, 6.0),
            ("slow", 1, "toy", "s1", "2022-03-01 00:00:00", 100.0, 20.0), ("quick", 1, "hose", "s1", "2022-03-01 00:00:00", 60.0, 12.0),
            ("open", 1, "toy", "s1", "2022-03-20 00:00:00", 40.0, 8.0), ("tie", 1, "toy", "s1", "2022-03-20 00:00:00", 999.0, 99.0)],
        "order_payments": [("late", 1, "voucher", 1, 10.0), ("late", 2, "credit_card", 3, 86.0)],
        "shoppers": [(f"c{i}", f"u{i}", "1000", "a city", " sp") for i in range(1, 6)],
        "merchants": [("s1", "02000.0", "a city", "SP"), ("s2", "03000", "a city", "RJ")],
        "product_catalog": [("toy", "Toys ", 1, 1, 1, 500.0, 1.0, 1.0, 1.0), ("hose", "garden", 1, 1, 1, 1500.0, 1.0, 1.0, 1.0)],
        "geo_points": [("01000", 0.0, -0.5, "a city", "SP"), ("01000", 0.0, 0.5, "a city", "SP"), ("02000", 0.0, 1.0, "a city", "SP")],
        "category_names": [("toys", "toys")]}
    for name, found in rows.items():
        spark.createDataFrame(found, RAW_TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_snapshot_and_summary_have_the_same_orders(spark, tables, tmp_path):
    snapshot = warehouse.build_feature_snapshot(spark, tables, f"{tmp_path}/snapshot")
    assert str(snapshot.select(F.max("snapshot_created_at")).first()[0]) == "2022-03-14 23:00:00"
    assert snapshot.drop("snapshot_created_at").exceptAll(warehouse.feature_table(spark, tables)).count() == 0
    summary = warehouse.order_summary(spark, tables)
    assert summary.count() == summary.select("order_id").distinct().count() == snapshot.count() == 5
    staged = {r["table_name"]: r for r in warehouse.ingest_raw_tables(spark, tables).collect()}
    assert len(staged) == 8


def test_regression_report_by_hand(spark):
    rows = spark.createDataFrame([(1.0, 2.0, 4.0), (5.0, 5.0, 4.0), (6.0, 2.0, 4.0)], "y double, p double, naive double")
    r = regression_report(rows, "y", "p", "naive").first()
    assert (r["n"], r["mae"], r["naive_mae"]) == (3, pytest.approx(5 / 3), pytest.approx(2)) and r["rmse"] == pytest.approx(math.sqrt(17 / 3))


def test_scores_cover_every_scanned_order_and_repeat(spark, sf001):
    scored = [training.score_orders_batch(spark, sf001).orderBy("order_id").collect() for _ in range(2)]
    assert scored[0] == scored[1] and all(0 <= r["promise_miss_probability"] <= 1 for r in scored[0])
    scanned = warehouse.stage_orders(spark, sf001).where("scan_ts IS NOT NULL").select("order_id")
    assert [r["order_id"] for r in scored[0]] == sorted(r["order_id"] for r in scanned.collect())
