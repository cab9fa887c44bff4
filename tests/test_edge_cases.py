"""Hand-made cases: missing labels, one class only, absent log fields, observed counts and request defaults."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shiprisk.operators import evaluation, history, monitoring
from shiprisk.plans import monitoring as jobs
from shiprisk.plans import training
from shiprisk.plans.context import Marketplace
from shiprisk.sources.ledger import read_ledger

DAY = dt.datetime(2023, 1, 1)


def log_rows(spark, rows):
    """Made-up log rows: model, score, label."""
    return spark.createDataFrame([(m, p, y, y is not None, 50.0, 200) for m, p, y in rows],
                                 "model_version string, promise_miss_probability double, label_promise_miss int, "
                                 "released boolean, latency_ms double, http_status int")


def test_one_class_has_no_average_precision(spark):
    log = log_rows(spark, [("a", 0.2, 0), ("a", 0.9, 1), ("b", 0.5, 1), ("b", 0.6, 1)])
    ap = {r["model_version"]: r["ap"] for r in monitoring.group_quality(monitoring.evaluable(log), "model_version").collect()}
    assert ap["a"] == 1.0 and ap["b"] is None
    verdict = monitoring.canary_report(log).first()
    assert verdict["challenger"] == "b" and verdict["gate"] == "insufficient" and not verdict["promote"]


def test_unlabelled_challenger_does_not_pass(spark):
    log = log_rows(spark, [("a", 0.2, 0), ("a", 0.9, 1), ("b", 0.5, None)])
    rows = monitoring.evaluable(log)
    got = monitoring.promotion_gate(rows, log).first()
    assert (got["challenger"], got["champion"], got["passed"], got["reason"]) == ("b", "a", False, "missing_ap")


def test_absent_field_and_model_without_labels_are_reported(spark, sf001, tmp_path):
    log = Marketplace(spark, sf001).table("prediction_log")
    log.drop("lookup_ms").withColumn("label_promise_miss", F.when(F.col("model_version") == log.agg(
        F.max("model_version")).first()[0], None).otherwise(F.col("label_promise_miss"))).write.parquet(f"{tmp_path}/prediction_log.parquet")
    got = jobs.log_completeness(spark, str(tmp_path))
    assert got.where("log_schema_complete").count() == 0 and got.count() == log.count()
    quality = {r["model_version"]: r for r in jobs.release_and_evaluate_labels(spark, str(tmp_path)).collect()}
    assert set(quality) == {r[0] for r in log.select("model_version").distinct().collect()} | {"overall"}
    last = quality[max(set(quality) - {"overall"})]
    assert last["n_evaluable"] == 0 and last["brier"] is None


def test_observed_counts_leave_out_undelivered_priors(spark):
    day = lambda n: DAY + dt.timedelta(days=n)
    rows = [("o1", day(0), day(2), 1), ("o2", day(1), day(40), 1), ("o3", day(5), day(6), 0)]
    events = spark.createDataFrame([(o, "s", "c", "k", "x", "y", t, d, miss, 0.0) for o, t, d, miss in rows],
                                   "order_id string, seller_id string, customer_id string, category_key string, seller_state string, "
                                   "customer_state string, prediction_ts timestamp, delivered_ts timestamp, promise_miss int, limit_miss double")
    got = history.route_history(events).where("order_id = 'o3'").first()
    assert (got["seller_miss_count_30d"], got["seller_miss_obs_count_30d"], got["seller_miss_obs_rate_30d"]) == (2, 1, 1)


def test_only_a_missing_ledger_is_empty(spark, tmp_path):
    assert read_ledger(spark, f"{tmp_path}/none").count() == 0
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception):
        read_ledger(spark, f"{tmp_path}/broken").count()


def test_lift_is_given_for_a_single_positive(spark):
    rows = spark.createDataFrame([(str(i), i / 10, int(i == 9), 0) for i in range(10)], "order_id string, s double, late int, never int")
    got = {r["label"]: r for r in evaluation.lift_matrix(rows, ["s"], ["late", "never"], capacities=(0.1,)).collect()}
    assert (got["late"]["ap"], got["late"]["roc_auc"], got["late"]["precision"], got["late"]["lift"]) == (1.0, 1.0, 1.0, pytest.approx(10.0))
    assert got["never"]["ap"] is None and got["never"]["lift"] is None


def test_small_cohorts_are_fitted_and_counted(spark, sf001):
    rows = training.cohort_training(spark, sf001, cuts=(18,)).collect()
    by_model = {r["model"]: r for r in rows if r["cohort"] == "short"}
    assert len(rows) == 4 and by_model["short_promise"]["train_rows"] < by_model["all_orders"]["train_rows"]
    learnt = by_model["short_promise"]
    assert 0 < learnt["train_misses"] < learnt["train_rows"] and learnt["test_rows"] > 0 and learnt["roc_auc"] is not None
