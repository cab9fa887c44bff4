"""Outcome records, served features, scorecards and drift drills on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shiprisk.operators import evaluation, scorecard
from shiprisk.plans import decisioning, training
from shiprisk.plans.context import Marketplace
from shiprisk.sources.ledger import read_ledger
from shiprisk.sources.schemas import SELLER_SIX


def test_outcomes_are_recorded_once(spark, sf001, tmp_path):
    first = decisioning.record_outcomes(spark, sf001, str(tmp_path / "ledger")).count()
    new = read_ledger(spark, str(tmp_path / "ledger"))
    last = Marketplace(spark, sf001).table("ledger_records").agg(F.max("seq")).first()[0]
    assert first == new.count() == new.select("seq").distinct().count() > 0
    assert new.agg(F.min("seq")).first()[0] > last
    assert decisioning.record_outcomes(spark, sf001, str(tmp_path / "ledger")).isEmpty()


def test_scorecard_contributions_by_hand(spark):
    rows = spark.createDataFrame([("r", 1.0, None), ("s", 9.0, 9.0)], "id string, a double, b double")
    tree = ("a", 5.0, (3, 0.0), (1, ("b", 5.0, (1, 2.0), (1, 4.0))))
    got = {(r["id"], r["feature"]): (r["contribution"], r["rank"]) for r in scorecard.shapley_values(rows, (tree,), "id").collect()}
    # Worth for s: nothing known 0.75, a known 3, b known 1, both 4.
    assert got["s", "a"] == (pytest.approx(2.625), 1) and got["s", "b"] == (pytest.approx(0.625), 2)
    assert got["r", "a"][0] + got["r", "b"][0] == pytest.approx(-0.75)


def test_segment_fails_only_with_enough_rows(spark):
    rows = [("d", s, m, int(i % 4 == 0), float((i % 4 == 0) == (m == "a")))
            for s, n in (("big", 200), ("small", 199)) for m in "ab" for i in range(n)]
    got = evaluation.segment_gate(spark.createDataFrame(rows, "dimension string, segment string, model_version string, y long, p double"), "a", "b")
    assert {r["segment"]: r["failed"] for r in got.collect()} == {"big": True, "small": False}


def test_bootstrap_intervals_hold_the_metrics(spark):
    rows = spark.createDataFrame([("m", i, int(i % 3 == 0), (i % 7) / 7 + 0.1 * (i % 3 == 0)) for i in range(300)],
                                 "model_version string, row_no long, y long, p double")
    exact = evaluation.ranking_metrics(rows, ["model_version"]).first()
    for r in evaluation.bootstrap_intervals(rows, ["model_version"], "row_no", replicates=40).collect():
        assert r["lower"] <= r["mean"] <= r["upper"]
        if r["metric"] != "brier":
            assert r["lower"] < exact[r["metric"]] < r["upper"]


def test_drill_shifts_only_its_own_features(spark, sf001):
    got = training.drift_drill(spark, sf001).collect()
    shifted = {(r["scenario"], r["feature"]) for r in got if r["psi"] and r["feature"] != "high_band_share"}
    assert shifted and all(f == "geo_distance_km" if s == "drift_geo" else f.startswith("seller_late_rate") for s, f in shifted)
    held = training.export_replay_holdout(spark, sf001).count()
    assert {r["events"] for r in got} == {held}


def test_fold_calibration_keeps_each_folds_mean(spark, sf001, tmp_path):
    got = training.calibrate_by_folds(spark, sf001, str(tmp_path / "folds")).checkpoint()
    for r in got.groupBy("fold").agg(F.avg("promise_miss").alias("y"), F.avg("promise_miss_probability").alias("p")).collect():
        assert r["p"] == pytest.approx(r["y"], abs=1e-9)
    one_value = got.groupBy("fold", "raw_score").agg((F.max("promise_miss_probability") - F.min("promise_miss_probability")).alias("d"))
    assert one_value.where("d > 1e-12").isEmpty()
    rows = training.scoring_rows(Marketplace(spark, sf001)).limit(5)
    assert training.score_by_folds(rows, str(tmp_path / "folds")).where("promise_miss_probability BETWEEN 0 AND 1").count() == 5


def test_retraining_leaves_the_champion(spark, sf001):
    champion = training.current_model_path(spark, sf001)
    got = training.retrain_and_gate(spark, sf001).first()
    assert got["registered"] and got["candidate_ap"] == pytest.approx(got["champion_ap"], abs=0.01)
    assert training.current_model_path(spark, sf001) == champion


def test_candidate_faults():
    good = {"test_ap": 0.5, "test_brier": 0.1, "test_ece": 0.05}
    assert training.candidate_fault(good, None) is None and training.candidate_fault(good, good) is None
    assert training.candidate_fault(good | {"test_ap": None}, None) == "missing_ap"
    assert training.candidate_fault(good | {"test_ap": 0.48}, good) == "ap_drop"
    assert training.candidate_fault(good | {"test_brier": 0.13}, good) == "brier_rise"
    assert training.candidate_fault(good | {"test_ece": 0.09}, good) == "ece_high"
