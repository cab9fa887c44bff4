"""Metrics, label release, drift and gates on hand-worked cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shiprisk.operators import evaluation as ev
from shiprisk.operators import monitoring as mon


def scored(spark, pairs, group="m"):
    return spark.createDataFrame([(group, y, p) for p, y in pairs], "model_version string, y long, p double")


def test_average_precision_is_not_the_interpolated_area(spark):
    # Anti-ranked: scores 0.1, 0.2, 0.8, 0.9 with labels 1, 1, 0, 0. AP by hand = (1/3 + 2/4) / 2.
    r = ev.ranking_metrics(scored(spark, [(0.1, 1), (0.2, 1), (0.8, 0), (0.9, 0)]), ["model_version"]).first()
    assert r["ap"] == pytest.approx(0.4166666666, abs=1e-9) and r["roc_auc"] == 0.0


def test_roc_counts_ties_as_half(spark):
    r = ev.ranking_metrics(scored(spark, [(0.5, 1), (0.5, 0)]), ["model_version"]).first()
    assert r["roc_auc"] == 0.5


def test_one_class_has_no_auc(spark):
    r = ev.ranking_metrics(scored(spark, [(0.5, 1), (0.7, 1)]), ["model_version"]).first()
    assert r["roc_auc"] is None and r["ap"] == 1.0


def test_ece_edge_bins(spark):
    # 0.3 lies below the edge 0.30000000000000004, so it falls in the bin [0.2, 0.3...).
    got = spark.createDataFrame([(0.3,), (0.6000000000000001,), (1.0,)], "p double").select(
        ev.ece_bin(F.col("p")).alias("b")).collect()
    assert [r["b"] for r in got] == [2, 6, 9]


def log_rows(spark, rows):
    return spark.createDataFrame(rows, "order_id string, label_released boolean, label_promise_miss int, "
                                       "label_release_at timestamp, promise_miss_probability double, model_version string")


def test_release_waits_for_its_time(spark):
    due = dt.datetime(2022, 1, 8)
    rows = log_rows(spark, [("o", False, 1, due, 0.4, "m")])
    held = mon.release_flags(rows, "2022-01-04 00:00:00").first()
    later = mon.release_flags(rows, "2022-01-09 00:00:00").first()
    assert (held["released"], held["release_status"]) == (False, "held")
    assert (later["released"], later["release_status"]) == (True, "released_now")


def test_anti_ranked_scores_raise_the_alarm(spark):
    due = dt.datetime(2022, 1, 1)
    rows = log_rows(spark, [(f"o{i}", True, y, due, p, "m") for i, (p, y) in
                            enumerate([(0.1, 1), (0.2, 1), (0.8, 0), (0.9, 0)])])
    q = mon.delayed_quality(mon.release_flags(rows, "2022-02-01 00:00:00"), 0.99)
    overall = q.where(F.col("group") == "overall").first()
    assert overall["alarm"] is True and overall["ap"] == pytest.approx(5 / 12)


def drift_log(spark, base, recent):
    rows = [("baseline", v, "low") for v in base] + [("drift_geo", v, "low") for v in recent]
    df = spark.createDataFrame(rows, "scenario string, geo_distance_km double, risk_band string")
    for c in mon.DRIFT_FEATURES[1:]:
        df = df.withColumn(c, F.lit(None).cast("double"))
    return mon.drift_windows(df)


def test_psi_same_and_shifted(spark):
    sample = [float(i % 97) for i in range(500)]
    same = mon.feature_psi(drift_log(spark, sample, sample)).first()["psi"]
    moved = mon.feature_psi(drift_log(spark, sample, [v + 500 for v in sample])).first()["psi"]
    assert same < 0.05 and moved > 0.2


def test_band_mix_shift(spark):
    rows = [("baseline", "high" if i < 10 else "low") for i in range(100)] + \
           [("drift_geo", "HIGH " if i < 13 else "low") for i in range(100)]
    df = mon.drift_windows(spark.createDataFrame(rows, "scenario string, risk_band string"))
    assert mon.band_mix_shift(df).first()["shift"] == pytest.approx(0.3)


def test_promotion_gate(spark):
    def gate(challenger_pairs):
        champion = [(0.9, 1), (0.8, 0), (0.7, 1), (0.6, 0), (0.2, 0), (0.1, 0)]
        rows = scored(spark, champion, "a-champion").unionByName(scored(spark, challenger_pairs, "b-challenger"))
        return mon.promotion_gate(rows).first()
    good = gate([(0.9, 1), (0.8, 1), (0.7, 0), (0.6, 0), (0.2, 0), (0.1, 0)])
    bad = gate([(0.9, 0), (0.8, 0), (0.7, 1), (0.6, 0), (0.2, 1), (0.1, 0)])
    assert good["passed"] and good["reason"] is None
    assert not bad["passed"] and bad["reason"] == "ap_drop"


def test_quality_before_the_first_release(spark):
    rows = log_rows(spark, [(f"o{i}", False, None, None, 0.4, "m") for i in range(20)])
    got = {r["group"]: r for r in mon.delayed_quality(mon.release_flags(rows, "2022-02-01 00:00:00"), 0.3).collect()}
    assert set(got) == {"champion", "challenger", "overall"} and all(r["n"] == 0 and r["ap"] is None for r in got.values())
    assert (got["overall"]["alarm"], got["overall"]["gate"]) == (False, "insufficient") and got["champion"]["gate"] is None
    empty = mon.delayed_quality(mon.release_flags(rows.limit(0), "2022-02-01 00:00:00"), 0.3).collect()
    assert [(r["group"], r["n"], r["gate"]) for r in empty] == [("overall", 0, "insufficient")]


def test_a_stored_profile_gives_the_drift_of_both_logs(spark, sf001, tmp_path):
    from shiprisk.plans import monitoring as jobs
    got = jobs.drift_since_baseline(spark, sf001, out_dir=f"{tmp_path}/profile").collect()
    log = jobs.read_log(spark, sf001).withColumn("scenario", F.lower(F.trim("scenario")))
    base = log.where("scenario = 'baseline' AND request_ts < '2022-01-01'").withColumn("drift_window", F.lit("baseline"))
    recent = log.where("request_ts >= '2022-01-01'").withColumn("quarter", F.to_date(F.date_trunc("quarter", "request_ts")))
    groups = sorted({(r["scenario"], r["quarter"]) for r in got})
    assert len(got) == 8 * len(groups) == 8 * recent.select("scenario", "quarter").distinct().count()
    for scenario, quarter in groups[::7]:  # each compared with both logs at hand
        own = recent.where((F.col("scenario") == scenario) & (F.col("quarter") == quarter)).withColumn("drift_window", F.lit("recent"))
        both = {r["feature"]: r["psi"] for r in mon.drift_report(base.unionByName(own.drop("quarter"))).collect()}
        for r in got:
            if (r["scenario"], r["quarter"]) == (scenario, quarter) and r["status"] != "inconclusive":
                assert r["psi"] == pytest.approx(both[r["feature"]], rel=1e-9, abs=1e-12) and (r["status"] == "alarm") == (r["psi"] > 0.2)
    # The stored profile is enough: the log given here has no baseline rows.
    profile = spark.read.parquet(f"{tmp_path}/profile")
    again = mon.drift_since(recent.where("scenario <> 'baseline'"), profile, ["scenario", "quarter"]).collect()
    assert {tuple(r) for r in again} == {tuple(r) for r in got if r["scenario"] != "baseline"}


def test_no_baseline_is_inconclusive(spark):
    log = drift_log(spark, [], [1.0, 2.0, 3.0])
    got = mon.drift_since(log, mon.baseline_profile(log.limit(0)), ["scenario"]).collect()
    assert len(got) == 8 and {(r["status"], r["psi"]) for r in got} == {("inconclusive", None)}
    assert {r["feature"]: r["n"] for r in got}["geo_distance_km"] == 3
