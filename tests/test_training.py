"""Boosted trees: the number kept, tuning by halving, encoding, and the jobs that use a model."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from shiprisk.operators import models as mdl
from shiprisk.operators import splits
from shiprisk.plans import training
from shiprisk.plans.context import Marketplace


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up orders whose chance to be late follows one number and one category."""
    rng, out = np.random.default_rng(3), []
    for i in range(900):
        x, noise, state = float(rng.normal()), float(rng.normal()), "abc"[i % 3]
        late = rng.random() < 1 / (1 + np.exp(2 - 2 * x - (state == "a")))
        out.append((f"o{i:04}", i, x, noise, state, int(late)))
    return spark.createDataFrame(out, "order_id string, position long, x double, noise double, state string, promise_miss int").checkpoint()


@pytest.fixture(scope="module")
def small_encoder():
    return mdl.encoder(("x", "noise"), ("state",))


def test_kept_trees_have_the_lowest_validation_loss(rows, small_encoder):
    train, valid = rows.where("position < 600"), rows.where("position >= 600")
    params = mdl.TreeParams(max_iter=12, step_size=0.4)
    full, kept = (mdl.fit_classifier(train, v, params, encode=small_encoder) for v in (None, valid))
    w = mdl.class_weight(train)
    apart = []
    for n in range(1, 13):  # each tree count as a model of its own
        short = PipelineModel(stages=[*full.stages[:-1], mdl.first_trees(full.stages[-1], n)])
        p = vector_to_array("probability")[1]
        loss = F.when(F.col("promise_miss") == 1, -w * F.log(p)).otherwise(-F.log(1 - p))
        apart.append(short.transform(valid).agg(F.sum(loss)).first()[0])
    assert mdl.validation_losses(full, valid, "promise_miss", w) == pytest.approx(apart, rel=1e-9)
    best = int(np.argmin(apart)) + 1
    assert len(kept.stages[-1].trees) == best < 12
    # A later tree count can be better than one after which the loss first rises.
    assert mdl.raw_scores(kept, valid).select(F.sum("raw_p")).first()[0] > 0


def test_short_models_can_be_saved(rows, small_encoder, tmp_path):
    full = mdl.fit_classifier(rows, None, mdl.TreeParams(max_iter=4), encode=small_encoder)
    short = PipelineModel(stages=[*full.stages[:-1], mdl.first_trees(full.stages[-1], 2)])
    short.write().save(f"{tmp_path}/model")
    want, got = (mdl.raw_scores(m, rows).orderBy("order_id").toPandas()["raw_p"] for m in (short, PipelineModel.load(f"{tmp_path}/model")))
    assert np.allclose(want, got)


def test_tuning_halves_its_trials(rows, small_encoder, monkeypatch):
    monkeypatch.setattr(mdl, "encoder", lambda: small_encoder)
    monkeypatch.setattr(mdl, "ROUND_TREES", (2, 3))
    monkeypatch.setattr(mdl.TreeParams.__init__, "__defaults__", (6, *mdl.TreeParams.__init__.__defaults__[1:]))
    folds = splits.expanding_folds(rows)
    best, trials = mdl.tune_classifier(folds, rows, trials=9)
    n_folds = folds.select("fold").distinct().count()
    full = sum(r["cnt"] * 6 for r in folds.where("role = 'train'").groupBy("fold").agg(F.count("*").alias("cnt")).collect())
    assert sum(t["cost"] for t in trials) < 0.5 * 9 * full
    winners = [t for t in trials if t["folds"] == n_folds]
    top = max(winners, key=lambda t: t["mean_ap"])
    assert {k: top[k] for k in mdl.asdict(best)} == mdl.asdict(best) and len(winners) == 1
    assert mdl.tune_classifier(folds, rows.withColumn("promise_miss", F.lit(0)), trials=3)[0] == mdl.TreeParams()


def test_encoding_of_seen_and_unseen_categories(spark, rows, small_encoder):
    enc = small_encoder.fit(rows)
    assert mdl.encoded_names(enc, ("x", "noise"), ("state",)) == ["x", "noise", "state=a", "state=b", "state=c"]
    new = spark.createDataFrame([(1.0, 2.0, "b"), (1.0, 2.0, "z"), (1.0, 2.0, None)], "x double, noise double, state string")
    got = [r[0] for r in enc.transform(new).select(vector_to_array("features")).collect()]
    assert got == [[1.0, 2.0, 0.0, 1.0, 0.0], [1.0, 2.0, 0.0, 0.0, 0.0], [1.0, 2.0, 0.0, 0.0, 0.0]]


def test_durations_are_joined_once(spark, sf001, monkeypatch):
    monkeypatch.setattr(training, "split_features", lambda m: m.labelled.select("order_id"))
    m = Marketplace(spark, sf001)
    data = training._duration_data(m)
    assert "Join" not in data._jdf.queryExecution().optimizedPlan().toString()
    assert data.count() == m.labelled.count()


def test_orders_are_scored_once_for_all_lifts(spark, monkeypatch):
    rows = spark.range(4).selectExpr("cast(id as string) order_id", "if(id = 0, 'train', 'test') part", "1 promise_miss", "1 late_3", "0 late_7",
                                     "2.0 estimated_delivery_horizon_days", "cast(id as double) remaining_to_promise_days")
    monkeypatch.setattr(training, "_model_for", lambda *_: (None, None, {"model_version": "m1"}))
    monkeypatch.setattr(training, "_duration_data", lambda m: rows)
    monkeypatch.setattr(training.mdl, "fit_regressor", lambda *_: None)
    monkeypatch.setattr(training.mdl, "score", lambda model, cal, df, version: df.withColumn("promise_miss_probability", F.lit(0.5)))
    monkeypatch.setattr(training.mdl, "predict", lambda model, df, out: df.withColumn(out, F.lit(3.0)))
    monkeypatch.setattr(training.ev, "lift_matrix", lambda scored, scores, labels: scored)
    scored = training.lift_matrix(spark, "")
    assert "Project" not in scored._jdf.queryExecution().optimizedPlan().toString()
    assert {(r["order_id"], r["overrun_score"], r["short_remaining_score"]) for r in scored.collect()} == {("1", 1.0, -1.0), ("2", 1.0, -2.0), ("3", 1.0, -3.0)}
