"""Model jobs: train, calibrate, evaluate and save the classifier; score, explain and study it."""

from __future__ import annotations

import hashlib
import json
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.operators import evaluation as ev
from shiprisk.operators import models as mdl
from shiprisk.operators import monitoring as mon
from shiprisk.operators import splits
from shiprisk.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from shiprisk.operators.labels import lateness_targets
from shiprisk.plans.context import Marketplace
from shiprisk.plans.warehouse import feature_rows, scoring_rows
from shiprisk.session import run_dir, shared_dir
from shiprisk.sources.schemas import HISTORY_FEATURES, SELLER_SIX


def split_features(m: Marketplace) -> DataFrame:
    """Feature rows with their time-ordered position and part, materialised once for the many fits.

    The feature plan is evaluated once into the shared checkpoint folder; counting, range sampling and
    ranking then read those files instead of rebuilding the features, and the rank carries every column,
    so no join back is needed.
    """
    rows = feature_rows(m).checkpoint(eager=True)
    return splits.temporal_split(rows).checkpoint(eager=True)


def _calibration_rows(valid: DataFrame) -> tuple[DataFrame, DataFrame]:
    roles = splits.calibration_split(valid)
    return roles.where("role = 'calibrate'").drop("role"), roles.where("role = 'cutoffs'").drop("role")


def train_model(spark: SparkSession, data: DataFrame, out_dir: str, params: mdl.TreeParams = mdl.TreeParams(),
                version: str | None = None) -> dict:
    """Fit, calibrate, evaluate and save a model from split feature rows; returns its metadata."""
    train, valid = data.where("part = 'train'"), data.where("part = 'valid'")
    test = data.where("part = 'test'")
    # The rows that set the cutoffs stay out of fitting, early stopping included.
    cal_rows, cut_rows = _calibration_rows(valid)
    model = mdl.fit_classifier(train, cal_rows, params)
    calibrator = mdl.fit_calibrator(model, cal_rows)
    version = version or f"gbt-{uuid.uuid4().hex[:12]}"
    metrics = mdl.evaluate(mdl.score(model, calibrator, test, version))
    cut_scores = mdl.score(model, calibrator, cut_rows, version).select(F.col("promise_miss_probability").alias("p"),
                                                                        F.lit(1).alias("g"))
    th = ev.freeze_thresholds(cut_scores, ["g"]).first()
    model.write().overwrite().save(f"{out_dir}/model")
    calibrator.write().overwrite().save(f"{out_dir}/calibrator")
    meta = {
        "model_version": version, "model_path": out_dir, "params": mdl.params_json(params),
        "trained_at": datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
        "train_rows": train.count(), "valid_rows": valid.count(), "test_rows": metrics["n"],
        "test_positives": metrics["positives"], "test_ap": metrics["ap"], "test_roc_auc": metrics["roc_auc"],
        "test_brier": metrics["brier"], "test_ece": metrics["ece"],
        "p1_score_threshold": th["p1_score_threshold"] if th else 1.0,
        "p2_score_threshold": th["p2_score_threshold"] if th else 1.0,
    }
    spark.createDataFrame([meta]).write.mode("overwrite").json(f"{out_dir}/metadata")
    return meta


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, IsotonicRegressionModel, dict]:
    meta = spark.read.json(f"{path}/metadata").first().asDict()
    return PipelineModel.load(f"{path}/model"), IsotonicRegressionModel.load(f"{path}/calibrator"), meta


def train_risk_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None, trials: int = 25,
                     seed: int = 42) -> DataFrame:
    """Train, calibrate and evaluate the promise-miss classifier on a time-ordered split; save it.

    Tree settings are tuned first over expanding folds of the train part; with ``trials`` 0 the defaults are used.
    Returns one metadata row: version, path, sizes, test metrics and the frozen cutoffs.
    """
    m = Marketplace(spark, tables_dir)
    data = split_features(m)
    params = mdl.TreeParams(seed=seed)
    if trials:
        folds = splits.expanding_folds(data.where("part = 'train'"))
        params, _ = mdl.tune_classifier(folds, data, trials, seed)
    meta = train_model(spark, data, out_dir or f"{models_dir(spark, tables_dir)}/{uuid.uuid4().hex}", params)
    return spark.createDataFrame([meta])


def models_dir(spark: SparkSession, tables_dir: str) -> str:
    """Folder below the shared folder that holds the models trained on one folder of tables."""
    return f"{shared_dir(spark)}/shiprisk/models/{hashlib.sha1(tables_dir.encode()).hexdigest()[:12]}"


def latest_model_path(spark: SparkSession, tables_dir: str) -> str | None:
    """Path of the most recently trained model of these tables, or None when none was trained yet.

    Only the small metadata records of the saved models are read.
    """
    try:
        meta = spark.read.json(f"{models_dir(spark, tables_dir)}/*/metadata")
    except AnalysisException:
        return None
    if "trained_at" not in meta.columns:
        return None
    row = meta.orderBy(F.col("trained_at").desc(), F.col("model_version").desc()).select("model_path").first()
    return row["model_path"] if row else None


def current_model_path(spark: SparkSession, tables_dir: str) -> str:
    """The newest model trained on these tables; one with default settings is trained first when there is none."""
    return latest_model_path(spark, tables_dir) or train_risk_model(spark, tables_dir, trials=0).first()["model_path"]


def _model_for(spark: SparkSession, tables_dir: str, model_path: str | None):
    """The given model, else the current model of these tables."""
    return load_model(spark, model_path or current_model_path(spark, tables_dir))


def score_orders_batch(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Calibrated miss probability and risk band of every order whose first scan parses.

    ``model_path`` is a folder written by :func:`train_risk_model`; without it the current model of these
    tables is used (see :func:`current_model_path`).
    """
    model, cal, meta = _model_for(spark, tables_dir, model_path)
    rows = scoring_rows(Marketplace(spark, tables_dir))
    return mdl.score(model, cal, rows, meta["model_version"]).select(
        "order_id", "promise_miss_probability", "risk_band", "model_version")


def encode_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model vectors of the feature rows, with the encoder fitted on the train part only."""
    data = split_features(Marketplace(spark, tables_dir))
    enc = mdl.encoder().fit(data.where("part = 'train'"))
    names = mdl.encoded_names(enc)
    return enc.transform(data).select("order_id", "part", F.lit(len(names)).alias("width"),
                                      vector_to_array("features").alias("vector"))


def fit_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the class-weighted boosted trees with early stopping; report trees kept and validation quality."""
    data = split_features(Marketplace(spark, tables_dir))
    train, valid = data.where("part = 'train'"), data.where("part = 'valid'")
    model = mdl.fit_classifier(train, valid)
    gbt = model.stages[-1]
    va = mdl.evaluate(mdl.raw_scores(model, valid), score_col="raw_p")
    return spark.createDataFrame([{
        "trees": len(gbt.trees), "positive_weight": mdl.class_weight(train), "train_rows": train.count(),
        "valid_rows": va["n"], "valid_ap": va["ap"], "valid_roc_auc": va["roc_auc"], "valid_brier": va["brier"]}])


def calibrate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The isotonic calibration map (raw score boundary -> probability) fitted on the calibration rows."""
    data = split_features(Marketplace(spark, tables_dir))
    model = mdl.fit_classifier(data.where("part = 'train'"), data.where("part = 'valid'"))
    cal_rows, _ = _calibration_rows(data.where("part = 'valid'"))
    iso = mdl.fit_calibrator(model, cal_rows)
    pts = list(zip(iso.boundaries.toArray().tolist(), iso.predictions.toArray().tolist()))
    return spark.createDataFrame([{"point": i, "raw_score": b, "probability": p} for i, (b, p) in enumerate(pts)])


def tune_classifier(spark: SparkSession, tables_dir: str, trials: int = 25, seed: int = 42,
                    parallelism: int = 4) -> DataFrame:
    """Search of tree settings by mean AP over expanding time folds; one row per trial, the winner marked ``best``."""
    data = split_features(Marketplace(spark, tables_dir))
    folds = splits.expanding_folds(data.where("part = 'train'"))
    best, results = mdl.tune_classifier(folds, data, trials, seed, parallelism=parallelism)
    fields = mdl.asdict(best)
    won = max((r["trial"] for r in results if all(r[k] == v for k, v in fields.items())), key=lambda t: results[t]["folds"], default=None)
    return spark.createDataFrame(results).withColumn("best", F.col("trial") == F.lit(won))


def _duration_data(m: Marketplace) -> DataFrame:
    """Split feature rows with their durations, joined once for all the passes of a fit and its evaluation."""
    data = split_features(m)
    lt = lateness_targets(m.labelled).select("order_id", "days_late", "abs_delta", "late_3", "late_7")
    dd = m.labelled.select("order_id", "delivery_days")
    return data.join(lt, "order_id").join(dd, "order_id").checkpoint(eager=True)


HORIZON_FEATURES = ("estimated_delivery_horizon_days", "remaining_to_promise_days", "handling_frac_of_promise")


def fit_duration_models(spark: SparkSession, tables_dir: str, parallelism: int = 4) -> DataFrame:
    """Regress delivery days, signed lateness and absolute lateness, with and without the promise horizon.

    Each variant is scored on the test part; its overrun score (predicted days minus horizon, or the
    predicted lateness) is ranked against the promise-miss label.
    """
    data = _duration_data(Marketplace(spark, tables_dir))
    train, test = data.where("part = 'train'"), data.where("part = 'test'")

    def variant(job: tuple[str, bool]) -> dict:
        target, with_h = job
        numeric = NUMERIC_FEATURES if with_h else tuple(c for c in NUMERIC_FEATURES if c not in HORIZON_FEATURES)
        model = mdl.fit_regressor(train, target, numeric=numeric)
        pred = mdl.predict(model, test, "pred")
        overrun = (F.col("pred") - F.col("estimated_delivery_horizon_days")) if target == "delivery_days" else F.col("pred")
        scored = pred.withColumn("overrun", overrun)
        mean = train.agg(F.avg(target)).first()[0]
        rep = ev.regression_report(scored.withColumn("naive", F.lit(mean)), target, "pred", "naive").first()
        rk = mdl.evaluate(scored, "promise_miss", "overrun")
        return {"target": target, "with_horizon": with_h, "test_rows": rep["n"], "mae": rep["mae"],
                "rmse": rep["rmse"], "r2": rep["r2"], "naive_mae": rep["naive_mae"],
                "overrun_ap": rk["ap"], "overrun_roc_auc": rk["roc_auc"]}

    jobs = [(target, with_h) for target in ("delivery_days", "days_late", "abs_delta") for with_h in (True, False)]
    return spark.createDataFrame(mdl.in_parallel(variant, jobs, parallelism))


def regression_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery-days regressor on the test part against the training-mean baseline."""
    data = _duration_data(Marketplace(spark, tables_dir))
    train, test = data.where("part = 'train'"), data.where("part = 'test'")
    model = mdl.fit_regressor(train, "delivery_days")
    mean = train.agg(F.avg("delivery_days")).first()[0]
    pred = mdl.predict(model, test, "pred").withColumn("naive", F.lit(mean))
    return ev.regression_report(pred, "delivery_days", "pred", "naive")


ABLATIONS = {
    "all_features": (NUMERIC_FEATURES, CATEGORICAL_FEATURES, "promise_miss"),
    "no_history": (tuple(c for c in NUMERIC_FEATURES if c not in HISTORY_FEATURES), CATEGORICAL_FEATURES, "promise_miss"),
    "no_seller_history": (tuple(c for c in NUMERIC_FEATURES if c not in SELLER_SIX), CATEGORICAL_FEATURES, "promise_miss"),
    "no_handoff_clocks": (tuple(c for c in NUMERIC_FEATURES if c not in ("handling_days", "remaining_to_promise_days",
                                                                        "handling_frac_of_promise", "limit_miss")),
                          CATEGORICAL_FEATURES, "promise_miss"),
    "target_long_delivery": (NUMERIC_FEATURES, CATEGORICAL_FEATURES, "long_delivery"),
}


def feature_ablation(spark: SparkSession, tables_dir: str, parallelism: int = 4) -> DataFrame:
    """One fit per feature set or target: test AP and ROC AUC and the top 12 importances."""
    data = split_features(Marketplace(spark, tables_dir))
    train, valid, test = (data.where(f"part = '{p}'") for p in ("train", "valid", "test"))

    def variant(name: str) -> dict:
        num, cat, label = ABLATIONS[name]
        model = mdl.fit_classifier(train, valid, label=label, encode=mdl.encoder(num, cat))
        r = mdl.evaluate(mdl.raw_scores(model, test), label, "raw_p")
        names = mdl.encoded_names(model, num, cat)
        imp = sorted(zip(names, model.stages[-1].featureImportances.toArray().tolist()), key=lambda x: (-x[1], x[0]))[:12]
        return {"variant": name, "label": label, "features": len(names), "test_ap": r["ap"],
                "test_roc_auc": r["roc_auc"], "base_rate": (r["positives"] or 0) / r["n"] if r["n"] else None,
                "top_importances": json.dumps([[n, round(v, 6)] for n, v in imp])}

    return spark.createDataFrame(mdl.in_parallel(variant, list(ABLATIONS), parallelism))


def cohort_training(spark: SparkSession, tables_dir: str, cuts=(7, 10, 14, 18, 21, 30),
                    parallelism: int = 4) -> DataFrame:
    """Short-promise model versus the all-orders model on short and long horizon cohorts.

    Splits first, then filters by horizon. A short-promise model is fitted wherever its orders have both
    outcomes, else its metrics are null. ``train_rows`` and ``train_misses`` tell what each model learnt from.
    """
    data = split_features(Marketplace(spark, tables_dir))
    train, valid, test = (data.where(f"part = '{p}'") for p in ("train", "valid", "test"))
    full = mdl.fit_classifier(train, valid)
    sizes = F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("promise_miss"), F.lit(0)).cast("long").alias("misses")
    all_sizes = train.agg(*sizes).first()
    h = F.col("estimated_delivery_horizon_days")

    def at_cut(cut) -> list[dict]:
        tr_short = train.where(h <= cut)
        short_sizes = tr_short.agg(*sizes).first()
        short = mdl.fit_classifier(tr_short, valid.where(h <= cut)) if 0 < short_sizes["misses"] < short_sizes["n"] else None
        out = []
        for cohort, cond in (("short", h <= cut), ("long", h > cut)):
            rows = test.where(cond)
            n = rows.count()
            for name, model, learnt in (("all_orders", full, all_sizes), ("short_promise", short, short_sizes)):
                r = mdl.evaluate(mdl.raw_scores(model, rows), score_col="raw_p") if model is not None and n else {}
                out.append({"cut_days": float(cut), "cohort": cohort, "model": name, "test_rows": n,
                            "train_rows": learnt["n"], "train_misses": learnt["misses"],
                            "ap": r.get("ap"), "roc_auc": r.get("roc_auc")})
        return out

    out = [row for rows in mdl.in_parallel(at_cut, list(cuts), parallelism) for row in rows]
    return spark.createDataFrame(out, "cut_days double, cohort string, model string, train_rows long, train_misses long, "
                                      "test_rows long, ap double, roc_auc double")


def lift_matrix(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Candidate scores (model, overrun, short remaining time) against lateness labels on the test part."""
    m = Marketplace(spark, tables_dir)
    model, cal, meta = _model_for(spark, tables_dir, model_path)
    data = _duration_data(m)
    train, test = data.where("part = 'train'"), data.where("part = 'test'")
    reg = mdl.fit_regressor(train, "delivery_days")
    s = mdl.score(model, cal, test, meta["model_version"])
    s = mdl.predict(reg, s, "pred_days").withColumn("overrun_score", F.col("pred_days") - F.col("estimated_delivery_horizon_days"))
    s = s.withColumn("short_remaining_score", -F.col("remaining_to_promise_days"))
    scores, labels = ["promise_miss_probability", "overrun_score", "short_remaining_score"], ["promise_miss", "late_3", "late_7"]
    return ev.lift_matrix(s.select("order_id", *scores, *labels).checkpoint(eager=True), scores, labels)


def replay_prediction_log(spark: SparkSession, tables_dir: str, scenario: str = "baseline", n: int | None = None,
                          seed: int = 42, model_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Score the replay orders (only the earliest ``n``, if given) under a scenario and write the prediction log.

    Drift scenarios inflate seller late rates or distance on a seeded 30 % of the replayed rows before
    scoring; 'bad_canary' gives the challenger bucket the inverted score. Labels are held until their
    release time (delivery, or prediction time plus 7 days).
    """
    m = Marketplace(spark, tables_dir)
    model, cal, meta = _model_for(spark, tables_dir, model_path)
    data = split_features(m)
    replay = data.where("part = 'replay'")
    if n is not None:
        replay = replay.join(splits.earliest_events(replay, n, seed).select("order_id"), "order_id")
    rows = replay.join(m.labelled.select("order_id", "delivered_ts"), "order_id", "left")
    return _write_replay(rows, model, cal, meta, scenario, seed, out_dir or run_dir(spark, "prediction_log"))


def _write_replay(rows: DataFrame, model, cal, meta: dict, scenario: str, seed: int, path: str) -> DataFrame:
    """Score rows of the time-ordered split under a scenario, write their log and read it back."""
    if scenario.startswith("drift_"):
        altered = splits.perturb_features(rows.withColumns({"row_no": F.col("position"), "event_id": F.col("order_id")}),
                                          scenario, seed=seed).drop("row_no", "perturbed")
        shifted = [c for c in altered.columns if c != "event_id"]
        rows = rows.drop(*shifted).join(altered.withColumnRenamed("event_id", "order_id"), "order_id")
    scored = mdl.score(model, cal, rows, meta["model_version"])
    scored = scored.withColumn("champion_p", F.col("promise_miss_probability")).withColumn(
        "champion_version", F.lit(meta["model_version"]))
    if scenario == "bad_canary":
        scored = scored.withColumn("challenger_p", 1 - F.col("champion_p")).withColumn(
            "challenger_version", F.lit(meta["model_version"] + "-inverted"))
    else:
        scored = scored.withColumn("challenger_p", F.lit(None).cast("double")).withColumn(
            "challenger_version", F.lit(None).cast("string"))
    log = mon.prediction_log(scored.drop("promise_miss_probability", "risk_band", "model_version"), scenario, seed)
    # Null fields are written too: a reader can then tell them from fields that a line lacks.
    log.write.mode("overwrite").json(path, ignoreNullFields=False)
    return rows.sparkSession.read.schema(log.schema).json(path)


def drift_drill(spark: SparkSession, tables_dir: str, seed: int = 42, model_path: str | None = None) -> DataFrame:
    """Replay the holdout with true and with shifted features and tell which drift alarms fire.

    Writes one prediction log for each scenario; every altered log is compared with the baseline one.
    """
    m = Marketplace(spark, tables_dir)
    model, cal, meta = _model_for(spark, tables_dir, model_path)
    rows = split_features(m).where("part = 'replay'").join(m.labelled.select("order_id", "delivered_ts"), "order_id").checkpoint()
    folder = run_dir(spark, "drift_drill")
    logs = {s: _write_replay(rows, model, cal, meta, s, seed, f"{folder}/{s}") for s in ("baseline", "drift_geo", "drift_seller_late")}
    reports = [mon.drift_report(mon.drift_windows(logs["baseline"].unionByName(logs[s]))).select(
        F.lit(s).alias("scenario"), "feature", F.lit(logs[s].count()).cast("long").alias("events"), "psi", "alarm")
        for s in logs if s != "baseline"]
    return reports[0].unionByName(reports[1])


def export_replay_holdout(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the newest labelled orders, kept out of training, with their features as CSV; return what was written.

    A new export to the same folder replaces the old one.
    """
    m = Marketplace(spark, tables_dir).materialized()
    order = splits.temporal_split(m.events.select("order_id", "handoff_ts").checkpoint())
    held = feature_rows(m).join(order.where("part = 'replay'").select("order_id"), "order_id", "left_semi").select(
        "order_id", "handoff_ts", "promise_miss", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
    path = out_dir or run_dir(spark, "replay_holdout")
    # Quotes are doubled and blanks kept, so that any text comes back as it was.
    layout = {"header": True, "escape": '"', "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    held.write.mode("overwrite").options(**layout).csv(path)
    return spark.read.schema(held.schema).options(**layout, multiLine=True).csv(path).select(
        "order_id", "handoff_ts", "promise_miss", "basket_value", "freight_value", "remaining_to_promise_days",
        "geo_distance_km", "same_state")


def explain_scores(spark: SparkSession, tables_dir: str, model_path: str | None = None, k: int = 10) -> DataFrame:
    """Top ten encoded features by absolute tree-SHAP contribution to each scored order's log-odds."""
    from shiprisk.operators.explain import explain
    model, cal, meta = _model_for(spark, tables_dir, model_path)
    rows = scoring_rows(Marketplace(spark, tables_dir))
    return explain(spark, model, rows, "order_id", run_dir(spark, "explain_trees"), k)


CALIBRATION_FOLDS = 3
MIN_CALIBRATION_ROWS = 30


def calibrate_by_folds(spark: SparkSession, tables_dir: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Calibrate without held-out rows: each third of the training orders is scored by a model of the others.

    The models and their calibration maps are saved for :func:`score_by_folds`. With too few orders or one
    class only, a single uncalibrated model is saved and ``fold`` is null.
    """
    rows = split_features(Marketplace(spark, tables_dir)).where("part = 'train'").withColumn(
        "fold", F.pmod(F.xxhash64("order_id", F.lit(seed)), F.lit(CALIBRATION_FOLDS)).cast("int"))
    path = out_dir or run_dir(spark, "fold_calibration")
    size = rows.agg(F.count("*").alias("n"), F.count_if(F.col("promise_miss") == 1).alias("late")).first()
    columns = ["order_id", "fold", F.col("promise_miss").cast("int").alias("promise_miss"), "raw_score", "promise_miss_probability"]
    if size["n"] < MIN_CALIBRATION_ROWS or size["late"] in (0, size["n"]):
        if not size["n"]:
            return rows.withColumn("raw_score", F.lit(None).cast("double")).withColumn("promise_miss_probability", F.col("raw_score")).select(*columns)
        model = mdl.fit_classifier(rows, None, mdl.TreeParams(seed=seed))
        model.write().overwrite().save(f"{path}/0/model")
        return mdl.raw_scores(model, rows.withColumn("fold", F.lit(None).cast("int")), "raw_score").withColumn(
            "promise_miss_probability", F.col("raw_score")).select(*columns)

    def fit(fold: int) -> DataFrame:
        own = rows.where(F.col("fold") == fold)
        model = mdl.fit_classifier(rows.where(F.col("fold") != fold), None, mdl.TreeParams(seed=seed))
        calibrator = mdl.fit_calibrator(model, own)
        model.write().overwrite().save(f"{path}/{fold}/model")
        calibrator.write().overwrite().save(f"{path}/{fold}/calibrator")
        return mdl.score(model, calibrator, own, "").withColumnRenamed("raw_p", "raw_score").select(*columns)

    parts = mdl.in_parallel(fit, list(range(CALIBRATION_FOLDS)))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def score_by_folds(rows: DataFrame, path: str) -> DataFrame:
    """New orders with ``promise_miss_probability``, the mean over the calibrated fold models saved in ``path``."""
    out = rows
    for fold in range(CALIBRATION_FOLDS):
        scored = mdl.score(PipelineModel.load(f"{path}/{fold}/model"), IsotonicRegressionModel.load(f"{path}/{fold}/calibrator"), out, "")
        out = scored.select(*out.columns, F.col("promise_miss_probability").alias(f"_p{fold}"))
    mean = sum(F.col(f"_p{fold}") for fold in range(CALIBRATION_FOLDS)) / CALIBRATION_FOLDS
    return out.select(*rows.columns, mean.alias("promise_miss_probability"))


def candidate_fault(candidate: dict, champion: dict | None) -> str | None:
    """Why a candidate is not good enough to be registered, judged by both models' stored test metrics."""
    old = champion or {}

    def worse(metric: str, by: float) -> bool:
        return candidate[metric] is not None and old.get(metric) is not None and candidate[metric] > old[metric] + by

    if candidate["test_ap"] is None:
        return "missing_ap"
    if old.get("test_ap") is not None and candidate["test_ap"] < old["test_ap"] - 0.01:
        return "ap_drop"
    if worse("test_brier", 0.02):
        return "brier_rise"
    return "ece_high" if worse("test_ece", 0.02) and candidate["test_ece"] > 0.08 else None


def retrain_and_gate(spark: SparkSession, tables_dir: str, reason: str = "monthly") -> DataFrame:
    """Train a new model, monthly or (``reason`` 'drift') after an alarm, and register it if it is good enough.

    The candidate is saved apart from the models in use, so the champion stays; a registered one has a record
    with its metrics below ``registered`` in the same folder.
    """
    if reason not in ("monthly", "drift"):
        raise ValueError(f"unknown reason {reason!r}")
    m = Marketplace(spark, tables_dir)
    for name in ("prediction_log", "purchases", "basket_lines", "order_payments", "shoppers", "merchants", "product_catalog", "geo_points"):
        if m.table(name).isEmpty():
            raise ValueError(f"table {name} is empty")
    alarm = not mon.drift_report(mon.drift_windows(m.table("prediction_log"))).where("alarm").isEmpty()
    path = latest_model_path(spark, tables_dir)
    champion = load_model(spark, path)[2] if path else None
    candidate, fault = None, None
    if alarm or reason == "monthly":
        folder = f"{shared_dir(spark)}/shiprisk/candidates/{hashlib.sha1(tables_dir.encode()).hexdigest()[:12]}"
        candidate = train_model(spark, split_features(m), f"{folder}/{uuid.uuid4().hex}")
        fault = candidate_fault(candidate, champion)
        if fault is None:
            spark.createDataFrame([candidate]).write.json(f"{folder}/registered/{candidate['model_version']}")
    new, old = candidate or {}, champion or {}
    return spark.createDataFrame(
        [(alarm, new.get("model_version"), *[x.get(f"test_{k}") for k in ("ap", "brier", "ece") for x in (new, old)],
          fault, candidate is not None and fault is None)],
        "drift_alarm boolean, candidate_version string, candidate_ap double, champion_ap double, candidate_brier double, "
        "champion_brier double, candidate_ece double, champion_ece double, gate_reason string, registered boolean")
