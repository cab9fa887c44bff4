"""Promise-miss classifier: encoding, boosted trees, isotonic calibration, tuning and scoring.

Everything is MLlib: a ``Pipeline`` of ``StringIndexer`` / ``OneHotEncoder`` / ``VectorAssembler`` and a
``GBTClassifier``, and an ``IsotonicRegression`` calibrator. Fits are distributed Spark jobs; only
small aggregates (class counts, metrics) come back to the driver.
"""

from __future__ import annotations

import json
import random
import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.operators.evaluation import calibration_metrics, ranking_metrics
from shiprisk.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from shiprisk.operators.monitoring import band_of


def encoder(numeric=NUMERIC_FEATURES, categorical=CATEGORICAL_FEATURES) -> Pipeline:
    """Numerics pass through; categoricals are one-hot on the training vocabulary (alphabetical).

    An unseen category maps to one more index, the last, which the encoder drops, so it is all zeros.
    """
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep", stringOrderType="alphabetAsc")
           for c in categorical]
    ohe = OneHotEncoder(inputCols=[f"{c}__idx" for c in categorical], outputCols=[f"{c}__oh" for c in categorical],
                        handleInvalid="error", dropLast=True)
    asm = VectorAssembler(inputCols=[*numeric, *[f"{c}__oh" for c in categorical]], outputCol="features",
                          handleInvalid="keep")
    return Pipeline(stages=[*idx, ohe, asm])


def encoded_names(model: PipelineModel, numeric=NUMERIC_FEATURES, categorical=CATEGORICAL_FEATURES) -> list[str]:
    """Names of the encoded vector slots: numerics, then 'column=value' per training category."""
    names = list(numeric)
    for stage, c in zip(model.stages[:len(categorical)], categorical):
        names += [f"{c}={v}" for v in stage.labels]
    return names


@dataclass(frozen=True)
class TreeParams:
    """Boosted-tree settings searched by tuning."""

    max_iter: int = 40
    max_depth: int = 4
    step_size: float = 0.1
    subsampling_rate: float = 0.8
    min_instances_per_node: int = 5
    min_info_gain: float = 0.0
    feature_subset_strategy: str = "all"
    seed: int = 42


def class_weight(train: DataFrame, label: str = "promise_miss") -> float:
    """Weight of a positive row: negatives / positives of the training rows (1 when undefined)."""
    r = train.agg(F.sum(F.col(label)).alias("pos"), F.count(F.lit(1)).alias("n")).first()
    pos, n = (r["pos"] or 0), r["n"]
    return float((n - pos) / pos) if pos else 1.0


def fit_classifier(train: DataFrame, valid: DataFrame | None, params: TreeParams = TreeParams(),
                   label: str = "promise_miss", encode: Pipeline | None = None) -> PipelineModel:
    """Encoder plus boosted trees with log loss; positives weigh neg/pos.

    All ``max_iter`` trees are fitted. When validation has both classes, the model then keeps as many of the first
    trees as give the lowest weighted validation log loss, so a tree that does not help at once cannot end the
    search (see :func:`validation_losses`). The encoder is fitted on the train rows only.
    """
    w = class_weight(train, label)
    rows = train.withColumn("_w", F.when(F.col(label) == 1, F.lit(w)).otherwise(F.lit(1.0))).withColumn(
        "_label", F.col(label).cast("double"))
    gbt = GBTClassifier(
        featuresCol="features", labelCol="_label", weightCol="_w", lossType="logistic", maxIter=params.max_iter,
        maxDepth=params.max_depth, stepSize=params.step_size, subsamplingRate=params.subsampling_rate,
        minInstancesPerNode=params.min_instances_per_node, minInfoGain=params.min_info_gain,
        featureSubsetStrategy=params.feature_subset_strategy, seed=params.seed, maxBins=64)
    enc = (encode if encode is not None else encoder()).fit(train)
    model = PipelineModel(stages=[*enc.stages, gbt.fit(enc.transform(rows))])
    if valid is None:
        return model
    v = valid.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label)).alias("pos")).first()
    if not 0 < (v["pos"] or 0) < v["n"]:
        return model
    losses = validation_losses(model, valid, label, w)
    return PipelineModel(stages=[*enc.stages, first_trees(model.stages[-1], losses.index(min(losses)) + 1)])


def validation_losses(model: PipelineModel, rows: DataFrame, label: str, positive_weight: float) -> list[float]:
    """The summed weighted log loss of the model's first 1, 2, ... trees on ``rows``, in one pass.

    The model tells the leaf that a row reaches in every tree. Running sums of the leaves' values are the margins
    of all tree counts at once, and each task returns one sum of losses for each count.
    """
    gbt = model.stages[-1]
    # Leaves are numbered from left to right, which is how the description lists them.
    values = [weight * np.array(re.findall(r"Predict: (\S+)", tree.toDebugString), float) for tree, weight in zip(gbt.trees, gbt.treeWeights)]
    told = PipelineModel(stages=[*model.stages[:-1], gbt.copy({gbt.leafCol: "_leaves"})]).transform(rows)

    def run(batches):
        total = np.zeros(len(values))
        for batch in batches:
            leaves = np.stack(batch["leaves"]).astype(int) if len(batch) else np.zeros((0, len(values)), int)
            margins = np.cumsum(np.column_stack([v[leaves[:, i]] for i, v in enumerate(values)]), axis=1)
            late = batch["y"].to_numpy() == 1
            loss = np.logaddexp(0, np.where(late, -2, 2)[:, None] * margins)
            total += (np.where(late, positive_weight, 1.0)[:, None] * loss).sum(axis=0)
        yield pd.DataFrame({"trees": np.arange(1, len(values) + 1), "loss": total})

    sums = told.select(vector_to_array("_leaves").alias("leaves"), F.col(label).cast("int").alias("y")).mapInPandas(
        run, "trees int, loss double").groupBy("trees").agg(F.sum("loss").alias("loss"))
    return [r["loss"] for r in sums.orderBy("trees").collect()]


def first_trees(model: GBTClassificationModel, n: int) -> GBTClassificationModel:
    """The boosted model of the first ``n`` trees of ``model``."""
    spark = SparkSession.active()
    jvm, java = spark._jvm, model._java_obj
    trees = spark.sparkContext._gateway.new_array(jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, n)
    weights = spark.sparkContext._gateway.new_array(jvm.double, n)
    for i, (tree, weight) in enumerate(zip(list(java.trees())[:n], model.treeWeights)):
        trees[i], weights[i] = tree, float(weight)
    short = GBTClassificationModel(jvm.org.apache.spark.ml.classification.GBTClassificationModel(
        java.uid(), trees, weights, java.numFeatures(), java.numClasses()))
    return model._copyValues(short)


def raw_scores(model: PipelineModel, df: DataFrame, out: str = "raw_p") -> DataFrame:
    """Uncalibrated probability of the positive class."""
    return model.transform(df).select(*df.columns, vector_to_array("probability")[1].alias(out))


def fit_calibrator(model: PipelineModel, rows: DataFrame, label: str = "promise_miss") -> IsotonicRegressionModel:
    """Monotone map from raw scores to probabilities, fitted on held-out rows.

    MLlib's isotonic regression pools ties, interpolates between fitted points and clamps outside them.
    """
    scored = raw_scores(model, rows).select(F.col("raw_p").alias("features_raw"), F.col(label).cast("double").alias("y"))
    iso = IsotonicRegression(featuresCol="features_raw", labelCol="y", predictionCol="cal_p", isotonic=True)
    return iso.fit(scored)


def score(model: PipelineModel, calibrator: IsotonicRegressionModel | None, df: DataFrame, version: str) -> DataFrame:
    """Calibrated probability clipped to [0, 1], its risk band and the model version; row-wise."""
    s = raw_scores(model, df).withColumn("features_raw", F.col("raw_p"))
    if calibrator is not None:
        s = calibrator.setFeaturesCol("features_raw").setPredictionCol("cal_p").transform(s)
    else:
        s = s.withColumn("cal_p", F.col("raw_p"))
    p = F.least(F.greatest(F.col("cal_p"), F.lit(0.0)), F.lit(1.0))
    return s.withColumn("promise_miss_probability", p).withColumn("risk_band", band_of(F.col("promise_miss_probability"))) \
        .withColumn("model_version", F.lit(version)).drop("features_raw", "cal_p")


def evaluate(scored: DataFrame, label: str = "promise_miss", score_col: str = "promise_miss_probability") -> dict:
    """AP, ROC AUC, Brier and ECE of a scored table, as a small dict."""
    rows = scored.select(F.col(label).cast("long").alias("y"), F.col(score_col).alias("p"), F.lit(1).alias("g")).where(
        F.col("y").isNotNull() & F.col("p").isNotNull())
    r = ranking_metrics(rows, ["g"]).join(calibration_metrics(rows, ["g"]), "g").first()
    return {k: (r[k] if r else None) for k in ("n", "positives", "ap", "roc_auc", "brier", "ece")}


SEARCH_SPACE = {
    "max_depth": [3, 4, 5, 6],
    "step_size": [0.05, 0.1, 0.2],
    "subsampling_rate": [0.6, 0.8, 1.0],
    "min_instances_per_node": [1, 5, 20],
    "min_info_gain": [0.0, 0.001],
    "feature_subset_strategy": ["all", "sqrt", "0.5"],
}
#: Labelled rows that tuning learns from at most; a model itself is fitted on all rows.
TUNING_ROWS = 50_000
#: Trees that a setting may use in its first rounds, and the share of settings that reach the next round.
ROUND_TREES = (8, 16)
STAY = 1 / 4


def in_parallel(fn, items: list, parallelism: int = 4) -> list:
    """``[fn(x) for x in items]`` with up to ``parallelism`` calls running as concurrent Spark jobs.

    For independent model fits, as MLlib's tuning does with its ``parallelism`` setting: each fit is
    itself distributed, and running a few at once keeps the cluster busy between their small jobs.
    Every running fit caches its own training rows, so executor memory must hold ``parallelism`` training
    sets at once; lower it (1 runs the fits one after another) when they do not fit. Results come back in
    input order.
    """
    if not items:
        return []
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(items)))) as pool:
        return list(pool.map(fn, items))


def tune_classifier(folds: DataFrame, rows: DataFrame, trials: int = 25, seed: int = 42,
                    label: str = "promise_miss", parallelism: int = 4) -> tuple[TreeParams, list[dict]]:
    """Seeded random search for the tree settings with the highest mean average precision over time folds.

    ``folds`` has (fold, order_id, role). Settings are halved successively: all are tried on the first, smallest fold
    with few trees, the best quarter on the next fold with more, and the best of those with all their trees on every
    fold. Only they can win. One-class folds are skipped; with none left the default settings are returned.
    Time-ordered folds are used instead of shuffled ones, which would train on the future. Up to ``parallelism`` fits
    run as concurrent Spark jobs; the result does not depend on it. Rows beyond ``TUNING_ROWS`` are left out by a hash
    of their order.

    Returns the best settings and a record of each trial: ``mean_ap`` of its last round, ``folds`` it was tried on
    there, and ``cost``, the rows it was fitted on times the trees.
    """
    rng = random.Random(seed)
    settings = [TreeParams(**{k: rng.choice(v) for k, v in SEARCH_SPACE.items()}, seed=seed) for _ in range(trials)]
    share = min(1.0, TUNING_ROWS / max(folds.select("order_id").distinct().count(), 1))
    part = rows.join(folds.where(F.pmod(F.xxhash64("order_id"), F.lit(1_000_000)) < int(share * 1_000_000)), "order_id").checkpoint()
    sizes = part.groupBy("fold").agg(F.count_if(F.col("role") == "train").alias("train"), *[
        F.count_if((F.col("role") == "valid") & (F.col(label) == y)).alias(f"valid_{y}") for y in (0, 1)]).orderBy("fold").collect()
    usable = [(r["fold"], r["train"]) for r in sizes if r["valid_0"] and r["valid_1"]]
    results = [{"trial": t, "mean_ap": 0.0, "folds": 0, "cost": 0, **asdict(s)} for t, s in enumerate(settings)]
    if not usable:
        return TreeParams(seed=seed), results

    def fold_ap(job: tuple[int, int, int]) -> float:
        t, fold, trees = job
        own = part.where(F.col("fold") == fold)
        model = fit_classifier(own.where("role = 'train'"), None, replace(settings[t], max_iter=trees), label)
        scored = raw_scores(model, own.where("role = 'valid'")).select(F.col(label).cast("long").alias("y"), F.col("raw_p").alias("p"), F.lit(1).alias("g"))
        return ranking_metrics(scored, ["g"]).first()["ap"] or 0.0

    left = list(range(trials))
    rounds = [([usable[min(i, len(usable) - 1)]], trees) for i, trees in enumerate(ROUND_TREES)] + [(usable, None)]
    for place, (tried, most) in enumerate(rounds):
        jobs = [(t, fold, min(most or settings[t].max_iter, settings[t].max_iter)) for t in left for fold, _ in tried]
        aps = dict(zip(jobs, in_parallel(fold_ap, jobs, parallelism)))
        for t in left:
            own = [ap for (trial, _, _), ap in aps.items() if trial == t]
            results[t] |= {"mean_ap": sum(own) / len(own), "folds": len(own)}
            results[t]["cost"] += sum(n * trees for (trial, fold, trees) in jobs if trial == t for f, n in tried if f == fold)
        left.sort(key=lambda t: (-results[t]["mean_ap"], t))
        if place < len(rounds) - 1:
            left = left[:max(1, round(len(left) * STAY))]
    return settings[left[0]], results


def params_json(p: TreeParams) -> str:
    return json.dumps(asdict(p), sort_keys=True)


def fit_regressor(train: DataFrame, target: str, params: TreeParams = TreeParams(), numeric=NUMERIC_FEATURES,
                  categorical=CATEGORICAL_FEATURES) -> PipelineModel:
    """Encoder plus boosted regression trees (squared error) for a duration target."""
    gbt = GBTRegressor(featuresCol="features", labelCol="_t", predictionCol="_pred", maxIter=params.max_iter,
                       maxDepth=params.max_depth, stepSize=params.step_size, subsamplingRate=params.subsampling_rate,
                       minInstancesPerNode=params.min_instances_per_node, seed=params.seed, maxBins=64)
    rows = train.withColumn("_t", F.col(target).cast("double")).where(F.col("_t").isNotNull())
    return Pipeline(stages=[*encoder(numeric, categorical).getStages(), gbt]).fit(rows)


def predict(model: PipelineModel, df: DataFrame, out: str) -> DataFrame:
    cols = df.columns
    return model.transform(df).select(*cols, F.col("_pred").alias(out))
