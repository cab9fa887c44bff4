"""Evaluation aggregates of scores against binary labels, grouped by any columns.

All ranking metrics start from one row per (group, distinct score) and running sums in descending
score order (:func:`~shiprisk.operators.running.ordered_running_sums`), so a model with billions of
scored rows is never ranked on one task. Weights (e.g. bootstrap resampling counts) are supported.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiprisk.config import CAPACITIES, RECALL_TARGETS
from shiprisk.functions.clocks import nan_to_null
from shiprisk.operators.running import exact_quantiles, global_rank, ordered_running_sums

# ECE bin edges: linear spacing 0, 0.1, ..., 1 computed as i x 0.1, so some edges carry the last
# binary digit of the product (0.30000000000000004, 0.6000000000000001, 0.7000000000000001).
ECE_EDGES = tuple(i * 0.1 for i in range(1, 10))


def scored_rows(df: DataFrame, label: str = "label_promise_miss", score: str = "promise_miss_probability") -> DataFrame:
    """Rows with a non-null label and a non-null, non-NaN score, as ``y`` and ``p``."""
    return df.select("*", F.col(label).cast("long").alias("y"), nan_to_null(score).alias("p")).where(
        F.col("y").isNotNull() & F.col("p").isNotNull())


def score_curve(rows: DataFrame, by: list[str], weight: Column | None = None) -> DataFrame:
    """Per group and distinct score (descending): positives, rows and cumulative counts at score >= s."""
    w = weight if weight is not None else F.lit(1).cast("long")
    per = rows.groupBy(*by, "p").agg(F.sum(w * F.col("y")).alias("pos"), F.sum(w).alias("cnt"))
    per = per.withColumn("neg", F.col("cnt") - F.col("pos"))
    return ordered_running_sums(per, [F.col("p").desc()], {"tp": F.col("pos"), "ncum": F.col("cnt"),
                                                           "fpcum": F.col("neg")}, by=by)


def ranking_metrics(rows: DataFrame, by: list[str], weight: Column | None = None) -> DataFrame:
    """n, positives, average precision and ROC AUC per group.

    AP = sum over distinct scores of (positives at s / P) x precision at s. ROC AUC counts ties as one
    half: (N P - sum pos_s x negatives at >= s + 0.5 sum pos_s x negatives at s) / (P N).
    AP is null without positives; ROC AUC is null unless both classes occur.
    """
    c = score_curve(rows, by, weight)
    agg = c.groupBy(*by).agg(
        F.sum("cnt").alias("n"), F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("tp") / F.col("ncum"))).alias("_ap"),
        F.sum(F.col("pos") * F.col("fpcum")).alias("_pf"), F.sum(F.col("pos") * F.col("neg")).alias("_pn"))
    P, N = F.col("positives").cast("double"), F.col("negatives").cast("double")
    return agg.select(
        *by, "n", "positives",
        F.when(P > 0, F.col("_ap") / P).alias("ap"),
        F.when((P > 0) & (N > 0), (N * P - F.col("_pf") + 0.5 * F.col("_pn")) / (P * N)).alias("roc_auc"))


def ece_bin(p: Column) -> Column:
    """Bin index 0..9 of a probability: left-closed bins on ``ECE_EDGES``, the last one closed at 1."""
    return reduce(lambda a, b: a + b, [(p >= F.lit(e)).cast("int") for e in ECE_EDGES])


def calibration_metrics(rows: DataFrame, by: list[str]) -> DataFrame:
    """Brier score and expected calibration error (10 bins) per group."""
    b = rows.groupBy(*by, ece_bin(F.col("p")).alias("bin")).agg(
        F.count(F.lit(1)).alias("cnt"), F.avg("y").alias("my"), F.avg("p").alias("mp"),
        F.sum((F.col("p") - F.col("y")) ** 2).alias("se"))
    g = b.groupBy(*by).agg(F.sum("cnt").alias("n"), F.sum("se").alias("se"),
                           F.sum(F.col("cnt") * F.abs(F.col("my") - F.col("mp"))).alias("_e"))
    return g.select(*by, (F.col("se") / F.col("n")).alias("brier"), (F.col("_e") / F.col("n")).alias("ece"))


def capacity_table(rows: DataFrame, by: list[str], order_tail: list[Column], capacities=CAPACITIES) -> DataFrame:
    """Precision, recall and k-th score when only the top share of rows by score can be handled.

    Rows are ranked per group by score descending, then ``order_tail``; k = max(1, floor(n c)).
    """
    ranked = global_rank(rows, [F.col("p").desc(), *order_tail], by=by, name="pos")
    sizes = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("_npos"))
    caps = sizes.select(*by, "n", "_npos", F.explode(F.array(*[F.lit(float(c)) for c in capacities])).alias("capacity"))
    caps = caps.withColumn("k", F.greatest(F.lit(1), F.floor(F.col("n") * F.col("capacity"))).cast("long"))
    j = ranked.join(F.broadcast(caps), by)
    agg = j.groupBy(*by, "capacity", "k", "_npos").agg(
        F.sum(F.when(F.col("pos") < F.col("k"), F.col("y")).otherwise(F.lit(0))).alias("hits"),
        F.max(F.when(F.col("pos") == F.col("k") - 1, F.col("p"))).alias("kth_score"))
    return agg.select(*by, "capacity", "k", (F.col("hits") / F.col("k")).alias("precision"),
                      F.when(F.col("_npos") > 0, F.col("hits") / F.col("_npos")).alias("recall"), "kth_score")


def recall_targets(rows: DataFrame, by: list[str], targets=RECALL_TARGETS) -> DataFrame:
    """The precision-recall point nearest each recall target; ties take the lowest threshold.

    Curve points are one per distinct score (precision and recall of ``score >= s``) plus an end
    point with recall 0, precision 1 and threshold 1. Groups without positives have no curve.
    """
    c = score_curve(rows, by)
    tot = c.groupBy(*by).agg(F.sum("pos").alias("_npos")).where("_npos > 0")
    pts = c.join(tot, by).select(*by, F.col("p").alias("threshold"), (F.col("tp") / F.col("ncum")).alias("precision"),
                                 (F.col("tp") / F.col("_npos")).alias("recall"))
    ends = tot.select(*by, F.lit(1.0).alias("threshold"), F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    pts = pts.unionByName(ends)
    t = pts.select("*", F.explode(F.array(*[F.lit(float(x)) for x in targets])).alias("target"))
    best = t.groupBy(*by, "target").agg(F.min(F.struct(F.abs(F.col("recall") - F.col("target")).alias("d"),
                                                       "threshold", "precision", "recall")).alias("b"))
    return best.select(*by, "target", "b.threshold", "b.precision", "b.recall")


def freeze_thresholds(scores: DataFrame, by: list[str], p1_capacity: float = 0.025,
                      p2_capacity: float = 0.10) -> DataFrame:
    """Policy cutoffs as interpolated score quantiles at 1 - capacity, with p1 >= p2.

    ``scores`` has ``by`` and ``p``; a group without scores gets (1, 1) when ``by`` lists it elsewhere.
    """
    q = exact_quantiles(scores, "p", [1 - p1_capacity, 1 - p2_capacity], by=by)
    piv = q.groupBy(*by).agg(F.max(F.when(F.col("q") == 1 - p1_capacity, F.col("value"))).alias("a"),
                             F.max(F.when(F.col("q") == 1 - p2_capacity, F.col("value"))).alias("b"))
    return piv.select(*by, F.greatest("a", "b").alias("p1_score_threshold"), F.col("b").alias("p2_score_threshold"))


def poisson1(u: Column, kmax: int = 12) -> Column:
    """Inverse CDF of Poisson(1) at a uniform draw: the resampling count of a row in a bootstrap."""
    import math
    cdf, acc, out = [], 0.0, None
    for k in range(kmax + 1):
        acc += math.exp(-1.0) / math.factorial(k)
        cdf.append(acc)
    out = F.lit(kmax)
    for k in reversed(range(kmax)):
        out = F.when(u <= F.lit(cdf[k]), F.lit(k)).otherwise(out)
    return out


def bootstrap_intervals(rows: DataFrame, by: list[str], row_key: str, replicates: int = 200, seed: int = 7) -> DataFrame:
    """Mean and 2.5 / 97.5 percentiles of AP, ROC AUC and Brier over Poisson bootstrap replicates.

    Every row gets an independent Poisson(1) count per replicate from a keyed draw, so replicates are
    reproducible and independent of partitioning. Replicates with one class are skipped. Scores are ranked
    to four decimals: counts are summed per replicate and rounded score before anything is shuffled.
    """
    from shiprisk.functions.hashing import keyed_uniform
    reps = rows.select(*by, row_key, "y", "p", F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("rep"))
    reps = reps.withColumn("w", poisson1(keyed_uniform("bootstrap", seed, F.col(row_key), F.col("rep")))).where("w > 0")
    keys = [*by, "rep"]
    cells = reps.withColumn("error", F.col("w") * (F.col("p") - F.col("y")) ** 2).withColumn("p", F.round("p", 4)).groupBy(
        *keys, "y", "p").agg(F.sum("w").cast("long").alias("w"), F.sum("error").alias("error")).checkpoint()
    rk = ranking_metrics(cells, keys, weight=F.col("w"))
    br = cells.groupBy(*keys).agg((F.sum("error") / F.sum("w")).alias("brier"))
    m = rk.join(br, keys).where(F.col("roc_auc").isNotNull())
    long = m.select(*keys, F.inline(F.array(
        F.struct(F.lit("ap").alias("metric"), F.col("ap").alias("v")),
        F.struct(F.lit("roc_auc").alias("metric"), F.col("roc_auc").alias("v")),
        F.struct(F.lit("brier").alias("metric"), F.col("brier").alias("v")))))
    return long.groupBy(*by, "metric").agg(
        F.avg("v").alias("mean"), F.percentile("v", 0.025).alias("lower"), F.percentile("v", 0.975).alias("upper"))


def univariate_screen(rows: DataFrame, candidates: list[str], k: int = 20) -> DataFrame:
    """Average precision of each candidate column used alone as a score; constants skipped; top k."""
    long = rows.select("y", F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.coalesce(nan_to_null(c), F.lit(0.0)).alias("p")) for c in candidates])))
    spread = long.groupBy("feature").agg((F.min("p") < F.max("p")).alias("varies"))
    long = long.join(F.broadcast(spread.where("varies").select("feature")), "feature")
    ap = ranking_metrics(long, ["feature"]).where(F.col("ap").isNotNull())
    top = ap.orderBy(F.col("ap").desc(), F.col("feature").asc()).limit(k)
    return top.select("feature", "ap").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("ap").desc(), F.col("feature").asc())).cast("int"))


def lift_matrix(rows: DataFrame, scores: list[str], labels: list[str],
                capacities=(0.025, 0.05, 0.10, 0.20)) -> DataFrame:
    """For each score x label: base rate, AP, ROC AUC, and precision, recall and lift at each capacity.

    Metrics are null when only one class is present; ``n`` and ``positives`` tell how far to trust the others.
    """
    pairs = [F.struct(F.lit(s).alias("score"), F.lit(lab).alias("label"), F.col(s).cast("double").alias("p"),
                      F.col(lab).cast("long").alias("y")) for s in scores for lab in labels]
    long = rows.select("order_id", F.inline(F.array(*pairs))).where(
        F.col("p").isNotNull() & ~F.isnan("p") & F.col("y").isNotNull())
    by = ["score", "label"]
    rk = ranking_metrics(long, by)
    cap = capacity_table(long, by, [F.col("order_id")], capacities)
    base = long.groupBy(*by).agg(F.avg("y").alias("base_rate"))
    out = cap.join(rk, by).join(base, by)
    ok = (F.col("positives") > 0) & (F.col("positives") < F.col("n"))
    return out.select(
        *by, "capacity", "n", "positives", "base_rate",
        F.when(ok, F.col("ap")).alias("ap"), F.when(ok, F.col("roc_auc")).alias("roc_auc"),
        F.when(ok, F.col("precision")).alias("precision"), F.when(ok, F.col("recall")).alias("recall"),
        F.when(ok & (F.col("base_rate") > 0), F.col("precision") / F.col("base_rate")).alias("lift"))


def lateness_distribution(targets: DataFrame) -> DataFrame:
    """Flag rates and central values of lateness over all labelled orders, one row."""
    flags = ["is_late", "is_early", "on_day", "early_3", "early_7", "early_14", "late_3", "late_7"]
    names = ["late_rate", "early_rate", "on_day_rate", "early_3_rate", "early_7_rate", "early_14_rate",
             "late_3_rate", "late_7_rate"]
    means = targets.agg(*[F.avg(f).alias(n) for f, n in zip(flags, names)],
                        F.avg("days_early").alias("mean_days_early"), F.avg("abs_delta").alias("mean_abs_delta"))
    qe = exact_quantiles(targets, "days_early", [0.5, 0.1, 0.9])
    qa = exact_quantiles(targets, "abs_delta", [0.5])
    qs = qe.agg(F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("median_days_early"),
                F.max(F.when(F.col("q") == 0.1, F.col("value"))).alias("p10_days_early"),
                F.max(F.when(F.col("q") == 0.9, F.col("value"))).alias("p90_days_early"))
    qa = qa.agg(F.max("value").alias("median_abs_delta"))
    one = means.withColumn("_k", F.lit(0)).join(qs.withColumn("_k", F.lit(0)), "_k", "left").join(
        qa.withColumn("_k", F.lit(0)), "_k", "left")
    return one.select(*names, "mean_days_early", "median_days_early", "p10_days_early", "p90_days_early",
                      "mean_abs_delta", "median_abs_delta")


def horizon_bucket(h: Column, cuts=(7, 10, 14, 18, 21, 30, 45)) -> Column:
    """Right-closed bucket label of a horizon in days: '(-inf,7]', '(7,10]', ..., '(45,inf)'."""
    out = F.lit(f"({cuts[-1]},inf)")
    bounds = ["-inf", *[str(c) for c in cuts]]
    for lo, hi in reversed(list(zip(bounds[:-1], cuts))):
        out = F.when(h <= F.lit(float(hi)), F.lit(f"({lo},{hi}]")).otherwise(out)
    return out


def miss_rate_by_horizon(labelled: DataFrame) -> DataFrame:
    """Orders, promise-miss rate and median horizon per right-closed horizon bucket (non-empty only)."""
    b = labelled.select(horizon_bucket(F.col("horizon_days")).alias("bucket"), "promise_miss", "horizon_days")
    agg = b.groupBy("bucket").agg(F.count(F.lit(1)).alias("orders"), F.avg("promise_miss").alias("miss_rate"))
    med = exact_quantiles(b, "horizon_days", [0.5], by=["bucket"]).select(
        "bucket", F.col("value").alias("median_horizon_days"))
    return agg.join(med, "bucket", "left")


def regression_report(df: DataFrame, target: str, pred: str, naive: str) -> DataFrame:
    """MAE, RMSE and R squared of a regressor and of a naive baseline, correlation, target summary,
    sign agreement and the share of predictions within 3 and 7 days."""
    e, en = F.col(pred) - F.col(target), F.col(naive) - F.col(target)
    agg = df.agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(en)).alias("naive_mae"), F.sqrt(F.avg(en * en)).alias("naive_rmse"),
        F.var_pop(target).alias("_var"), F.avg(e * e).alias("_mse"), F.avg(en * en).alias("_nmse"),
        F.corr(pred, target).alias("correlation"), F.avg(target).alias("target_mean"),
        F.stddev_pop(target).alias("target_std"),
        F.avg((F.signum(pred) == F.signum(target)).cast("double")).alias("sign_match"),
        F.avg((F.abs(e) <= 3).cast("double")).alias("within_3d"), F.avg((F.abs(e) <= 7).cast("double")).alias("within_7d"))
    med = exact_quantiles(df, target, [0.5]).select(F.col("value").alias("target_median"))

    def r2(mse: str) -> Column:
        return F.when(F.col("_var") > 0, 1 - F.col(mse) / F.col("_var"))

    return agg.withColumn("_k", F.lit(0)).join(med.withColumn("_k", F.lit(0)), "_k", "left").select(
        "n", "mae", "rmse", r2("_mse").alias("r2"), "naive_mae", "naive_rmse", r2("_nmse").alias("naive_r2"),
        "correlation", "target_mean", "target_median", "target_std", "sign_match", "within_3d", "within_7d")


def segment_gate(rows: DataFrame, champion: str | None, challenger: str | None, min_rows: int = 200,
                 ap_drop: float = 0.05) -> DataFrame:
    """Average precision of two models per segment, and whether the challenger is clearly worse there.

    ``rows`` has ``dimension``, ``segment``, ``model_version``, ``y`` and ``p``. A segment fails only if both
    models have ``min_rows`` rows in it.
    """
    by_model = ranking_metrics(rows, ["dimension", "segment", "model_version"])

    def of(model: str | None, column: str) -> Column:
        return F.max(F.when(F.col("model_version") == F.lit(model), F.col(column)))

    out = by_model.groupBy("dimension", "segment").agg(
        F.coalesce(of(champion, "n"), F.lit(0)).cast("long").alias("champion_n"),
        F.coalesce(of(challenger, "n"), F.lit(0)).cast("long").alias("challenger_n"),
        of(champion, "ap").alias("champion_ap"), of(challenger, "ap").alias("challenger_ap"))
    worse = F.coalesce(F.col("challenger_ap") < F.col("champion_ap") - ap_drop, F.lit(False))
    return out.withColumn("failed", (F.least("champion_n", "challenger_n") >= min_rows) & worse)
