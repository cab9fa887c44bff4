"""Monitoring and model-evaluation jobs over the prediction log, and time-ordered splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.functions.text import clean_category
from shiprisk.operators import evaluation as ev
from shiprisk.operators import monitoring as mon
from shiprisk.operators import splits
from shiprisk.plans.context import Marketplace
from shiprisk.session import run_dir
from shiprisk.sources.positions import with_row_numbers
from shiprisk.sources.tables import table_path

DEFAULT_NOW = "2023-07-01 00:00:00"
# Offline test-set average precision of the deployed model, the reference point of the AP alarm.
DEFAULT_BASELINE_AP = 0.31


def read_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prediction log with ``row_no``, its 0-based position in file order."""
    return with_row_numbers(Marketplace(spark, tables_dir).table("prediction_log"))


def labelled_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows with a label and a score (NaN is null), as ``y`` and ``p``; repeats count."""
    return ev.scored_rows(read_log(spark, tables_dir))


# ------------------------------------------------------------------------------------- splits

def split_rows(m: Marketplace) -> DataFrame:
    return m.events.select("order_id", "handoff_ts", "promise_miss")


def temporal_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled orders with lines cut by scan-time order into train, valid, test and replay."""
    s = splits.temporal_split(split_rows(Marketplace(spark, tables_dir)))
    return s.select("order_id", "handoff_ts", "position", "part")


def calibration_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calibration and cutoff-setting roles of the validation part."""
    s = splits.temporal_split(split_rows(Marketplace(spark, tables_dir)))
    return splits.calibration_split(s).select("order_id", "role")


def expanding_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expanding time folds over the train part for tuning."""
    s = splits.temporal_split(split_rows(Marketplace(spark, tables_dir)))
    return splits.expanding_folds(s.where(F.col("part") == "train"))


def traffic_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Champion or challenger bucket per logged order."""
    return splits.traffic_split(Marketplace(spark, tables_dir).table("prediction_log"))


def earliest_events(spark: SparkSession, tables_dir: str, n: int = 2000, seed: int = 42) -> DataFrame:
    """The first n scanned orders of the replay part, ties in a seeded order."""
    s = splits.temporal_split(split_rows(Marketplace(spark, tables_dir)))
    return splits.earliest_events(s.where(F.col("part") == "replay"), n, seed)


def perturb_features(spark: SparkSession, tables_dir: str, scenario: str = "drift_seller_late",
                     fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """Seller late rates (or distance) inflated on a seeded share of log rows, to stress-test monitors."""
    return splits.perturb_features(read_log(spark, tables_dir), scenario, fraction, seed)


# --------------------------------------------------------------------------------- log checks

def risk_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Band recomputed from each logged probability and whether it matches the logged band."""
    return mon.risk_bands(read_log(spark, tables_dir))


def log_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required-field presence and null drift features per log row."""
    stored = spark.read.parquet(table_path(tables_dir, "prediction_log")).columns
    return mon.log_completeness(read_log(spark, tables_dir), stored)


def release_labels(spark: SparkSession, tables_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Log rows per release status as of ``now``."""
    return mon.release_counts(mon.release_flags(read_log(spark, tables_dir), now))


def release_and_evaluate_labels(spark: SparkSession, tables_dir: str, now: str = DEFAULT_NOW,
                                out_dir: str | None = None) -> DataFrame:
    """Daily job: persist released flags as of ``now``, report due and held counts, and quality per model.

    The log is rewritten with ``label_released`` set for every released row (never reverted), next to
    a table of rows per release status; the result is quality on released rows per model and overall.
    """
    out = out_dir or run_dir(spark, "label_release")
    flagged = mon.release_flags(read_log(spark, tables_dir), now)
    flagged.withColumn("label_released", F.col("released")).drop("released", "release_status", "row_no") \
        .write.mode("overwrite").parquet(f"{out}/prediction_log")
    mon.release_counts(flagged).write.mode("overwrite").parquet(f"{out}/release_counts")
    stored = spark.read.parquet(f"{out}/prediction_log").withColumn("released", F.col("label_released"))
    models = stored.select("model_version").distinct().unionByName(
        spark.range(1).select(F.lit("overall").alias("model_version")))
    q = models.join(mon.group_quality(mon.evaluable(stored), "model_version"), "model_version", "left")
    return q.select("model_version", F.coalesce("n", F.lit(0)).alias("n_evaluable"), "positive_rate", "brier",
                    F.col("ap").alias("average_precision"))


def delayed_quality(spark: SparkSession, tables_dir: str, now: str = DEFAULT_NOW,
                    baseline_ap: float = DEFAULT_BASELINE_AP) -> DataFrame:
    """Quality of released predictions per traffic bucket and overall, with alarm and gate."""
    return mon.delayed_quality(mon.release_flags(read_log(spark, tables_dir), now), baseline_ap)


def band_mix_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in the share of high-risk predictions between baseline and recent windows."""
    return mon.band_mix_shift(mon.drift_windows(read_log(spark, tables_dir)))


def drift_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PSI per drift feature and the high-band shift between baseline and recent windows, with alarms."""
    return mon.drift_report(mon.drift_windows(read_log(spark, tables_dir)))


def drift_since_baseline(spark: SparkSession, tables_dir: str, start: str = "2022-01-01 00:00:00", profile_dir: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Drift of the log from ``start`` on, by scenario and quarter, against a stored profile of the baseline log before it.

    The profile is built and written first, unless ``profile_dir`` names one of an earlier run: then the baseline log is not read.
    """
    log = Marketplace(spark, tables_dir).table("prediction_log").withColumn("scenario", F.lower(F.trim("scenario")))
    begin = F.lit(start).cast("timestamp")
    if profile_dir is None:
        profile_dir = out_dir or run_dir(spark, "drift_profile")
        mon.baseline_profile(log.where((F.col("scenario") == "baseline") & (F.col("request_ts") < begin))).write.mode("overwrite").parquet(profile_dir)
    recent = log.where(F.col("request_ts") >= begin).withColumn("quarter", F.to_date(F.date_trunc("quarter", "request_ts")))
    return mon.drift_since(recent, spark.read.parquet(profile_dir), ["scenario", "quarter"])


def service_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All service metrics over the whole log, ledger and approval replies, computed in batch."""
    m = Marketplace(spark, tables_dir)
    return mon.with_fixed_metrics(mon.service_metrics(*(m.table(t) for t in ("prediction_log", "ledger_records", "approval_replies"))))


def canary_verdict(spark: SparkSession, tables_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Whether the challenger may be promoted: latency, success share and delayed-label quality."""
    return mon.canary_report(mon.release_flags(read_log(spark, tables_dir), now))


def service_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily service health from the log."""
    return mon.service_summary(read_log(spark, tables_dir))


# --------------------------------------------------------------------------- score evaluation

def ranking_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average precision and ROC AUC of logged scores per model version."""
    return ev.ranking_metrics(labelled_log(spark, tables_dir), ["model_version"])


def calibration_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brier score and expected calibration error of logged scores per model version."""
    return ev.calibration_metrics(labelled_log(spark, tables_dir), ["model_version"])


def bootstrap_intervals(spark: SparkSession, tables_dir: str, replicates: int = 200, seed: int = 7) -> DataFrame:
    """Bootstrap mean and 95 % interval of AP, ROC AUC and Brier per model version."""
    return ev.bootstrap_intervals(labelled_log(spark, tables_dir), ["model_version"], "row_no", replicates, seed)


def capacity_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall at 2.5, 5, 7.5 and 10 % review capacity per model version."""
    return ev.capacity_table(labelled_log(spark, tables_dir), ["model_version"],
                             [F.col("event_id").asc(), F.col("request_ts").asc(), F.col("row_no").asc()])


def recall_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest precision-recall point to recall 0.6, 0.7 and 0.8 per model version."""
    return ev.recall_targets(labelled_log(spark, tables_dir), ["model_version"])


def freeze_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy cutoffs at 2.5 and 10 % capacity per model version; (1, 1) for a model without scores."""
    log = read_log(spark, tables_dir)
    scores = log.select("model_version", F.when(~F.isnan("promise_miss_probability"),
                                                F.col("promise_miss_probability")).alias("p"))
    cut = ev.freeze_thresholds(scores.where("p IS NOT NULL"), ["model_version"])
    models = log.select("model_version").distinct()
    return models.join(cut, "model_version", "left").select(
        "model_version", F.coalesce("p1_score_threshold", F.lit(1.0)).alias("p1_score_threshold"),
        F.coalesce("p2_score_threshold", F.lit(1.0)).alias("p2_score_threshold"))


def promotion_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Challenger versus champion on AP, Brier and ECE, with the first failing reason."""
    return mon.promotion_gate(labelled_log(spark, tables_dir), Marketplace(spark, tables_dir).table("prediction_log"))


def univariate_screen(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Logged monitoring features ranked by their average precision as stand-alone scores."""
    log = read_log(spark, tables_dir).where(F.col("label_promise_miss").isNotNull()).withColumn(
        "y", F.col("label_promise_miss").cast("long"))
    return ev.univariate_screen(log, list(mon.DRIFT_FEATURES), k)


def stream_counters_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service counters per model over the whole log, computed in batch."""
    return mon.service_counters(read_log(spark, tables_dir))


def segment_quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyer states and categories where the newest model ranks late orders clearly worse than the one before."""
    m = Marketplace(spark, tables_dir)
    log = m.table("prediction_log")
    newest = [r[0] for r in log.select("model_version").where("model_version IS NOT NULL").distinct().orderBy(
        F.col("model_version").desc()).limit(2).collect()] + [None, None]
    buyers = m.table("purchases").select("order_id", "customer_id").join(
        m.table("shoppers").select("customer_id", "customer_state"), "customer_id").select("order_id", "customer_state")
    rows = ev.scored_rows(log).where(F.col("model_version").isin([x for x in newest if x])).select(
        "order_id", "model_version", "y", "p").join(buyers, "order_id", "left").join(
        m.baskets.select("order_id", "primary_category"), "order_id", "left")
    per = rows.select("model_version", "y", "p", F.inline(F.array(*[
        F.struct(F.lit(c).alias("dimension"), clean_category(c).alias("segment")) for c in ("customer_state", "primary_category")])))
    return ev.segment_gate(per, newest[1], newest[0])
