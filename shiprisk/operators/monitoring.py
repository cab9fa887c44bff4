"""Monitoring of the scoring service from its prediction log.

Labels arrive late: a prediction's label is released once the order's outcome is known and the
release time has passed. Quality, drift and canary verdicts are aggregates over one log table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiprisk.config import (CANARY_AP_TOLERANCE, CANARY_MIN_OK_SHARE, CANARY_P95_LATENCY_MS,
                             DELAYED_AP_ALARM_DROP, DRIFT_ALARM, RISK_BAND_HIGH, RISK_BAND_MEDIUM)
from shiprisk.functions.clocks import nan_to_null
from shiprisk.functions.hashing import traffic_bucket
from shiprisk.functions.text import text_flag
from shiprisk.operators.evaluation import calibration_metrics, ranking_metrics
from shiprisk.operators.running import exact_quantiles
from shiprisk.sources.schemas import SELLER_SIX

DRIFT_FEATURES = ("geo_distance_km", *SELLER_SIX)
REQUIRED_LOG_FIELDS = (
    "event_id", "order_id", "snapshot_id", "scenario", "request_ts", "model_version", "promise_miss_probability",
    "risk_band", "latency_ms", "http_status", "feature_freshness_ts", "lookup_ms", "error_class",
    "label_release_at", "label_released", *DRIFT_FEATURES,
)


def band_of(p: Column) -> Column:
    """low < 0.30 <= medium < 0.60 <= high; null stays null."""
    return (F.when(p.isNull(), F.lit(None)).when(p < RISK_BAND_MEDIUM, "low").when(p < RISK_BAND_HIGH, "medium")
            .otherwise("high"))


def norm_band(col: str = "risk_band") -> Column:
    return F.lower(F.trim(F.col(col)))


def risk_bands(log: DataFrame) -> DataFrame:
    """Band recomputed from the logged probability, and whether it equals the logged band."""
    band = band_of(nan_to_null("promise_miss_probability"))
    return log.select("row_no", "event_id", band.alias("band"),
                      F.coalesce(band == norm_band(), F.lit(False)).alias("matches_logged"))


def log_completeness(log: DataFrame, stored: list[str] | None = None) -> DataFrame:
    """Per row: whether all required fields are stored, and which drift features are null or NaN.

    ``stored`` are the columns that the log's files have, as a typed read also shows absent ones.
    """
    complete = set(REQUIRED_LOG_FIELDS) <= set(log.columns if stored is None else stored)
    missing = F.array_compact(F.array(*[
        F.when(F.col(c).isNull() | F.isnan(c), F.lit(c)) if c in log.columns else F.lit(c) for c in DRIFT_FEATURES]))
    return log.select("row_no", "event_id", F.lit(complete).alias("log_schema_complete"),
                      missing.alias("missing_features")).withColumn("features_complete", F.size("missing_features") == 0)


def release_flags(log: DataFrame, now) -> DataFrame:
    """``released`` (never reverts) and ``release_status`` per row as of ``now``."""
    before = F.coalesce(F.col("label_released"), F.lit(False))
    due = F.col("label_promise_miss").isNotNull() & (F.lit(now).cast("timestamp") >= F.col("label_release_at"))
    status = (F.when(before, "released_before").when(F.coalesce(due, F.lit(False)), "released_now")
              .when(F.col("label_promise_miss").isNotNull(), "held").otherwise("no_label"))
    return log.withColumn("released", before | F.coalesce(due, F.lit(False))).withColumn("release_status", status)


def release_counts(flagged: DataFrame) -> DataFrame:
    return flagged.groupBy(F.col("release_status").alias("status")).agg(F.count(F.lit(1)).alias("rows"))


def evaluable(flagged: DataFrame) -> DataFrame:
    """Released rows with a label and a score, as ``y`` and ``p``."""
    return flagged.where("released").select(
        "*", F.col("label_promise_miss").cast("long").alias("y"), nan_to_null("promise_miss_probability").alias("p")
    ).where(F.col("y").isNotNull() & F.col("p").isNotNull())


def group_quality(rows: DataFrame, group: str, overall: str = "overall") -> DataFrame:
    """n, positive rate, Brier and AP per group plus an overall group; null below 2 rows, AP null with one class."""
    both = rows.withColumn("_g", F.col(group)).unionByName(rows.withColumn("_g", F.lit(overall)))
    base = both.groupBy("_g").agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("positive_rate"),
                                  F.avg((F.col("p") - F.col("y")) ** 2).alias("brier"),
                                  (F.min("y") < F.max("y")).alias("_mixed"))
    ap = ranking_metrics(both, ["_g"]).select("_g", "ap")
    j = base.join(ap, "_g", "left")
    enough = F.col("n") >= 2
    return j.select(F.col("_g").alias(group), "n", F.when(enough, F.col("positive_rate")).alias("positive_rate"),
                    F.when(enough, F.col("brier")).alias("brier"), F.when(enough & F.col("_mixed"), F.col("ap")).alias("ap"))


def delayed_quality(flagged: DataFrame, baseline_ap: float) -> DataFrame:
    """Quality per traffic bucket and overall, with an AP-drop alarm and a champion-challenger gate.

    Buckets of the log without released labels, and the overall row, are there with ``n`` 0.
    """
    flagged = flagged.withColumn("group", traffic_bucket("order_id"))
    groups = flagged.select("group").distinct().unionByName(flagged.groupBy().agg(F.lit("overall").alias("group")))
    q = groups.join(group_quality(evaluable(flagged), "group"), "group", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    aps = q.groupBy().agg(F.max(F.when(F.col("group") == "challenger", F.col("ap"))).alias("ch"),
                          F.max(F.when(F.col("group") == "champion", F.col("ap"))).alias("cp"))
    gate = (F.when(F.col("ch").isNull() | F.col("cp").isNull(), "insufficient")
            .when(F.col("ch") < F.col("cp") - CANARY_AP_TOLERANCE, "fail").otherwise("pass"))
    j = q.withColumn("_k", F.lit(0)).join(aps.withColumn("_k", F.lit(0)), "_k")
    is_all = F.col("group") == "overall"
    return j.select("group", "n", "ap", "brier", "positive_rate",
                    F.when(is_all, F.coalesce(F.lit(baseline_ap) - F.col("ap") > DELAYED_AP_ALARM_DROP, F.lit(False)))
                    .alias("alarm"), F.when(is_all, gate).alias("gate"))


def drift_windows(log: DataFrame) -> DataFrame:
    """'recent' for drift scenarios (trimmed lower case starting with drift_), else 'baseline'."""
    recent = F.coalesce(F.lower(F.trim("scenario")).startswith("drift_"), F.lit(False))
    return log.withColumn("drift_window", F.when(recent, "recent").otherwise("baseline"))


def bin_of(value: str, cuts: str) -> Column:
    """Bin of a value between sorted cuts: 0 from the first cut on, the top bin closed, -1 below and ``size(cuts)`` above."""
    v, m, last = F.col(value), F.size(cuts), F.element_at(cuts, -1)
    k = F.size(F.filter(cuts, lambda c: c <= v))
    return F.when(k == 0, F.lit(-1)).when(v > last, m).when(v == last, m - 2).otherwise(k - 1)


def finite_values(log: DataFrame, features=DRIFT_FEATURES, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row ``feature``, ``v`` for every finite value of the features."""
    long = log.select(*keep, F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in features])))
    return long.where(F.col("v").isNotNull() & ~F.isnan("v") & (F.abs("v") != F.lit(float("inf"))))


def bin_counts(values: DataFrame, by: list[str]) -> DataFrame:
    """Per group ``n`` and mean of ``v`` and ``bins``, a map from bin (see :func:`bin_of`) to its number of values."""
    per_bin = values.groupBy(*by, F.coalesce(bin_of("v", "cuts"), F.lit(0)).alias("bin")).agg(F.count("*").alias("c"), F.sum("v").alias("s"))
    return per_bin.groupBy(*by).agg(F.sum("c").alias("n"), (F.sum("s") / F.sum("c")).alias("mean"),
                                    F.map_from_entries(F.collect_list(F.struct("bin", "c"))).alias("bins"))


HIGH_BAND = "high_band_share"


def band_share(log: DataFrame, by: list[str]) -> DataFrame:
    """``n`` and ``mean`` of the high-band flag per group, as the feature ``HIGH_BAND``."""
    high = F.coalesce(norm_band() == "high", F.lit(False)).cast("double")
    return log.groupBy(*by, F.lit(HIGH_BAND).alias("feature")).agg(F.count("*").alias("n"), F.avg(high).alias("mean"))


def baseline_profile(log: DataFrame, features=DRIFT_FEATURES) -> DataFrame:
    """What later logs are compared with: per feature the cuts (min, deciles, max), the values in each bin, mean and deviation.

    A few rows, whatever the size of the log; features without a usable value are absent.
    """
    values = finite_values(log, features)
    points = exact_quantiles(values, "v", [i / 10 for i in range(11)], by=["feature"])
    cuts = points.groupBy("feature").agg(F.array_sort(F.collect_set("value")).alias("cuts"))
    spread = values.groupBy("feature").agg(F.stddev_pop("v").alias("std"))
    return bin_counts(values.join(F.broadcast(cuts), "feature"), ["feature"]).join(cuts, "feature").join(spread, "feature").unionByName(
        band_share(log, []), allowMissingColumns=True)


def drift_since(log: DataFrame, profile: DataFrame, by: list[str], features=DRIFT_FEATURES, threshold: float = DRIFT_ALARM,
                floor: float = 1e-6) -> DataFrame:
    """Drift of each log in ``log`` (its groups ``by``) against a stored profile: one row for every feature.

    ``status`` is 'inconclusive' when either side has fewer than two usable values, so without a baseline all rows are.
    """
    base = F.broadcast(profile.select("feature", "cuts", F.col("n").alias("base_n"), F.col("bins").alias("base_bins"),
                                      F.col("mean").alias("base_mean"), F.col("std").alias("base_std")))
    values = finite_values(log, features, tuple(by)).join(base.select("feature", "cuts"), "feature", "left")
    recent = bin_counts(values, [*by, "feature"]).unionByName(band_share(log, by), allowMissingColumns=True)
    every = log.select(*by).distinct().select("*", F.explode(F.array(*[F.lit(f) for f in (*features, HIGH_BAND)])).alias("feature"))
    # The groups' own columns may be null.
    same = [every[c].eqNullSafe(recent[c]) for c in [*by, "feature"]]
    j = every.join(recent, same, "left").select(*[every[c] for c in [*by, "feature"]], F.coalesce(recent["n"], F.lit(0)).alias("n"), "mean", "bins")
    j = j.join(base, "feature", "left")

    def share(bins: str, n: str, b: Column) -> Column:
        return F.greatest(F.coalesce(F.element_at(bins, b), F.lit(0)) / F.col(n), F.lit(floor))

    def term(total: Column, b: Column) -> Column:
        a, e = share("bins", "n", b), share("base_bins", "base_n", b)
        return total + (a - e) * F.log(a / e)

    psi = F.aggregate(F.sequence(F.lit(-1), F.size("cuts")), F.lit(0.0), term)
    moved = F.abs(F.col("mean") - F.col("base_mean"))
    value = (F.when(F.col("feature") == HIGH_BAND, moved / F.greatest("base_mean", F.lit(floor)))
             .when(F.size("cuts") >= 3, psi).otherwise(moved / F.when(F.col("base_std") == 0, 1.0).otherwise(F.col("base_std"))))
    enough = (F.col("n") >= 2) & F.coalesce(F.col("base_n") >= 2, F.lit(False))
    found = j.select(*by, "feature", "n", F.when(enough, value).alias("psi"))
    status = F.when(F.col("psi").isNull(), "inconclusive").when(F.col("psi") > threshold, "alarm").otherwise("ok")
    return found.withColumn("status", status)


def feature_psi(windows: DataFrame, features=DRIFT_FEATURES, floor: float = 1e-6) -> DataFrame:
    """Population stability index per feature between the 'baseline' and 'recent' windows.

    Cuts are the distinct baseline {min, deciles, max}; bins are left-closed between cuts with the top
    one closed, plus underflow and overflow. Fewer than 3 cuts: standardised mean shift. A feature with
    fewer than 2 finite values in a window is left out.
    """
    long = windows.select("drift_window", F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in features])))
    long = long.where(F.col("v").isNotNull() & ~F.isnan("v") & (F.abs("v") != F.lit(float("inf"))))
    counts = long.groupBy("feature").agg(F.count_if(F.col("drift_window") == "baseline").alias("nb"),
                                         F.count_if(F.col("drift_window") == "recent").alias("nr"))
    keep = counts.where("nb >= 2 AND nr >= 2").select("feature")
    long = long.join(F.broadcast(keep), "feature")
    base = long.where(F.col("drift_window") == "baseline")
    deciles = exact_quantiles(base, "v", [i / 10 for i in range(1, 10)], by=["feature"]).select("feature", "value")
    ends = base.groupBy("feature").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    points = deciles.unionByName(ends.select("feature", F.col("lo").alias("value"))).unionByName(
        ends.select("feature", F.col("hi").alias("value")))
    cuts = points.groupBy("feature").agg(F.array_sort(F.array_distinct(F.collect_list("value"))).alias("cuts"))
    j = long.join(F.broadcast(cuts), "feature")
    m = F.size("cuts")
    binned = j.where(m >= 3).select("feature", "drift_window", bin_of("v", "cuts").alias("bin"))
    tot = counts.select("feature", "nb", "nr")
    shares = binned.groupBy("feature", "bin").agg(
        F.count_if(F.col("drift_window") == "baseline").alias("cb"),
        F.count_if(F.col("drift_window") == "recent").alias("cr")).join(tot, "feature")
    e = F.greatest(F.col("cb") / F.col("nb"), F.lit(floor))
    a = F.greatest(F.col("cr") / F.col("nr"), F.lit(floor))
    psi = shares.groupBy("feature").agg(F.sum((a - e) * F.log(a / e)).alias("psi"))
    few = j.where(m < 3).groupBy("feature").agg(
        F.avg(F.when(F.col("drift_window") == "baseline", F.col("v"))).alias("mb"),
        F.avg(F.when(F.col("drift_window") == "recent", F.col("v"))).alias("mr"),
        F.stddev_pop(F.when(F.col("drift_window") == "baseline", F.col("v"))).alias("sb"))
    shift = few.select("feature", (F.abs(F.col("mr") - F.col("mb"))
                                   / F.when(F.col("sb") == 0, F.lit(1.0)).otherwise(F.col("sb"))).alias("psi"))
    return psi.unionByName(shift)


def band_mix_shift(windows: DataFrame) -> DataFrame:
    """Share of 'high' bands per window and the relative change of the recent share."""
    high = (norm_band() == "high").cast("double")
    s = windows.groupBy().agg(
        F.avg(F.when(F.col("drift_window") == "baseline", F.coalesce(high, F.lit(0.0)))).alias("baseline_share"),
        F.avg(F.when(F.col("drift_window") == "recent", F.coalesce(high, F.lit(0.0)))).alias("recent_share"))
    return s.select("baseline_share", "recent_share",
                    (F.abs(F.col("recent_share") - F.col("baseline_share"))
                     / F.greatest(F.col("baseline_share"), F.lit(1e-6))).alias("shift"))


def drift_report(windows: DataFrame, threshold: float = DRIFT_ALARM) -> DataFrame:
    """PSI per feature plus the high-band share shift; alarm when a value exceeds the threshold."""
    psi = feature_psi(windows)
    band = band_mix_shift(windows).select(F.lit("high_band_share").alias("feature"), F.col("shift").alias("psi"))
    return psi.unionByName(band).withColumn("alarm", F.coalesce(F.col("psi") > threshold, F.lit(False)))


def canary_report(flagged: DataFrame) -> DataFrame:
    """Promotion verdict for the challenger (the model name that sorts last) against the champion."""
    models = flagged.groupBy().agg(F.max("model_version").alias("challenger"), F.min("model_version").alias("_min"))
    models = models.select("challenger", F.when(F.col("_min") != F.col("challenger"), F.col("_min")).alias("champion"))
    ch = flagged.join(F.broadcast(models.select(F.col("challenger").alias("model_version"))), "model_version")
    lat = ch.select(nan_to_null("latency_ms").alias("lat")).where("lat IS NOT NULL")
    p95 = exact_quantiles(lat, "lat", [0.95], method="lower").select(F.col("value").alias("p95_latency_ms"))
    ok = ch.groupBy().agg(F.avg((F.col("http_status") == 200).cast("double")).alias("ok_share"))
    ap = group_quality(evaluable(flagged), "model_version").select("model_version", "ap")
    j = (models.withColumn("_k", F.lit(0))
         .join(p95.withColumn("_k", F.lit(0)), "_k", "left").join(ok.withColumn("_k", F.lit(0)), "_k", "left")
         .join(ap.select(F.col("model_version").alias("challenger"), F.col("ap").alias("challenger_ap")),
               "challenger", "left")
         .join(ap.select(F.col("model_version").alias("champion"), F.col("ap").alias("champion_ap")),
               "champion", "left"))
    gate = (F.when(F.col("challenger_ap").isNull() | F.col("champion_ap").isNull(), "insufficient")
            .when(F.col("challenger_ap") >= F.col("champion_ap") - CANARY_AP_TOLERANCE, "pass").otherwise("fail"))
    promote = (F.coalesce(F.col("p95_latency_ms") < CANARY_P95_LATENCY_MS, F.lit(False))
               & F.coalesce(F.col("ok_share") >= CANARY_MIN_OK_SHARE, F.lit(False)) & (gate == "pass"))
    return j.select("challenger", "p95_latency_ms", "ok_share", "challenger_ap", "champion_ap",
                    gate.alias("gate"), promote.alias("promote"))


def promotion_gate(rows: DataFrame, log: DataFrame | None = None, ap_drop=0.01, brier_rise=0.02, ece_max=0.08, ece_rise=0.02) -> DataFrame:
    """Whether the challenger may replace the champion, with the first failing reason.

    ``rows`` are scored, labelled log rows (``y``, ``p``, ``model_version``); the models are those of the
    whole ``log``, labelled or not (default: of ``rows``). A null champion metric skips its test; a missing challenger AP fails.
    """
    m = ranking_metrics(rows, ["model_version"]).join(calibration_metrics(rows, ["model_version"]), "model_version")
    models = (rows if log is None else log).groupBy().agg(F.max("model_version").alias("challenger"), F.min("model_version").alias("_min"))
    models = models.select("challenger", F.when(F.col("_min") != F.col("challenger"), F.col("_min")).alias("champion"))
    c = m.select(F.col("model_version").alias("challenger"), F.col("ap").alias("a"), F.col("brier").alias("b"),
                 F.col("ece").alias("e"))
    p = m.select(F.col("model_version").alias("champion"), F.col("ap").alias("pa"), F.col("brier").alias("pb"),
                 F.col("ece").alias("pe"))
    j = models.join(c, "challenger", "left").join(p, "champion", "left")
    reason = (F.when(F.col("a").isNull(), "missing_ap")
              .when(F.col("pa").isNotNull() & (F.col("a") < F.col("pa") - ap_drop), "ap_drop")
              .when(F.col("pb").isNotNull() & (F.col("b") > F.col("pb") + brier_rise), "brier_rise")
              .when(F.col("pe").isNotNull() & (F.col("e") > ece_max) & (F.col("e") > F.col("pe") + ece_rise), "ece_high"))
    return j.select("challenger", "champion", reason.isNull().alias("passed"), reason.alias("reason"))


def error_flag() -> Column:
    return (F.col("http_status") >= 400) | (F.col("http_status") == 0) | F.col("error_class").isNotNull()


def service_summary(log: DataFrame) -> DataFrame:
    """Daily volume, error rate, mean latency, high-band rate, stale and released counts (UTC days)."""
    lat = nan_to_null("latency_ms")
    return log.groupBy(F.to_date("request_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg(F.coalesce(error_flag(), F.lit(False)).cast("double")).alias("error_rate"),
        F.avg(lat).alias("mean_latency_ms"),
        F.avg(F.coalesce(norm_band() == "high", F.lit(False)).cast("double")).alias("high_band_rate"),
        F.count_if(F.coalesce(F.col("stale_features"), F.lit(False))).alias("stale"),
        F.count_if(F.coalesce(F.col("label_released"), F.lit(False))).alias("released"))


def service_counters(log: DataFrame) -> DataFrame:
    """Running service counters per model: requests, errors, latency sum, band mix and stale count."""
    band = norm_band()
    return log.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.coalesce(error_flag(), F.lit(False))).alias("errors"),
        F.coalesce(F.sum(nan_to_null("latency_ms")), F.lit(0.0)).alias("latency_sum_ms"),
        F.count_if(band == "high").alias("high"), F.count_if(band == "medium").alias("medium"),
        F.count_if(band == "low").alias("low"),
        F.count_if(F.coalesce(F.col("stale_features"), F.lit(False))).alias("stale"))


def prediction_log(scored: DataFrame, scenario: str, seed: int, release_days: float = 7.0) -> DataFrame:
    """Log rows of a replay: one per scored order with its traffic bucket's score.

    ``scored`` has ``order_id``, ``champion_p``, optional ``challenger_p``, the drift features and the
    order's clocks and label. The window is 'recent' for drift scenarios; the release time is the
    delivery time, else the prediction time plus ``release_days``. A replay is scored in bulk, so no latency is
    measured: both latencies are null, and a canary check cannot pass on them. Features are as of the scan.
    """
    bucket = traffic_bucket("order_id")
    p = F.when((bucket == "challenger") & F.col("challenger_p").isNotNull(), F.col("challenger_p")).otherwise(
        F.col("champion_p"))
    model = F.when((bucket == "challenger") & F.col("challenger_p").isNotNull(), F.col("challenger_version")).otherwise(
        F.col("champion_version"))
    release = F.coalesce(F.col("delivered_ts"), F.col("handoff_ts") + F.expr(f"make_dt_interval({int(release_days)})"))
    window = "recent" if scenario.strip().lower().startswith("drift_") else "baseline"
    return scored.select(
        F.concat_ws("-", F.lit(scenario), F.col("order_id")).alias("event_id"), "order_id",
        F.concat_ws("-", F.lit("replay"), F.lit(scenario), F.lit(seed)).alias("snapshot_id"),
        F.lit(None).cast("double").alias("latency_ms"), F.lit(None).cast("double").alias("lookup_ms"), F.lit(200).alias("http_status"),
        F.lit(None).cast("string").alias("error_class"), F.col("handoff_ts").alias("feature_freshness_ts"),
        F.lit(scenario).alias("scenario"), F.lit(window).alias("window"), bucket.alias("traffic_bucket"),
        F.col("handoff_ts").alias("request_ts"), F.col("handoff_ts").alias("prediction_timestamp"),
        model.alias("model_version"), p.alias("promise_miss_probability"), band_of(p).alias("risk_band"),
        *DRIFT_FEATURES, F.col("promise_miss").alias("label_promise_miss"), release.alias("label_release_at"),
        F.lit(False).alias("label_released"), F.lit(seed).alias("seed"))


def metric_rows(counters: list[tuple[str, Column | str, Column]]) -> Column:
    """Rows ``counter``, ``label``, ``value`` that one record adds to the running metrics; a null value adds 0."""
    return F.inline(F.array(*[F.struct(F.lit(name).alias("counter"), (F.lit(label) if isinstance(label, str) else label).alias("label"),
                                       F.coalesce(value.cast("double"), F.lit(0.0)).alias("value")) for name, label, value in counters]))


def log_metrics(log: DataFrame) -> DataFrame:
    """What each prediction-log row adds to the service metrics."""
    latency, band = nan_to_null("latency_ms"), norm_band()
    return log.select(metric_rows([
        ("predict_requests", "all", F.lit(1)), ("predict_errors", "all", error_flag()), ("predict_latency_ms_sum", "all", latency),
        ("predict_latency_ms_count", "all", latency.isNotNull()), ("stale_feature_rate", "all", F.col("stale_features")),
        *[("risk_band_counts", b, band == b) for b in ("low", "medium", "high")]]))


def ledger_metrics(ledger: DataFrame) -> DataFrame:
    """What each ledger record adds to the service metrics; an action's label appears once it occurs."""
    decision, action = (F.col("record_type") == kind for kind in ("decision", "action"))

    def money(c: str) -> Column:
        return F.when(action, nan_to_null(c))

    rows = ledger.select(metric_rows([
        ("decision_requests", "all", decision), ("action_counts", F.when(decision, F.col("recommended_action")), decision),
        ("executed_action_counts", F.when(action, F.col("action_type")), action), ("intervention_spend", "all", money("simulated_cost")),
        ("simulated_net_value", "all", money("simulated_net_value")),
        ("simulated_delay_days_avoided", "all", money("simulated_delay_days_avoided")),
        ("moved_late_to_on_time", "all", action & text_flag("observed_promise_miss") & ~text_flag("simulated_promise_miss"))]))
    return rows.where(F.col("label").isNotNull())


def reply_metrics(replies: DataFrame) -> DataFrame:
    """What each approval reply adds to the service metrics."""
    return replies.select(metric_rows([("agent_reviews", "all", F.lit(1)), ("agent_waiting_approval", "all", F.col("approved").isNull()),
                                       ("agent_completed", "all", F.col("approved"))]))


#: Metrics that are always reported, with 0 if nothing counts.
FIXED_METRICS = (
    "predict_requests", "predict_errors", "predict_latency_ms_sum", "predict_latency_ms_count", "stale_feature_rate", "decision_requests",
    "intervention_spend", "simulated_net_value", "simulated_delay_days_avoided", "moved_late_to_on_time",
    "agent_reviews", "agent_waiting_approval", "agent_completed")


def service_metrics(log: DataFrame, ledger: DataFrame, replies: DataFrame) -> DataFrame:
    """Running totals of the service metrics over batch tables or streams: ``counter``, ``label``, ``value``."""
    rows = log_metrics(log).unionByName(ledger_metrics(ledger)).unionByName(reply_metrics(replies))
    return rows.groupBy("counter", "label").agg(F.sum("value").alias("value"))


def with_fixed_metrics(metrics: DataFrame) -> DataFrame:
    """The metrics with those added that no record has touched yet."""
    fixed = [*((name, "all") for name in FIXED_METRICS), *(("risk_band_counts", band) for band in ("low", "medium", "high"))]
    zeros = metrics.sparkSession.createDataFrame([(*f, 0.0) for f in fixed], "counter string, label string, value double")
    return metrics.unionByName(zeros).groupBy("counter", "label").agg(F.sum("value").alias("value"))
