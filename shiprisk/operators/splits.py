"""Time-ordered splits, folds, traffic buckets, replay sampling and monitor stress tests."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.functions.hashing import keyed_uniform, traffic_bucket
from shiprisk.operators.running import global_rank

PARTS = ("train", "valid", "test", "replay")


def split_sizes(n: int, valid: float = 0.15, test: float = 0.15, replay: float = 0.10) -> tuple[int, int, int, int]:
    """Row counts of (train, valid, test, replay) for n rows in time order."""
    if valid + test + replay >= 1:
        raise ValueError("split fractions must sum below 1")

    def tail(f: float) -> int:
        k = math.floor(n * f)
        return 1 if k == 0 and n > 10 else k

    v, t, r = tail(valid), tail(test), tail(replay)
    train = n - v - t - r
    if train < 1:
        train = max(1, n - 3)
        excess = v + t + r - max(0, n - train)
        for name in ("r", "t", "v"):
            cur = {"r": r, "t": t, "v": v}[name]
            cut = min(cur, max(0, excess))
            excess -= cut
            if name == "r":
                r -= cut
            elif name == "t":
                t -= cut
            else:
                v -= cut
    return train, v, t, r


def temporal_split(rows: DataFrame, time: str = "handoff_ts", key: str = "order_id", valid: float = 0.15,
                   test: float = 0.15, replay: float = 0.10) -> DataFrame:
    """Cut rows in (time, key) order into train, valid, test and replay parts by row count.

    The rank is distributed; only the row count comes back to the driver to size the parts.
    """
    ranked = global_rank(rows, [F.col(time), F.col(key)], name="position")
    n = rows.count()
    tr, v, te, r = split_sizes(n, valid, test, replay)
    pos = F.col("position")
    part = (F.when(pos < tr, "train").when(pos < tr + v, "valid").when(pos < tr + v + te, "test")
            .when(pos < tr + v + te + r, "replay"))
    return ranked.withColumn("part", part)


def calibration_split(split: DataFrame) -> DataFrame:
    """Roles of the validation rows: first half 'calibrate', rest 'cutoffs'; under 40 rows, both roles."""
    v = split.where(F.col("part") == "valid")
    first = v.agg(F.min("position"), F.count(F.lit(1))).first()
    start, m = (first[0] or 0), first[1]
    if m >= 40:
        role = F.when(F.col("position") - start < m // 2, "calibrate").otherwise("cutoffs")
        return v.withColumn("role", role)
    return v.withColumn("role", F.explode(F.array(F.lit("calibrate"), F.lit("cutoffs"))))


def expanding_folds(train: DataFrame, label: str = "promise_miss", max_folds: int = 3) -> DataFrame:
    """Expanding-window folds over the train rows (``position`` 0..n-1, time order).

    k starts at min(max_folds, floor(n / 5)); fold i validates the i-th of k trailing blocks of
    floor(n / (k + 1)) rows and trains on every row before it. While k > 2 and a validation block has
    one class, k is lowered. Class counts per block are a tiny aggregate read back to choose k.
    """
    n = train.count()
    k = min(max_folds, n // 5)

    def blocks(kk: int):
        b = n // (kk + 1)
        return b, (F.lit(kk) - F.floor((F.lit(n) - 1 - F.col("position")) / F.lit(b))).cast("int")

    while k > 2:
        b, fold = blocks(k)
        counts = (train.where(F.col("position") >= n - k * b).groupBy(fold.alias("fold"))
                  .agg(F.sum(F.col(label)).alias("pos"), F.count(F.lit(1)).alias("cnt")).collect())
        if all(0 < r["pos"] < r["cnt"] for r in counts) and len(counts) == k:
            break
        k -= 1
    if k < 1:
        return train.select(F.lit(None).cast("int").alias("fold"), "order_id", F.lit(None).cast("string").alias("role")).limit(0)
    b = n // (k + 1)
    f = train.select("order_id", "position", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("fold"))
    lo = F.lit(n) - (F.lit(k) - F.col("fold") + 1) * F.lit(b)
    role = F.when(F.col("position") < lo, "train").when(F.col("position") < lo + F.lit(b), "valid")
    return f.select(F.col("fold").cast("int"), "order_id", role.alias("role")).where(F.col("role").isNotNull())


def traffic_split(log: DataFrame) -> DataFrame:
    """Champion or challenger per distinct logged order, by a stable hash of its id."""
    return log.select("order_id").distinct().select("order_id", traffic_bucket("order_id").alias("bucket"))


def earliest_events(rows: DataFrame, n: int = 2000, seed: int = 42, time: str = "handoff_ts") -> DataFrame:
    """The first n rows by time; rows tied on time are ordered by a seeded keyed draw (top-k, no full sort)."""
    tie = keyed_uniform("replay-order", seed, "order_id")
    return rows.orderBy(F.col(time), tie, F.col("order_id")).limit(n).select("order_id", time)


SCENARIOS = ("baseline", "drift_seller_late", "drift_geo")


def zero(c: str) -> F.Column:
    """A feature value with null and NaN read as 0."""
    return F.when(F.col(c).isNull() | F.isnan(c), F.lit(0.0)).otherwise(F.col(c))


def perturb_features(log: DataFrame, scenario: str, fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """Inflate seller late rates or distance on exactly max(1, round(n fraction)) seeded rows.

    ``log`` carries ``row_no``. Rows are chosen as the smallest keyed draws, found by a distributed
    rank; 'baseline' perturbs nothing and an unknown scenario fails.
    """
    if scenario not in SCENARIOS:
        raise ValueError(f"unknown scenario {scenario!r}")
    cols = ["geo_distance_km", "seller_late_rate_7d", "seller_late_rate_30d", "seller_late_rate_90d"]
    base = log.select("row_no", "event_id", *cols)
    if scenario == "baseline":
        return base.select("row_no", "event_id", F.lit(False).alias("perturbed"), *cols)
    n = base.count()
    k = max(1, int(round(n * fraction)))
    ranked = global_rank(base.withColumn("_u", keyed_uniform("perturb", seed, "row_no")),
                         [F.col("_u"), F.col("row_no")], name="_r")
    hit = F.col("_r") < k
    if scenario == "drift_seller_late":
        new = {c: F.when(hit, F.least(F.lit(1.0), zero(c) * 1.5)).otherwise(F.col(c)) for c in cols[1:]}
        new["geo_distance_km"] = F.col("geo_distance_km")
    else:
        new = {c: F.col(c) for c in cols[1:]}
        new["geo_distance_km"] = F.when(hit, zero("geo_distance_km") * 1.5).otherwise(F.col("geo_distance_km"))
    return ranked.select("row_no", "event_id", hit.alias("perturbed"), *[new[c].alias(c) for c in cols])
