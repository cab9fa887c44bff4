"""Audit of seller history for leaks from the future, by other means than those that build the history.

Rows before a time are counted over nested time buckets: the totals of all earlier months, of earlier days in the same
month, of earlier hours in the same day, and so on down to the microsecond. Each level is an equi-join with totals, so a
row meets a bounded number of buckets on each level, however many orders its seller has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.functions.clocks import MICROS_PER_DAY, MICROS_PER_HOUR, micros

#: Widths in microseconds, each a multiple of the next: 32 days, day, hour, minute, second, 8 ms, microsecond.
BUCKETS = (32 * MICROS_PER_DAY, MICROS_PER_DAY, MICROS_PER_HOUR, 60_000_000, 1_000_000, 8_000, 1)


def totals_before(events: DataFrame, queries: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Each row of ``queries`` (``key``, ``t``, unique ``id``) with the sums of ``values`` over the key's events with a lower ``t``."""
    parents = (None, *BUCKETS[:-1])

    def levels(own: list) -> F.Column:
        return F.inline(F.array(*[F.struct(
            F.lit(i).alias("level"), F.floor(F.col("t") / parent).alias("parent") if parent else F.lit(0).cast("long").alias("parent"),
            F.floor(F.col("t") / width).alias("bucket"), *own) for i, (parent, width) in enumerate(zip(parents, BUCKETS))]))

    place = [key, "level", "parent"]
    # Both sides are written first, so that Spark can split the join where a seller has very many rows. The totals are many
    # times the size that Spark expects of them, so the join is told to sort and never to send them to every task.
    totals = events.select(key, levels([F.col(v) for v in values])).groupBy(*place, "bucket").agg(*[F.sum(v).alias(v) for v in values]).checkpoint()
    asked = queries.select(key, levels([F.col("id")])).withColumnRenamed("bucket", "own").checkpoint()
    found = asked.join(totals.hint("merge"), place).where("bucket < own").groupBy("id").agg(*[F.sum(v).alias(v) for v in values])
    return queries.join(found, "id", "left").select(*queries.columns, *[F.coalesce(v, F.lit(0)).alias(v) for v in values])


def leakage_audit(features: DataFrame, events: DataFrame, window_days: int = 90, tol: float = 1e-6) -> DataFrame:
    """Feature rows whose seller history could have seen the future; a correct build returns nothing.

    'count' fails when the 90-day count exceeds the seller's orders scanned strictly earlier, 'rate' when the 90-day late
    rate differs from a recomputation: orders scanned in the window and delivered before the row's scan. Those are all
    orders scanned and delivered before it, less the ones that were also scanned before the window.
    """
    t, delivered, late = micros("handoff_ts"), micros("delivered_ts"), F.col("long_delivery").cast("long")
    known = F.col("delivered_ts").isNotNull()

    def moment(at: F.Column, earlier: int, sign: int) -> F.Column:
        return F.struct(at.alias("t"), F.lit(earlier).cast("long").alias("earlier"), F.lit(sign).cast("long").alias("n"), (sign * late).alias("k"))

    moments = F.array(moment(t, 1, 0), F.when(known, moment(F.greatest(t, delivered), 0, 1)),
                      F.when(known, moment(F.greatest(t + window_days * MICROS_PER_DAY, delivered), 0, -1)))
    past = events.select("seller_id", F.explode(moments).alias("m")).where("m IS NOT NULL").select("seller_id", "m.*")
    asked = features.select("seller_id", t.alias("t"), F.col("order_id").alias("id"), "seller_order_count_90d", "seller_late_rate_90d")
    found = totals_before(past, asked, "seller_id", ["earlier", "n", "k"])
    rate = F.when(F.col("n") > 0, F.col("k") / F.col("n")).otherwise(F.lit(0.0))

    def check(name: str, fails: F.Column, value: str, expected: F.Column) -> F.Column:
        return F.when(fails, F.struct(F.lit(name).alias("check"), F.col(value).alias("value"), expected.cast("double").alias("expected")))

    checks = F.array_compact(F.array(
        check("count", F.col("seller_order_count_90d") > F.col("earlier"), "seller_order_count_90d", F.col("earlier")),
        check("rate", F.abs(F.col("seller_late_rate_90d") - rate) > tol, "seller_late_rate_90d", rate)))
    return found.select(F.col("id").alias("order_id"), F.inline(checks))
