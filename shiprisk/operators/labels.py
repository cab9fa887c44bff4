"""Labelled orders and lateness targets.

A labelled order has all four clocks: prediction clock, first carrier scan, promise and delivery.
Durations are exact microsecond differences in fractional days, never calendar-day differences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from shiprisk.config import LONG_DELIVERY_DAYS
from shiprisk.functions.clocks import days_between
from shiprisk.operators.running import exact_quantiles


def flag(cond: F.Column) -> F.Column:
    return cond.cast("int")


def labelled_orders(staged_orders: DataFrame, long_days: float = LONG_DELIVERY_DAYS) -> DataFrame:
    """Orders with all four clocks, with labels and durations; order status is ignored.

    ``promise_miss`` compares delivery with the promise as timestamps; ``long_delivery`` marks a
    delivery of more than ``long_days`` days from the prediction clock.
    """
    o = staged_orders.where(
        F.col("prediction_ts").isNotNull() & F.col("scan_ts").isNotNull()
        & F.col("promise_ts").isNotNull() & F.col("delivered_ts").isNotNull()
    )
    delivery_days = days_between("delivered_ts", "prediction_ts")
    return o.select(
        "order_id", "customer_id", "purchase_ts", "approved_ts", "prediction_ts",
        F.col("scan_ts").alias("handoff_ts"), "delivered_ts", "promise_ts",
        delivery_days.alias("delivery_days"),
        days_between("promise_ts", "prediction_ts").alias("horizon_days"),
        (F.col("delivered_ts") > F.col("promise_ts")).cast("int").alias("promise_miss"),
        (delivery_days > F.lit(float(long_days))).cast("int").alias("long_delivery"),
    )


LABEL_COLUMNS = ("order_id", "prediction_ts", "handoff_ts", "delivery_days", "horizon_days", "promise_miss",
                 "long_delivery")


def lateness_targets(labelled: DataFrame) -> DataFrame:
    """Signed lateness against the promise and the early / late flags of duration studies."""
    days_late = F.col("delivery_days") - F.col("horizon_days")
    return labelled.select("order_id", days_late.alias("days_late")).select(
        "order_id", "days_late",
        (-F.col("days_late")).alias("days_early"),
        F.abs("days_late").alias("abs_delta"),
        flag(F.col("days_late") > 0).alias("is_late"),
        flag(F.col("days_late") < 0).alias("is_early"),
        flag(F.bround("days_late", 0) == 0).alias("on_day"),
        flag(-F.col("days_late") >= 3).alias("early_3"),
        flag(-F.col("days_late") >= 7).alias("early_7"),
        flag(-F.col("days_late") >= 14).alias("early_14"),
        flag(F.col("days_late") > 3).alias("late_3"),
        flag(F.col("days_late") > 7).alias("late_7"),
    )


def ship_limit_horizon(labelled: DataFrame, baskets: DataFrame, low: float = -5.0, high: float = 60.0) -> DataFrame:
    """Days from the prediction clock to the earliest ship limit; nulls take the exact median, then clip."""
    raw = labelled.join(baskets.select("order_id", "ship_limit"), "order_id", "left").select(
        "order_id", days_between("ship_limit", "prediction_ts").alias("raw"))
    median = exact_quantiles(raw, "raw", [0.5]).first()
    filled = F.coalesce(F.col("raw"), F.lit(median and median["value"]).cast("double"))
    return raw.select("order_id", F.least(F.greatest(filled, F.lit(low)), F.lit(high))
                      .alias("ship_limit_horizon_days"))
