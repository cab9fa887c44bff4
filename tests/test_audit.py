"""The leakage audit finds planted leaks, ties and early deliveries included, and nothing in a correct build."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shiprisk.operators import audit, history

START = dt.datetime(2022, 1, 1)


@pytest.fixture(scope="module")
def events(spark):
    """Made-up orders: one seller with most of them, equal scan times, deliveries before the scan and missing ones."""
    rng, rows = random.Random(6), []
    for i in range(500):
        scan = START + dt.timedelta(days=rng.randrange(200), seconds=rng.choice([0, 0, 1, 3600, 86399]), microseconds=rng.choice([0, 7999, 8000]))
        delivered = scan + dt.timedelta(days=rng.choice([-1, 0, 5, 30, 120])) if rng.random() < 0.95 else None
        rows.append((f"o{i:03}", rng.choice(["big"] * 4 + ["a", "b"]), scan, delivered, rng.randrange(2)))
    return spark.createDataFrame(rows, "order_id string, seller_id string, handoff_ts timestamp, delivered_ts timestamp, long_delivery int").checkpoint()


def hand_count(rows, row, days=90):
    own = [r for r in rows if r["seller_id"] == row["seller_id"] and r["handoff_ts"] < row["handoff_ts"]]
    known = [r["long_delivery"] for r in own if r["handoff_ts"] >= row["handoff_ts"] - dt.timedelta(days=days)
             and r["delivered_ts"] and r["delivered_ts"] < row["handoff_ts"]]
    return float(len(own)), sum(known) / len(known) if known else 0.0


def test_audit_finds_planted_leaks_only(spark, events):
    rows = events.collect()
    right = [(r["order_id"], r["seller_id"], r["handoff_ts"], *hand_count(rows, r)) for r in rows]
    schema = "order_id string, seller_id string, handoff_ts timestamp, seller_order_count_90d double, seller_late_rate_90d double"
    assert audit.leakage_audit(spark.createDataFrame(right, schema), events).count() == 0
    leaky = {"o010": (1.0, 0.0), "o020": (0.0, 0.25), "o030": (2.0, -0.5)}
    planted = [(i, s, t, n + leaky.get(i, (0, 0))[0], p + leaky.get(i, (0, 0))[1]) for i, s, t, n, p in right]
    got = {(r["order_id"], r["check"]): (r["value"], r["expected"]) for r in audit.leakage_audit(spark.createDataFrame(planted, schema), events).collect()}
    by_id = {r[0]: r for r in right}
    want = {(i, name): (by_id[i][at] + leaky[i][at - 3], by_id[i][at]) for i in leaky for name, at in (("count", 3), ("rate", 4)) if leaky[i][at - 3]}
    assert got == {k: pytest.approx(v) for k, v in want.items()}


def test_built_history_passes(sf001, spark):
    from shiprisk.plans.context import Marketplace
    m = Marketplace(spark, sf001)
    built = history.seller_history(m.events)
    assert audit.leakage_audit(built, m.events).count() == 0
    # A build that counts the order itself sees the present.
    peeking = built.withColumn("seller_order_count_90d", F.col("seller_order_count_90d") + 1)
    assert audit.leakage_audit(peeking, m.events).where("check = 'count'").count() > 0


def test_totals_are_not_sent_to_every_task(events):
    past = events.select("seller_id", F.unix_micros("handoff_ts").alias("t"), F.lit(1).alias("n"))
    asked = events.select("seller_id", F.unix_micros("handoff_ts").alias("t"), F.col("order_id").alias("id"))
    plan = audit.totals_before(past, asked, "seller_id", ["n"])._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [seller_id" in plan and "HashJoin [seller_id" not in plan
