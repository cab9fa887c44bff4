"""Policy bands, action economics, backtest outcomes and the impact roll-up on hand-worked cases."""

import pytest
from pyspark.sql import functions as F

SCORED = ("order_id string, promise_miss_probability double, remaining_to_promise_days double, basket_value double, "
          "freight_value double, geo_distance_km double, customer_state string, seller_state string, "
          "p1_score_threshold double, p2_score_threshold double")


def test_decide_appends_one_decision_per_queued_order(spark):
    import datetime as dt
    import tempfile

    from shiprisk.plans.decisioning import decide
    from shiprisk.sources.ledger import read_ledger
    rows = [("a", 0.9, 3.0, 100.0, 10.0, None, "SP", "RJ", 0.4, 0.2, dt.datetime(2023, 5, 1, 8)),
            ("b", 0.25, 3.0, 80.0, 8.0, None, "SP", "RJ", 0.4, 0.2, dt.datetime(2023, 5, 2, 9)),
            ("c", 0.05, 4.0, 50.0, 5.0, None, "SP", "SP", 0.4, 0.2, dt.datetime(2023, 5, 3, 10))]
    scored = spark.createDataFrame(rows, SCORED + ", handoff_ts timestamp").withColumn(
        "model_version", F.lit("m1"))
    ledger = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ledger"
    queue = decide(spark, scored, ledger_dir=ledger)
    recs = read_ledger(spark, ledger).where("record_type = 'decision'")
    assert sorted(r["order_id"] for r in queue.collect()) == ["a", "b", "c"]
    assert sorted(r["order_id"] for r in recs.collect()) == ["a", "b", "c"]
    assert {r["record_ts"] for r in recs.collect()} == {dt.datetime(2023, 5, 3, 10)}
