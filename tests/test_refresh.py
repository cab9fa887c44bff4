"""A refreshed seller series equals a full rebuild and touches only rows that differ."""

from pyspark.sql import functions as F

from shiprisk.operators import history
from shiprisk.plans.context import Marketplace


def test_refresh_equals_a_full_rebuild(spark, sf001):
    events = Marketplace(spark, sf001).events.checkpoint()
    full = {r["order_id"]: r for r in history.seller_history(events).collect()}
    stored = history.seller_history(events.where(F.col("delivered_ts") < "2023-10-01")).checkpoint()
    before = {r["order_id"]: r for r in stored.collect()}
    changes = history.refresh_seller_history(stored, events).checkpoint()
    found = {r["order_id"]: r for r in changes.drop("change").collect()}
    kinds = {r["order_id"]: r["change"] for r in changes.collect()}
    assert found and before | found == full
    assert kinds == {i: "changed" if i in before else "added" for i, r in full.items() if before.get(i) != r}
    updated = stored.join(changes, "order_id", "left_anti").unionByName(changes.drop("change"))
    assert history.refresh_seller_history(updated, events).count() == 0
