"""Streaming jobs over small landing folders, stopped and restarted."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shiprisk.operators import models as mdl
from shiprisk.operators import monitoring as mon
from shiprisk.plans import monitoring as batch
from shiprisk.plans.context import Marketplace
from shiprisk.streaming import jobs

DAY = dt.datetime(2022, 1, 1)


def series(spark, rows):
    return spark.createDataFrame([(s, o, DAY + dt.timedelta(days=d), *[float(d)] * 6) for s, o, d in rows], jobs.SERIES)


def written_parts(table: str) -> dict[int, set[str]]:
    return {int(b.split("=")[1]): {p for p in os.listdir(f"{table}/{b}") if p.startswith("part=")} for b in os.listdir(table)}


def test_a_changed_seller_rewrites_its_part_only(spark, tmp_path):
    landing, checkpoint, table = (f"{tmp_path}/{x}" for x in ("landing", "checkpoint", "table"))
    run = lambda: jobs.latest_seller_state(spark, landing, checkpoint, table)
    series(spark, [(f"s{i}", f"o{i}", 10) for i in range(300)]).coalesce(1).write.mode("append").parquet(landing)
    run()
    first = max(written_parts(table))
    assert len(written_parts(table)[first]) > 50
    for day in (12, 11, 13, 14):  # the second one comes late
        series(spark, [("s7", f"x{day}", day)]).coalesce(1).write.mode("append").parquet(landing)
    run()
    parts = written_parts(table)
    assert all(len(found) <= 1 for version, found in parts.items() if version > first)
    # Of the four new versions of the part, this run has removed all but the last two.
    assert sum(len(found) for version, found in parts.items() if version > first) == 2
    state = {r["seller_id"]: r for r in jobs.read_latest_state(spark, table).collect()}
    assert len(state) == 300 and state["s7"]["order_id"] == "x14" and state["s8"]["order_id"] == "o8"


def test_streamed_metrics_equal_the_batch(spark, sf001, tmp_path):
    m = Marketplace(spark, sf001)
    names = ("prediction_log", "ledger_records", "approval_replies")
    run = lambda: jobs.service_metrics(spark, *[f"{tmp_path}/{n}" for n in names], f"{tmp_path}/checkpoint", f"{tmp_path}/out")
    for part in (0, 1):  # stopped after the first half
        for name in names:
            t = m.table(name)
            t.where(F.pmod(F.xxhash64(*t.columns[:3]), F.lit(2)) == part).coalesce(2).write.mode("append").parquet(f"{tmp_path}/{name}")
        run()
    got, want = ({(r["counter"], r["label"]): r["value"] for r in df.collect()} for df in (jobs.read_counters(spark, f"{tmp_path}/out"), batch.service_metrics(spark, sf001)))
    assert got == pytest.approx(want) and got["predict_requests", "all"] == m.table("prediction_log").count()


def test_metrics_without_records_are_zero(spark, sf001):
    m = Marketplace(spark, sf001)
    empty = [m.table(t).limit(0) for t in ("prediction_log", "ledger_records", "approval_replies")]
    got = mon.with_fixed_metrics(mon.service_metrics(*empty)).collect()
    assert len(got) == 16 and all(r["value"] == 0 for r in got)


def test_a_seller_row_that_arrives_counts_in_the_next_decisions(spark, sf001, tmp_path, monkeypatch):
    folder = {x: f"{tmp_path}/{x}" for x in ("requests", "series", "state", "checkpoint", "ledger")}
    seen = {}

    def keep_features(spark, model_dir, ledger_dir):  # in place of a model: what it would be given
        return lambda batch, batch_id: seen.update({r["request_id"]: r for r in batch.collect()})

    monkeypatch.setattr(jobs, "_ledger_writer", keep_features)
    like = Marketplace(spark, sf001).table("scoring_requests").where("seller_id IS NOT NULL").limit(1).select("*")
    for c in jobs.SELLER_SIX:
        like = like.withColumn(c, F.lit(None).cast("double"))

    def arrive(name, day, rows):
        for request, seller in (("a", "s1"), ("b", "s2")):
            like.withColumns({"request_id": F.lit(f"{request}{name}"), "seller_id": F.lit(seller), "received_at": F.lit(DAY + dt.timedelta(days=day))}).coalesce(
                1).write.mode("append").parquet(folder["requests"])
        series(spark, rows).coalesce(1).write.mode("append").parquet(folder["series"])
        jobs.live_decisions(spark, folder["requests"], folder["series"], folder["state"], "", folder["checkpoint"], folder["ledger"], max_files_per_trigger=9)

    arrive(1, 5, [("s1", "o1", 4), ("s2", "o2", 5)])
    arrive(2, 6, [("s1", "o3", 6), ("s1", "o0", 1)])
    arrive(3, 200, [("s1", "o4", 199)])  # the other seller's row is too old by now
    count = {k: r["seller_order_count_7d"] for k, r in seen.items()}
    assert count == {"a1": 4.0, "b1": 5.0, "a2": 6.0, "b2": 5.0, "a3": 199.0, "b3": 0.0}
    assert {k for k, r in seen.items() if r["stale"]} == {"b3"}


def test_a_stream_has_the_state_stores_asked_for(spark, tmp_path):
    series(spark, [("s1", "o1", 1), ("s2", "o2", 2)]).write.parquet(f"{tmp_path}/landing")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    jobs.latest_seller_state(spark, f"{tmp_path}/landing", f"{tmp_path}/checkpoint", f"{tmp_path}/table", 9, partitions=3)
    assert {x for x in os.listdir(f"{tmp_path}/checkpoint/state/0") if x.isdigit()} == {"0", "1", "2"}
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual
    assert jobs.read_latest_state(spark, f"{tmp_path}/table").count() == 2
