"""Point-in-time history rules on hand-built rows."""

import datetime as dt

from shiprisk.operators import orders
from shiprisk.operators.history import trailing_stats

D0 = dt.datetime(2022, 3, 1)


def day(d, h=0):
    return D0 + dt.timedelta(days=d, hours=h)


def events(spark, rows):
    return spark.createDataFrame(
        rows, "order_id string, seller_id string, handoff_ts timestamp, delivered_ts timestamp, long_delivery int")


def stats(spark, rows, **kw):
    out = trailing_stats(events(spark, rows), ["seller_id"], "handoff_ts", label="long_delivery",
                         observed="delivered_ts", **kw)
    return {r["order_id"]: r.asDict() for r in out.collect()}


def test_ties_are_never_priors(spark):
    rows = [("a", "s", day(1), day(2), 1), ("b", "s", day(5), day(6), 0), ("c", "s", day(5), day(6), 0)]
    s = stats(spark, rows, count_windows=(7,))
    assert [s[k]["count_7"] for k in "abc"] == [0.0, 1.0, 1.0]


def test_tied_slow_orders_give_zero_rate(spark):
    rows = [("a", "s", day(1), day(0), 1), ("b", "s", day(1), day(0), 1)]
    s = stats(spark, rows, observed_windows=(7,))
    assert s["a"]["obsrate_7"] == 0.0 and s["b"]["obsrate_7"] == 0.0


def test_unobserved_prior_counts_but_not_in_rate(spark):
    rows = [("a", "s", day(1), day(20), 1), ("b", "s", day(5), day(6), 0)]
    s = stats(spark, rows, count_windows=(7,), observed_windows=(7,))
    assert s["b"]["count_7"] == 1.0 and s["b"]["obsrate_7"] == 0.0


def test_window_edges(spark):
    # A prior exactly W days before is inside; an outcome exactly at the current scan is not yet known.
    rows = [("a", "s", day(0), day(1), 1), ("b", "s", day(7), day(8), 0), ("c", "s", day(7, 1), day(7), 1),
            ("d", "s", day(14), None, 0)]
    s = stats(spark, rows, count_windows=(7,), observed_windows=(7,))
    assert s["b"]["count_7"] == 1.0 and s["b"]["obsrate_7"] == 1.0
    assert s["c"]["count_7"] == 1.0  # 'a' is 7 days and 1 hour earlier: outside
    assert s["d"]["count_7"] == 2.0  # 'b' on the lower edge and 'c'


def test_future_rows_do_not_change_the_past(spark):
    rows = [(f"o{i}", "s" if i % 3 else "t", day(i // 2, i % 5), day(i // 2 + 3), i % 2) for i in range(40)]
    more = rows + [(f"f{i}", "s", day(30 + i), day(31 + i), 1) for i in range(10)]
    a = stats(spark, rows, count_windows=(7, 30), observed_windows=(7,))
    b = stats(spark, more, count_windows=(7, 30), observed_windows=(7,))
    assert all(a[k] == b[k] for k in a)


def test_result_does_not_depend_on_partitioning(spark):
    rows = [(f"o{i}", "hot" if i % 4 else f"s{i}", day(i // 3, i % 7), day(i // 3 + i % 9), i % 2) for i in range(120)]
    base = stats(spark, rows, count_windows=(7, 30), observed_windows=(30,))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = stats(spark, rows, count_windows=(7, 30), observed_windows=(30,), block_days=1)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other


def test_means_use_decimals(spark):
    ev = spark.createDataFrame([("a", "s", day(0), 0.1), ("b", "s", day(1), 0.2), ("c", "s", day(2), 0.0)],
                               "order_id string, seller_id string, handoff_ts timestamp, v double")
    out = trailing_stats(ev, ["seller_id"], "handoff_ts", sum_windows=(30,), sum_cols=("v",))
    got = {r["order_id"]: r["mean_v_30"] for r in out.collect()}
    # 0.1 + 0.2 summed in decimals is exactly 0.3, so the mean is 0.15 and not 0.15000000000000002.
    assert got == {"a": 0.0, "b": 0.1, "c": 0.15}


def _per_entity_history(events, queries=None):
    from shiprisk.operators import history as h
    return (h.seller_history(events, queries=queries).drop("seller_id", "handoff_ts")
            .join(h.seller_spend(events, queries=queries), "order_id")
            .join(h.customer_history(events, queries=queries), "order_id")
            .join(h.category_history(events, queries=queries), "order_id"))


def _same_rows(got, want):
    assert sorted(got.columns) == sorted(want.columns)
    cols = sorted(got.columns)
    a = sorted(tuple(r) for r in got.select(*cols).collect())
    b = sorted(tuple(r) for r in want.select(*cols).collect())
    assert len(a) == len(b) and a == b


def test_entity_history_equals_per_entity_histories(spark):
    import os

    from shiprisk.operators.history import entity_history
    from shiprisk.plans.context import Marketplace
    for name in ("sf0.001", "odd"):
        m = Marketplace(spark, f"{os.environ['TEST_DATA_DIR']}/{name}")
        _same_rows(entity_history(m.events), _per_entity_history(m.events))


def test_entity_history_on_query_rows_with_missing_entities(spark):
    from pyspark.sql import functions as F

    from shiprisk.operators.history import entity_history
    ev = spark.createDataFrame(
        [("a", "s", "c1", "x", day(1), day(3), 1, 10.0, 100.0), ("b", "s", "c2", "x", day(2), day(20), 0, 5.0, 50.0),
         ("c", "t", "c1", "y", day(2), day(4), 1, 7.5, 70.0), ("d", "s", "c1", "x", day(2), None, 1, 2.0, 20.0)],
        "order_id string, seller_id string, customer_id string, category_key string, handoff_ts timestamp, "
        "delivered_ts timestamp, long_delivery int, order_freight double, order_basket double")
    q = spark.createDataFrame(
        [("q1", "s", "c1", "x", day(10)), ("q2", None, "c1", "unknown", day(10)), ("q3", "s", None, "x", day(2))],
        "order_id string, seller_id string, customer_id string, category_key string, handoff_ts timestamp")
    got = entity_history(ev, queries=q)
    _same_rows(got, _per_entity_history(ev, queries=q))
    r = {x["order_id"]: x for x in got.collect()}
    assert r["q1"]["seller_order_count_30d"] == 3.0 and r["q1"]["seller_late_rate_30d"] == 1.0
    assert r["q2"]["seller_order_count_90d"] == 0.0 and r["q2"]["customer_order_count_90d"] == 3.0
    assert r["q3"]["customer_order_count_90d"] == 0.0 and r["q3"]["seller_order_count_7d"] == 1.0
    assert got.where(F.col("order_id") == "q3").count() == 1


def _per_kind_route_history(events):
    from pyspark.sql import functions as F

    from shiprisk.operators.history import ROUTE_FEATURES, ROUTE_WINDOWS
    e = (events
         .withColumn("route_key", F.concat_ws("|", F.coalesce("seller_state", F.lit("unknown")),
                                             F.coalesce("customer_state", F.lit("unknown"))))
         .withColumn("seller_dest_key", F.concat_ws("|", "seller_id", F.coalesce("customer_state", F.lit("unknown")))))
    out = None
    for kind, (entity, spec, _) in ROUTE_WINDOWS.items():
        s = trailing_stats(e, [entity], "prediction_ts", label=spec.label, observed=spec.observed,
                           count_windows=spec.count_windows, rate_windows=spec.rate_windows,
                           observed_windows=spec.observed_windows)
        part = s.select("order_id", *[F.col(stat).alias(name) for stat, name in ROUTE_FEATURES[kind]])
        out = part if out is None else out.join(part, "order_id")
    return out


def test_route_history_equals_separate_passes(spark):
    import os

    from shiprisk.operators import orders
    from shiprisk.operators.history import route_history
    from shiprisk.plans.context import Marketplace
    for name in ("sf0.001", "odd"):
        m = Marketplace(spark, f"{os.environ['TEST_DATA_DIR']}/{name}")
        clocks = orders.handoff_clocks(m.labelled, m.baskets).select("order_id", "limit_miss")
        states = m.geography.select("order_id", "customer_state", "seller_state")
        ev = m.events.join(states, "order_id", "left").join(clocks, "order_id", "left")
        got = route_history(ev)
        assert len(got.columns) == 29
        _same_rows(got, _per_kind_route_history(ev))


def test_events_with_a_missing_entity_keep_their_row(spark):
    from shiprisk.operators.history import entity_history
    ev = spark.createDataFrame(
        [("a", "s", "c1", "x", day(1), day(3), 1, 10.0, 100.0), ("b", None, "c1", "x", day(2), day(4), 0, 5.0, 50.0),
         ("c", "s", "c1", "x", day(3), day(5), 1, 7.5, 70.0)],
        "order_id string, seller_id string, customer_id string, category_key string, handoff_ts timestamp, "
        "delivered_ts timestamp, long_delivery int, order_freight double, order_basket double")
    r = {x["order_id"]: x for x in entity_history(ev).collect()}
    assert sorted(r) == ["a", "b", "c"]
    assert r["b"]["seller_order_count_7d"] == 0.0 and r["b"]["customer_order_count_30d"] == 1.0
    assert r["c"]["seller_order_count_7d"] == 1.0 and r["c"]["customer_order_count_30d"] == 2.0


def test_trailing_stats_shuffle_once(spark):
    e = events(spark, [("a", "s1", day(0), day(1), 1), ("b", "s1", day(5), day(6), 0)])
    out = trailing_stats(e, ["seller_id"], "handoff_ts", label="long_delivery", observed="delivered_ts", count_windows=(7, 30), observed_windows=(7, 30))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert {r["order_id"]: r["count_7"] for r in out.collect()} == {"a": 0.0, "b": 1.0}


def test_basket_summary_shuffles_each_line_once(spark):
    lines = spark.createDataFrame([("o1", 1, "p1", "s1", None, 1.0, 2.0), ("o1", 2, "p2", "s1", None, 1.0, 2.0), ("o1", 3, "p1", "s2", None, 1.0, 2.0), ("o2", 1, "p3", None, None, 1.0, 2.0)],
                                  "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date timestamp, price double, freight_value double")
    catalog = spark.createDataFrame([("p1", "toys", 1.0), ("p2", "art", 1.0), ("p3", None, 1.0)], "product_id string, product_category_name string, product_weight_g double")
    out = orders.basket_summary(lines, catalog)
    assert "Expand" not in out._jdf.queryExecution().executedPlan().toString()
    assert {r["order_id"]: (r["seller_count"], r["category_count"]) for r in out.collect()} == {"o1": (2, 2), "o2": (0, 0)}
