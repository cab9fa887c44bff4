"""Warehouse jobs: ingest and staging, data checks, labels, order summaries and history features."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.functions.clocks import days_between
from shiprisk.functions.text import clean_category, clean_state
from shiprisk.operators import features as feat
from shiprisk.operators import history, labels, orders
from shiprisk.operators.running import exact_quantiles
from shiprisk.plans.context import Marketplace
from shiprisk.session import prepare_session, run_dir, shared_dir
from shiprisk.sources.schemas import RAW_TABLES
from shiprisk.sources.staging import stage_parties, stage_tables
from shiprisk.sources.tables import read_raw_tables


class EmptyTableError(RuntimeError):
    pass


# ---------------------------------------------------------------- ingest, staging and data checks

def ingest_raw_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the eight raw tables typed, stage them, write them (replacing earlier loads) and report sizes.

    Fails when a table is missing or empty. The report reads the written tables back, so it states
    what was actually stored.
    """
    prepare_session(spark)
    key = hashlib.sha1(tables_dir.encode()).hexdigest()[:12]
    out = (out_dir or f"{shared_dir(spark)}/shiprisk/staged/{key}").rstrip("/")
    staged = stage_tables(read_raw_tables(spark, tables_dir))
    empty = [name for name, df in staged.items() if df.isEmpty()]
    if empty:  # before anything of the last load is replaced
        raise EmptyTableError(f"empty tables: {empty}")
    for name, df in staged.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    written = {name: spark.read.parquet(f"{out}/{name}") for name in staged}
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count"))
        for name, df in written.items()])


def stage_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed order clocks, the prediction clock and the count of unparseable clock texts per order."""
    return Marketplace(spark, tables_dir).staged_orders


def normalize_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers and sellers with 5-digit zips, clean states and cities, ready to join to coordinates."""
    m = Marketplace(spark, tables_dir)
    return stage_parties(m.table("shoppers"), m.table("merchants"))


def profile_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, nulls and distinct non-null values per column of every raw table; empty tables fail.

    Each table is profiled in one aggregation pass; the per-column results are unpivoted into rows.
    """
    prepare_session(spark)
    raw = read_raw_tables(spark, tables_dir)
    parts = []
    for name, df in raw.items():
        cols = df.columns
        aggs = [F.count(F.lit(1)).alias("rows")]
        for i, c in enumerate(cols):
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
            aggs.append(F.count_distinct(F.col(c)).alias(f"d{i}"))
        one = df.agg(*aggs)
        stack = ", ".join(f"'{c}', n{i}, d{i}" for i, c in enumerate(cols))
        parts.append(one.selectExpr(
            f"'{name}' AS table_name", f"stack({len(cols)}, {stack}) AS (column_name, nulls, distinct_values)",
            "rows"))
    out = reduce(DataFrame.unionByName, parts).select("table_name", "column_name", "rows", "nulls",
                                                      "distinct_values")
    # The profile has one row per column of the eight tables; it is computed once (one pass per table)
    # and both the empty-table check and the returned frame use that result.
    report = out.collect()
    empty = sorted({r["table_name"] for r in report if r["rows"] == 0})
    if empty:
        raise EmptyTableError(f"empty tables: {empty}")
    return spark.createDataFrame(report, out.schema)


ORDER_STATUSES = ("delivered", "shipped", "canceled", "unavailable", "invoiced", "processing", "created",
                  "approved")
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the warehouse data rules, one row per rule; a rule passes with zero violations."""
    m = Marketplace(spark, tables_dir)
    p, li, pay, cat = m.table("purchases"), m.table("basket_lines"), m.table("order_payments"), \
        m.table("product_catalog")

    def repeated(df: DataFrame, keys: list[str]) -> DataFrame:
        g = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])).groupBy(*keys).count()
        return g.where("count > 1").agg(F.coalesce(F.sum("count"), F.lit(0)).alias("violations"))

    def counted(df: DataFrame, cond) -> DataFrame:
        return df.agg(F.count_if(cond).alias("violations"))

    rules = {
        "purchases_order_id_unique": repeated(p, ["order_id"]),
        "purchases_order_id_not_null": counted(p, F.col("order_id").isNull()),
        "purchases_status_accepted": counted(p, ~F.coalesce(F.col("order_status").isin(*ORDER_STATUSES),
                                                            F.lit(False))),
        "basket_lines_key_unique": repeated(li, ["order_id", "order_item_id"]),
        "basket_lines_order_known": li.join(p.select("order_id"), "order_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("violations")),
        "payments_type_accepted": counted(pay, ~F.coalesce(F.col("payment_type").isin(*PAYMENT_TYPES),
                                                           F.lit(False))),
        "payments_value_nonnegative": counted(pay, F.col("payment_value").isNull() | (F.col("payment_value") < 0)),
        "catalog_category_not_null": counted(cat, F.col("product_category_name").isNull()),
    }
    out = reduce(DataFrame.unionByName, [
        v.select(F.lit(k).alias("rule"), F.col("violations").cast("bigint").alias("violations"))
        for k, v in rules.items()])
    return out.withColumn("passed", F.col("violations") == 0)


# ---------------------------------------------------------------- labels and order-level features

def label_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with all four clocks, with promise-miss and long-delivery labels and day counts."""
    return Marketplace(spark, tables_dir).labelled.select(*labels.LABEL_COLUMNS)


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour, weekday, month, weekend flag and approval lag of each labelled order."""
    return orders.calendar_features(Marketplace(spark, tables_dir).labelled)


def handoff_clocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Handling time, days left at scan, handling share of the promise and ship-limit miss per labelled order."""
    m = Marketplace(spark, tables_dir)
    return orders.handoff_clocks(m.labelled, m.baskets)


def zip_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean coordinates and point count per stored zip prefix."""
    return Marketplace(spark, tables_dir).centroids


def geo_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyer to primary-seller distance and same-state flag per order with lines."""
    return orders.geo_distance(Marketplace(spark, tables_dir).geography)


def basket_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-order line summary: counts, value, freight, sellers, categories, ship limit, weight, primaries."""
    return Marketplace(spark, tables_dir).baskets


def payment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-order primary payment type, maximum instalments and payment count."""
    return Marketplace(spark, tables_dir).payments


def order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled orders joined one-to-one to basket, payment, buyer, primary seller and both centroids.

    Orders without lines drop (inner join to baskets); the rest are left joins on unique keys.
    """
    m = Marketplace(spark, tables_dir)
    g = m.geography.select("order_id", "customer_zip", "customer_state", "seller_zip",
                           F.col("seller_state").alias("seller_state_primary"),
                           F.col("c_lat").alias("customer_lat"), F.col("c_lng").alias("customer_lng"),
                           F.col("s_lat").alias("seller_lat"), F.col("s_lng").alias("seller_lng"))
    return (m.labelled.select(*labels.LABEL_COLUMNS, "customer_id")
            .join(m.baskets, "order_id")
            .join(m.payments, "order_id", "left")
            .join(g, "order_id", "left"))


def lateness_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed lateness and early / late flags per labelled order."""
    return labels.lateness_targets(Marketplace(spark, tables_dir).labelled)


def ship_limit_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from the prediction clock to the earliest ship limit, median-filled and clipped."""
    m = Marketplace(spark, tables_dir)
    return labels.ship_limit_horizon(m.labelled, m.baskets)


# ---------------------------------------------------------------- point-in-time history

def seller_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller prior order counts and observed slow-delivery rates over 7, 30 and 90 days before each scan."""
    return Marketplace(spark, tables_dir).seller_history


def refresh_seller_series(spark: SparkSession, tables_dir: str, cutoff: str = "2023-10-01 00:00:00") -> DataFrame:
    """Bring the seller series as known at ``cutoff`` (UTC) up to date; returns the rows that are new or changed.

    The series as stored, the changes and the updated series, in which all other rows are kept, are written side by side.
    """
    m = Marketplace(spark, tables_dir).materialized()
    folder = run_dir(spark, "seller_series")
    history.seller_history(m.events.where(F.col("delivered_ts") < F.lit(cutoff).cast("timestamp"))).write.parquet(f"{folder}/stored")
    stored = spark.read.parquet(f"{folder}/stored")
    history.refresh_seller_history(stored, m.events).write.parquet(f"{folder}/changes")
    changes = spark.read.parquet(f"{folder}/changes")
    stored.join(changes.select("order_id"), "order_id", "left_anti").unionByName(
        changes.drop("change")).write.parquet(f"{folder}/updated")
    return changes


def seller_spend_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller mean freight and basket value over the prior 30 and 90 days."""
    return history.seller_spend(Marketplace(spark, tables_dir).events)


def observed_miss_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each order's seller had missed promises, by outcomes known at the order's prediction clock."""
    found = history.trailing_stats(Marketplace(spark, tables_dir).events, ["seller_id"], "prediction_ts", label="promise_miss",
                                   observed="delivered_ts", observed_windows=(30, 90))
    return found.select("order_id", *[F.col(f"obs{part}_{w}").alias(f"seller_miss_obs_{part}_{w}d")
                                      for part in ("count", "rate") for w in (30, 90)])


def seller_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missed promises of each seller: their share, the order value they touched, median days late, late hand-overs."""
    m = Marketplace(spark, tables_dir).materialized()
    limits = orders.handoff_clocks(m.labelled, m.baskets).select("order_id", "limit_miss")
    rows = m.events.join(limits, "order_id").withColumn("days_late", days_between("delivered_ts", "promise_ts"))
    missed = F.col("promise_miss") == 1
    median = exact_quantiles(rows.where(missed).select("seller_id", "days_late"), "days_late", [0.5], by=["seller_id"])
    scores = rows.groupBy("seller_id").agg(
        F.count("*").alias("orders"), F.count_if(missed).alias("misses"), F.avg(missed.cast("double")).alias("miss_rate"),
        F.coalesce(F.sum(F.when(missed, F.col("order_basket"))), F.lit(0.0)).alias("missed_value"),
        F.avg("limit_miss").alias("limit_miss_rate"))
    return scores.join(median.select("seller_id", F.col("value").alias("median_days_late")), "seller_id", "left").select(
        "seller_id", "orders", "misses", "miss_rate", "missed_value", "median_days_late", "limit_miss_rate")


def route_promise_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether promised delivery times suffice for nine in ten orders, for each pair of seller and buyer state.

    A negative ``slack_days`` marks a promise that is too short. An unknown state reads ``unknown``.
    """
    m = Marketplace(spark, tables_dir).materialized()

    def states(table: str, key: str, state: str) -> DataFrame:
        return m.table(table).groupBy(key).agg(F.min(clean_state(state)).alias(state))

    rows = m.events.join(states("merchants", "seller_id", "seller_state"), "seller_id", "left").join(
        states("shoppers", "customer_id", "customer_state"), "customer_id", "left")
    pair = ["seller_state", "customer_state"]
    rows = rows.select(*[F.coalesce(F.lower(c), F.lit("unknown")).alias(c) for c in pair],
                       "promise_miss", "horizon_days", "delivery_days").checkpoint()
    promised = exact_quantiles(rows, "horizon_days", [0.5], by=pair).select(*pair, F.col("value").alias("promised_days"))
    needed = exact_quantiles(rows, "delivery_days", [0.9], by=pair).select(*pair, F.col("value").alias("needed_days"))
    return rows.groupBy(*pair).agg(F.count("*").alias("orders"), F.avg("promise_miss").alias("miss_rate")).join(
        promised, pair).join(needed, pair).withColumn("slack_days", F.col("promised_days") - F.col("needed_days"))


def customer_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyer prior order counts (30, 90 days) and observed slow-delivery rate (90 days)."""
    return history.customer_history(Marketplace(spark, tables_dir).events)


def category_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary-category observed slow-delivery rates (30, 90 days) and prior count (90 days)."""
    return history.category_history(Marketplace(spark, tables_dir).events)


def route_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promise-miss history on the prediction clock by seller, buyer, category, state pair and
    seller-destination, plus the seller ship-limit miss rate."""
    m = Marketplace(spark, tables_dir).materialized()
    clocks = orders.handoff_clocks(m.labelled, m.baskets).select("order_id", "limit_miss")
    states = m.geography.select("order_id", "customer_state", "seller_state")
    ev = m.events.join(states, "order_id", "left").join(clocks, "order_id", "left")
    return history.route_history(ev)


def feature_rows(m: Marketplace) -> DataFrame:
    """Keys, labels and the 40 features per labelled order with lines."""
    m = m.materialized()
    geo = orders.geo_distance(m.geography).join(
        m.geography.select("order_id", "customer_state", "seller_state"), "order_id")
    return feat.feature_table(
        m.labelled, m.baskets, m.payments, geo, orders.calendar_features(m.labelled),
        orders.handoff_clocks(m.labelled, m.baskets), history.entity_history(m.events))


def scoring_rows(m: Marketplace) -> DataFrame:
    """The 40 features of every order whose first carrier scan parses, labelled or not.

    History priors are the labelled orders; every scanned order is a query row. Orders without lines
    keep default features. Labels are null where the outcome is not known.
    """
    m = m.materialized()
    s = m.staged_orders.where(F.col("scan_ts").isNotNull())
    rows = s.select(
        "order_id", "customer_id", "purchase_ts", "approved_ts", "prediction_ts", F.col("scan_ts").alias("handoff_ts"),
        "delivered_ts", "promise_ts").withColumn("horizon_days", days_between("promise_ts", "prediction_ts"))
    lab = m.labelled.select("order_id", "promise_miss", "long_delivery")
    rows = rows.join(lab, "order_id", "left")
    b = m.baskets.select("order_id", F.col("primary_seller").alias("seller_id"), "primary_category")
    q = rows.join(b, "order_id", "left").withColumn("category_key", clean_category("primary_category"))
    geo = orders.geo_distance(m.geography).join(
        m.geography.select("order_id", "customer_state", "seller_state"), "order_id")
    hist = history.entity_history(m.events, queries=q)
    return feat.feature_table(rows, m.baskets, m.payments, geo, orders.calendar_features(rows),
                              orders.handoff_clocks(rows, m.baskets), hist, inner_baskets=False)


def build_feature_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           snapshot_created_at: str | None = None) -> DataFrame:
    """Build the leakage-safe feature table and write it as a dated Parquet snapshot; return the snapshot.

    ``snapshot_created_at`` is the snapshot's clock (a timestamp text); it defaults to the latest scan
    in the data so that a rebuild of the same data gives the same snapshot.
    """
    m = Marketplace(spark, tables_dir).materialized()
    rows = feature_rows(m)
    if snapshot_created_at:
        snap = rows.withColumn("snapshot_created_at", F.to_timestamp(F.lit(snapshot_created_at)))
    else:
        # Feature rows are the labelled orders with lines; their latest scan comes from the materialised
        # order frames without evaluating the feature plan a second time.
        latest = m.labelled.join(m.baskets.select("order_id"), "order_id").agg(F.max("handoff_ts")).first()[0]
        snap = rows.withColumn("snapshot_created_at", F.lit(latest).cast("timestamp"))
    path = out_dir or run_dir(spark, "feature_snapshot")
    snap.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys, labels and the 40 leakage-safe features per labelled order with lines (not written)."""
    return feature_rows(Marketplace(spark, tables_dir))


def lateness_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How early or late labelled orders arrive against the promise: flag rates and central values."""
    from shiprisk.operators.evaluation import lateness_distribution as dist
    return dist(labels.lateness_targets(Marketplace(spark, tables_dir).labelled))


def miss_rate_by_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promise-miss rate and median horizon of labelled orders per right-closed horizon bucket."""
    from shiprisk.operators.evaluation import miss_rate_by_horizon as by_horizon
    return by_horizon(Marketplace(spark, tables_dir).labelled)
