"""Decision jobs: the exception queue, policy backtests and ledger analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.config import DEFAULT_POLICY, Policy
from shiprisk.operators import decisions as dec
from shiprisk.plans.context import Marketplace
from shiprisk.session import run_dir
from shiprisk.sources.ledger import ledger_append, read_ledger


def decide(spark: SparkSession, scored: DataFrame, ledger_dir: str | None = None, policy: Policy = DEFAULT_POLICY,
           now: str | None = None) -> DataFrame:
    """Turn scored orders into the exception queue and append the decisions to the ledger.

    ``scored`` needs the scored-order columns of :mod:`shiprisk.operators.decisions`. The decision
    records get the run clock ``now`` (default: the latest scan among the scored orders).
    """
    # The queue is written once to the checkpoint folder: the run clock, the ledger append and the
    # returned frame all read it instead of scoring and ranking the orders again.
    queue = dec.exception_queue(scored, policy).checkpoint(eager=True)
    path = ledger_dir or run_dir(spark, "ledger")
    clock_source = queue if "handoff_ts" in queue.columns else scored
    stamp = F.lit(now).cast("timestamp") if now else F.lit(
        clock_source.agg(F.max("handoff_ts")).first()[0]).cast("timestamp")
    ledger_append(spark, path, dec.decision_records(queue, stamp))
    return queue


def backtest(spark: SparkSession, scored_labelled: DataFrame, ledger_dir: str | None = None, seed: int = 42,
             policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compare the three handling policies on labelled scored orders and record the banded actions.

    The banded policy's simulated actions are appended to the ledger as 'action' records, so the impact
    report can roll them up.
    """
    comparison = dec.compare_policies(scored_labelled, seed, policy)
    banded = dec.policy_bands(scored_labelled, policy).withColumn(
        "upgrade_cost", dec.upgrade_cost(F.col("freight_value"), F.col("basket_value"), policy.upgrade_median,
                                         None, policy))
    out = dec.backtest_outcomes(banded, "recommended_action", seed, policy)
    if "prediction_id" not in out.columns:  # the ids that the exception queue gives the same orders
        model = F.col("model_version") if "model_version" in out.columns else F.lit(None).cast("string")
        out = out.withColumn("prediction_id", dec.prediction_key(model))
    ts = F.col("handoff_ts") if "handoff_ts" in out.columns else F.current_timestamp()
    actions = out.select(
        F.lit("action").alias("record_type"), ts.alias("record_ts"), "order_id",
        "prediction_id", dec.decision_key(policy).alias("decision_id"),
        F.sha2(F.concat_ws("|", F.lit("action"), "order_id", F.lit(policy.version), F.lit(seed)), 256).alias("action_id"),
        F.lit("backtest").alias("model_version"), F.lit(policy.version).alias("policy_version"),
        "promise_miss_probability", "policy_band", "recommended_action", F.col("action").alias("action_type"),
        F.lit("simulated").alias("status"), F.col("cost").alias("simulated_cost"), "intervention_success",
        (F.col("promise_miss") == 1).cast("string").alias("observed_promise_miss"),
        F.col("still_late").cast("string").alias("simulated_promise_miss"), "observed_days_late",
        F.when(F.col("still_late"), F.col("observed_days_late")).otherwise(F.lit(0.0)).alias("simulated_days_late"),
        F.col("days_avoided").alias("simulated_delay_days_avoided"),
        F.col("saved_loss").alias("simulated_gross_avoided_loss"), F.col("net_value").alias("simulated_net_value"))
    ledger_append(spark, ledger_dir or run_dir(spark, "ledger"), actions)
    return comparison


def order_costs(m: Marketplace) -> DataFrame:
    return m.baskets.select("order_id", "freight_value", "basket_value")


def upgrade_cost(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Simulated remaining-leg upgrade cost per order with lines at each sensitivity median."""
    return dec.upgrade_cost_sensitivity(order_costs(Marketplace(spark, tables_dir)), seed)


def apply_approvals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final status and action of each ledger decision after approval replies."""
    m = Marketplace(spark, tables_dir)
    return dec.apply_approvals(m.table("ledger_records"), m.table("approval_replies"))


def bind_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acceptance of each logged action against the latest decision with its id."""
    return dec.bind_actions(Marketplace(spark, tables_dir).table("ledger_records"))


def order_lineage(spark: SparkSession, tables_dir: str, order_ids: DataFrame | None = None) -> DataFrame:
    """Ledger records of the given orders (default: every order in the ledger) in append order."""
    ledger = Marketplace(spark, tables_dir).table("ledger_records")
    ids = order_ids if order_ids is not None else ledger.select("order_id")
    return dec.order_lineage(ledger, ids)


def decision_impact_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simulated impact roll-up of the decision ledger per policy version."""
    return dec.impact_rollup(Marketplace(spark, tables_dir).table("ledger_records"))


def record_outcomes(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Append the missing outcome record of every simulated action; return the new records.

    ``ledger_dir`` continues the ledger of the tables, which is only read. A second run with the same
    folder finds nothing to add.
    """
    path = ledger_dir or run_dir(spark, "ledger")
    ledger = Marketplace(spark, tables_dir).table("ledger_records").unionByName(read_ledger(spark, path))
    new = dec.missing_outcomes(ledger).checkpoint()
    ledger_append(spark, path, new, order=["action_id"], after=ledger)
    return new.select("action_id", "order_id", "decision_id", *dec.OUTCOME_FIELDS, F.col("status").alias("note"))


def impact_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where interventions pay: simulated value of ledger actions by action, seller and buyer state."""
    m = Marketplace(spark, tables_dir)
    return dec.impact_by_segment(m.table("ledger_records"), m.table("purchases"), m.table("basket_lines"), m.table("shoppers"))
