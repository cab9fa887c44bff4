"""Lazy, shared building blocks of the marketplace jobs over one folder of tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.functions.text import clean_state
from shiprisk.operators import history, labels, orders
from shiprisk.session import prepare_session
from shiprisk.sources.staging import stage_lines, stage_orders
from shiprisk.sources.tables import read_table


class Marketplace:
    """Staged tables and derived frames of one table folder, each built once per job.

    With ``materialize`` the order-level frames that many branches of one job read (staged orders,
    basket summaries, order geography) are written once to the shared checkpoint folder, so the lines
    are aggregated and the parties joined once instead of once per branch.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, materialize: bool = False):
        self.spark = prepare_session(spark)
        self.tables_dir = tables_dir
        self.materialize = materialize

    def materialized(self) -> "Marketplace":
        """The same tables with shared order-level frames materialised."""
        return self if self.materialize else Marketplace(self.spark, self.tables_dir, materialize=True)

    def _keep(self, df: DataFrame) -> DataFrame:
        return df.checkpoint(eager=True) if self.materialize else df

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def staged_orders(self) -> DataFrame:
        return self._keep(stage_orders(self.table("purchases")))

    @cached_property
    def lines(self) -> DataFrame:
        return stage_lines(self.table("basket_lines"))

    @cached_property
    def labelled(self) -> DataFrame:
        return labels.labelled_orders(self.staged_orders)

    @cached_property
    def baskets(self) -> DataFrame:
        return self._keep(orders.basket_summary(self.lines, self.table("product_catalog")))

    @cached_property
    def payments(self) -> DataFrame:
        return orders.payment_summary(self.table("order_payments"))

    @cached_property
    def centroids(self) -> DataFrame:
        return orders.zip_centroids(self.table("geo_points"))

    @cached_property
    def geography(self) -> DataFrame:
        return self._keep(orders.order_geography(self.staged_orders, self.baskets, self.table("shoppers"),
                                                 self.table("merchants"), self.centroids))

    @cached_property
    def events(self) -> DataFrame:
        """Labelled orders with lines: the rows every history feature is built from."""
        return history.history_events(self.labelled, self.baskets)

    @cached_property
    def seller_history(self) -> DataFrame:
        return history.seller_history(self.events)

    def party_states(self) -> DataFrame:
        g = self.geography
        return g.select("order_id", "customer_state", F.col("seller_state"))

    def state_of(self, col: str) -> F.Column:
        return clean_state(col)
