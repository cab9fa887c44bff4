"""DuckDB reference SQL for the jobs that prepare training and holdout data."""

from __future__ import annotations

from shiprisk.plans.monitoring_sql import TEMPORAL_SPLIT_SQL
from shiprisk.plans.warehouse_sql import BASKET_SUMMARY_SQL, GEO_DISTANCE_SQL, HANDOFF_CLOCKS_SQL, LABEL_ORDERS_SQL

EXPORT_REPLAY_HOLDOUT_SQL = f"""
SELECT s.order_id, s.handoff_ts, l.promise_miss, b.basket_value, b.freight_value, h.remaining_to_promise_days,
  g.geo_distance_km, g.same_state
FROM ({TEMPORAL_SPLIT_SQL}) s JOIN ({LABEL_ORDERS_SQL}) l ON s.order_id = l.order_id
JOIN ({BASKET_SUMMARY_SQL}) b ON s.order_id = b.order_id JOIN ({HANDOFF_CLOCKS_SQL}) h ON s.order_id = h.order_id
JOIN ({GEO_DISTANCE_SQL}) g ON s.order_id = g.order_id
WHERE s.part = 'replay'
"""
