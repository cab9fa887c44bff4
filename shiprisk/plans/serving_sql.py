"""DuckDB reference SQL for the serving jobs."""

from __future__ import annotations

from shiprisk.plans.sqlparts import EVENTS
from shiprisk.plans.warehouse_sql import SELLER_HISTORY_FEATURES_SQL

D = 86400000000
SIX = ("seller_order_count_7d", "seller_order_count_30d", "seller_order_count_90d",
       "seller_late_rate_7d", "seller_late_rate_30d", "seller_late_rate_90d")
SIX_COLS = ", ".join(SIX)

MATERIALIZE_SELLER_FEATURES_SQL = f"""
WITH h AS ({SELLER_HISTORY_FEATURES_SQL})
SELECT seller_id, handoff_ts AS feature_timestamp, {SIX_COLS}
FROM (SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY handoff_ts DESC, order_id DESC) AS rn
      FROM h WHERE seller_id IS NOT NULL AND handoff_ts IS NOT NULL)
WHERE rn = 1
"""

ASOF_SELLER_FEATURES_SQL = f"""
WITH h AS ({SELLER_HISTORY_FEATURES_SQL}),
c AS (
  SELECT r.request_id, h.handoff_ts, h.order_id, {', '.join('h.' + c for c in SIX)},
    row_number() OVER (PARTITION BY r.request_id ORDER BY h.handoff_ts DESC, h.order_id DESC) AS rn
  FROM scoring_requests r JOIN h ON h.seller_id = r.seller_id AND h.handoff_ts <= r.received_at
    AND epoch_us(h.handoff_ts) >= epoch_us(r.received_at) - 36 * 3600000000
)
SELECT r.request_id, c.handoff_ts AS feature_timestamp, {', '.join('c.' + c for c in SIX)}
FROM scoring_requests r LEFT JOIN c ON c.request_id = r.request_id AND c.rn = 1
"""


def hydrate_sql(now: str) -> str:
    fill = ", ".join(f"coalesce(r.{c}, s.{c}) AS {c}" for c in SIX)
    need = " OR ".join(f"r.{c} IS NULL" for c in SIX)
    return f"""
WITH s AS ({MATERIALIZE_SELLER_FEATURES_SQL})
SELECT r.request_id, {fill}, ({need}) AS lookup_needed,
  coalesce(({need}) AND (s.seller_id IS NULL OR s.feature_timestamp IS NULL
    OR epoch_us(TIMESTAMP '{now}') - epoch_us(s.feature_timestamp) > 36 * 3600000000), false) AS stale
FROM scoring_requests r LEFT JOIN s ON r.seller_id = s.seller_id
"""


HYDRATE_REQUESTS_SQL = hydrate_sql("2023-07-01 00:00:00")

FEATURE_PARITY_SQL = f"""
WITH h AS ({SELLER_HISTORY_FEATURES_SQL}),
l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY request_ts DESC, event_id DESC) AS rn
                 FROM prediction_log WHERE http_status = 200) WHERE rn = 1
),
pairs AS (
  {' UNION ALL '.join(f"SELECT l.order_id, '{c}' AS feature, CASE WHEN l.{c} IS NULL OR (NOT isfinite(l.{c}) AND NOT isinf(l.{c})) THEN 0.0 ELSE l.{c} END AS lv, CASE WHEN h.{c} IS NULL OR (NOT isfinite(h.{c}) AND NOT isinf(h.{c})) THEN 0.0 ELSE h.{c} END AS ov FROM l JOIN h ON l.order_id = h.order_id" for c in SIX)}
)
SELECT order_id, 'mismatch' AS kind, feature, lv AS logged_value, ov AS offline_value FROM pairs WHERE abs(lv - ov) > 1e-6
UNION ALL
SELECT h.order_id, 'missing_left', NULL, NULL, NULL FROM h WHERE h.order_id NOT IN (SELECT order_id FROM l)
UNION ALL
SELECT l.order_id, 'missing_right', NULL, NULL, NULL FROM l WHERE l.order_id NOT IN (SELECT order_id FROM h)
"""

LEAKAGE_AUDIT_SQL = f"""
WITH {EVENTS}, h AS ({SELLER_HISTORY_FEATURES_SQL}),
chk AS (
  SELECT h.order_id, h.seller_order_count_90d AS c90, h.seller_late_rate_90d AS r90,
    (SELECT count(*) FROM events p WHERE p.seller_id = e.seller_id AND p.t < e.t) AS earlier,
    coalesce((SELECT avg(p.long_delivery) FROM events p WHERE p.seller_id = e.seller_id AND p.t < e.t
              AND p.t >= e.t - 90 * {D} AND p.o < e.t), 0.0) AS rate
  FROM h JOIN events e ON e.order_id = h.order_id
)
SELECT order_id, 'count' AS "check", c90 AS value, CAST(earlier AS DOUBLE) AS expected FROM chk WHERE c90 > earlier
UNION ALL
SELECT order_id, 'rate', r90, rate FROM chk WHERE abs(r90 - rate) > 1e-6
"""

VALIDATE_REQUESTS_SQL = """
WITH r AS (
  SELECT request_id, list_filter([
    CASE WHEN order_id IS NULL THEN 'missing_order_id' END,
    CASE WHEN seller_id IS NULL THEN 'missing_seller_id' END,
    CASE WHEN purchase_timestamp IS NULL THEN 'missing_purchase_timestamp' END,
    CASE WHEN estimated_delivery_horizon_days IS NULL THEN 'missing_horizon' END,
    CASE WHEN item_count < 1 THEN 'bad_item_count' END,
    CASE WHEN seller_count IS NOT NULL AND seller_count < 1 THEN 'bad_seller_count' END,
    CASE WHEN category_count IS NOT NULL AND category_count < 1 THEN 'bad_category_count' END,
    CASE WHEN installment_count IS NOT NULL AND installment_count < 1 THEN 'bad_installment_count' END,
    CASE WHEN basket_value < 0 OR freight_value < 0 THEN 'negative_money' END,
    CASE WHEN (geo_distance_km IS NOT NULL AND geo_distance_km < 0) OR (approval_lag_hours IS NOT NULL AND approval_lag_hours < 0)
      OR (avg_product_weight_g IS NOT NULL AND avg_product_weight_g < 0)
      OR (freight_to_basket_ratio IS NOT NULL AND freight_to_basket_ratio < 0) THEN 'negative_value' END,
    CASE WHEN limit_miss IS NOT NULL AND (limit_miss < 0 OR limit_miss > 1) THEN 'bad_limit_miss' END
  ], lambda x: x IS NOT NULL) AS reasons,
  payment_type_primary, customer_state, seller_state_primary, primary_category
  FROM scoring_requests
)
SELECT request_id, len(reasons) = 0 AS valid, reasons,
  coalesce(nullif(lower(trim(payment_type_primary)), ''), 'unknown') AS payment_type_primary,
  coalesce(nullif(lower(trim(customer_state)), ''), 'unknown') AS customer_state,
  coalesce(nullif(lower(trim(seller_state_primary)), ''), 'unknown') AS seller_state_primary,
  coalesce(nullif(lower(trim(primary_category)), ''), 'unknown') AS primary_category
FROM r
"""

OVERLAY_SERVED_FEATURES_SQL = f"""
WITH base AS ({SELLER_HISTORY_FEATURES_SQL}),
used AS (SELECT b.seller_id, b.handoff_ts, l.request_ts,
           {", ".join(f"CASE WHEN isfinite(l.{c}) OR isinf(l.{c}) THEN l.{c} END AS {c}" for c in SIX)},
           rank() OVER (PARTITION BY b.seller_id, b.handoff_ts ORDER BY l.request_ts DESC NULLS LAST) AS rk
         FROM prediction_log l JOIN base b ON l.order_id = b.order_id
         WHERE l.http_status = 200 AND lower(trim(l.scenario)) = 'baseline'),
u AS (SELECT seller_id, handoff_ts, {", ".join(f"max({c}) AS {c}" for c in SIX)} FROM used WHERE rk = 1
      GROUP BY seller_id, handoff_ts)
SELECT b.order_id, b.seller_id, b.handoff_ts, {", ".join(f"coalesce(u.{c}, b.{c}) AS {c}" for c in SIX)},
  coalesce({", ".join(f"u.{c}" for c in SIX)}) IS NOT NULL AS updated
FROM base b LEFT JOIN u ON b.seller_id = u.seller_id AND b.handoff_ts = u.handoff_ts
"""
