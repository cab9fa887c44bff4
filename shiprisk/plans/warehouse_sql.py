"""DuckDB reference SQL for the warehouse jobs, over views named after the raw tables."""

from __future__ import annotations

from shiprisk.plans.sqlparts import BASKETS, EVENTS, LABELLED, STAGED_ORDERS, clean_state, clean_zip, days, parse_time

D = 86400000000

STAGE_ORDERS_SQL = f"""
WITH {STAGED_ORDERS}
SELECT order_id, customer_id, order_status, purchase_ts, approved_ts, scan_ts, delivered_ts, promise_ts,
  prediction_ts,
  CAST((CASE WHEN t1 IS NOT NULL AND purchase_ts IS NULL THEN 1 ELSE 0 END)
     + (CASE WHEN t2 IS NOT NULL AND approved_ts IS NULL THEN 1 ELSE 0 END)
     + (CASE WHEN t3 IS NOT NULL AND scan_ts IS NULL THEN 1 ELSE 0 END)
     + (CASE WHEN t4 IS NOT NULL AND delivered_ts IS NULL THEN 1 ELSE 0 END)
     + (CASE WHEN t5 IS NOT NULL AND promise_ts IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS bad_times
FROM orders_s
"""

NORMALIZE_ZIPS_SQL = f"""
SELECT 'customer' AS party, customer_id AS id, {clean_zip('customer_zip_code_prefix')} AS zip,
  {clean_state('customer_state')} AS state, lower(regexp_replace(trim(customer_city), '\\s+', ' ', 'g')) AS city
FROM shoppers
UNION ALL
SELECT 'seller', seller_id, {clean_zip('seller_zip_code_prefix')}, {clean_state('seller_state')},
  lower(regexp_replace(trim(seller_city), '\\s+', ' ', 'g'))
FROM merchants
"""

LABEL_ORDERS_SQL = f"""
WITH {LABELLED}
SELECT order_id, prediction_ts, handoff_ts, delivery_days, horizon_days, promise_miss, long_delivery FROM labelled
"""

CALENDAR_FEATURES_SQL = f"""
WITH {LABELLED}
SELECT order_id, CAST(hour(prediction_ts) AS DOUBLE) AS purchase_hour,
  CAST(isodow(prediction_ts) - 1 AS DOUBLE) AS purchase_dow,
  CAST(month(prediction_ts) AS DOUBLE) AS purchase_month,
  CAST(isodow(prediction_ts) - 1 >= 5 AS DOUBLE) AS is_weekend,
  CASE WHEN approved_ts IS NULL OR purchase_ts IS NULL THEN 0.0
       ELSE greatest((epoch_us(approved_ts) - epoch_us(purchase_ts)) / 3600000000.0, 0.0) END AS approval_lag_hours
FROM labelled
"""

HANDOFF_CLOCKS_SQL = f"""
WITH {LABELLED}, {BASKETS}
SELECT l.order_id,
  greatest({days('handoff_ts', 'prediction_ts')}, -1.0) AS handling_days,
  {days('promise_ts', 'handoff_ts')} AS remaining_to_promise_days,
  CASE WHEN abs(horizon_days) <= 1e-6 THEN 0.0
       ELSE greatest({days('handoff_ts', 'prediction_ts')}, -1.0) / horizon_days END AS handling_frac_of_promise,
  CASE WHEN b.ship_limit IS NOT NULL AND handoff_ts > b.ship_limit THEN 1.0 ELSE 0.0 END AS limit_miss
FROM labelled l LEFT JOIN baskets b ON l.order_id = b.order_id
"""

ZIP_CENTROIDS_SQL = """
SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng,
  count(*) AS points
FROM geo_points GROUP BY geolocation_zip_code_prefix
"""

GEO_DISTANCE_SQL = f"""
WITH {STAGED_ORDERS}, {BASKETS},
cent AS ({ZIP_CENTROIDS_SQL}),
g AS (
  SELECT o.order_id, {clean_state('s.customer_state')} AS cs, {clean_state('m.seller_state')} AS ss,
    c1.lat AS lat1, c1.lng AS lng1, c2.lat AS lat2, c2.lng AS lng2
  FROM orders_s o JOIN baskets b ON o.order_id = b.order_id
  LEFT JOIN shoppers s ON o.customer_id = s.customer_id
  LEFT JOIN merchants m ON b.primary_seller = m.seller_id
  LEFT JOIN cent c1 ON c1.zip = {clean_zip('s.customer_zip_code_prefix')}
  LEFT JOIN cent c2 ON c2.zip = {clean_zip('m.seller_zip_code_prefix')}
)
SELECT order_id,
  CASE WHEN lat1 IS NULL OR lng1 IS NULL OR lat2 IS NULL OR lng2 IS NULL THEN 0.0 ELSE
    2 * 6371.0 * asin(sqrt(least(greatest(
      pow(sin(radians(lat2 - lat1) / 2), 2) + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lng2 - lng1) / 2), 2),
      0.0), 1.0))) END AS geo_distance_km,
  CASE WHEN cs IS NOT NULL AND ss IS NOT NULL AND cs = ss THEN 1.0 ELSE 0.0 END AS same_state
FROM g
"""

BASKET_SUMMARY_SQL = f"""
WITH {BASKETS}
SELECT order_id, item_count, basket_value, freight_value, seller_count, category_count, ship_limit,
  avg_product_weight_g, primary_seller, primary_category
FROM baskets
"""

PAYMENT_SUMMARY_SQL = """
SELECT order_id, arg_min(payment_type, (-payment_value, payment_sequential)) AS payment_type_primary,
  max(payment_installments) AS installment_count, count(*) AS payments
FROM order_payments GROUP BY order_id
"""

LATENESS_TARGETS_SQL = f"""
WITH {LABELLED}, x AS (SELECT order_id, delivery_days - horizon_days AS dl FROM labelled)
SELECT order_id, dl AS days_late, -dl AS days_early, abs(dl) AS abs_delta,
  CAST(dl > 0 AS INTEGER) AS is_late, CAST(dl < 0 AS INTEGER) AS is_early,
  CAST(round_even(dl, 0) = 0 AS INTEGER) AS on_day,
  CAST(-dl >= 3 AS INTEGER) AS early_3, CAST(-dl >= 7 AS INTEGER) AS early_7, CAST(-dl >= 14 AS INTEGER) AS early_14,
  CAST(dl > 3 AS INTEGER) AS late_3, CAST(dl > 7 AS INTEGER) AS late_7
FROM x
"""

SHIP_LIMIT_HORIZON_SQL = f"""
WITH {LABELLED}, {BASKETS},
r AS (SELECT l.order_id, {days('b.ship_limit', 'l.prediction_ts')} AS raw
      FROM labelled l LEFT JOIN baskets b ON l.order_id = b.order_id),
m AS (SELECT median(raw) AS med FROM r)
SELECT order_id, least(greatest(coalesce(raw, med), -5.0), 60.0) AS ship_limit_horizon_days FROM r, m
"""


def _window_sql(entity: str, count_ws, obs_ws, extra_cols: str = "") -> str:
    counts = ",\n  ".join(
        f"CAST(count(p.order_id) FILTER (WHERE p.t >= e.t - {w} * {D}) AS DOUBLE) AS c{w}" for w in count_ws)
    rates = ",\n  ".join(
        f"coalesce(avg(p.long_delivery) FILTER (WHERE p.t >= e.t - {w} * {D} AND p.o < e.t), 0.0) AS r{w}"
        for w in obs_ws)
    maxw = max(list(count_ws) + list(obs_ws))
    return f"""
SELECT e.order_id, {counts}{',' if rates else ''}
  {rates}
FROM events e LEFT JOIN events p
  ON p.{entity} = e.{entity} AND p.t < e.t AND p.t >= e.t - {maxw} * {D}
GROUP BY e.order_id"""


SELLER_HISTORY_FEATURES_SQL = f"""
WITH {EVENTS}, w AS ({_window_sql('seller_id', (7, 30, 90), (7, 30, 90))})
SELECT e.order_id, e.seller_id, e.handoff_ts,
  c7 AS seller_order_count_7d, c30 AS seller_order_count_30d, c90 AS seller_order_count_90d,
  r7 AS seller_late_rate_7d, r30 AS seller_late_rate_30d, r90 AS seller_late_rate_90d
FROM events e JOIN w ON e.order_id = w.order_id
"""

SELLER_SPEND_HISTORY_SQL = f"""
WITH {EVENTS}
SELECT e.order_id,
  coalesce(CAST(sum(CAST(p.order_freight AS DECIMAL(38,10))) FILTER (WHERE p.t >= e.t - 30 * {D}) AS DOUBLE)
    / count(p.order_id) FILTER (WHERE p.t >= e.t - 30 * {D}), 0.0) AS seller_avg_freight_30d,
  coalesce(CAST(sum(CAST(p.order_freight AS DECIMAL(38,10))) AS DOUBLE) / count(p.order_id), 0.0)
    AS seller_avg_freight_90d,
  coalesce(CAST(sum(CAST(p.order_basket AS DECIMAL(38,10))) FILTER (WHERE p.t >= e.t - 30 * {D}) AS DOUBLE)
    / count(p.order_id) FILTER (WHERE p.t >= e.t - 30 * {D}), 0.0) AS seller_avg_basket_30d,
  coalesce(CAST(sum(CAST(p.order_basket AS DECIMAL(38,10))) AS DOUBLE) / count(p.order_id), 0.0)
    AS seller_avg_basket_90d
FROM events e LEFT JOIN events p ON p.seller_id = e.seller_id AND p.t < e.t AND p.t >= e.t - 90 * {D}
GROUP BY e.order_id
"""

OBSERVED_MISS_HISTORY_SQL = f"""
WITH {EVENTS}, e AS (SELECT v.order_id, v.seller_id, l.prediction_ts AS clock, l.delivered_ts, l.promise_miss
                     FROM events v JOIN labelled l ON l.order_id = v.order_id)
SELECT e.order_id,
  CAST(count(p.order_id) FILTER (WHERE p.clock >= e.clock - INTERVAL 30 DAY) AS DOUBLE) AS seller_miss_obs_count_30d,
  CAST(count(p.order_id) AS DOUBLE) AS seller_miss_obs_count_90d,
  coalesce(avg(p.promise_miss) FILTER (WHERE p.clock >= e.clock - INTERVAL 30 DAY), 0.0) AS seller_miss_obs_rate_30d,
  coalesce(avg(p.promise_miss), 0.0) AS seller_miss_obs_rate_90d
FROM e LEFT JOIN e p ON p.seller_id = e.seller_id AND p.clock < e.clock AND p.clock >= e.clock - INTERVAL 90 DAY AND p.delivered_ts < e.clock
GROUP BY e.order_id
"""

SELLER_SCORECARD_SQL = f"""
WITH {EVENTS}, e AS (
  SELECT v.order_id, v.seller_id, l.promise_miss, {days('l.delivered_ts', 'l.promise_ts')} AS days_late,
    CASE WHEN b.ship_limit IS NOT NULL AND l.handoff_ts > b.ship_limit THEN 1.0 ELSE 0.0 END AS limit_miss,
    (SELECT sum(price) FROM basket_lines x WHERE x.order_id = v.order_id) AS value
  FROM events v JOIN labelled l ON l.order_id = v.order_id JOIN baskets b ON b.order_id = v.order_id)
SELECT seller_id, count(*) AS orders, count(*) FILTER (WHERE promise_miss = 1) AS misses, avg(promise_miss) AS miss_rate,
  coalesce(sum(value) FILTER (WHERE promise_miss = 1), 0.0) AS missed_value,
  median(days_late) FILTER (WHERE promise_miss = 1) AS median_days_late, avg(limit_miss) AS limit_miss_rate
FROM e GROUP BY seller_id
"""

ROUTE_PROMISE_FIT_SQL = f"""
WITH {EVENTS}, r AS (
  SELECT lower(coalesce({clean_state('s.seller_state')}, 'unknown')) AS seller_state,
    lower(coalesce({clean_state('c.customer_state')}, 'unknown')) AS customer_state, v.promise_miss, v.horizon_days, v.delivery_days
  FROM events v LEFT JOIN merchants s ON s.seller_id = v.seller_id LEFT JOIN shoppers c ON c.customer_id = v.customer_id)
SELECT seller_state, customer_state, count(*) AS orders, avg(promise_miss) AS miss_rate,
  quantile_cont(horizon_days, 0.5) AS promised_days, quantile_cont(delivery_days, 0.9) AS needed_days,
  quantile_cont(horizon_days, 0.5) - quantile_cont(delivery_days, 0.9) AS slack_days
FROM r GROUP BY 1, 2
"""

CUSTOMER_HISTORY_FEATURES_SQL = f"""
WITH {EVENTS}, w AS ({_window_sql('customer_id', (30, 90), (90,))})
SELECT order_id, c30 AS customer_order_count_30d, c90 AS customer_order_count_90d, r90 AS customer_late_rate_90d
FROM w
"""

CATEGORY_HISTORY_FEATURES_SQL = f"""
WITH {EVENTS}, w AS ({_window_sql('category_key', (90,), (30, 90))})
SELECT order_id, r30 AS category_late_rate_30d, r90 AS category_late_rate_90d, c90 AS category_order_count_90d
FROM w
"""

INGEST_RAW_TABLES_SQL = """
SELECT 'purchases' AS table_name, count(*) AS row_count, 9 AS column_count FROM purchases
UNION ALL SELECT 'basket_lines', count(*), 7 FROM basket_lines
UNION ALL SELECT 'order_payments', count(*), 5 FROM order_payments
UNION ALL SELECT 'shoppers', count(*), 5 FROM shoppers
UNION ALL SELECT 'merchants', count(*), 4 FROM merchants
UNION ALL SELECT 'product_catalog', count(*), 9 FROM product_catalog
UNION ALL SELECT 'geo_points', count(*), 5 FROM geo_points
UNION ALL SELECT 'category_names', count(*), 2 FROM category_names
"""

CHECK_CONSTRAINTS_SQL = """
WITH r AS (
  SELECT 'purchases_order_id_unique' AS rule, coalesce((SELECT sum(c) FROM (SELECT count(*) AS c FROM purchases
    WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)), 0) AS violations
  UNION ALL SELECT 'purchases_order_id_not_null', (SELECT count(*) FROM purchases WHERE order_id IS NULL)
  UNION ALL SELECT 'purchases_status_accepted', (SELECT count(*) FROM purchases WHERE NOT coalesce(order_status IN
    ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved'), false))
  UNION ALL SELECT 'basket_lines_key_unique', coalesce((SELECT sum(c) FROM (SELECT count(*) AS c FROM basket_lines
    WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL GROUP BY order_id, order_item_id HAVING count(*) > 1)), 0)
  UNION ALL SELECT 'basket_lines_order_known', (SELECT count(*) FROM basket_lines l WHERE NOT EXISTS
    (SELECT 1 FROM purchases p WHERE p.order_id = l.order_id))
  UNION ALL SELECT 'payments_type_accepted', (SELECT count(*) FROM order_payments WHERE NOT coalesce(payment_type IN
    ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined'), false))
  UNION ALL SELECT 'payments_value_nonnegative', (SELECT count(*) FROM order_payments WHERE payment_value IS NULL
    OR payment_value < 0)
  UNION ALL SELECT 'catalog_category_not_null', (SELECT count(*) FROM product_catalog WHERE product_category_name IS NULL)
)
SELECT rule, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM r
"""

LATENESS_DISTRIBUTION_SQL = f"""
WITH {LABELLED}, x AS (SELECT delivery_days - horizon_days AS dl FROM labelled)
SELECT avg(CAST(dl > 0 AS INTEGER)) AS late_rate, avg(CAST(dl < 0 AS INTEGER)) AS early_rate,
  avg(CAST(round_even(dl, 0) = 0 AS INTEGER)) AS on_day_rate, avg(CAST(-dl >= 3 AS INTEGER)) AS early_3_rate,
  avg(CAST(-dl >= 7 AS INTEGER)) AS early_7_rate, avg(CAST(-dl >= 14 AS INTEGER)) AS early_14_rate,
  avg(CAST(dl > 3 AS INTEGER)) AS late_3_rate, avg(CAST(dl > 7 AS INTEGER)) AS late_7_rate,
  avg(-dl) AS mean_days_early, quantile_cont(-dl, 0.5) AS median_days_early,
  quantile_cont(-dl, 0.1) AS p10_days_early, quantile_cont(-dl, 0.9) AS p90_days_early,
  avg(abs(dl)) AS mean_abs_delta, quantile_cont(abs(dl), 0.5) AS median_abs_delta
FROM x
"""

MISS_RATE_BY_HORIZON_SQL = f"""
WITH {LABELLED}, b AS (
  SELECT CASE WHEN horizon_days <= 7 THEN '(-inf,7]' WHEN horizon_days <= 10 THEN '(7,10]'
              WHEN horizon_days <= 14 THEN '(10,14]' WHEN horizon_days <= 18 THEN '(14,18]'
              WHEN horizon_days <= 21 THEN '(18,21]' WHEN horizon_days <= 30 THEN '(21,30]'
              WHEN horizon_days <= 45 THEN '(30,45]' ELSE '(45,inf)' END AS bucket, promise_miss, horizon_days
  FROM labelled)
SELECT bucket, count(*) AS orders, avg(promise_miss) AS miss_rate, quantile_cont(horizon_days, 0.5) AS median_horizon_days
FROM b GROUP BY bucket
"""
