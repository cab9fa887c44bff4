"""Reusable pieces of the DuckDB reference SQL used to test the jobs.

The reference SQL is written the plain way (self-joins, global windows) so that it checks the Spark
plans with an independent formulation. Views carry the raw table names.
"""

from __future__ import annotations

DAY_US = 86400000000


def parse_time(col: str) -> str:
    """Trimmed text to a timestamp when it has the accepted layout and is a real date, else null."""
    return (f"(CASE WHEN regexp_full_match(trim({col}), '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN try_strptime(replace(trim({col}), 'T', ' '), '%Y-%m-%d %H:%M:%S') END)")


def clean_zip(col: str) -> str:
    z = f"regexp_replace(trim({col}), '\\.0$', '')"
    return f"(CASE WHEN regexp_full_match({z}, '[0-9]{{1,5}}') THEN lpad({z}, 5, '0') END)"


def clean_state(col: str) -> str:
    return f"nullif(upper(trim({col})), '')"


def days(later: str, earlier: str) -> str:
    return f"((epoch_us({later}) - epoch_us({earlier})) / {DAY_US}.0)"


STAGED_ORDERS = f"""
staged AS (
  SELECT order_id, customer_id, order_status,
    {parse_time('order_purchase_timestamp')} AS purchase_ts,
    {parse_time('order_approved_at')} AS approved_ts,
    {parse_time('order_delivered_carrier_date')} AS scan_ts,
    {parse_time('order_delivered_customer_date')} AS delivered_ts,
    {parse_time('order_estimated_delivery_date')} AS promise_ts,
    order_purchase_timestamp AS t1, order_approved_at AS t2, order_delivered_carrier_date AS t3,
    order_delivered_customer_date AS t4, order_estimated_delivery_date AS t5
  FROM purchases
),
orders_s AS (
  SELECT *, coalesce(approved_ts, purchase_ts) AS prediction_ts FROM staged
)"""

LABELLED = STAGED_ORDERS + f""",
labelled AS (
  SELECT order_id, customer_id, purchase_ts, approved_ts, prediction_ts, scan_ts AS handoff_ts, delivered_ts,
    promise_ts, {days('delivered_ts', 'prediction_ts')} AS delivery_days,
    {days('promise_ts', 'prediction_ts')} AS horizon_days,
    CAST(delivered_ts > promise_ts AS INTEGER) AS promise_miss,
    CAST({days('delivered_ts', 'prediction_ts')} > 14 AS INTEGER) AS long_delivery
  FROM orders_s
  WHERE prediction_ts IS NOT NULL AND scan_ts IS NOT NULL AND promise_ts IS NOT NULL AND delivered_ts IS NOT NULL
)"""

BASKETS = f"""
lines_s AS (
  SELECT order_id, order_item_id, product_id, seller_id, {parse_time('shipping_limit_date')} AS ship_limit_ts,
    price, freight_value
  FROM basket_lines
),
baskets AS (
  SELECT l.order_id, count(*) AS item_count,
    CAST(sum(CAST(price AS DECIMAL(38,10))) AS DOUBLE) AS basket_value,
    CAST(sum(CAST(freight_value AS DECIMAL(38,10))) AS DOUBLE) AS freight_value,
    count(DISTINCT seller_id) AS seller_count,
    count(DISTINCT c.product_category_name) AS category_count,
    min(ship_limit_ts) AS ship_limit,
    avg(c.product_weight_g) AS avg_product_weight_g,
    arg_min(seller_id, order_item_id) AS primary_seller,
    arg_min(c.product_category_name, order_item_id) FILTER (WHERE c.product_category_name IS NOT NULL)
      AS primary_category
  FROM lines_s l LEFT JOIN product_catalog c ON l.product_id = c.product_id
  GROUP BY l.order_id
)"""

EVENTS = LABELLED + "," + BASKETS + """,
events AS (
  SELECT l.*, b.primary_seller AS seller_id, b.freight_value AS order_freight, b.basket_value AS order_basket,
    CASE WHEN b.primary_category IS NULL OR trim(lower(b.primary_category)) = '' THEN 'unknown'
         ELSE lower(trim(b.primary_category)) END AS category_key,
    epoch_us(l.handoff_ts) AS t, epoch_us(l.delivered_ts) AS o
  FROM labelled l JOIN baskets b ON l.order_id = b.order_id
)"""
