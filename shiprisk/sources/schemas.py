"""Declared schemas of the raw tables as exported by the marketplace and the scoring service.

Reading with these schemas means no inference and a clear failure when an export drifts.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, I, B, TS = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.BooleanType(), T.TimestampType()


def _schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PURCHASES = _schema(
    ("order_id", S), ("customer_id", S), ("order_status", S), ("order_purchase_timestamp", S),
    ("order_approved_at", S), ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
    ("order_estimated_delivery_date", S),
)
BASKET_LINES = _schema(
    ("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S), ("shipping_limit_date", S),
    ("price", D), ("freight_value", D),
)
ORDER_PAYMENTS = _schema(
    ("order_id", S), ("payment_sequential", L), ("payment_type", S), ("payment_installments", L), ("payment_value", D),
)
SHOPPERS = _schema(
    ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S), ("customer_city", S),
    ("customer_state", S),
)
MERCHANTS = _schema(("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S))
PRODUCT_CATALOG = _schema(
    ("product_id", S), ("product_category_name", S), ("product_name_lenght", L), ("product_description_lenght", L),
    ("product_photos_qty", L), ("product_weight_g", D), ("product_length_cm", D), ("product_height_cm", D),
    ("product_width_cm", D),
)
GEO_POINTS = _schema(
    ("geolocation_zip_code_prefix", S), ("geolocation_lat", D), ("geolocation_lng", D), ("geolocation_city", S),
    ("geolocation_state", S),
)
CATEGORY_NAMES = _schema(("product_category_name", S), ("product_category_name_english", S))

SELLER_SIX = (
    "seller_order_count_7d", "seller_order_count_30d", "seller_order_count_90d",
    "seller_late_rate_7d", "seller_late_rate_30d", "seller_late_rate_90d",
)

PREDICTION_LOG = _schema(
    ("event_id", S), ("order_id", S), ("snapshot_id", S), ("scenario", S), ("window", S), ("request_ts", TS),
    ("prediction_timestamp", TS), ("model_version", S), ("promise_miss_probability", D), ("proba", D),
    ("risk_band", S), ("latency_ms", D), ("http_status", I), ("error_class", S), ("feature_freshness_ts", TS),
    ("lookup_ms", D), ("stale_features", B), ("geo_distance_km", D), *[(c, D) for c in SELLER_SIX],
    ("label_promise_miss", I), ("label_release_at", TS), ("label_released", B), ("seed", I),
)

ALTERNATIVE_ACTION = T.StructType([
    T.StructField("action", S, True),
    T.StructField("expected_intervention_cost", D, True),
    T.StructField("expected_net_value", D, True),
])

LEDGER_RECORDS = _schema(
    ("seq", L), ("record_type", S), ("record_ts", TS), ("order_id", S), ("prediction_id", S), ("decision_id", S),
    ("action_id", S), ("model_version", S), ("policy_version", S), ("promise_miss_probability", D),
    ("policy_band", S), ("recommended_action", S), ("upgrade_cost", D), ("expected_net_value", D),
    ("requires_human_approval", B), ("alternative_actions", T.ArrayType(ALTERNATIVE_ACTION, True)),
    ("action_type", S), ("status", S), ("simulated_cost", D), ("intervention_success", B),
    ("observed_promise_miss", S), ("simulated_promise_miss", S), ("observed_days_late", D),
    ("simulated_days_late", D), ("simulated_delay_days_avoided", D), ("simulated_gross_avoided_loss", D),
    ("simulated_net_value", D),
)

APPROVAL_REPLIES = _schema(("decision_id", S), ("approved", B), ("reviewer_note", S), ("replied_at", TS))

HISTORY_FEATURES = SELLER_SIX + (
    "seller_avg_freight_30d", "seller_avg_freight_90d", "seller_avg_basket_30d", "seller_avg_basket_90d",
    "customer_order_count_30d", "customer_order_count_90d", "customer_late_rate_90d",
    "category_late_rate_30d", "category_late_rate_90d", "category_order_count_90d",
)

SCORING_REQUESTS = _schema(
    ("request_id", S), ("order_id", S), ("seller_id", S), ("received_at", TS), ("purchase_timestamp", TS),
    ("prediction_timestamp", TS), ("item_count", L), ("basket_value", D), ("freight_value", D),
    ("seller_count", L), ("category_count", L), ("payment_type_primary", S), ("installment_count", L),
    ("estimated_delivery_horizon_days", D), ("customer_state", S), ("seller_state_primary", S),
    ("geo_distance_km", D), ("approval_lag_hours", D), ("same_state", D), ("avg_product_weight_g", D),
    ("freight_to_basket_ratio", D), ("primary_category", S), ("handling_days", D),
    ("remaining_to_promise_days", D), ("handling_frac_of_promise", D), ("limit_miss", D),
    ("handoff_timestamp", TS), ("order_delivered_carrier_date", TS), ("order_estimated_delivery_date", TS),
    ("shipping_limit_date", TS), *[(c, D) for c in HISTORY_FEATURES],
)

RAW_TABLES = {
    "purchases": PURCHASES,
    "basket_lines": BASKET_LINES,
    "order_payments": ORDER_PAYMENTS,
    "shoppers": SHOPPERS,
    "merchants": MERCHANTS,
    "product_catalog": PRODUCT_CATALOG,
    "geo_points": GEO_POINTS,
    "category_names": CATEGORY_NAMES,
}

SERVICE_TABLES = {
    "prediction_log": PREDICTION_LOG,
    "ledger_records": LEDGER_RECORDS,
    "approval_replies": APPROVAL_REPLIES,
    "scoring_requests": SCORING_REQUESTS,
}

ALL_TABLES = {**RAW_TABLES, **SERVICE_TABLES}
