"""Staging: parse text clocks, clean zips and text, add the prediction clock.

Staging is row-wise and narrow (no shuffle); rows are kept as they are (no de-duplication).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.functions.clocks import parse_text_time
from shiprisk.functions.text import clean_city, clean_state, clean_zip

ORDER_CLOCKS = {
    "order_purchase_timestamp": "purchase_ts",
    "order_approved_at": "approved_ts",
    "order_delivered_carrier_date": "scan_ts",
    "order_delivered_customer_date": "delivered_ts",
    "order_estimated_delivery_date": "promise_ts",
}


def stage_orders(purchases: DataFrame) -> DataFrame:
    """One row per order with parsed clocks, ``prediction_ts`` and the count of unparseable texts.

    ``prediction_ts`` is the approval time when it parses, else the purchase time. It drives calendar
    parts and horizons; the first carrier scan (``scan_ts``) is the scoring moment.
    """
    parsed = [parse_text_time(raw).alias(name) for raw, name in ORDER_CLOCKS.items()]
    bad = reduce(
        lambda a, b: a + b,
        [(F.col(raw).isNotNull() & parse_text_time(raw).isNull()).cast("int") for raw in ORDER_CLOCKS],
    )
    return purchases.select(
        "order_id", "customer_id", "order_status", *parsed, bad.alias("bad_times")
    ).select(
        "order_id", "customer_id", "order_status", "purchase_ts", "approved_ts", "scan_ts", "delivered_ts",
        "promise_ts", F.coalesce("approved_ts", "purchase_ts").alias("prediction_ts"), "bad_times",
    )


def stage_lines(basket_lines: DataFrame) -> DataFrame:
    return basket_lines.withColumn("shipping_limit_date", parse_text_time("shipping_limit_date"))


def stage_parties(shoppers: DataFrame, merchants: DataFrame) -> DataFrame:
    """Buyers and sellers in one table with 5-digit zips, upper-case states and clean cities."""
    customers = shoppers.select(
        F.lit("customer").alias("party"), F.col("customer_id").alias("id"),
        clean_zip("customer_zip_code_prefix").alias("zip"), clean_state("customer_state").alias("state"),
        clean_city("customer_city").alias("city"),
    )
    sellers = merchants.select(
        F.lit("seller").alias("party"), F.col("seller_id").alias("id"),
        clean_zip("seller_zip_code_prefix").alias("zip"), clean_state("seller_state").alias("state"),
        clean_city("seller_city").alias("city"),
    )
    return customers.unionByName(sellers)


def stage_tables(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Staged form of the eight raw tables, keeping their column names.

    Text clocks become UTC timestamps (null when they do not parse), zips are normalised and
    purchases gain ``prediction_ts``.
    """
    p = raw["purchases"]
    purchases = p.select(
        "order_id", "customer_id", "order_status", *[parse_text_time(c).alias(c) for c in ORDER_CLOCKS]
    ).withColumn("prediction_ts", F.coalesce("order_approved_at", "order_purchase_timestamp"))
    return {
        "purchases": purchases,
        "basket_lines": stage_lines(raw["basket_lines"]),
        "order_payments": raw["order_payments"],
        "shoppers": raw["shoppers"].withColumn(
            "customer_zip_code_prefix", clean_zip("customer_zip_code_prefix")),
        "merchants": raw["merchants"].withColumn("seller_zip_code_prefix", clean_zip("seller_zip_code_prefix")),
        "product_catalog": raw["product_catalog"],
        "geo_points": raw["geo_points"].withColumn(
            "geolocation_zip_code_prefix", clean_zip("geolocation_zip_code_prefix")),
        "category_names": raw["category_names"],
    }
