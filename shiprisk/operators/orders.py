"""Order-level summaries and scalar features: baskets, payments, geography, calendar and clocks.

Aggregations run before joins (items, payments and coordinates are reduced to one row per key), so
each join is one-to-one on its key and cannot fan out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.functions.clocks import days_between, hours_between
from shiprisk.functions.text import clean_state, clean_zip

EARTH_RADIUS_KM = 6371.0
MONEY = "decimal(38,10)"


def money_sum(col: str) -> F.Column:
    """Sum of money values done in decimals, so the result does not depend on summation order."""
    return F.sum(F.col(col).cast(MONEY)).cast("double")


def basket_summary(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per order in the lines: counts, value, freight, sellers, categories, ship limit, weight.

    The primary seller is the seller of the lowest line number; the primary category is the category
    of the lowest line whose category is known.
    """
    cat = catalog.select("product_id", "product_category_name", "product_weight_g")
    joined = lines.join(cat, "product_id", "left")
    return joined.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        money_sum("price").alias("basket_value"),
        money_sum("freight_value").alias("freight_value"),
        # Sets of an order's few values take one shuffle, where distinct counts take two of several copies of each line.
        F.size(F.collect_set("seller_id")).cast("long").alias("seller_count"),
        F.size(F.collect_set("product_category_name")).cast("long").alias("category_count"),
        F.min("shipping_limit_date").alias("ship_limit"),
        F.avg("product_weight_g").alias("avg_product_weight_g"),
        F.min(F.struct("order_item_id", "seller_id")).getField("seller_id").alias("primary_seller"),
        F.min(F.when(F.col("product_category_name").isNotNull(),
                     F.struct("order_item_id", "product_category_name")))
        .getField("product_category_name").alias("primary_category"),
    )


def payment_summary(payments: DataFrame) -> DataFrame:
    """Type of the largest single payment (ties: lowest sequence) and the maximum instalment count."""
    return payments.groupBy("order_id").agg(
        F.min(F.struct((-F.col("payment_value")).alias("v"), F.col("payment_sequential").alias("s"),
                       F.col("payment_type").alias("t"))).getField("t").alias("payment_type_primary"),
        F.max("payment_installments").alias("installment_count"),
        F.count(F.lit(1)).alias("payments"),
    )


def zip_centroids(geo: DataFrame) -> DataFrame:
    """Mean coordinates per zip prefix as stored; repeated points and outliers count."""
    return geo.groupBy(F.col("geolocation_zip_code_prefix").alias("zip")).agg(
        F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"),
        F.count(F.lit(1)).alias("points"),
    )


def haversine_km(lat1, lng1, lat2, lng2) -> F.Column:
    """Great-circle distance with the inner term clipped to [0, 1]; 0 when a coordinate is missing."""
    dlat = F.radians(lat2 - lat1)
    dlng = F.radians(lng2 - lng1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlng / 2), 2)
    h = F.least(F.greatest(h, F.lit(0.0)), F.lit(1.0))
    d = F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(h))
    known = lat1.isNotNull() & lng1.isNotNull() & lat2.isNotNull() & lng2.isNotNull()
    return F.when(known, d).otherwise(F.lit(0.0))


def order_geography(orders: DataFrame, baskets: DataFrame, shoppers: DataFrame, merchants: DataFrame,
                    centroids: DataFrame) -> DataFrame:
    """Buyer and primary-seller zip, state and centroid for each order with lines."""
    buyers = shoppers.select(
        "customer_id", clean_zip("customer_zip_code_prefix").alias("customer_zip"),
        clean_state("customer_state").alias("customer_state"))
    sellers = merchants.select(
        F.col("seller_id").alias("primary_seller"), clean_zip("seller_zip_code_prefix").alias("seller_zip"),
        clean_state("seller_state").alias("seller_state"))
    # Cleaned zips are 5-digit texts, so only 5-digit centroids can match: at most 100,000 rows whatever
    # the data size. That bound makes the centroids safe to broadcast, and a zip holding a large share of
    # the orders is then joined where the orders are instead of in one shuffle partition.
    five_digit = centroids.where(F.col("zip").rlike(r"^[0-9]{5}$"))
    c_cent = F.broadcast(five_digit.select(F.col("zip").alias("customer_zip"), F.col("lat").alias("c_lat"),
                                           F.col("lng").alias("c_lng")))
    s_cent = F.broadcast(five_digit.select(F.col("zip").alias("seller_zip"), F.col("lat").alias("s_lat"),
                                           F.col("lng").alias("s_lng")))
    return (
        orders.select("order_id", "customer_id")
        .join(baskets.select("order_id", "primary_seller"), "order_id")
        .join(buyers, "customer_id", "left")
        .join(sellers, "primary_seller", "left")
        .join(c_cent, "customer_zip", "left")
        .join(s_cent, "seller_zip", "left")
    )


def geo_distance(geography: DataFrame) -> DataFrame:
    """Buyer-to-seller distance in km and whether both known states are equal."""
    same = (F.col("customer_state").isNotNull() & F.col("seller_state").isNotNull()
            & (F.col("customer_state") == F.col("seller_state")))
    return geography.select(
        "order_id",
        haversine_km(F.col("c_lat"), F.col("c_lng"), F.col("s_lat"), F.col("s_lng")).alias("geo_distance_km"),
        same.cast("double").alias("same_state"),
    )


def calendar_features(labelled: DataFrame) -> DataFrame:
    """Hour, weekday (Monday 0), month and weekend flag of the prediction clock, and approval lag."""
    dow = F.weekday("prediction_ts")
    lag = hours_between("approved_ts", "purchase_ts")
    return labelled.select(
        "order_id",
        F.hour("prediction_ts").cast("double").alias("purchase_hour"),
        dow.cast("double").alias("purchase_dow"),
        F.month("prediction_ts").cast("double").alias("purchase_month"),
        (dow >= 5).cast("double").alias("is_weekend"),
        F.when(lag.isNull(), F.lit(0.0)).otherwise(F.greatest(lag, F.lit(0.0))).alias("approval_lag_hours"),
    )


def handoff_clocks(labelled: DataFrame, baskets: DataFrame) -> DataFrame:
    """Handling time, days left at scan, handling share of the promise and the ship-limit miss flag."""
    handling = F.greatest(days_between("handoff_ts", "prediction_ts"), F.lit(-1.0))
    j = labelled.join(baskets.select("order_id", "ship_limit"), "order_id", "left")
    return j.select(
        "order_id",
        handling.alias("handling_days"),
        days_between("promise_ts", "handoff_ts").alias("remaining_to_promise_days"),
        F.when(F.abs("horizon_days") <= 1e-6, F.lit(0.0))
        .otherwise(handling / F.col("horizon_days")).alias("handling_frac_of_promise"),
        F.coalesce((F.col("handoff_ts") > F.col("ship_limit")).cast("double"), F.lit(0.0)).alias("limit_miss"),
    )
