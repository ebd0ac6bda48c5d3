"""Predict at purchase time how long an order will take to arrive and whether it will be late.

Both models train on orders purchased and delivered before a cutoff date, and score orders purchased
on or after it. Scoring uses only information available at purchase time.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    sqrt,
    when,
)

from cartlake.functions.dates import days_between, seconds_between
from cartlake.functions.geo import distance_km
from cartlake.functions.numbers import zero_if_null
from cartlake.functions.orders import is_late
from cartlake.models.training import (
    DEFAULT_CUTOFF,
    base_rate_if_single_class,
    is_before,
)
from cartlake.operators.frames import filter_not_null
from cartlake.operators.joins import join_lookup
from cartlake.schemas import (
    DELIVERED_AT,
    SHIPPED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
)
from cartlake.sources.parquet import read_table
from cartlake.sources.scratch import materialize
from cartlake.tables.entities import (
    customer_profiles,
    delivered_orders,
    seller_profiles,
)
from cartlake.tables.places import add_coordinates, zip_coordinates

# Pseudo-count that smooths seller and state target encodings toward the global mean.
_PRIOR_ORDERS = 5
_REG_PARAM = 0.001
_MAX_PREDICTION_DAYS = 3650


def predict_late_delivery(
    spark: SparkSession, source_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each order's predicted probability of late delivery and its actual outcome."""
    orders = _build_order_features(spark, source_dir, cutoff)
    train_df = orders.filter("is_past").withColumn("label", is_late().cast("double"))
    test_df = orders.filter("is_new").withColumn("is_late", is_late())
    if (base_rate := base_rate_if_single_class(train_df)) is not None:
        scored = test_df.withColumn("prediction", lit(base_rate))
    else:
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=_REG_PARAM, tol=1e-3
        )
        scored = estimator.fit(train_df).transform(test_df)
    return scored.select(
        "order_id", "is_late", col("prediction").alias("late_probability")
    )


def predict_delivery_days(
    spark: SparkSession, source_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each order's predicted and actual delivery time in days.

    The label is log-transformed so the model fits typical orders rather than the long tail.
    Falls back to the promised delivery time if there is no training data.
    """
    orders = _build_order_features(spark, source_dir, cutoff)
    train_df = orders.filter("is_past").withColumn(
        "label", _log_days(col("actual_days"))
    )
    test_df = orders.filter("is_new")
    if train_df.isEmpty():
        scored = test_df.withColumn("prediction", _log_days(col("promised_days")))
    else:
        scored = (
            LinearRegression(regParam=_REG_PARAM, solver="normal")
            .fit(train_df)
            .transform(test_df)
        )
    days = least(greatest(expm1("prediction"), lit(0)), lit(_MAX_PREDICTION_DAYS))
    return scored.select("order_id", "actual_days", days.alias("predicted_days"))


def _build_order_features(
    spark: SparkSession, source_dir: str, cutoff: date
) -> DataFrame:
    """Build `features` for delivered orders with purchase, delivery and estimated delivery dates.

    `is_past` flags training rows and `is_new` flags rows to score. An order may be neither.
    """
    coordinates = zip_coordinates(spark, source_dir)
    customers = add_coordinates(
        customer_profiles(spark, source_dir), "customer", coordinates
    )
    valid_orders = filter_not_null(
        delivered_orders(spark, source_dir),
        PURCHASED_AT,
        DELIVERED_AT,
        ESTIMATED_DELIVERY_AT,
    )
    orders = materialize(
        join_lookup(valid_orders, customers, "customer_id").select(
            *("order_id", "customer_state", "customer_place", "delivery_delay_days"),
            (is_before(PURCHASED_AT, cutoff) & is_before(DELIVERED_AT, cutoff)).alias(
                "is_past"
            ),
            (~is_before(PURCHASED_AT, cutoff)).alias("is_new"),
            days_between(PURCHASED_AT, DELIVERED_AT).alias("actual_days"),
            days_between(PURCHASED_AT, ESTIMATED_DELIVERY_AT).alias("promised_days"),
            (seconds_between(PURCHASED_AT, SHIPPED_AT) / 86_400).alias("handling_days"),
        )
    )
    log_delay_ratio = _log_days(col("actual_days")) - _log_days(col("promised_days"))
    shipping_features = _build_shipping_features(spark, source_dir, orders, coordinates)
    state_encoded = _add_target_encoding(orders, "customer_state", log_delay_ratio)
    enriched = state_encoded.join(shipping_features, "order_id", "left")
    features = [
        _log_days(col("promised_days")),
        col("track_record"),
        col("slowest_seller"),
        col("farthest_km") / 1000,
        sqrt(col("farthest_km") / 1000),
        col("farthest_km").isNull(),
        log1p("n_sellers"),
        log1p("heaviest_g"),
    ]
    vector = array_to_vector(
        array([zero_if_null(feature.cast("double")) for feature in features])
    )
    outcome_cols = ("delivery_delay_days", "actual_days", "promised_days")
    return materialize(
        enriched.select(
            "order_id", "is_past", "is_new", *outcome_cols, vector.alias("features")
        )
    )


def _build_shipping_features(
    spark: SparkSession, source_dir: str, orders: DataFrame, coordinates: DataFrame
) -> DataFrame:
    """Aggregate worst-case shipment features per order, as the last shipment determines arrival."""
    products = read_table(spark, source_dir, "products").filter(
        col("product_weight_g") > 0
    )
    weights = products.groupBy("product_id").agg(
        F.max("product_weight_g").alias("grams")
    )
    items = join_lookup(
        read_table(spark, source_dir, "order_items"), weights, "product_id"
    )
    shipment_weights = items.groupBy("order_id", "seller_id").agg(
        F.max("grams").alias("grams")
    )
    sellers = add_coordinates(seller_profiles(spark, source_dir), "seller", coordinates)
    enriched = join_lookup(
        join_lookup(shipment_weights, sellers, "seller_id"), orders, "order_id", "inner"
    )
    km = distance_km(col("seller_place"), col("customer_place")).alias("km")
    shipments = materialize(
        enriched.select(*shipment_weights.columns, "is_past", "handling_days", km)
    )
    return (
        _add_target_encoding(shipments, "seller_id", _log_days(col("handling_days")))
        .groupBy("order_id")
        .agg(
            F.max("track_record").alias("slowest_seller"),
            F.max("km").alias("farthest_km"),
            count("*").alias("n_sellers"),
            F.max("grams").alias("heaviest_g"),
        )
    )


def _add_target_encoding(df: DataFrame, key: str, target: Column) -> DataFrame:
    """Add `track_record`: the key's smoothed training target mean minus the global training mean.

    Training rows use leave-one-out encoding to prevent target leakage.
    """
    train_target = when(col("is_past"), target)
    residual = train_target - (df.agg(avg(train_target)).first()[0] or 0.0)
    key_stats = df.groupBy(key).agg(
        F.sum(residual).alias("excess"), count(residual).alias("n_past")
    )
    n_other_rows = col("n_past") - residual.isNotNull().cast("int")
    encoding = (col("excess") - zero_if_null(residual)) / (n_other_rows + _PRIOR_ORDERS)
    return join_lookup(df, key_stats, key).select(
        *df.columns, zero_if_null(encoding).alias("track_record")
    )


def _log_days(days: Column) -> Column:
    """Apply log1p to a duration, clamping negative values from out-of-order dates to zero."""
    return log1p(when(days < 0, 0).otherwise(days))
