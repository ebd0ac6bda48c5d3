"""Coordinates of zip prefixes, customers and sellers, and shipping distance per unit sold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from cartlake.functions.geo import distance_km
from cartlake.operators.frames import filter_not_null
from cartlake.operators.joins import join_lookup
from cartlake.operators.quantiles import exact_median
from cartlake.sources.parquet import read_table
from cartlake.sources.scratch import scratch_table
from cartlake.tables.entities import (
    customer_profiles,
    delivered_orders,
    seller_profiles,
)


def zip_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the median latitude and longitude of each zip prefix's distinct points.

    Unlike the mean, the median is robust to outliers such as points at (0, 0) or flipped signs.
    """
    points = read_table(spark, source_dir, "geolocation").select(
        col("geolocation_zip_code_prefix").alias("zip_prefix"),
        col("geolocation_lat").alias("lat"),
        col("geolocation_lng").alias("lng"),
    )
    is_valid_point = col("lat").between(-90, 90) & col("lng").between(-180, 180)
    distinct_points = (
        filter_not_null(points, "zip_prefix").filter(is_valid_point).distinct()
    )

    axes = ["lat", "lng"]
    coordinates = distinct_points.unpivot("zip_prefix", axes, "axis", "degrees")
    median = col("median").cast("double")
    return (
        exact_median(coordinates, ["zip_prefix", "axis"], "degrees", repeats=False)
        .groupBy("zip_prefix", col("n").alias("n_points"))
        .agg(*(F.max(when(col("axis") == axis, median)).alias(axis) for axis in axes))
    )


def zip_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Materialize a lookup from `zip_prefix` to `place` (lat, lng) for reuse across joins."""
    locations = zip_locations(spark, source_dir)
    return scratch_table(
        locations.select("zip_prefix", struct("lat", "lng").alias("place"))
    )


def add_coordinates(
    profiles: DataFrame, entity: str, zip_lookup: DataFrame
) -> DataFrame:
    """Add `customer_place` or `seller_place` to `profiles`; null if the zip prefix is unknown."""
    zip_col = f"{entity}_zip_code_prefix"
    return join_lookup(profiles, zip_lookup.toDF(zip_col, f"{entity}_place"), zip_col)


def delivered_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the items of delivered orders, with the seller-to-customer distance in `km`."""
    zip_lookup = zip_coordinates(spark, source_dir)
    customers = add_coordinates(
        customer_profiles(spark, source_dir), "customer", zip_lookup
    )
    sellers = add_coordinates(seller_profiles(spark, source_dir), "seller", zip_lookup)
    orders = join_lookup(delivered_orders(spark, source_dir), customers, "customer_id")
    items = join_lookup(
        read_table(spark, source_dir, "order_items"), orders, "order_id", "inner"
    )
    distance = distance_km(col("seller_place"), col("customer_place"))
    return join_lookup(items, sellers, "seller_id").withColumn("km", distance)
