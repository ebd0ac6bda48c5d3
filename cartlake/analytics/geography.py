"""Geospatial reports: freight by distance, seller coverage and warehouse placement."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    col,
    count,
    desc,
    floor,
    lit,
    zip_with,
)

from cartlake.functions.numbers import fraction_where, zero_if_null
from cartlake.functions.orders import is_late
from cartlake.operators.joins import join_lookup
from cartlake.operators.proximity import join_within_radius
from cartlake.schemas import COUNT, DOUBLE, INT, columns
from cartlake.session import create_small_df
from cartlake.sources.parquet import read_table
from cartlake.sources.scratch import materialize
from cartlake.tables.entities import seller_profiles
from cartlake.tables.places import delivered_shipments, zip_coordinates

Site = tuple[float, float]


def freight_by_distance(
    spark: SparkSession, source_dir: str, band_km: int = 250
) -> DataFrame:
    """Compute mean freight and late share per distance band; unknown distances get a null band."""
    band = (floor(col("km") / band_km) * band_km).cast("int")
    return (
        delivered_shipments(spark, source_dir)
        .groupBy(band.alias("band_km"))
        .agg(
            count("*").alias("n_units"),
            avg("km").alias("mean_km"),
            avg(col("freight_value").cast("double")).alias("mean_freight"),
            fraction_where(is_late()).alias("late_share"),
        )
    )


def seller_coverage_by_zip(
    spark: SparkSession, source_dir: str, radius_km: float = 50.0
) -> DataFrame:
    """Count sellers within `radius_km` of each customer zip prefix, with the nearest's distance.

    Sellers are pre-aggregated by location, so the join cost depends only on the number of prefixes.
    """
    coordinates = zip_coordinates(spark, source_dir)
    customer_locations = _customer_locations(spark, source_dir, coordinates)
    seller_locations = (
        seller_profiles(spark, source_dir)
        .groupBy(col("seller_zip_code_prefix").alias("zip_prefix"))
        .count()
        .join(coordinates, "zip_prefix")
        .groupBy(col("place").alias("seller_place"))
        .agg(F.sum("count").alias("n_sellers"))
    )
    coverage = (
        join_within_radius(
            customer_locations.select("place").distinct(),
            "place",
            seller_locations,
            "seller_place",
            radius_km,
        )
        .groupBy("place")
        .agg(F.sum("n_sellers").alias("n_sellers"), F.min("km").alias("nearest_km"))
    )
    return join_lookup(customer_locations, coverage, "place").select(
        "zip_prefix", zero_if_null("n_sellers").alias("n_sellers"), "nearest_km"
    )


def warehouse_locations(
    spark: SparkSession, source_dir: str, n_sites: int = 8, iterations: int = 10
) -> DataFrame:
    """Select warehouse sites using k-means over zip prefixes, weighted by customer record count.

    Centroids are initialized at the prefixes with the most customers, so no random seed is needed.
    Each iteration runs one aggregation and collects only the `n_sites` updated centroids.
    """
    points = _customer_locations(spark, source_dir, zip_coordinates(spark, source_dir))
    initial_points = points.orderBy(desc("n_customers"), "zip_prefix").take(n_sites)
    sites = {
        site_no: tuple(point.place)
        for site_no, point in enumerate(initial_points, start=1)
    }
    weight = col("n_customers")
    centroid = [
        F.sum(col("place")[axis] * weight) / F.sum(weight) for axis in ("lat", "lng")
    ]

    customer_counts = {}
    for _ in range(iterations if sites else 0):
        clusters = (
            points.groupBy(_nearest_site(sites)).agg(F.sum(weight), *centroid).collect()
        )
        customer_counts = {
            site_no: n_customers for site_no, n_customers, _, _ in clusters
        }
        sites |= {site_no: (lat, lng) for site_no, _, lat, lng in clusters}
    return create_small_df(
        spark,
        [
            (site_no, *site, customer_counts.get(site_no, 0))
            for site_no, site in sites.items()
        ],
        columns(site_no=INT, lat=DOUBLE, lng=DOUBLE, n_customers=COUNT),
    )


def _nearest_site(sites: dict[int, Site]) -> Column:
    """Return the number of the site nearest `place` in squared degrees; ties go to the lowest."""
    lats, lngs = (lit(list(axis)) for axis in zip(*sites.values(), strict=True))
    point = col("place")
    squared_distances = zip_with(
        lats, lngs, lambda lat, lng: (point.lat - lat) ** 2 + (point.lng - lng) ** 2
    )
    return array_position(squared_distances, array_min(squared_distances))


def _customer_locations(
    spark: SparkSession, source_dir: str, coordinates: DataFrame
) -> DataFrame:
    """Count customer records per zip prefix, keeping only prefixes with known coordinates."""
    return materialize(
        read_table(spark, source_dir, "customers")
        .groupBy(col("customer_zip_code_prefix").alias("zip_prefix"))
        .agg(count("*").alias("n_customers"))
        .join(coordinates, "zip_prefix")
    )
