"""Estimate the freight tariff from historical charges with linear regression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    isnotnull,
    sqrt,
    var_pop,
    when,
)

from cartlake.operators.joins import join_lookup
from cartlake.tables.places import delivered_shipments
from cartlake.tables.silver import silver_products_translated

# Weight and distance are treated as collinear when their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12


def freight_cost_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a base fee and rates per kilogram and per 100 km to the delivered units."""
    products = silver_products_translated(spark, source_dir).filter(
        col("product_weight_g") > 0
    )
    shipments = delivered_shipments(spark, source_dir).filter(col("freight_value") > 0)
    units = join_lookup(
        shipments.filter(isnotnull("km")), products, "product_id", "inner"
    )
    return fit_tariff(
        units.select(
            (col("product_weight_g").cast("double") / 1000).alias("kg"),
            (col("km") / 100).alias("hundred_km"),
            col("freight_value").cast("double").alias("cost"),
        )
    )


def fit_tariff(units: DataFrame) -> DataFrame:
    """Fit an OLS regression of `cost` on `kg` and `hundred_km` in one pass, using covariances.

    If either predictor is constant or the two are collinear, there is no unique solution and all
    columns except `n_units` are null.
    """
    weight = col("kg")
    distance = col("hundred_km")
    cost = col("cost")
    var_weight = var_pop(weight)
    var_distance = var_pop(distance)
    cov_weight_distance = covar_pop(weight, distance)
    cov_weight_cost = covar_pop(weight, cost)
    cov_distance_cost = covar_pop(distance, cost)

    determinant = var_weight * var_distance - cov_weight_distance**2
    both_vary = (F.min(weight) < F.max(weight)) & (F.min(distance) < F.max(distance))
    is_full_rank = determinant > _COLLINEARITY_TOLERANCE * var_weight * var_distance
    divisor = when(both_vary & is_full_rank, determinant)
    per_kg = (
        cov_weight_cost * var_distance - cov_distance_cost * cov_weight_distance
    ) / divisor
    per_100_km = (
        cov_distance_cost * var_weight - cov_weight_cost * cov_weight_distance
    ) / divisor
    residual_variance = (
        var_pop(cost) - per_kg * cov_weight_cost - per_100_km * cov_distance_cost
    )
    return units.agg(
        count("*").alias("n_units"),
        (avg(cost) - per_kg * avg(weight) - per_100_km * avg(distance)).alias(
            "base_fee"
        ),
        per_kg.alias("per_kg"),
        per_100_km.alias("per_100_km"),
        sqrt(F.abs(residual_variance)).alias("rmse"),
    )
