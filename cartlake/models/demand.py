"""Forecast weekly units sold per category."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    floor,
    get,
    greatest,
    lit,
    posexplode,
    struct,
    when,
)

from cartlake.functions.dates import day_of
from cartlake.functions.numbers import zero_if_null
from cartlake.operators.joins import join_lookup
from cartlake.schemas import PURCHASED_AT
from cartlake.sources.parquet import read_table
from cartlake.sources.scratch import materialize
from cartlake.tables.entities import orders_current, product_categories

DEFAULT_FIRST_MONDAY = date(2022, 1, 3)
_WEEKS_PER_YEAR = 52
# Added to the seasonal index's numerator and denominator to shrink low-volume weeks toward 1.
_PRIOR_UNITS = 100
# Sales volume at which a category's own trend and the marketplace trend are weighted equally.
_CREDIBLE_UNITS = 2_000


def forecast_category_demand(
    spark: SparkSession,
    source_dir: str,
    first_monday: date = DEFAULT_FIRST_MONDAY,
    history_weeks: int = 96,
    horizon_weeks: int = 8,
) -> DataFrame:
    """Return forecast and actual units sold per category for each week of the forecast horizon.

    The forecast is a linear trend times a seasonal index. The lower a category's volume, the more
    its trend is shrunk toward the marketplace trend. The index is always marketplace-wide: the
    ratio of sales to trend in the same week a year earlier, which captures annual sales events.
    """
    items = read_table(spark, source_dir, "order_items")
    sales = join_lookup(items, orders_current(spark, source_dir), "order_id", "inner")
    week = col("week")
    weekly_sales = materialize(
        join_lookup(sales, product_categories(spark, source_dir), "product_id", "inner")
        .withColumn(
            "week", floor(datediff(day_of(PURCHASED_AT), lit(first_monday)) / 7)
        )
        .filter(week.between(0, history_weeks + horizon_weeks - 1))
        .groupBy("category", "week")
        .agg(count("*").alias("units"))
    )
    history = weekly_sales.filter(week < history_weeks)
    forecast_weeks = range(history_weeks, history_weeks + horizon_weeks)

    normalized_trend = array(
        [_trend_at(target, history_weeks) / F.sum("units") for target in forecast_weeks]
    )
    seasonal_indices = array(
        [_seasonal_index_at(target, history_weeks) for target in forecast_weeks]
    )
    market = history.agg(
        struct(normalized_trend.alias("per_unit"), seasonal_indices.alias("seasons"))
    ).scalar()

    units = col("past_units")
    category_weight = units / (units + _CREDIBLE_UNITS)
    trend = units * (
        category_weight * col("own")
        + (1 - category_weight) * get(market["per_unit"], "step")
    )
    forecasts = (
        history.groupBy("category")
        .agg(F.sum("units").alias("past_units"), normalized_trend.alias("per_unit"))
        .select("category", units, posexplode("per_unit").alias("step", "own"))
        .withColumn("week", col("step") + history_weeks)
        .withColumn("forecast_units", trend * get(market["seasons"], "step"))
    )
    return forecasts.join(weekly_sales, ["category", "week"], "left").select(
        "category",
        date_add(lit(first_monday), week * 7).alias("week_start"),
        zero_if_null("units").alias("actual_units"),
        "forecast_units",
    )


def _trend_at(week: int, n_weeks: int) -> Column:
    """Return an aggregate expression for the least-squares trend of weekly units at `week`.

    It uses only sums of units, so missing weeks count as 0 without gap filling.
    """
    mean_week = (n_weeks - 1) / 2
    sum_squares = (
        sum((past_week - mean_week) ** 2 for past_week in range(n_weeks)) or 1.0
    )
    slope = F.sum((col("week") - mean_week) * col("units")) / sum_squares
    return greatest(F.sum("units") / n_weeks + slope * (week - mean_week), lit(0.0))


def _seasonal_index_at(week: int, n_weeks: int) -> Column:
    """Return an aggregate expression for the smoothed sales-to-trend ratio a year before `week`.

    The ratio is 1 if that week is outside the history window.
    """
    prior_year_week = week - _WEEKS_PER_YEAR
    trend = _trend_at(prior_year_week, n_weeks)
    units_sold = zero_if_null(F.sum(when(col("week") == prior_year_week, col("units"))))
    return (
        (units_sold if 0 <= prior_year_week < n_weeks else trend) + _PRIOR_UNITS
    ) / (trend + _PRIOR_UNITS)
