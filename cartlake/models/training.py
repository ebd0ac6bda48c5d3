"""Shared utilities for model training."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, count_if, lit, stddev_pop

from cartlake.functions.dates import day_of

# Models are trained on data before this date and applied to data on or after it.
DEFAULT_CUTOFF = date(2023, 7, 1)
SEED = 7

# A standard deviation below this is treated as floating-point noise in a constant column.
_ZERO_VARIANCE_TOLERANCE = 1e-12


def is_before(timestamp: Column | str, cutoff: date) -> Column:
    """Return whether the timestamp is before the start of the `cutoff` date."""
    return day_of(timestamp) < lit(cutoff)


def base_rate_if_single_class(examples: DataFrame) -> float | None:
    """Return the smoothed rate of `label` 1 if either class is missing, otherwise None.

    A classifier cannot be fitted without both classes, so the base rate is the only prediction.
    """
    n, n_positive = examples.agg(count("*"), count_if(col("label") == 1)).first()
    return (n_positive + 1) / (n + 2) if n_positive in (0, n) else None


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale `columns` to mean 0 and variance 1. Constant columns become 0; nulls are preserved."""
    stats = df.select([array(avg(name), stddev_pop(name)) for name in columns]).first()
    scaled = {}
    for name, (mean, stddev) in zip(columns, stats, strict=True):
        has_variance = stddev is not None and stddev > _ZERO_VARIANCE_TOLERANCE
        scaled[name] = (col(name) - mean) / stddev if has_variance else col(name) * 0.0
    return df.withColumns(scaled)
