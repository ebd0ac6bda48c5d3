"""Monetary aggregates and rounding that are deterministic regardless of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    lit,
    nullif,
    try_divide,
    when,
)

from cartlake.schemas import TOTAL


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_money(amount: Column | str) -> Column:
    """Aggregate non-null amounts into an exact sum, or 0 if there are none."""
    return zero_if_null(F.sum(amount)).cast(TOTAL)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def fraction_where(condition: Column) -> Column:
    """Aggregate to the fraction of rows where `condition` is true, ignoring null conditions."""
    return avg(condition.cast("int"))


def rounded_ratio(total: Column, count: Column) -> Column:
    """Round `total / count` to 2 decimals, half away from zero. Return null if `count` is 0.

    `total` must have at most 2 decimals. Uses integer division on hundredths to avoid double
    rounding: a double or decimal quotient is already rounded and may have crossed the midpoint.
    """
    hundredths = (total.cast("decimal(28,2)") * 100).cast("decimal(30,0)")
    rounded_abs = call_function(
        "div", F.abs(hundredths) * 2 + count, nullif(count * 2, lit(0))
    )
    return when(hundredths < 0, -rounded_abs).otherwise(rounded_abs) / 100


def rounded_score(mean: Column) -> Column:
    """Round a mean of doubles to 2 decimals, half away from zero.

    The first rounding removes floating-point summation error, which depends on row order
    and would otherwise make ties such as 4.125 round non-deterministically.
    """
    return F.round(F.round(mean.cast("double"), 10), 2)
