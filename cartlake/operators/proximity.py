"""Geospatial radius join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, floor

from cartlake.functions.geo import distance_km, to_cartesian_km
from cartlake.operators.joins import salted_join

_GRID_CELL_COLUMNS = ("_x", "_y", "_z")


def join_within_radius(
    left: DataFrame,
    left_point_col: str,
    right: DataFrame,
    right_point_col: str,
    radius_km: float,
) -> DataFrame:
    """Join each left row to every right row within `radius_km`, adding their distance as `km`.

    Points are bucketed into a 3D grid with cells as wide as the radius, and compared only with
    points in the same or adjacent cells. A 3D grid needs no special handling at the poles or the
    antimeridian, and the salted join spreads dense cells over many tasks.
    """
    for name, coordinate in zip(
        _GRID_CELL_COLUMNS, to_cartesian_km(col(left_point_col)), strict=True
    ):
        left = left.withColumn(name, floor(coordinate / radius_km))
    for name, coordinate in zip(
        _GRID_CELL_COLUMNS, to_cartesian_km(col(right_point_col)), strict=True
    ):
        cell = floor(coordinate / radius_km)
        right = right.withColumn(name, explode(array(cell - 1, cell, cell + 1)))

    candidates = salted_join(left, right, _GRID_CELL_COLUMNS).drop(*_GRID_CELL_COLUMNS)
    with_distance = candidates.withColumn(
        "km", distance_km(col(left_point_col), col(right_point_col))
    )
    return with_distance.filter(col("km") <= radius_km)
