"""SQL functions and views for taxi queries written as SQL text.

The functions are SQL-bodied temporary functions, so they compile into the same native
expressions as the DataFrame helpers in `geo` and `timefn`; no Python worker is involved.
The views expose ride and fare rows with an `event_time` column (raw start and end times of
rides are hidden, as in the event model) and work over batch tables and watermarked streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import geo

_BOX = (f"coalesce(NOT isnan(lon) AND NOT isnan(lat) AND lon BETWEEN {geo.LON_WEST} AND "
        f"{geo.LON_EAST} AND lat BETWEEN {geo.LAT_SOUTH} AND {geo.LAT_NORTH}, false)")
_CELL = (f"CASE WHEN isnan(lon) OR isnan(lat) THEN NULL ELSE "
         f"CAST(floor(({geo.GRID_LON_ORIGIN} - abs(lon)) / {geo.CELL_WIDTH}) + "
         f"{geo.CELLS_PER_ROW} * floor(({geo.GRID_LAT_ORIGIN} - lat) / {geo.CELL_HEIGHT}) AS INT) END")

SQL_FUNCTIONS = {
    "in_city_box": ("lon DOUBLE, lat DOUBLE", "BOOLEAN", _BOX),
    "cell_of": ("lon DOUBLE, lat DOUBLE", "INT", _CELL),
    "cell_centre_lon": ("cell INT", "FLOAT",
                        f"CAST(-({geo.GRID_LON_ORIGIN} - ((cell % {geo.CELLS_PER_ROW}) + 0.5D) "
                        f"* {geo.CELL_WIDTH}D) AS FLOAT)"),
    "cell_centre_lat": ("cell INT", "FLOAT",
                        f"CAST({geo.GRID_LAT_ORIGIN}D - ((cell div {geo.CELLS_PER_ROW}) + 0.5D) "
                        f"* {geo.CELL_HEIGHT}D AS FLOAT)"),
    "duration_ms": ("start_ts TIMESTAMP, end_ts TIMESTAMP", "BIGINT",
                    "unix_millis(end_ts) - unix_millis(start_ts)"),
    "duration_minutes": ("start_ts TIMESTAMP, end_ts TIMESTAMP", "DOUBLE",
                         "(unix_millis(end_ts) - unix_millis(start_ts)) / 60000.0D"),
}


def register_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) the temporary SQL functions; returns their names."""
    for name, (params, returns, body) in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) "
                  f"RETURNS {returns} RETURN {body}")
    return list(SQL_FUNCTIONS)


def ride_view(rides: DataFrame, lateness: str | None = None) -> DataFrame:
    out = rides.select("ride_id", "taxi_id", "driver_id", "is_start", "start_lon", "start_lat",
                       "end_lon", "end_lat", "passenger_cnt", "arrival_time",
                       F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time"))
                       .alias("event_time"))
    return out.withWatermark("event_time", lateness) if lateness else out


def fare_view(fares: DataFrame, lateness: str | None = None) -> DataFrame:
    out = fares.select("ride_id", "taxi_id", "driver_id", "payment_type", "tip", "tolls",
                       "total_fare", "arrival_time", F.col("start_time").alias("event_time"))
    return out.withWatermark("event_time", lateness) if lateness else out


def register_views(rides: DataFrame, fares: DataFrame | None = None,
                   lateness: str | None = None) -> None:
    """Temporary views `rides` and `fares` with an `event_time` column (watermarked when a
    lateness is given, for streams), plus the SQL functions."""
    register_functions(rides.sparkSession)
    ride_view(rides, lateness).createOrReplaceTempView("rides")
    if fares is not None:
        fare_view(fares, lateness).createOrReplaceTempView("fares")
