"""Jobs written as Spark SQL text over the registered ride and fare views and SQL functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.functions.sql import register_views
from eventlens.session import read_table

# Sliding 15-minute counts every 5 minutes per (cell, START/END) over events inside the city box,
# each event as first delivered, kept above 20, reported at the cell centre.
POPULAR_PLACES_QUERY = """
SELECT cell_centre_lon(cell) AS lon, cell_centre_lat(cell) AS lat,
       w.start AS window_start, w.end AS window_end, is_start, cnt
FROM (
  SELECT cell_of(CASE WHEN is_start THEN start_lon ELSE end_lon END,
                 CASE WHEN is_start THEN start_lat ELSE end_lat END) AS cell,
         is_start, window(event_time, '15 minutes', '5 minutes') AS w, count(*) AS cnt
  FROM (SELECT ride_id, is_start, first.*
        FROM (SELECT ride_id, is_start, min_by(
                struct(event_time, start_lon, start_lat, end_lon, end_lat), arrival_time) AS first
              FROM rides GROUP BY ride_id, is_start))
  WHERE in_city_box(start_lon, start_lat) AND in_city_box(end_lon, end_lat)
  GROUP BY 1, 2, 3
) WHERE cnt > {threshold}
"""

# Every ride event with its event time, box flag, grid cell and, for STARTs, the total of
# the ride's latest fare.
RIDE_OVERVIEW_QUERY = """
SELECT r.ride_id, r.is_start, r.event_time,
       in_city_box(CASE WHEN r.is_start THEN r.start_lon ELSE r.end_lon END,
                   CASE WHEN r.is_start THEN r.start_lat ELSE r.end_lat END) AS in_box,
       cell_of(CASE WHEN r.is_start THEN r.start_lon ELSE r.end_lon END,
               CASE WHEN r.is_start THEN r.start_lat ELSE r.end_lat END) AS cell_id,
       f.total_fare
FROM rides r LEFT JOIN (SELECT ride_id, max_by(total_fare, arrival_time) AS total_fare
                        FROM fares GROUP BY ride_id) f
  ON r.ride_id = f.ride_id AND r.is_start
"""


def popular_places_sql(spark: SparkSession, threshold: int = 20) -> DataFrame:
    """Run the popular-places SQL over the registered `rides` view."""
    return spark.sql(POPULAR_PLACES_QUERY.format(threshold=int(threshold)))


def popular_places_sql_job(spark: SparkSession, folder: str) -> DataFrame:
    register_views(read_table(spark, folder, "taxi_rides"))
    return popular_places_sql(spark)


def taxi_sql_views_job(spark: SparkSession, folder: str) -> DataFrame:
    """Register the `rides` and `fares` views and the SQL functions, then query through them."""
    register_views(read_table(spark, folder, "taxi_rides"), read_table(spark, folder, "taxi_fares"))
    return spark.sql(RIDE_OVERVIEW_QUERY)
