"""Bike-share CSV inputs: headerless trip and station files with declared schemas.

Trips hold 11 fields (no quoting, empty fields kept) with times like `2013-08-29 9:05`;
stations hold 7 fields and gain an always-null `notes` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRIP_TIME_FORMAT = "yyyy-MM-dd H:m"

_TRIP_TEXT = T.StructType([T.StructField(n, T.StringType()) for n in (
    "trip_id", "duration", "start_date", "start_station", "start_terminal", "end_date",
    "end_station", "end_terminal", "bike_id", "subscription_type", "zip_code")])

STATION_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType()),
    T.StructField("dock_count", T.IntegerType()), T.StructField("landmark", T.StringType()),
    T.StructField("installation", T.StringType())])


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Trips from headerless CSV; dates become zone-less timestamps."""
    raw = spark.read.schema(_TRIP_TEXT).option("quote", "").option("header", "false").csv(path)

    def ts(c):
        return F.try_to_timestamp(F.col(c), F.lit(TRIP_TIME_FORMAT)).cast("timestamp_ntz")

    return raw.select(
        F.col("trip_id").try_cast("long").alias("trip_id"),
        F.col("duration").try_cast("int").alias("duration"), ts("start_date").alias("start_date"),
        "start_station", F.col("start_terminal").try_cast("long").alias("start_terminal"),
        ts("end_date").alias("end_date"), "end_station",
        F.col("end_terminal").try_cast("long").alias("end_terminal"),
        F.col("bike_id").try_cast("long").alias("bike_id"), "subscription_type", "zip_code")


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    """Stations from headerless CSV, plus the always-null `notes` column."""
    raw = spark.read.schema(STATION_SCHEMA).option("header", "false").csv(path)
    return raw.withColumn("notes", F.lit(None).cast("string"))


def trip_lines(trips: DataFrame) -> DataFrame:
    """Trips as headerless CSV text in the layout `read_trips` expects."""
    def txt(c):
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    def when_txt(c):
        return F.coalesce(F.date_format(c, TRIP_TIME_FORMAT), F.lit(""))

    return trips.select(F.concat_ws(",", txt("trip_id"), txt("duration"), when_txt("start_date"),
                                    txt("start_station"), txt("start_terminal"),
                                    when_txt("end_date"), txt("end_station"),
                                    txt("end_terminal"), txt("bike_id"),
                                    txt("subscription_type"), txt("zip_code")).alias("value"))
