"""Taxi ride events and fares: typed schemas, event-time helpers and de-duplication.

A ride produces two events: START (event time `start_time`, point = start point) and END
(event time `end_time`, point = end point). A START carries the 1970-01-01 sentinel as its
`end_time`. The feed redelivers events, so most jobs first reduce to one row per event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RIDE_SCHEMA = T.StructType([
    T.StructField("ride_id", T.LongType()),
    T.StructField("is_start", T.BooleanType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("start_lon", T.FloatType()),
    T.StructField("start_lat", T.FloatType()),
    T.StructField("end_lon", T.FloatType()),
    T.StructField("end_lat", T.FloatType()),
    T.StructField("passenger_cnt", T.ShortType()),
    T.StructField("taxi_id", T.LongType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("arrival_time", T.TimestampType()),
])
RIDE_COLUMNS = [f.name for f in RIDE_SCHEMA.fields]

FARE_SCHEMA = T.StructType([
    T.StructField("ride_id", T.LongType()),
    T.StructField("taxi_id", T.LongType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("tip", T.FloatType()),
    T.StructField("tolls", T.FloatType()),
    T.StructField("total_fare", T.FloatType()),
    T.StructField("arrival_time", T.TimestampType()),
])
FARE_COLUMNS = [f.name for f in FARE_SCHEMA.fields]


def event_time() -> Column:
    """Event time of a ride event: start_time for START, end_time for END."""
    return F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time"))


def event_lon() -> Column:
    return F.when(F.col("is_start"), F.col("start_lon")).otherwise(F.col("end_lon"))


def event_lat() -> Column:
    return F.when(F.col("is_start"), F.col("start_lat")).otherwise(F.col("end_lat"))


def with_event_position(rides: DataFrame) -> DataFrame:
    """Add event_time, lon and lat: the start values for START, the end values for END.
    Columns whose inputs are not selected are left out."""
    out = rides
    if {"start_time", "end_time"} <= set(rides.columns):
        out = out.withColumn("event_time", event_time())
    return out.withColumn("lon", event_lon()).withColumn("lat", event_lat())


def conform_rides(df: DataFrame) -> DataFrame:
    """Select the ride columns in their declared types (a cheap projection when they already match)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RIDE_SCHEMA.fields
                       if f.name in df.columns])


def _first_delivery(cols: list[str]) -> list:
    """Per-column values of the earliest delivery. `min_by` on fixed-width columns keeps the
    aggregation hash-based with map-side combining (a struct minimum would need a sort)."""
    return [F.min_by(F.col(c), F.col("arrival_time")).alias(c) for c in cols] + \
        [F.min("arrival_time").alias("arrival_time")]


def distinct_events(rides: DataFrame) -> DataFrame:
    """One row per event (ride_id, is_start): the values of its earliest delivery.

    Deliveries of one event agree in every column but arrival_time. The reduction is a hash
    aggregate with map-side combining, so a heavily repeated event is collapsed before the shuffle.
    """
    others = [c for c in rides.columns if c not in ("ride_id", "is_start", "arrival_time")]
    return rides.groupBy("ride_id", "is_start").agg(*_first_delivery(others))


def distinct_kind(rides: DataFrame, is_start: bool) -> DataFrame:
    """START (or END) events only, one per ride_id (the earliest delivery). Grouping by ride_id
    alone leaves the result hash-partitioned by ride_id, so a following join on ride_id needs no
    further shuffle."""
    kind = rides.filter(F.col("is_start") == F.lit(is_start))
    others = [c for c in rides.columns if c not in ("ride_id", "is_start", "arrival_time")]
    agg = kind.groupBy("ride_id").agg(*_first_delivery(others))
    return agg.select("ride_id", F.lit(is_start).alias("is_start"), *others, "arrival_time")


def latest_fares(fares: DataFrame) -> DataFrame:
    """One fare per ride_id: the row with the latest arrival_time (a later fare replaces an
    earlier one). Rows equal in ride_id and arrival_time are identical, so the pick is exact."""
    others = [c for c in fares.columns if c not in ("ride_id", "arrival_time")]
    last = F.max(F.struct(F.col("arrival_time"), *[F.col(c) for c in others])).alias("_last")
    return (fares.groupBy("ride_id").agg(last)
                 .select("ride_id", *[F.col(f"_last.{c}").alias(c) for c in others],
                         F.col("_last.arrival_time").alias("arrival_time")))
