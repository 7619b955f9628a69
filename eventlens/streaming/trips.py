"""The trip table: one row per ride from its START, its END and its fare, kept current by a stream.

The three parts of a ride arrive in any order, and a fare can be corrected later. Each batch adds what
it knows about a ride, and the stored table merges such partial rows: the first delivery of an event
and the last fare win. Nothing has to wait for a partner in memory, so the job holds no join state.
Pairs of rides and fares, and rides or fares without a partner, are read from the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import geo
from eventlens.functions.timefn import duration_minutes
from eventlens.sources.rides import FARE_SCHEMA, RIDE_SCHEMA
from eventlens.streaming.io import run_available, stream_parquet, table_path
from eventlens.streaming.state import MergedTable, last_batch

EVENT = ("struct<arrival_time: timestamp, taxi_id: long, driver_id: long, start_time: timestamp, "
         "end_time: timestamp, passenger_cnt: short, start_lon: float, start_lat: float, "
         "end_lon: float, end_lat: float>")
FARE = ("struct<arrival_time: timestamp, taxi_id: long, driver_id: long, start_time: timestamp, "
        "payment_type: string, tip: float, tolls: float, total_fare: float>")
PARTS = f"ride_id long, start {EVENT}, end {EVENT}, fare {FARE}"


def ride_parts(rides: DataFrame) -> DataFrame:
    """What ride events tell about their rides."""
    event = F.struct("arrival_time", "taxi_id", "driver_id", "start_time", "end_time", "passenger_cnt",
                     "start_lon", "start_lat", "end_lon", "end_lat")
    return rides.select("ride_id", F.when(F.col("is_start"), event).alias("start"),
                        F.when(~F.col("is_start"), event).alias("end"), F.lit(None).cast(FARE).alias("fare"))


def fare_parts(fares: DataFrame) -> DataFrame:
    """What fares tell about their rides."""
    none = F.lit(None).cast(EVENT)
    return fares.select("ride_id", none.alias("start"), none.alias("end"), F.struct(
        "arrival_time", "taxi_id", "driver_id", "start_time", "payment_type", "tip", "tolls",
        "total_fare").alias("fare"))


def merge_parts(parts: DataFrame) -> DataFrame:
    """One row per ride: the earliest START and END, and the latest fare."""
    return parts.groupBy("ride_id").agg(F.min("start").alias("start"), F.min("end").alias("end"),
                                        F.max("fare").alias("fare"))


def _table(spark: SparkSession, work: str) -> MergedTable:
    return MergedTable(spark, f"{work}/trips", PARTS, merge_parts)


def stored_parts(spark: SparkSession, work: str) -> DataFrame:
    """The merged parts of every ride, as a stopped run has left them."""
    return _table(spark, work).read(last_batch(spark, f"{work}/checkpoint") + 1)


def run_trip_table(spark: SparkSession, folder: str, work: str, max_files: int | None = None
                   ) -> DataFrame:
    """Merge all ride and fare files not read before into the table, and return it."""
    table = _table(spark, work)

    def source() -> DataFrame:
        read = lambda name, schema: stream_parquet(spark, table_path(folder, name), schema, max_files)
        return ride_parts(read("taxi_rides", RIDE_SCHEMA)).unionByName(
            fare_parts(read("taxi_fares", FARE_SCHEMA)))

    run_available(source, f"{work}/checkpoint", table.write_batch)
    return stored_parts(spark, work)


def trips(parts: DataFrame) -> DataFrame:
    """The trip table: `has_start`, `has_end` and `has_fare` tell which parts of a ride have arrived.
    Taxi, driver, start and passengers come from the START, else the END; all but the passengers come
    from the fare if there is neither. What only an END or a fare tells is null without it."""
    known = lambda c, *sources: F.coalesce(*[F.when(F.col(s).isNotNull(), F.struct(F.col(f"{s}.{c}")))
                                             for s in sources])[c].alias(c)
    out = parts.select(
        "ride_id", *[F.col(p).isNotNull().alias(f"has_{p}") for p in ("start", "end", "fare")],
        *[known(c, "start", "end", "fare") for c in ("taxi_id", "driver_id", "start_time")],
        "end.end_time", known("passenger_cnt", "start", "end"),
        geo.planar_km("end.start_lon", "end.start_lat", "end.end_lon", "end.end_lat").alias("km"),
        *[f"fare.{c}" for c in ("payment_type", "tip", "tolls", "total_fare")])
    return out.select("ride_id", "has_start", "has_end", "has_fare", "taxi_id", "driver_id", "start_time",
                      "end_time", duration_minutes("start_time", "end_time").alias("minutes"), "km",
                      "passenger_cnt", "payment_type", "tip", "tolls", "total_fare")


def rides_with_fares(parts: DataFrame) -> DataFrame:
    """Pairs of a ride's START and its fare."""
    return parts.filter("start is not null and fare is not null").select(
        "ride_id", "start.taxi_id", "start.driver_id", "start.start_time", "start.passenger_cnt",
        "fare.payment_type", "fare.tip", "fare.tolls", "fare.total_fare")


def pending_rows(parts: DataFrame) -> DataFrame:
    """STARTs without a fare and fares without a START, by `side`."""
    alone = parts.filter("(start is null) != (fare is null)")
    value = lambda c: F.coalesce(f"start.{c}", f"fare.{c}").alias(c)
    return alone.select(F.when(F.col("fare").isNull(), "ride").otherwise("fare").alias("side"),
                        "ride_id", *[value(c) for c in ("start_time", "taxi_id", "driver_id")])
