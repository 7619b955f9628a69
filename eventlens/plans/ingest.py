"""Ingest and interchange of ride and fare events: validation with quarantine, collapsing of
redeliveries, text records in the layouts the readers expect, decoding of byte messages and
conversion of raw whole-trip and raw fare records.

All functions are `DataFrame -> DataFrame` and work per row or per key, so the same function
serves a batch table and each micro-batch of a stream (see `eventlens.streaming.jobs`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.plans.fares import fare_records
from eventlens.session import read_table, scratch_path
from eventlens.sources.rides import RIDE_COLUMNS, distinct_events

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
COORDINATES = ["start_lon", "start_lat", "end_lon", "end_lat"]


# --- ride events ------------------------------------------------------------------------------

def ride_validity() -> Column:
    event_time = F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time"))
    return (F.col("ride_id").isNotNull() & F.col("is_start").isNotNull() &
            F.col("taxi_id").isNotNull() & F.col("driver_id").isNotNull() & event_time.isNotNull())


def invalid_ride_events(rides: DataFrame) -> DataFrame:
    return rides.filter(~F.coalesce(ride_validity(), F.lit(False)))


def normalize_ride_fields(rides: DataFrame) -> DataFrame:
    """Empty coordinates read as 0.0 and an empty passenger count as 0, as in the text format;
    NaN stays NaN."""
    zero = F.lit(0.0).cast("float")
    out = rides
    for c in COORDINATES:
        out = out.withColumn(c, F.coalesce(F.col(c), zero))
    return out.withColumn("passenger_cnt",
                          F.coalesce(F.col("passenger_cnt"), F.lit(0).cast("smallint")))


def clean_ride_events(rides: DataFrame) -> DataFrame:
    """Valid events, one per (ride_id, is_start) with the earliest delivery's values. Running it
    on its own output returns the same rows."""
    valid = rides.filter(F.coalesce(ride_validity(), F.lit(False))).select(*RIDE_COLUMNS)
    return normalize_ride_fields(distinct_events(valid)).select(*RIDE_COLUMNS)


def _txt(col: str) -> Column:
    return F.coalesce(F.col(col).cast("string"), F.lit(""))


def _time_txt(col: Column) -> Column:
    return F.coalesce(F.date_format(col, TIME_FORMAT), F.lit(""))


def ride_record() -> Column:
    """The 11-field text layout the ride reader expects: the event time always third, the other
    time fourth; nulls as empty fields, floats with enough digits to read back exactly."""
    is_start = F.col("is_start")
    event_time = F.when(is_start, F.col("start_time")).otherwise(F.col("end_time"))
    other_time = F.when(is_start, F.col("end_time")).otherwise(F.col("start_time"))
    kind = F.when(is_start, F.lit("START")).when(~is_start, F.lit("END")).otherwise(F.lit(""))
    return F.concat_ws(",", _txt("ride_id"), kind, _time_txt(event_time), _time_txt(other_time),
                       *[_txt(c) for c in COORDINATES], _txt("passenger_cnt"), _txt("taxi_id"),
                       _txt("driver_id"))


def ride_records(rides: DataFrame) -> DataFrame:
    return rides.select("ride_id", "is_start", ride_record().alias("record"))


def decode_ride_records(messages: DataFrame, value: str = "value") -> DataFrame:
    """Typed ride rows from UTF-8 byte messages holding 11-field ride records. Field 3 is the
    event time, so for END it is the end time and field 4 the start time."""
    return parse_ride_records(messages.select(F.decode(F.col(value), "UTF-8").alias("value")))


def parse_ride_records(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed ride rows from 11-field ride text records (as written by `ride_records`), after the columns
    to `keep`. What can't be read is null; `plans.text_load` sets such records aside."""
    f = F.split(F.col(value), ",", -1)

    def field(i: int) -> Column:
        return F.try_element_at(f, F.lit(i + 1))

    def ts(c: Column) -> Column:
        return F.try_to_timestamp(c, F.lit(TIME_FORMAT))

    def num(c: Column, kind: str, empty) -> Column:
        return F.when(c == "", F.lit(empty).cast(kind)).otherwise(c.try_cast(kind))

    is_start = F.when(field(1) == "START", F.lit(True)).when(field(1) == "END", F.lit(False))
    start = F.when(is_start, ts(field(2))).otherwise(ts(field(3)))
    end = F.when(is_start, ts(field(3))).otherwise(ts(field(2)))
    return lines.select(
        *keep, field(0).try_cast("long").alias("ride_id"), is_start.alias("is_start"),
        start.alias("start_time"), end.alias("end_time"),
        *[num(field(4 + i), "float", 0.0).alias(c) for i, c in enumerate(COORDINATES)],
        num(field(8), "smallint", 0).alias("passenger_cnt"),
        field(9).try_cast("long").alias("taxi_id"), field(10).try_cast("long").alias("driver_id"))


def parse_fare_records(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed fares from 8-field fare text records (as written by `fare_records`), after the columns to
    `keep`; an empty amount reads as 0.0."""
    f = F.split(F.col(value), ",", -1)

    def field(i: int) -> Column:
        return F.try_element_at(f, F.lit(i + 1))

    def amount(i: int) -> Column:
        c = field(i)
        return F.when(c == "", F.lit(0.0).cast("float")).otherwise(c.try_cast("float"))

    return lines.select(
        *keep, field(0).try_cast("long").alias("ride_id"), field(1).try_cast("long").alias("taxi_id"),
        field(2).try_cast("long").alias("driver_id"),
        F.try_to_timestamp(field(3), F.lit(TIME_FORMAT)).alias("start_time"),
        F.when(field(4) == "", None).otherwise(field(4)).alias("payment_type"),
        amount(5).alias("tip"), amount(6).alias("tolls"), amount(7).alias("total_fare"))


def read_ride_records(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Ride events from text files of 11-field records (gzip files are read transparently but
    cannot be split, so a large feed should be many files). With `streaming`, a file stream."""
    reader = spark.readStream if streaming else spark.read
    return parse_ride_records(reader.text(path))


def read_fare_records(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    reader = spark.readStream if streaming else spark.read
    return parse_fare_records(reader.text(path))


def encode_messages(records: DataFrame, record: str = "record") -> DataFrame:
    """Text records as UTF-8 byte messages in a `value` column (the form a message bus carries)."""
    return records.select(F.encode(F.col(record), "UTF-8").alias("value"))


# --- raw trip and fare records -----------------------------------------------------------------

RAW_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def trips_to_ride_events(raw: DataFrame) -> DataFrame:
    """Raw whole-trip CSV lines (line_no, line) -> a START and an END event per trip, with the
    line number as ride id, sorted by event time (START before END at equal times).

    Raw fields counted from 1: taxi 1, driver 2, pickup time 6, drop-off time 7, passengers 8,
    pickup lon/lat 11-12, drop-off lon/lat 13-14. A trailing carriage return is dropped.
    """
    f = F.split(F.regexp_replace(F.col("line"), "\r$", ""), ",", -1)

    def field(i: int) -> Column:
        return F.try_element_at(f, F.lit(i))

    def coord(i: int) -> Column:
        c = field(i)
        return F.when(c == "", F.lit(0.0).cast("float")).otherwise(c.try_cast("float"))

    trip = raw.select(
        F.col("line_no").alias("ride_id"),
        F.try_to_timestamp(field(6), F.lit(RAW_TIME_FORMAT)).alias("start_time"),
        F.try_to_timestamp(field(7), F.lit(RAW_TIME_FORMAT)).alias("end_time"),
        coord(11).alias("start_lon"), coord(12).alias("start_lat"),
        coord(13).alias("end_lon"), coord(14).alias("end_lat"),
        F.coalesce(field(8).try_cast("smallint"), F.lit(0).cast("smallint")).alias("passenger_cnt"),
        field(1).try_cast("long").alias("taxi_id"), field(2).try_cast("long").alias("driver_id"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp")
    starts = trip.withColumn("is_start", F.lit(True)).withColumn("end_time", epoch)
    ends = trip.withColumn("is_start", F.lit(False))
    events = starts.unionByName(ends).select(*[c for c in RIDE_COLUMNS if c != "arrival_time"])
    event_time = F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time"))
    return events.orderBy(event_time, F.col("is_start").desc(), F.col("ride_id"))


def normalize_raw_fares(raw: DataFrame) -> DataFrame:
    """Raw fare CSV lines (line_no, line) -> the eight-field fare layout with the line number as
    ride id. Raw fields counted from 1: taxi 1, driver 2, time 4, payment 5, tip 9, tolls 10,
    total 11. Empty amounts read as 0.0."""
    f = F.split(F.regexp_replace(F.col("line"), "\r$", ""), ",", -1)

    def field(i: int) -> Column:
        return F.try_element_at(f, F.lit(i))

    def amount(i: int) -> Column:
        c = field(i)
        return F.when(c == "", F.lit(0.0).cast("float")).otherwise(c.try_cast("float"))

    return raw.select(
        F.col("line_no").alias("ride_id"), field(1).try_cast("long").alias("taxi_id"),
        field(2).try_cast("long").alias("driver_id"),
        F.try_to_timestamp(field(4), F.lit(RAW_TIME_FORMAT)).alias("start_time"),
        field(5).alias("payment_type"), amount(9).alias("tip"), amount(10).alias("tolls"),
        amount(11).alias("total_fare"))


# --- (spark, folder) jobs ----------------------------------------------------------------------

def ride_records_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write every ride event as a text record below the checkpoint folder; return the records."""
    out = ride_records(read_table(spark, folder, "taxi_rides"))
    path = scratch_path(spark, "ride_records")
    out.select("record").write.mode("errorifexists").text(path)
    return out


def fare_records_export_job(spark: SparkSession, folder: str) -> DataFrame:
    out = fare_records(read_table(spark, folder, "taxi_fares"))
    path = scratch_path(spark, "fare_records")
    out.select("record").write.mode("errorifexists").text(path)
    return out
