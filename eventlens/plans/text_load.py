"""Load text feeds of rides and fares into typed tables, with malformed records set aside.

A record is malformed if it has the wrong number of fields (`bad_field_count`) or a value that can't be
read (`bad_value`). Coordinates and amounts may be empty. Malformed records go to a quarantine table with
their text and status; where a feed has to be complete, the job can fail on the first one instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.parse import project_once
from eventlens.plans.ingest import parse_fare_records, parse_ride_records

LOADED = "loaded"
RIDE_FIELDS, FARE_FIELDS = 11, 8
PASSENGER_FIELD = 9
REPORT = ("feed", "status", "ride_id", "taxi_id", "driver_id", "event_time")


def _checked(parsed: DataFrame, fields: int, optional: tuple[str, ...],
             wrong: Column | None = None) -> DataFrame:
    """`record`, its `status`, and the typed columns of `parsed`, which still has the text as `value`."""
    typed = [c for c in parsed.columns if c != "value"]
    unread = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in typed if c not in optional])
    unread = unread if wrong is None else unread | wrong
    status = (F.when(F.coalesce(F.size(F.split("value", ",", -1)), F.lit(0)) != fields, "bad_field_count")
              .when(unread, "bad_value").otherwise(LOADED))
    return project_once(parsed, F.col("value").alias("record"), status.alias("status"),
                        *[F.col(c) for c in typed])


def check_ride_records(lines: DataFrame) -> DataFrame:
    """Ride records (`value`) with their status and typed columns."""
    no_count = F.trim(F.element_at(F.split("value", ",", -1), PASSENGER_FIELD)) == ""
    return _checked(parse_ride_records(lines, keep=("value",)), RIDE_FIELDS, (), F.when(
        F.size(F.split("value", ",", -1)) == RIDE_FIELDS, no_count).otherwise(F.lit(False)))


def check_fare_records(lines: DataFrame) -> DataFrame:
    """Fare records (`value`) with their status and typed columns. A payment type may be empty."""
    return _checked(parse_fare_records(lines, keep=("value",)), FARE_FIELDS, ("payment_type",))


def load_text_feeds(rides: DataFrame, fares: DataFrame, path: str, strict: bool = False) -> DataFrame:
    """Write the loaded rides and fares to `path`/rides and `path`/fares and malformed records to
    `path`/quarantine (`feed`, `status`, `record`). With `strict`, a malformed record fails the job.

    Returns one row per record with its feed and status, and the ids and event time of loaded ones."""
    spark = rides.sparkSession
    for feed, checked in (("ride", check_ride_records(rides)), ("fare", check_fare_records(fares))):
        if strict:
            message = F.concat(F.lit(f"malformed {feed} record, "), F.col("status"), F.lit(": "),
                               F.coalesce("record", F.lit("null")))
            checked = checked.withColumn("status", F.when(F.col("status") == LOADED, LOADED).otherwise(
                F.raise_error(message)))
        checked.filter(F.col("status") == LOADED).drop("record", "status").write.parquet(f"{path}/{feed}s")
        checked.filter(F.col("status") != LOADED).select("status", "record").write.parquet(
            f"{path}/quarantine/feed={feed}")
    event_time = F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time"))
    ids = ["ride_id", "taxi_id", "driver_id"]
    loaded = [spark.read.parquet(f"{path}/{feed}s").select(
        F.lit(feed).alias("feed"), F.lit(LOADED).alias("status"), *ids, time.alias("event_time"))
        for feed, time in (("ride", event_time), ("fare", F.col("start_time")))]
    malformed = spark.read.parquet(f"{path}/quarantine").select(
        "feed", "status", *[F.lit(None).cast("long").alias(c) for c in ids],
        F.lit(None).cast("timestamp").alias("event_time"))
    return reduce(DataFrame.unionByName, [*loaded, malformed]).select(*REPORT)
