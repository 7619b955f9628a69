"""The latest event of every taxi as a stored table that a stream keeps current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.plans.taxi import latest_event_struct
from eventlens.sources.rides import RIDE_SCHEMA, with_event_position
from eventlens.streaming.io import run_available, stream_parquet, table_path
from eventlens.streaming.state import MergedTable, last_batch

SNAPSHOT = ("taxi_id long, latest struct<event_time: timestamp, is_end: boolean, neg_arrival: long, "
            "neg_ride: long, ride_id: long, is_start: boolean, lon: float, lat: float>")


def run_latest_event_per_taxi(spark: SparkSession, folder: str, work: str, max_files: int | None = None
                              ) -> DataFrame:
    """Merge the events of all files not read before into the table; returns one row per taxi. Events may
    come in any order and repeatedly: the latest one of a taxi is the same."""
    table = MergedTable(spark, f"{work}/snapshot", SNAPSHOT, lambda rows: rows.groupBy("taxi_id").agg(
        F.max("latest").alias("latest")))

    def take(rides: DataFrame, batch_id: int) -> None:
        table.write_batch(with_event_position(rides).select(
            "taxi_id", latest_event_struct().alias("latest")), batch_id)

    run_available(lambda: stream_parquet(spark, table_path(folder, "taxi_rides"), RIDE_SCHEMA, max_files),
                  f"{work}/checkpoint", take)
    return table.read(last_batch(spark, f"{work}/checkpoint") + 1).select(
        "taxi_id", "latest.ride_id", "latest.is_start", "latest.event_time", "latest.lon", "latest.lat")
