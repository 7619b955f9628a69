"""(spark, folder) entry points for the streaming jobs: each runs its stream over the tables in
`folder` into a fresh work folder below the checkpoint folder and returns the sink's contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans.taxi import travel_time_accuracy_per_day
from eventlens.session import scratch_path
from eventlens.streaming import jobs, trips
from eventlens.streaming.ride_matches import run_long_ride_alerts
from eventlens.streaming.taxi_snapshot import run_latest_event_per_taxi
from eventlens.streaming.tips import run_hourly_tips
from eventlens.streaming.trades import run_trade_enrichment
from eventlens.streaming.travel_time import TravelTimeStream, run_travel_time_prediction


def ride_events_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.run_ride_events_ingest(spark, folder, scratch_path(spark, "ride_ingest"))


def fare_events_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.run_fare_events_ingest(spark, folder, scratch_path(spark, "fare_ingest"))


def long_ride_alerts_restartable_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_long_ride_alerts(spark, folder, scratch_path(spark, "long_rides"))


def trip_fact_table_job(spark: SparkSession, folder: str) -> DataFrame:
    return trips.trips(trips.run_trip_table(spark, folder, scratch_path(spark, "trips")))


def rides_with_fares_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    return trips.rides_with_fares(trips.run_trip_table(spark, folder, scratch_path(spark, "trips")))


def pending_ride_fare_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pairing stream to the end of its input, stop it, then read the rows still waiting for a
    partner from what it has stored."""
    work = scratch_path(spark, "trips")
    trips.run_trip_table(spark, folder, work)
    return trips.pending_rows(trips.stored_parts(spark, work))


def travel_time_prediction_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_travel_time_prediction(spark, folder, scratch_path(spark, "travel_time"))


def travel_time_accuracy_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the prediction stream, then score its predictions against the events it has stored."""
    work = scratch_path(spark, "travel_time")
    predictions = run_travel_time_prediction(spark, folder, work)
    return travel_time_accuracy_per_day(predictions, TravelTimeStream(spark, work).events())


def trade_enrichment_updates_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_trade_enrichment(spark, folder, scratch_path(spark, "trade_enrichment"))


def latest_event_per_taxi_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_latest_event_per_taxi(spark, folder, scratch_path(spark, "latest_events"))


def hourly_tips_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_hourly_tips(spark, folder, scratch_path(spark, "hourly_tips"))
