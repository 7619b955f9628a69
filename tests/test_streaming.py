"""Stream forms: their final tables equal the reference SQL, and a run stopped after part of the
input and resumed from its checkpoint ends with the same rows as one uninterrupted run."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import compare, duck_connection, spark_rows
from eventlens.plans import fares as fare_jobs
from eventlens.streaming import jobs, queries, queries_sql

CASES = [("ride_events_ingest", "RIDE_EVENTS_INGEST_SQL"),
         ("fare_events_ingest", "FARE_EVENTS_INGEST_SQL"),
         ("rides_with_fares_stream", "RIDES_WITH_FARES_STREAM_SQL"),
         ("pending_ride_fare_rows", "PENDING_RIDE_FARE_ROWS_SQL"),
         ("long_ride_alerts_restartable", "LONG_RIDE_ALERTS_RESTARTABLE_SQL")]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_result_matches_reference_sql(spark, data_dir, dataset, job, sql):
    folder = os.path.join(data_dir, dataset)
    ok, msg = compare(getattr(queries, f"{job}_job")(spark, folder), duck_connection(folder),
                      getattr(queries_sql, sql))
    assert ok, msg


def _split_tables(spark, folder, out, tables, parts, order="arrival_time"):
    """Copy tables into `parts` files each, in `order`, under out/<table>.parquet/."""
    for name in tables:
        df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
        ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
        for p in range(1, parts + 1):
            ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(
                os.path.join(out, "staging", name, f"part{p}"))


def _publish(out, tables, part):
    """Copy one staged part into the streamed table folders (the stream sees a new file)."""
    for name in tables:
        dest = os.path.join(out, f"{name}.parquet")
        os.makedirs(dest, exist_ok=True)
        for f in glob.glob(os.path.join(out, "staging", name, f"part{part}", "*.parquet")):
            shutil.copy(f, os.path.join(dest, f"part{part}-{os.path.basename(f)}"))


@pytest.mark.parametrize("runner,tables", [
    (jobs.run_ride_events_ingest, ["taxi_rides"]),
    (jobs.run_fare_events_ingest, ["taxi_fares"]),
], ids=["ride_ingest", "fare_ingest"])
def test_resume_after_stop_gives_same_rows(spark, data_dir, tmp_path, runner, tables):
    folder = os.path.join(data_dir, "sf0.01")
    out = str(tmp_path / "input")
    _split_tables(spark, folder, out, tables, 3)
    work = str(tmp_path / "resumed")
    for part in (1, 2, 3):
        _publish(out, tables, part)
        if part < 3:
            runner(spark, out, work)
    resumed = runner(spark, out, work)
    whole = runner(spark, folder, str(tmp_path / "whole"))
    assert sorted(spark_rows(resumed)[1], key=str) == sorted(spark_rows(whole)[1], key=str)


def test_add_one_stream_equals_batch(spark, data_dir, tmp_path):
    from eventlens.plans import user_events
    path = os.path.join(data_dir, "sf0.01", "user_events.parquet")
    streamed = jobs.run_add_one(spark, path, str(tmp_path / "work"))
    batch = user_events.add_one_transform(spark.read.parquet(path))
    assert sorted(spark_rows(streamed)[1]) == sorted(spark_rows(batch)[1])


def test_running_events_per_driver_end_in_the_batch_counts(spark, data_dir, tmp_path):
    from eventlens.plans import taxi
    folder = os.path.join(data_dir, "sf0.01")
    streamed = jobs.run_ride_events_per_driver(spark, folder, str(tmp_path / "work"))
    batch = taxi.ride_events_per_driver_job(spark, folder)
    assert sorted(spark_rows(streamed)[1]) == sorted(spark_rows(batch)[1])


def _emitted_subset(streamed, batch, time_col, open_after):
    got = set(spark_rows(streamed)[1])
    want = set(spark_rows(batch)[1])
    assert got <= want
    cols = spark_rows(batch)[0]
    i = cols.index(time_col)
    missing = want - got
    assert all(row[i] >= open_after for row in missing), sorted(missing)[:3]
    assert got


@pytest.mark.parametrize("parts", [1, 3])
def test_late_user_events_on_a_stream_equal_batch(spark, data_dir, tmp_path, parts):
    from eventlens.plans import user_events
    folder = os.path.join(data_dir, "sf0.01")
    batch_counts, batch_late = user_events.split_late_user_events(
        spark.read.parquet(os.path.join(folder, "user_events.parquet")))
    if parts == 1:
        source = os.path.join(folder, "user_events.parquet")
        counts, late = jobs.run_late_user_events(spark, source, str(tmp_path / "w"))
    else:
        out = str(tmp_path / "input")
        _split_tables(spark, folder, out, ["user_events"], parts)
        work = str(tmp_path / "w")
        for part in range(1, parts + 1):
            _publish(out, ["user_events"], part)
            counts, late = jobs.run_late_user_events(
                spark, os.path.join(out, "user_events.parquet"), work)
    assert sorted(spark_rows(late)[1]) == sorted(spark_rows(batch_late)[1])
    assert sorted(spark_rows(counts)[1]) == sorted(spark_rows(batch_counts)[1])


def test_reconcile_stream_equals_batch(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.01")
    streamed = jobs.run_reconcile(spark, folder, str(tmp_path / "r"))
    batch = fare_jobs.ride_fare_reconcile_job(spark, folder)
    assert sorted(spark_rows(streamed)[1], key=str) == sorted(spark_rows(batch)[1], key=str)
