"""Matches, alerts and the latest events of taxis on a stream: late and repeated events, stops between
files, and what the sink itself holds."""

from __future__ import annotations

import os

from compare import compare, duck_connection, spark_rows
from eventlens.plans import taxi, taxi_sql
from eventlens.streaming import queries_sql
from eventlens.streaming.ride_matches import run_long_ride_alerts, run_start_end_matches
from eventlens.streaming.taxi_snapshot import run_latest_event_per_taxi
from split import add_part


def test_stopped_runs_with_late_events_equal_batch(spark, data_dir, tmp_path):
    source, folder = os.path.join(data_dir, "sf0.01"), str(tmp_path / "in")
    for part in (1, 2, 3, 4):
        add_part(source, folder, "taxi_rides", part, 4, skew=13)
        if part != 2:
            matches = run_start_end_matches(spark, folder, str(tmp_path / "m"), max_files=1)
            alerts = run_long_ride_alerts(spark, folder, str(tmp_path / "a"), max_files=1)
            latest = run_latest_event_per_taxi(spark, folder, str(tmp_path / "l"), max_files=1)
    duck = duck_connection(source)
    batch = taxi.ride_start_end_matches(spark.read.parquet(os.path.join(source, "taxi_rides.parquet")))
    assert sorted(spark_rows(matches.select(*batch.columns))[1], key=str) == sorted(
        spark_rows(batch)[1], key=str)
    for table, sql in ((alerts, queries_sql.LONG_RIDE_ALERTS_RESTARTABLE_SQL),
                       (latest, taxi_sql.LATEST_EVENT_PER_TAXI_SQL)):
        ok, message = compare(table, duck, sql)
        assert ok, message
    # Every alert lies in the sink, in the folder of timed-out rides.
    sink = spark.read.parquet(str(tmp_path / "a" / "reports")).filter("status = 'timed_out'")
    assert alerts.join(sink, "ride_id", "left_anti").isEmpty()
