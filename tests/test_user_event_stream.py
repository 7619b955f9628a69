"""Streamed order and late rate of user events equal the batch jobs for any split of the input."""

from __future__ import annotations

import os

from compare import spark_rows
from eventlens.plans import user_events
from eventlens.streaming.user_events import run_late_event_rate, run_sorted_user_events
from split import add_part


def test_split_and_resumed_runs_equal_batch(spark, data_dir, tmp_path):
    source, folder = os.path.join(data_dir, "sf0.01"), str(tmp_path / "in")
    path = os.path.join(folder, "user_events.parquet")
    for part in (1, 2, 3, 4):
        add_part(source, folder, "user_events", part, 4)
        if part != 2:
            ordered = run_sorted_user_events(spark, path, str(tmp_path / "sorted"), max_files=1)
            rate = run_late_event_rate(spark, path, str(tmp_path / "late"), max_files=1)
    assert sorted(spark_rows(ordered)[1]) == sorted(
        spark_rows(user_events.sorted_user_events_job(spark, source))[1])
    assert sorted(spark_rows(rate)[1]) == sorted(
        spark_rows(user_events.late_event_rate_job(spark, source))[1])
