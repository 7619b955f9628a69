"""Hourly tips on a stream: hours are written when they are complete, and late fares still count."""

from __future__ import annotations

import os

import pytest

from compare import compare, duck_connection
from eventlens.plans import fares_sql
from eventlens.streaming import queries
from eventlens.streaming.tips import run_hourly_tips
from split import add_part


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_dir, dataset):
    folder = os.path.join(data_dir, dataset)
    ok, message = compare(queries.hourly_tips_job(spark, folder), duck_connection(folder),
                          fares_sql.HOURLY_TIPS_SQL)
    assert ok, message


def test_late_fares_change_hours_already_written(spark, data_dir, tmp_path):
    source, folder, work = os.path.join(data_dir, "sf0.01"), str(tmp_path / "in"), str(tmp_path / "work")
    for part in (1, 2, 3, 4):
        add_part(source, folder, "taxi_fares", part, 4, skew=40)
        if part != 3:
            out = run_hourly_tips(spark, folder, work, max_files=1, delay="2 hours")
    ok, message = compare(out, duck_connection(source), fares_sql.HOURLY_TIPS_SQL)
    assert ok, message
    # Each batch has written the hours that were complete by then, not only the last one.
    written = spark.read.parquet(f"{work}/hours").groupBy("_batch").agg({"window_end": "min"}).collect()
    assert len({r[1] for r in written}) > 2 and len(written) == 5
