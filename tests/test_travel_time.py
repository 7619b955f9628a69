"""Streamed travel-time predictions: stopped and resumed runs with late files equal the batch job."""

from __future__ import annotations

import os

import pytest

from compare import compare, duck_connection
from eventlens.streaming import queries, queries_sql


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_jobs_match_reference_sql(spark, data_dir, dataset):
    folder = os.path.join(data_dir, dataset)
    for job, sql in ((queries.travel_time_prediction_job, queries_sql.TRAVEL_TIME_PREDICTION_SQL),
                     (queries.travel_time_accuracy_job, queries_sql.TRAVEL_TIME_ACCURACY_SQL)):
        ok, message = compare(job(spark, folder), duck_connection(folder), sql)
        assert ok, message
