"""The trip table: the same rows in whatever order the parts of a ride arrive, and few stored parts."""

from __future__ import annotations

import os

import pytest

from compare import compare, duck_connection, spark_rows
from eventlens.streaming import queries, queries_sql, trips
from split import add_part


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_trip_table_matches_reference_sql(spark, data_dir, dataset):
    folder = os.path.join(data_dir, dataset)
    ok, message = compare(queries.trip_fact_table_job(spark, folder), duck_connection(folder),
                          queries_sql.TRIP_FACT_TABLE_SQL)
    assert ok, message


def test_any_arrival_order_gives_the_same_table(spark, data_dir, tmp_path):
    source, folder, work = os.path.join(data_dir, "sf0.01"), str(tmp_path / "in"), str(tmp_path / "work")
    # Fares first and backwards, then rides; a third of all events only with the last file.
    for part in (3, 2, 1):
        add_part(source, folder, "taxi_fares", part, 3)
    add_part(source, folder, "taxi_rides", 1, 4, skew=3)
    trips.run_trip_table(spark, folder, work, max_files=1)
    for part in (4, 3, 2):
        add_part(source, folder, "taxi_rides", part, 4, skew=3)
    parts = trips.run_trip_table(spark, folder, work, max_files=1)
    whole = trips.run_trip_table(spark, source, str(tmp_path / "whole"))
    for view in (trips.trips, trips.rides_with_fares, trips.pending_rows):
        assert sorted(spark_rows(view(parts))[1], key=str) == sorted(spark_rows(view(whole))[1], key=str)
    assert len(os.listdir(f"{work}/trips")) <= 5
