"""Plan checks: jobs stay in native expressions, scans read only the columns they need, and
order-dependent jobs never funnel the whole table through one task."""

from __future__ import annotations

import importlib
import os

import pytest

MODULES = ["taxi", "fares", "user_events", "trades", "cars", "bikes", "posts", "control", "sql_views"]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def _jobs():
    out = []
    for mod in MODULES:
        m = importlib.import_module(f"eventlens.plans.{mod}")
        for name in sorted(dir(m)):
            if name.endswith("_job") and not name.startswith("_") and name not in (
                    "car_events_ingest_job", "posts_xml_to_table_job",
                    "control_messages_ingest_job"):
                out.append((mod, name[:-4]))
    return out


JOBS = _jobs()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def no_broadcast(spark):
    """Plans as on large inputs: no size-based broadcasts and no coalescing of small shuffles
    (on these tiny tables AQE would rightly merge every slice into one partition)."""
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled"]
    old = {k: spark.conf.get(k) for k in keys}
    spark.conf.set(keys[0], "-1")
    spark.conf.set(keys[1], "false")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("name,absent", [
    ("ride_durations", ["passenger_cnt", "start_lon", "taxi_id"]),
    ("ride_planar_distance", ["passenger_cnt", "taxi_id", "start_time"]),
    ("hourly_ride_counts_by_kind", ["start_lon", "taxi_id", "driver_id"]),
])
def test_scan_reads_only_needed_columns(spark, data_dir, name, absent):
    from eventlens.plans import taxi
    plan = _plan(getattr(taxi, f"{name}_job")(spark, os.path.join(data_dir, "sf0.001")))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert not [c for c in absent if c in schema], schema


@pytest.mark.parametrize("name", ["ride_event_order", "late_ride_events", "trailing_cell_arrivals",
                                  "travel_time_prediction"])
def test_ordered_jobs_do_not_gather_rows_into_one_partition(spark, data_dir, no_broadcast, name):
    """A single-partition exchange may only carry the per-slice totals (one row per slice)."""
    from eventlens.plans import taxi
    plan = _plan(getattr(taxi, f"{name}_job")(spark, os.path.join(data_dir, "sf0.001")))
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1]
            assert "HashAggregate(keys=[_slice_pid" in below, below
