"""Small hand-built cases: the expected rows follow from the definitions of each job.

Times are t(n) = 2000-01-01 00:00 UTC plus n minutes. Points are (lon, lat): DOCK and PARK lie in
the city box, SEA does not.
"""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from eventlens.functions import geo
from eventlens.plans import bikes, fares, taxi, trades, user_events
from eventlens.sources.rides import FARE_SCHEMA, RIDE_SCHEMA

BASE = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
DOCK = (-74.0101, 40.7033)
PARK = (-73.9654, 40.7829)
SEA = (-60.5, 35.25)


def t(minutes: float) -> dt.datetime:
    return BASE + dt.timedelta(minutes=minutes)


def ms(n: int) -> dt.datetime:
    return BASE + dt.timedelta(milliseconds=n)


def ride(spark_rows, ride_id, is_start, start, end, a=DOCK, b=DOCK, taxi_id=7, driver=9,
         passengers=1, arrival=None):
    event = start if is_start else end
    spark_rows.append((ride_id, is_start, start, end if not is_start else EPOCH, a[0], a[1],
                       b[0], b[1], passengers, taxi_id, driver, arrival or event))


def rides_df(spark, rows):
    return spark.createDataFrame(rows, RIDE_SCHEMA)


# --- cleansing -----------------------------------------------------------------------------------

def test_cleansing_keeps_rides_inside_the_box(spark):
    rows = []
    ride(rows, 1, True, t(0), None, DOCK, DOCK)
    ride(rows, 2, True, t(0), None, DOCK, SEA)
    ride(rows, 3, True, t(0), None, SEA, DOCK)
    ride(rows, 4, True, t(0), None, SEA, SEA)
    kept = taxi.ride_cleansing(rides_df(spark, rows)).select("ride_id").collect()
    assert [r.ride_id for r in kept] == [1]


def test_nan_and_null_coordinates_are_outside(spark):
    rows = []
    ride(rows, 1, True, t(0), None, (float("nan"), 40.71), DOCK)
    ride(rows, 2, True, t(0), None, DOCK, DOCK)
    df = rides_df(spark, rows).unionByName(rides_df(spark, rows).limit(1).withColumn(
        "start_lon", F.lit(None).cast("float")).withColumn("ride_id", F.lit(3).cast("long")))
    flags = {r.ride_id: r.start_in_box for r in taxi.ride_geofence_flags(df).collect()}
    assert flags == {1: False, 2: True, 3: False}


# --- tips ----------------------------------------------------------------------------------------

def fares_df(spark, rows):
    data = [(i + 1, 100 + d, d, start, "CSH", float(tip), 0.0, 10.0, start)
            for i, (d, start, tip) in enumerate(rows)]
    return spark.createDataFrame(data, FARE_SCHEMA)


@pytest.mark.parametrize("rows,expected", [
    ([(4, t(12), 3.5)], [(t(60), 4, 3.5)]),
    ([(4, t(5), 2), (6, t(50), 7), (4, t(59), 6), (6, t(130), 1)],
     [(t(60), 4, 8), (t(180), 6, 1)]),
    ([(9, t(61), 2), (3, t(119), 2)], [(t(120), 3, 2)]),
])
def test_hourly_top_driver(spark, rows, expected):
    got = fares.hourly_top_driver(fares_df(spark, rows)).orderBy("window_end").collect()
    assert [(r.window_end.replace(tzinfo=dt.timezone.utc), r.driver_id, float(r.tips))
            for r in got] == [(w, d, float(s)) for w, d, s in expected]


def test_a_later_fare_replaces_an_earlier_one(spark):
    data = [(1, 100, 1, t(0), "CSH", 1.0, 0.0, 10.0, t(5)),
            (1, 100, 1, t(0), "CSH", 4.0, 0.0, 12.0, t(9))]
    got = fares.hourly_tips(spark.createDataFrame(data, FARE_SCHEMA)).collect()
    assert [float(r.tips) for r in got] == [4.0]


# --- popular places ------------------------------------------------------------------------------

def test_popular_places_on_window_and_cell_borders(spark):
    rng = random.Random(11)
    cells = [30_120, 30_121, 30_370]  # One beside and one below the first.
    centre = {c: (-(geo.GRID_LON_ORIGIN - (c % geo.CELLS_PER_ROW + .5) * geo.CELL_WIDTH),
                  geo.GRID_LAT_ORIGIN - (c // geo.CELLS_PER_ROW + .5) * geo.CELL_HEIGHT) for c in cells}
    rows, counts = [], collections.Counter()
    for i in range(240):
        # Close to a cell's edges in both directions, at whole minutes or just before them.
        cell, is_start = rng.choice(cells), rng.random() < .5
        point = tuple(x + rng.choice([-.45, .45]) * size
                      for x, size in zip(centre[cell], (geo.CELL_WIDTH, geo.CELL_HEIGHT)))
        at = rng.randint(60, 130) - rng.choice([0, 1 / 60])
        ride(rows, i, is_start, t(at) if is_start else t(3), None if is_start else t(at),
             point if is_start else DOCK, DOCK if is_start else point)
        rows += rows[-1:] * (i % 3)
        first = int(at // 5) * 5 + 5
        counts.update((cell, is_start, end) for end in (first, first + 5, first + 10))
    got = taxi.popular_places(rides_df(spark, rows), threshold=9).withColumn(
        "cell", geo.cell_id("lon", "lat")).collect()
    assert {(r.cell, r.is_start, round((r.window_end.replace(tzinfo=dt.timezone.utc) - BASE)
                                       .total_seconds() / 60)): r.cnt for r in got} == {
        k: n for k, n in counts.items() if n >= 9}


# --- long rides ----------------------------------------------------------------------------------

def test_long_rides_with_repeated_and_reordered_deliveries(spark):
    rng = random.Random(12)
    rows, status = [], {}
    for i in range(150):
        start, minutes = rng.randint(0, 500), rng.choice([None, -5, 0, 40, 119, 119.5, 120, 121, 700])
        has_start = i % 7 > 0
        for _ in range(rng.randint(1, 3)):
            if has_start:
                ride(rows, i, True, t(start), None, arrival=t(start + rng.randint(0, 300)))
            if minutes is not None:
                ride(rows, i, False, t(start), t(start + minutes), arrival=t(start + rng.randint(0, 900)))
        if has_start:
            in_time = minutes is not None and 0 <= minutes < 120
            status[i] = "matched" if in_time else "timed_out"
    rng.shuffle(rows)
    rides = rides_df(spark, rows)
    assert {r.ride_id: r.status for r in taxi.ride_start_end_matches(rides).collect()} == status
    assert sorted(r.ride_id for r in taxi.long_ride_alerts(rides).collect()) == sorted(
        i for i, s in status.items() if s == "timed_out")


# --- as-of joins ---------------------------------------------------------------------------------

def test_customer_versions_of_interleaved_customers(spark):
    rng = random.Random(13)
    versions = [(i, ms(rng.randint(0, 60)), rng.randint(1, 4), f"version {i}", ms(rng.randint(0, 90)))
                for i in range(40)]
    orders = [(i, ms(rng.randint(0, 70)), rng.randint(1, 5), f"BUY {i} X", ms(rng.randint(0, 95)))
              for i in range(120)]
    columns = "{0}_id long, ts timestamp, customer_id long, {1}_info string, arrival_time timestamp"
    tr = spark.createDataFrame(orders + orders[:9], columns.format("trade", "trade"))
    cu = spark.createDataFrame(versions[5:] + versions[:20], columns.format("update", "customer"))
    valid, latest = {}, {}
    for i, ts, customer, _, arrival in orders:
        own = [v for v in versions if v[2] == customer]
        valid[i] = max(((v[1], v[4], v[0], v[3]) for v in own if v[1] <= ts), default=[None])[-1]
        latest[i] = max(((v[4], v[0]) for v in own if v[4] <= arrival), default=[None])[-1]
    assert {r.trade_id: r.customer_info for r in trades.trade_customer_asof(tr, cu).collect()} == valid
    assert {r.trade_id: r.version_update_id
            for r in trades.trade_customer_latest_arrival(tr, cu).collect()} == latest


# --- stateless map ---------------------------------------------------------------------------------

def test_add_one(spark):
    df = spark.createDataFrame([(1, 0), (2, 41), (3, -7)], "event_id long, source_partition long")
    got = sorted(r.value for r in user_events.add_one_transform(df).collect())
    assert got == [-6, 1, 42]


# --- shape rules ---------------------------------------------------------------------------------


# --- car telemetry -----------------------------------------------------------------------------------

def car_line(car, event_id, second, speed, throttle):
    fields = [""] * 23
    fields[0], fields[1] = car, event_id
    fields[7], fields[9], fields[12], fields[19] = "1.0", str(speed), str(throttle), "2.0"
    fields[20], fields[21] = "11.2", "48.0"
    fields[22] = (dt.datetime(2026, 3, 2, 8, 0, 0) + dt.timedelta(seconds=second)).strftime(
        "%Y-%m-%dT%H:%M:%S") + "+0100"
    return ",".join(fields)


def car_lines(spark, specs):
    return spark.createDataFrame(
        [(i + 1, car_line("CAR-1", f"e{i}", s, v, th)) for i, (s, v, th) in enumerate(specs)],
        "line_no long, line string")


# --- travel time -------------------------------------------------------------------------------------

def test_travel_time_prediction_regression_through_origin(spark):
    end = DOCK
    deg_per_km = 1 / 110.25
    rows = []
    plan = [(1, True, 0, None, 1.0), (1, False, 0, 3, 1.0), (2, True, 10, None, 2.0),
            (2, False, 10, 16, 2.0), (3, True, 20, None, 2.5)]
    for rid, is_start, start, end_min, km in plan:
        a = (end[0], end[1] + km * deg_per_km)
        ride(rows, rid, is_start, t(start), t(end_min) if end_min is not None else None, a, end)
    got = {r.ride_id: r.predicted_minutes
           for r in taxi.travel_time_prediction(rides_df(spark, rows)).collect()}
    assert got == {1: -1, 2: -1, 3: 7}


def test_trailing_cell_arrivals(spark):
    x, y = taxi.TRAILING_CELL % geo.CELLS_PER_ROW, taxi.TRAILING_CELL // geo.CELLS_PER_ROW
    point = (float(-(geo.GRID_LON_ORIGIN - (x + .5) * geo.CELL_WIDTH)),
             float(geo.GRID_LAT_ORIGIN - (y + .5) * geo.CELL_HEIGHT))
    rows = []
    for i, sec in enumerate([0, 600, 600, 601]):
        ride(rows, i + 1, False, t(-5), t(sec / 60), point, point)
    got = {r.ride_id: r.arrivals for r in taxi.trailing_cell_arrivals(rides_df(spark, rows))
           .collect()}
    assert got == {1: 1, 2: 3, 3: 3, 4: 3}


# --- bikes ---------------------------------------------------------------------------------------------

def test_long_trips_and_busiest_bike_ties(spark):
    cols = ("trip_id long, duration int, start_date timestamp_ntz, start_station string, "
            "start_terminal long, end_date timestamp_ntz, end_station string, end_terminal long, "
            "bike_id long, subscription_type string, zip_code string")
    d = dt.datetime(2026, 3, 2)
    rows = [(1, 10800, d, "A", 1, d, "B", 2, 5, "S", None),
            (2, 10801, d, "A", 1, d, "B", 2, 6, "S", None),
            (2, 10801, d, "A", 1, d, "B", 2, 6, "S", None),
            (3, 1, d, "A", 1, d, "B", 2, 5, "S", None)]
    trips = spark.createDataFrame(rows, cols)
    assert [r.trip_id for r in bikes.long_bike_trips(trips).collect()] == [2]
    best = bikes.busiest_bike(trips).collect()
    assert [(r.bike_id, r.usage_seconds) for r in best] == [(6, 10801)]
    assert sorted(r.trip_id for r in bikes.busiest_bike_trips(trips).collect()) == [2]


# --- routes --------------------------------------------------------------------------------------------

def test_a_diagonal_route_skips_cells_it_touches_at_a_corner(spark):
    x, y = 200, 150
    centre = lambda dx, dy: (float(-(geo.GRID_LON_ORIGIN - (x + dx + .5) * geo.CELL_WIDTH)),
                             float(geo.GRID_LAT_ORIGIN - (y + dy + .5) * geo.CELL_HEIGHT))
    for (dx, dy), crossed in {(2, 2): {(0, 0), (1, 1), (2, 2)}, (0, 2): {(0, 0), (0, 1), (0, 2)},
                              (2, -2): {(0, 0), (1, -1), (2, -2)}, (2, 0): {(0, 0), (1, 0), (2, 0)},
                              (1, 2): {(0, 0), (0, 1), (1, 1), (1, 2)}}.items():
        rows = []
        ride(rows, 1, False, t(0), t(9), centre(0, 0), centre(dx, dy))
        got = {r.cell_id for r in taxi.route_cell_traffic(rides_df(spark, rows)).collect()}
        assert got == {x + a + (y + b) * geo.CELLS_PER_ROW for a, b in crossed}, (dx, dy)
