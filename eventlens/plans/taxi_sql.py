"""Reference SQL (DuckDB dialect) for the taxi ride jobs, over views named after the tables.

Each constant states, as plain SQL, what the job of the same name in `taxi.py` returns; the
tests run both and compare. Shared fragments are built by the helpers at the top.
"""

from __future__ import annotations


def in_box(lon: str, lat: str) -> str:
    return (f"coalesce(({lon})::DOUBLE BETWEEN -74.05 AND -73.7 AND ({lat})::DOUBLE "
            f"BETWEEN 40.5 AND 41.0 AND NOT isnan({lon}) AND NOT isnan({lat}), false)")


def cell(lon: str, lat: str) -> str:
    return (f"CASE WHEN isnan({lon}) OR isnan({lat}) THEN NULL ELSE "
            f"CAST(floor((74.05 - abs(({lon})::DOUBLE)) / 0.0014) "
            f"+ 250 * floor((41 - ({lat})::DOUBLE) / 0.00125) AS INTEGER) END")


def planar(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    return (f"110.25 * sqrt(pow(({lat1})::DOUBLE - ({lat2})::DOUBLE, 2) + "
            f"pow((({lon1})::DOUBLE - ({lon2})::DOUBLE) * cos(({lat2})::DOUBLE), 2))")


def angle(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> str:
    return (f"CAST(trunc(degrees(atan2(({lat_b})::DOUBLE - ({lat_a})::DOUBLE, "
            f"(({lon_b})::DOUBLE - ({lon_a})::DOUBLE) * cos(({lat_a})::DOUBLE)))) AS INTEGER) + 179")


BOTH_IN_BOX = f"{in_box('start_lon', 'start_lat')} AND {in_box('end_lon', 'end_lat')}"
EVENT_TIME = "CASE WHEN is_start THEN start_time ELSE end_time END"
EVENT_LON = "CASE WHEN is_start THEN start_lon ELSE end_lon END"
EVENT_LAT = "CASE WHEN is_start THEN start_lat ELSE end_lat END"
MINUTES = "(epoch_ms(end_time) - epoch_ms(start_time)) / 60000.0"

# One row per event (ride_id, is_start), the earliest delivery.
EVENTS_CTE = ("ev AS (SELECT DISTINCT ON (ride_id, is_start) * FROM taxi_rides "
              "ORDER BY ride_id, is_start, arrival_time)")
ENDS_CTE = ("ends AS (SELECT DISTINCT ON (ride_id) * FROM taxi_rides WHERE NOT is_start "
            "ORDER BY ride_id, arrival_time)")
STARTS_CTE = ("starts AS (SELECT DISTINCT ON (ride_id) * FROM taxi_rides WHERE is_start "
              "ORDER BY ride_id, arrival_time)")

RIDE_CLEANSING_SQL = f"SELECT * FROM taxi_rides WHERE {BOTH_IN_BOX}"

RIDE_GEOFENCE_FLAGS_SQL = f"""
SELECT ride_id, is_start, arrival_time, {in_box('start_lon', 'start_lat')} AS start_in_box,
       {in_box('end_lon', 'end_lat')} AS end_in_box
FROM taxi_rides"""

RIDE_EVENT_CELLS_SQL = f"""
WITH {EVENTS_CTE}
SELECT ride_id, is_start, {EVENT_TIME} AS event_time, {EVENT_LON} AS lon, {EVENT_LAT} AS lat,
       {cell(EVENT_LON, EVENT_LAT)} AS cell_id
FROM ev"""

CELL_CENTRES_SQL = f"""
WITH {EVENTS_CTE},
p AS (SELECT {EVENT_LON} AS lon, {EVENT_LAT} AS lat FROM ev),
c AS (SELECT {cell('lon', 'lat')} AS cell_id, count(*) AS events FROM p
      WHERE {in_box('lon', 'lat')} GROUP BY 1)
SELECT cell_id, CAST(-(74.05 - ((cell_id % 250) + 0.5) * 0.0014) AS FLOAT) AS centre_lon,
       CAST(41 - ((cell_id // 250) + 0.5) * 0.00125 AS FLOAT) AS centre_lat, events
FROM c"""

RIDE_PLANAR_DISTANCE_SQL = f"""
WITH {ENDS_CTE}
SELECT ride_id, {planar('start_lon', 'start_lat', 'end_lon', 'end_lat')} AS km FROM ends"""

RIDE_DIRECTION_SQL = f"""
WITH {ENDS_CTE},
a AS (SELECT ride_id, CASE WHEN isnan(start_lon) OR isnan(start_lat) OR isnan(end_lon)
        OR isnan(end_lat) THEN NULL
        ELSE {angle('start_lon', 'start_lat', 'end_lon', 'end_lat')} END AS angle FROM ends)
SELECT ride_id, angle, CAST(trunc(angle / 45) AS INTEGER) AS sector FROM a"""

RIDE_DURATIONS_SQL = f"""
WITH {ENDS_CTE}
SELECT ride_id, epoch_ms(end_time) - epoch_ms(start_time) AS duration_ms, {MINUTES} AS minutes
FROM ends"""

RIDE_STARTS_WITHHELD_SQL = f"""
WITH {STARTS_CTE}
SELECT ride_id, start_time, taxi_id, driver_id FROM starts WHERE ride_id % 1000 <> 0"""

RIDE_EVENT_ORDER_SQL = f"""
WITH {EVENTS_CTE}
SELECT row_number() OVER (ORDER BY {EVENT_TIME}, is_start DESC, ride_id) AS seq,
       ride_id, is_start, {EVENT_TIME} AS event_time
FROM ev"""

AVG_DURATION_BY_PASSENGERS_SQL = f"""
WITH {ENDS_CTE}
SELECT passenger_cnt, count(*) AS rides, avg({MINUTES}) AS avg_minutes FROM ends GROUP BY 1"""

HOURLY_RIDE_COUNTS_BY_KIND_SQL = f"""
WITH {EVENTS_CTE}
SELECT date_trunc('hour', {EVENT_TIME}) AS window_start,
       date_trunc('hour', {EVENT_TIME}) + INTERVAL 1 HOUR AS window_end, is_start,
       count(*) AS events
FROM ev GROUP BY 1, 2, 3"""

RIDE_EVENTS_PER_DRIVER_SQL = f"""
WITH {EVENTS_CTE}
SELECT driver_id, count(*) AS events FROM ev GROUP BY 1"""

LATEST_EVENT_PER_TAXI_SQL = f"""
WITH {EVENTS_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY taxi_id ORDER BY {EVENT_TIME} DESC,
        is_start ASC, arrival_time ASC, ride_id ASC) AS rn FROM ev)
SELECT taxi_id, ride_id, is_start, {EVENT_TIME} AS event_time, {EVENT_LON} AS lon,
       {EVENT_LAT} AS lat
FROM r WHERE rn = 1"""

TAXI_DAILY_UTILIZATION_SQL = f"""
WITH {ENDS_CTE}
SELECT taxi_id, CAST(start_time AS DATE) AS day, count(*) AS rides, sum({MINUTES}) AS busy_minutes
FROM ends GROUP BY 1, 2"""

RIDE_FEED_QUALITY_PER_DAY_SQL = f"""
WITH per_event AS (
  SELECT ride_id, is_start, count(*) AS n, min(arrival_time) AS first_arrival,
         min({EVENT_TIME}) AS event_time, max(CASE WHEN {BOTH_IN_BOX} THEN 0 ELSE 1 END) AS outside
  FROM taxi_rides GROUP BY 1, 2),
kinds AS (SELECT ride_id, bool_or(is_start) AS has_start, bool_or(NOT is_start) AS has_end
          FROM per_event GROUP BY 1)
SELECT CAST(event_time AS DATE) AS day, sum(n) AS rows, count(*) AS events,
       sum(n) - count(*) AS repeats,
       sum(CASE WHEN epoch_ms(first_arrival) - epoch_ms(event_time) > 60000 THEN 1 ELSE 0 END) AS late,
       sum(CASE WHEN is_start AND NOT has_end THEN 1 ELSE 0 END) AS starts_without_end,
       sum(CASE WHEN NOT is_start AND NOT has_start THEN 1 ELSE 0 END) AS ends_without_start,
       sum(outside) AS outside_box
FROM per_event JOIN kinds USING (ride_id) GROUP BY 1"""

OD_CELL_FLOWS_PER_HOUR_SQL = f"""
WITH {ENDS_CTE}
SELECT date_trunc('hour', start_time) AS window_start,
       {cell('start_lon', 'start_lat')} AS from_cell, {cell('end_lon', 'end_lat')} AS to_cell,
       count(*) AS rides
FROM ends WHERE {BOTH_IN_BOX} GROUP BY 1, 2, 3"""

TOP_PICKUP_CELLS_PER_HOUR_SQL = f"""
WITH {STARTS_CTE},
c AS (SELECT date_trunc('hour', start_time) AS window_start,
             {cell('start_lon', 'start_lat')} AS cell_id, count(*) AS starts
      FROM starts WHERE {in_box('start_lon', 'start_lat')} GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY window_start
        ORDER BY starts DESC, cell_id) AS INTEGER) AS rank FROM c)
SELECT window_start, rank, cell_id, starts FROM r WHERE rank <= 10"""


def popular_places_query(threshold_op: str, with_start: bool) -> str:
    start_col = "window_start, " if with_start else ""
    return f"""
WITH {EVENTS_CTE},
p AS (SELECT is_start, {EVENT_TIME} AS t, {cell(EVENT_LON, EVENT_LAT)} AS cell_id
      FROM ev WHERE {BOTH_IN_BOX}),
w AS (SELECT is_start, cell_id,
             time_bucket(INTERVAL 5 MINUTE, t) - (INTERVAL 5 MINUTE) * k AS window_start
      FROM p, range(0, 3) AS r(k)),
c AS (SELECT cell_id, is_start, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
             count(*) AS cnt FROM w GROUP BY 1, 2, 3, 4)
SELECT CAST(-(74.05 - ((cell_id % 250) + 0.5) * 0.0014) AS FLOAT) AS lon,
       CAST(41 - ((cell_id // 250) + 0.5) * 0.00125 AS FLOAT) AS lat,
       {start_col}window_end, is_start, cnt
FROM c WHERE cnt {threshold_op}"""


POPULAR_PLACES_SQL = popular_places_query(">= 20", False)

LONG_RIDE_ALERTS_SQL = f"""
WITH {STARTS_CTE}, {ENDS_CTE}
SELECT s.ride_id, s.start_time, s.taxi_id, s.driver_id FROM starts s
WHERE NOT EXISTS (SELECT 1 FROM ends e WHERE e.ride_id = s.ride_id
  AND e.end_time >= s.start_time AND e.end_time < s.start_time + INTERVAL 2 HOUR)"""

RIDE_START_END_MATCHES_SQL = f"""
WITH {STARTS_CTE}, {ENDS_CTE}
SELECT s.ride_id, CASE WHEN e.ride_id IS NULL THEN 'timed_out' ELSE 'matched' END AS status,
       s.start_time, e.end_time
FROM starts s LEFT JOIN ends e ON e.ride_id = s.ride_id AND e.end_time >= s.start_time
  AND e.end_time < s.start_time + INTERVAL 2 HOUR"""

TRAILING_CELL_ARRIVALS_SQL = f"""
WITH {ENDS_CTE},
h AS (SELECT ride_id, end_time FROM ends WHERE {cell('end_lon', 'end_lat')} = 50801)
SELECT a.ride_id, a.end_time, '50801' AS cell, count(*) AS arrivals
FROM h a JOIN h b ON b.end_time BETWEEN a.end_time - INTERVAL 10 MINUTE AND a.end_time
GROUP BY 1, 2"""

LATE_RIDE_EVENTS_SQL = f"""
WITH {EVENTS_CTE},
s AS (SELECT ride_id, is_start, {EVENT_TIME} AS event_time, arrival_time,
             max({EVENT_TIME}) OVER (ORDER BY arrival_time, ride_id, is_start DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 60 SECOND AS wm
      FROM ev)
SELECT ride_id, is_start, event_time, arrival_time,
       epoch_ms(wm) - epoch_ms(event_time) AS behind_ms
FROM s WHERE event_time <= wm"""

_TRAVEL_FEATURES = f"""
{cell('end_lon', 'end_lat')} AS cell_id,
CAST(trunc(({angle('end_lon', 'end_lat', 'start_lon', 'start_lat')}) / 45) AS INTEGER) AS sector,
{planar('start_lon', 'start_lat', 'end_lon', 'end_lat')} AS x, {MINUTES} AS y"""

TRAVEL_TIME_MODEL_SQL = f"""
WITH {ENDS_CTE},
f AS (SELECT {_TRAVEL_FEATURES} FROM ends WHERE {BOTH_IN_BOX}),
g AS (SELECT cell_id, sector, count(*) AS rides, sum(x * y) AS sxy, sum(x * x) AS sxx
      FROM f GROUP BY 1, 2)
SELECT cell_id, sector, rides,
       CASE WHEN rides >= 2 AND sxx <> 0 THEN sxy / sxx END AS minutes_per_km
FROM g"""

TRAVEL_TIME_PREDICTION_SQL = f"""
WITH {EVENTS_CTE},
f AS (SELECT ride_id, is_start, start_time, {EVENT_TIME} AS t, {_TRAVEL_FEATURES}
      FROM ev WHERE {BOTH_IN_BOX}),
s AS (SELECT *,
        sum(CASE WHEN NOT is_start THEN 1 ELSE 0 END) OVER w AS n,
        sum(CASE WHEN NOT is_start THEN x * y ELSE 0 END) OVER w AS sxy,
        sum(CASE WHEN NOT is_start THEN x * x ELSE 0 END) OVER w AS sxx
      FROM f WINDOW w AS (PARTITION BY cell_id, sector ORDER BY t, is_start DESC, ride_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT ride_id, start_time,
       CASE WHEN coalesce(n, 0) < 2 OR sxx = 0 THEN -1
            ELSE CAST(trunc(x * sxy / sxx) AS INTEGER) END AS predicted_minutes
FROM s WHERE is_start"""
