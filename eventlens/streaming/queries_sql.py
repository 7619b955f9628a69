"""Reference SQL (DuckDB dialect) for the streaming jobs in `queries.py`: each states the final
table the stream's sink holds after all input has been processed."""

from __future__ import annotations

from eventlens.plans.fares_sql import (FARE_EVENTS_INGEST_SQL, LATEST_FARES_CTE,
                                       PENDING_RIDE_FARE_ROWS_SQL, RIDES_WITH_FARES_SQL)
from eventlens.plans.taxi_sql import (BOTH_IN_BOX, ENDS_CTE, STARTS_CTE,
                                      TRAVEL_TIME_PREDICTION_SQL)

RIDE_EVENTS_INGEST_SQL = """
WITH v AS (SELECT * FROM taxi_rides WHERE ride_id IS NOT NULL AND is_start IS NOT NULL
           AND taxi_id IS NOT NULL AND driver_id IS NOT NULL
           AND CASE WHEN is_start THEN start_time ELSE end_time END IS NOT NULL),
d AS (SELECT DISTINCT ON (ride_id, is_start) * FROM v ORDER BY ride_id, is_start, arrival_time)
SELECT ride_id, is_start, start_time, end_time,
       CAST(coalesce(start_lon, 0) AS FLOAT) AS start_lon,
       CAST(coalesce(start_lat, 0) AS FLOAT) AS start_lat,
       CAST(coalesce(end_lon, 0) AS FLOAT) AS end_lon, CAST(coalesce(end_lat, 0) AS FLOAT) AS end_lat,
       CAST(coalesce(passenger_cnt, 0) AS SMALLINT) AS passenger_cnt, taxi_id, driver_id,
       arrival_time
FROM d"""

LONG_RIDE_ALERTS_RESTARTABLE_SQL = f"""
WITH r AS (SELECT * FROM taxi_rides WHERE {BOTH_IN_BOX}),
s AS (SELECT DISTINCT ON (ride_id) * FROM r WHERE is_start ORDER BY ride_id, arrival_time),
e AS (SELECT DISTINCT ON (ride_id) * FROM r WHERE NOT is_start ORDER BY ride_id, arrival_time)
SELECT s.ride_id, s.start_time, s.taxi_id, s.driver_id FROM s
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.ride_id = s.ride_id AND e.end_time >= s.start_time
                  AND e.end_time < s.start_time + INTERVAL 2 HOUR)"""

TRAVEL_TIME_ACCURACY_SQL = f"""
WITH {ENDS_CTE},
p AS ({TRAVEL_TIME_PREDICTION_SQL}),
s AS (SELECT p.*, CASE WHEN predicted_minutes <> -1 THEN
        predicted_minutes - (epoch_us(e.end_time) - epoch_us(e.start_time)) / 60e6 END AS error
      FROM p LEFT JOIN (SELECT * FROM ends WHERE {BOTH_IN_BOX}) e USING (ride_id))
SELECT CAST(start_time AS DATE) AS day, count(*) AS starts,
       count(*) FILTER (predicted_minutes <> -1) AS predicted, count(error) AS scored,
       avg(error) AS mean_error, avg(abs(error)) AS mean_abs_error
FROM s GROUP BY 1"""

_KM = """110.25 * sqrt(pow(a.start_lat::DOUBLE - a.end_lat, 2)
  + pow((a.start_lon::DOUBLE - a.end_lon) * cos(a.end_lat::DOUBLE), 2))"""

TRIP_FACT_TABLE_SQL = f"""
WITH {STARTS_CTE}, {ENDS_CTE}, {LATEST_FARES_CTE},
ids AS (SELECT ride_id FROM taxi_rides UNION SELECT ride_id FROM taxi_fares),
t AS (SELECT i.ride_id, s.ride_id IS NOT NULL AS has_start, a.ride_id IS NOT NULL AS has_end,
             f.ride_id IS NOT NULL AS has_fare,
             coalesce(s.taxi_id, a.taxi_id, f.taxi_id) AS taxi_id,
             coalesce(s.driver_id, a.driver_id, f.driver_id) AS driver_id,
             coalesce(s.start_time, a.start_time, f.start_time) AS start_time, a.end_time, {_KM} AS km,
             CASE WHEN s.ride_id IS NOT NULL THEN s.passenger_cnt ELSE a.passenger_cnt END
               AS passenger_cnt, payment_type, tip, tolls, total_fare
      FROM ids i LEFT JOIN starts s USING (ride_id) LEFT JOIN ends a USING (ride_id)
      LEFT JOIN lf f USING (ride_id))
SELECT ride_id, has_start, has_end, has_fare, taxi_id, driver_id, start_time, end_time,
       (epoch_us(end_time) - epoch_us(start_time)) / 60e6 AS minutes, km, passenger_cnt, payment_type,
       tip, tolls, total_fare
FROM t"""

RIDES_WITH_FARES_STREAM_SQL = RIDES_WITH_FARES_SQL

__all__ = ["TRIP_FACT_TABLE_SQL",
           "TRAVEL_TIME_ACCURACY_SQL", "TRAVEL_TIME_PREDICTION_SQL",
           "FARE_EVENTS_INGEST_SQL", "PENDING_RIDE_FARE_ROWS_SQL", "RIDES_WITH_FARES_STREAM_SQL",
           "RIDE_EVENTS_INGEST_SQL", "LONG_RIDE_ALERTS_RESTARTABLE_SQL"]
