"""Reference SQL (DuckDB dialect) for the fare jobs in `fares.py`."""

from __future__ import annotations

from eventlens.plans.taxi_sql import STARTS_CTE, cell, in_box

LATEST_FARES_CTE = ("lf AS (SELECT DISTINCT ON (ride_id) * FROM taxi_fares "
                    "ORDER BY ride_id, arrival_time DESC)")


def cents(expr: str) -> str:
    return f"CAST(round(({expr})::DOUBLE, 2) AS DECIMAL(18,2))"


HOURLY_TIPS_SQL = f"""
WITH {LATEST_FARES_CTE}
SELECT date_trunc('hour', start_time) + INTERVAL 1 HOUR AS window_end, driver_id,
       CAST(sum({cents('coalesce(tip, 0)')}) AS DECIMAL(18,2)) AS tips
FROM lf GROUP BY 1, 2"""

HOURLY_TOP_DRIVER_SQL = f"""
WITH t AS ({HOURLY_TIPS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY tips DESC, driver_id) AS rn
      FROM t)
SELECT window_end, driver_id, tips FROM r WHERE rn = 1"""

FARE_CORRECTIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM taxi_fares),
g AS (SELECT ride_id, count(*) AS versions,
             arg_min(coalesce(tip, 0), arrival_time) AS first_tip,
             arg_max(coalesce(tip, 0), arrival_time) AS final_tip,
             arg_min(total_fare, arrival_time) AS first_total,
             arg_max(total_fare, arrival_time) AS final_total,
             max(arrival_time) AS final_arrival
      FROM d GROUP BY ride_id HAVING count(*) >= 2)
SELECT ride_id, versions, CAST(first_tip AS FLOAT) AS first_tip,
       CAST(final_tip AS FLOAT) AS final_tip, first_total, final_total, final_arrival FROM g"""

FARE_EVENTS_INGEST_SQL = """
WITH v AS (SELECT * FROM taxi_fares WHERE ride_id IS NOT NULL AND taxi_id IS NOT NULL
           AND driver_id IS NOT NULL AND start_time IS NOT NULL AND total_fare IS NOT NULL),
l AS (SELECT DISTINCT ON (ride_id) * FROM v ORDER BY ride_id, arrival_time DESC)
SELECT ride_id, taxi_id, driver_id, start_time, payment_type,
       CAST(coalesce(tip, 0) AS FLOAT) AS tip, CAST(coalesce(tolls, 0) AS FLOAT) AS tolls,
       total_fare, arrival_time
FROM l"""

PAYMENT_MIX_PER_DAY_SQL = f"""
WITH {LATEST_FARES_CTE}
SELECT CAST(start_time AS DATE) AS day, upper(trim(payment_type)) AS payment_type,
       count(*) AS fares, CAST(sum({cents('total_fare')}) AS DECIMAL(18,2)) AS total
FROM lf GROUP BY 1, 2"""

HOURLY_REVENUE_BY_PICKUP_CELL_SQL = f"""
WITH {STARTS_CTE}, {LATEST_FARES_CTE}
SELECT date_trunc('hour', s.start_time) AS window_start,
       {cell('s.start_lon', 's.start_lat')} AS cell_id, count(*) AS rides,
       CAST(sum({cents('f.total_fare')}) AS DECIMAL(18,2)) AS revenue
FROM starts s JOIN lf f USING (ride_id)
WHERE {in_box('s.start_lon', 's.start_lat')}
GROUP BY 1, 2"""

RIDES_WITH_FARES_SQL = f"""
WITH {STARTS_CTE}, {LATEST_FARES_CTE}
SELECT s.ride_id, s.taxi_id, s.driver_id, s.start_time, s.passenger_cnt, f.payment_type,
       f.tip, f.tolls, f.total_fare
FROM starts s JOIN lf f USING (ride_id)"""

RIDE_FARE_RECONCILE_SQL = f"""
WITH {STARTS_CTE}, {LATEST_FARES_CTE},
s AS (SELECT * FROM starts WHERE ride_id % 1000 <> 0),
j AS (SELECT s.ride_id AS r, f.ride_id AS fr, s.start_time AS st, f.start_time AS fst,
             s.taxi_id AS t, f.taxi_id AS ft, s.driver_id AS d, f.driver_id AS fd, f.total_fare
      FROM s FULL OUTER JOIN lf f ON s.ride_id = f.ride_id
        AND abs(epoch_us(s.start_time) - epoch_us(f.start_time)) <= 60000000)
SELECT coalesce(r, fr) AS ride_id,
       CASE WHEN r IS NOT NULL AND fr IS NOT NULL THEN 'matched'
            WHEN r IS NOT NULL THEN 'unmatched_ride' ELSE 'unmatched_fare' END AS status,
       coalesce(st, fst) AS start_time, coalesce(t, ft) AS taxi_id, coalesce(d, fd) AS driver_id,
       total_fare
FROM j"""

UNMATCHED_FARE_RATE_PER_HOUR_SQL = f"""
WITH {STARTS_CTE}, {LATEST_FARES_CTE},
j AS (SELECT s.ride_id AS r, f.ride_id AS fr, s.start_time AS st, f.start_time AS fst
      FROM starts s FULL OUTER JOIN lf f ON s.ride_id = f.ride_id),
u AS (SELECT date_trunc('hour', st) AS window_start, 1 AS starts, 0 AS fares,
             CASE WHEN fr IS NOT NULL THEN 1 ELSE 0 END AS matched,
             CASE WHEN fr IS NULL THEN 1 ELSE 0 END AS rides_without_fare, 0 AS fares_without_ride
      FROM j WHERE r IS NOT NULL
      UNION ALL
      SELECT date_trunc('hour', fst), 0, 1, 0, 0, CASE WHEN r IS NULL THEN 1 ELSE 0 END
      FROM j WHERE fr IS NOT NULL)
SELECT window_start, sum(starts)::BIGINT AS starts, sum(fares)::BIGINT AS fares,
       sum(matched)::BIGINT AS matched, sum(rides_without_fare)::BIGINT AS rides_without_fare,
       sum(fares_without_ride)::BIGINT AS fares_without_ride
FROM u GROUP BY 1"""

PENDING_RIDE_FARE_ROWS_SQL = f"""
WITH {STARTS_CTE}, {LATEST_FARES_CTE}
SELECT 'ride' AS side, ride_id, start_time, taxi_id, driver_id FROM starts s
WHERE NOT EXISTS (SELECT 1 FROM taxi_fares f WHERE f.ride_id = s.ride_id)
UNION ALL
SELECT 'fare', ride_id, start_time, taxi_id, driver_id FROM lf f
WHERE NOT EXISTS (SELECT 1 FROM taxi_rides r WHERE r.is_start AND r.ride_id = f.ride_id)"""

DRIVER_HOURLY_EARNINGS_SQL = f"""
WITH {LATEST_FARES_CTE}
SELECT date_trunc('hour', start_time) AS window_start, driver_id, count(*) AS fares,
       CAST(sum({cents('total_fare')}) AS DECIMAL(18,2)) AS total,
       CAST(sum({cents('coalesce(tip, 0)')}) AS DECIMAL(18,2)) AS tips,
       CAST(sum({cents('coalesce(tolls, 0)')}) AS DECIMAL(18,2)) AS tolls
FROM lf GROUP BY 1, 2"""

# For each fare (latest version per ride), in arrival order within its hour: every driver's tip
# sum over the hour's fares up to and including it, and the leader among them.
HOURLY_RUNNING_TOP_DRIVER_SQL = f"""
WITH {LATEST_FARES_CTE},
f AS (SELECT ride_id, driver_id, arrival_time, date_trunc('hour', start_time) AS h,
             {cents('coalesce(tip, 0)')} AS tip FROM lf),
s AS (SELECT a.ride_id, a.arrival_time, a.h, b.driver_id, sum(b.tip) AS tips
      FROM f a JOIN f b ON a.h = b.h AND (b.arrival_time < a.arrival_time
        OR (b.arrival_time = a.arrival_time AND b.ride_id <= a.ride_id))
      GROUP BY 1, 2, 3, 4),
r AS (SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY tips DESC, driver_id) AS rn
      FROM s)
SELECT h + INTERVAL 1 HOUR AS window_end, ride_id, arrival_time, driver_id,
       CAST(tips AS DECIMAL(18,2)) AS tips
FROM r WHERE rn = 1"""
