"""Reference SQL (DuckDB dialect) for the bike-share jobs in `bikes.py`."""

from __future__ import annotations

TRIPS_CTE = "t AS (SELECT DISTINCT * FROM bike_trips)"

GREAT_CIRCLE = """6372.795 * atan2(
  sqrt(pow(cos(radians(b.lat)) * sin(radians(b.lon - a.lon)), 2)
       + pow(cos(radians(a.lat)) * sin(radians(b.lat))
             - sin(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(b.lon - a.lon)), 2)),
  sin(radians(a.lat)) * sin(radians(b.lat))
  + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(b.lon - a.lon)))"""

BIKE_TRIPS_WITH_STATIONS_SQL = f"""
WITH {TRIPS_CTE}
SELECT t.trip_id, 'start' AS side, s.station_id, s.name, s.landmark, s.lat, s.lon
FROM t JOIN stations s ON t.start_terminal = s.station_id
UNION ALL
SELECT t.trip_id, 'end', s.station_id, s.name, s.landmark, s.lat, s.lon
FROM t JOIN stations s ON t.end_terminal = s.station_id"""

BIKE_STATION_JOIN_COUNTS_SQL = f"""
WITH {TRIPS_CTE}
SELECT 'start' AS side, count(*) AS trips FROM t
WHERE start_terminal IN (SELECT station_id FROM stations)
UNION ALL
SELECT 'end', count(*) FROM t WHERE end_terminal IN (SELECT station_id FROM stations)"""

BIKE_USAGE_SECONDS_SQL = f"""
WITH {TRIPS_CTE}
SELECT bike_id, count(*) AS trips, sum(duration)::BIGINT AS usage_seconds FROM t GROUP BY 1"""

BUSIEST_BIKE_SQL = f"""
WITH u AS ({BIKE_USAGE_SECONDS_SQL})
SELECT bike_id, usage_seconds FROM u ORDER BY usage_seconds DESC, bike_id DESC LIMIT 1"""

BUSIEST_BIKE_TRIPS_SQL = f"""
WITH {TRIPS_CTE}, b AS ({BUSIEST_BIKE_SQL})
SELECT trip_id, duration, start_date, end_date, start_terminal, end_terminal FROM t
WHERE bike_id IN (SELECT bike_id FROM b)"""

BIKE_COUNT_SQL = "SELECT count(DISTINCT bike_id) AS bikes FROM bike_trips"

LONG_BIKE_TRIPS_SQL = f"""
WITH {TRIPS_CTE}
SELECT trip_id, duration FROM t WHERE duration > 10800"""

STATION_DISTANCES_SQL = f"""
SELECT a.station_id AS from_id, b.station_id AS to_id, {GREAT_CIRCLE} AS km
FROM stations a, stations b"""

FARTHEST_STATION_PAIR_SQL = f"""
WITH d AS ({STATION_DISTANCES_SQL})
SELECT from_id, to_id, km FROM d WHERE from_id >= to_id
ORDER BY km DESC, from_id DESC, to_id DESC LIMIT 1"""

STATION_DAILY_FLOW_BALANCE_SQL = f"""
WITH {TRIPS_CTE},
f AS (SELECT start_terminal AS terminal, CAST(start_date AS DATE) AS day, 1 AS d, 0 AS a FROM t
      UNION ALL
      SELECT end_terminal, CAST(end_date AS DATE), 0, 1 FROM t)
SELECT terminal, day, sum(d)::BIGINT AS departures, sum(a)::BIGINT AS arrivals,
       (sum(a) - sum(d))::BIGINT AS net
FROM f GROUP BY 1, 2"""

TRIP_DURATIONS_BY_SUBSCRIPTION_PER_DAY_SQL = f"""
WITH {TRIPS_CTE}
SELECT subscription_type, CAST(start_date AS DATE) AS day, count(*) AS trips,
       avg(duration) AS avg_seconds, max(duration) AS max_seconds
FROM t GROUP BY 1, 2"""
