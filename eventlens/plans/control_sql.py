"""Reference SQL (DuckDB dialect) for the control-driven jobs in `control.py`."""

from __future__ import annotations

from eventlens.plans.taxi_sql import ENDS_CTE, EVENTS_CTE, EVENT_TIME, planar

_NUM = r"[+-]?(\d+\.?\d*|\.\d+)"
_PROBE = rf"^\s*({_NUM})\s*,\s*({_NUM})\s*$"

PARSED_CTE = f"""pc AS (SELECT control_id, kind, issued_at, body,
  kind = 'probe' AND regexp_matches(body, '{_PROBE}') AS is_probe,
  kind = 'request' AND regexp_matches(trim(body), '^[+-]?\\d+$')
    AND TRY_CAST(trim(body) AS BIGINT) IS NOT NULL AS is_request,
  kind = 'predicate' AND body IS NOT NULL AS is_predicate,
  kind = 'rule' AND regexp_matches(body, '^([^,]+),([^,]+)$') AS is_rule
  FROM controls)"""

CONTROL_MESSAGES_INGEST_SQL = f"""
WITH {PARSED_CTE}
SELECT control_id, kind, issued_at,
  CASE WHEN is_probe THEN CAST(regexp_extract(body, '{_PROBE}', 1) AS DOUBLE) END AS lon,
  CASE WHEN is_probe THEN CAST(regexp_extract(body, '{_PROBE}', 3) AS DOUBLE) END AS lat,
  CASE WHEN is_request THEN CAST(trim(body) AS BIGINT) END AS minutes,
  CASE WHEN is_predicate THEN body END AS predicate,
  CASE WHEN is_rule THEN regexp_extract(body, '^([^,]+),([^,]+)$', 1) END AS first_shape,
  CASE WHEN is_rule THEN regexp_extract(body, '^([^,]+),([^,]+)$', 2) END AS second_shape
FROM pc WHERE coalesce(is_probe OR is_request OR is_predicate OR is_rule, false)"""

PROBES_CTE = f"""{PARSED_CTE},
pr AS (SELECT control_id AS query_id,
  CAST(regexp_extract(body, '{_PROBE}', 1) AS DOUBLE) AS lon,
  CAST(regexp_extract(body, '{_PROBE}', 3) AS DOUBLE) AS lat, issued_at
  FROM pc WHERE is_probe)"""

PROBE_DISTANCES_SQL = f"""
WITH {ENDS_CTE}, {PROBES_CTE}
SELECT p.query_id, e.ride_id, e.taxi_id, e.end_time,
       {planar('p.lon', 'p.lat', 'e.end_lon', 'e.end_lat')} AS km
FROM ends e JOIN pr p ON e.end_time >= p.issued_at"""

NEAREST_TAXI_SQL = f"""
WITH d AS ({PROBE_DISTANCES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY km, end_time, ride_id) AS rn
      FROM d WHERE km IS NOT NULL AND NOT isnan(km))
SELECT query_id, taxi_id, ride_id, end_time, km FROM r WHERE rn = 1"""

ONGOING_RIDES_SQL = f"""
WITH {EVENTS_CTE}, {PARSED_CTE},
rq AS (SELECT control_id AS request_id, CAST(trim(body) AS BIGINT) AS minutes, issued_at
       FROM pc WHERE is_request),
c AS (SELECT rq.request_id, rq.minutes, rq.issued_at, ev.taxi_id, ev.ride_id, ev.is_start,
             ev.start_time,
             row_number() OVER (PARTITION BY rq.request_id, ev.taxi_id
               ORDER BY {EVENT_TIME} DESC, ev.is_start ASC, ev.arrival_time ASC, ev.ride_id ASC) AS rn
      FROM rq JOIN ev ON {EVENT_TIME.replace('is_start', 'ev.is_start')} <= rq.issued_at)
SELECT request_id, minutes, taxi_id, ride_id, start_time FROM c
WHERE rn = 1 AND is_start
  AND floor((epoch_ms(issued_at) - epoch_ms(start_time)) / 60000) >= minutes"""

SHAPE_RULE_MATCHES_SQL = f"""
WITH {PARSED_CTE},
ru AS (SELECT body AS rule, regexp_extract(body, '^([^,]+),([^,]+)$', 1) AS f,
              regexp_extract(body, '^([^,]+),([^,]+)$', 2) AS s, min(issued_at) AS eff
       FROM pc WHERE is_rule GROUP BY 1, 2, 3),
c AS (SELECT i.color, ru.rule, ru.f, ru.s, i.seq, i.shape, i.event_time
      FROM shape_events i JOIN ru ON i.event_time >= ru.eff AND (i.shape = ru.f OR i.shape = ru.s)),
n AS (SELECT *, min(CASE WHEN shape = s THEN struct_pack(t := event_time, q := seq) END)
        OVER (PARTITION BY color, rule ORDER BY event_time, seq
              ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS closer FROM c)
SELECT color, rule, seq AS first_seq, closer.q AS second_seq FROM n
WHERE shape = f AND closer IS NOT NULL"""

PROBE_RESPONSE_LATENCY_SQL = f"""
WITH d AS ({PROBE_DISTANCES_SQL}), {PROBES_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY end_time, ride_id) AS rn
      FROM d WHERE km <= 1.0)
SELECT r.query_id, r.ride_id, r.taxi_id, r.end_time, r.km,
       (epoch_ms(r.end_time) - epoch_ms(p.issued_at)) / 60000.0 AS minutes
FROM r JOIN pr p USING (query_id) WHERE rn = 1"""
