"""Reference SQL (DuckDB dialect) for the car telemetry jobs in `cars.py`."""

from __future__ import annotations

_NUM = r"^[+-]?(\d+\.?\d*|\.\d+)$"


def _num(i: int) -> str:
    return f"CASE WHEN f[{i + 1}] = '' THEN CAST(0.0 AS FLOAT) ELSE CAST(f[{i + 1}] AS FLOAT) END"


def _ok(i: int) -> str:
    return f"(f[{i + 1}] = '' OR regexp_matches(f[{i + 1}], '{_NUM}'))"


PARSED_CTE = f"""s AS (SELECT line_no, string_split_regex(line, '[,;]\\s*') AS f FROM car_log),
v AS (SELECT * FROM s WHERE len(f) = 23
        AND regexp_matches(f[23], '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}[+-]\\d{{4}}$')
        AND {' AND '.join(_ok(i) for i in (7, 9, 12, 19, 20, 21))}),
ev AS (SELECT line_no, f[1] AS car_id, f[2] AS id, strptime(f[23], '%Y-%m-%dT%H:%M:%S%z') AS ts,
        {_num(20)} AS longitude, {_num(21)} AS latitude, {_num(7)} AS consumption,
        {_num(9)} AS speed, {_num(12)} AS throttle, {_num(19)} AS engine_load FROM v)"""

DISTINCT_CTE = f"""{PARSED_CTE},
de AS (SELECT DISTINCT ON (car_id, id) * FROM ev ORDER BY car_id, id, line_no)"""

CAR_EVENTS_INGEST_SQL = f"""
WITH {PARSED_CTE}
SELECT line_no, car_id, id, ts, longitude, latitude, consumption, speed, throttle, engine_load
FROM ev"""

CAR_EVENTS_SORTED_SQL = f"""
WITH {PARSED_CTE},
w AS (SELECT *, max(ts) OVER (PARTITION BY car_id ORDER BY line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen FROM ev),
k AS (SELECT * FROM w WHERE max_seen IS NULL OR ts > max_seen - INTERVAL 30 SECOND)
SELECT car_id, row_number() OVER (PARTITION BY car_id ORDER BY ts, line_no) AS seq, line_no, ts,
       speed
FROM k"""


def _summary(group_cte: str, keys: str) -> str:
    return f"""
WITH {group_cte},
a AS (SELECT {keys}, min(ts) AS start_time, CAST(count(*) AS INTEGER) AS length,
             CAST(trunc(max(speed)) AS INTEGER) AS max_speed,
             stddev_pop(throttle::DOUBLE) AS sd
      FROM g GROUP BY {keys})
SELECT car_id, start_time, length, max_speed, CAST(sd AS FLOAT) AS erraticness,
       CASE WHEN sd < 2.5 THEN 'calm' WHEN sd < 5 THEN 'busy' ELSE 'crazy' END AS label
FROM a"""


_SESSIONS = f"""{DISTINCT_CTE},
p AS (SELECT *, lag(ts) OVER (PARTITION BY car_id ORDER BY ts, line_no) AS prev FROM de),
g AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 15000000
        THEN 1 ELSE 0 END) OVER (PARTITION BY car_id ORDER BY ts, line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM p)"""

DRIVING_SESSIONS_SQL = _summary(_SESSIONS, "car_id, session")


def _segments(leading: bool) -> str:
    cond = " AND run_id > 0" if leading else ""
    return f"""{DISTINCT_CTE},
st AS (SELECT *, CASE WHEN speed = 0 THEN 1 ELSE 0 END AS is_stop FROM de),
r AS (SELECT *, coalesce(sum(is_stop) OVER (PARTITION BY car_id ORDER BY ts, line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run_id,
        max(is_stop) OVER (PARTITION BY car_id, ts) AS ts_has_stop,
        sum(is_stop) OVER (PARTITION BY car_id) AS stops FROM st),
g AS (SELECT * FROM r WHERE is_stop = 0 AND ts_has_stop = 0 AND run_id < stops{cond})"""


STOP_SEGMENTS_SQL = _summary(_segments(False), "car_id, run_id")
STOP_TO_STOP_SEGMENTS_SQL = _summary(_segments(True), "car_id, run_id")

SESSION_LABEL_MIX_PER_CAR_SQL = f"""
WITH s AS ({DRIVING_SESSIONS_SQL})
SELECT car_id, CAST(start_time AS DATE) AS day,
       sum(CASE WHEN label = 'calm' THEN 1 ELSE 0 END)::BIGINT AS calm,
       sum(CASE WHEN label = 'busy' THEN 1 ELSE 0 END)::BIGINT AS busy,
       sum(CASE WHEN label = 'crazy' THEN 1 ELSE 0 END)::BIGINT AS crazy
FROM s GROUP BY 1, 2"""

SESSION_FUEL_USE_SQL = f"""
WITH {_SESSIONS}
SELECT car_id, min(ts) AS start_time, count(*) AS events,
       avg(consumption::DOUBLE) AS avg_consumption, avg(engine_load::DOUBLE) AS avg_engine_load
FROM g GROUP BY car_id, session"""

LIVE_CAR_STATUS_SQL = f"""
WITH {DISTINCT_CTE},
l AS (SELECT DISTINCT ON (car_id) * FROM de ORDER BY car_id, ts DESC, line_no DESC),
last_stop AS (SELECT car_id, max(ts) AS stopped FROM de WHERE speed = 0 GROUP BY car_id),
o AS (SELECT car_id, min(ts) AS open_since, count(*) AS open_events
      FROM de LEFT JOIN last_stop USING (car_id) WHERE stopped IS NULL OR ts > stopped GROUP BY car_id),
c AS (SELECT car_id, count(*) AS segments FROM ({STOP_SEGMENTS_SQL}) GROUP BY car_id)
SELECT car_id, ts AS last_ts, longitude, latitude, speed, coalesce(open_events, 0) > 0 AS driving,
       open_since, coalesce(open_events, 0) AS open_events, coalesce(segments, 0) AS segments
FROM l LEFT JOIN o USING (car_id) LEFT JOIN c USING (car_id)"""
