"""Reference SQL (DuckDB dialect) for the user event jobs in `user_events.py`."""

from __future__ import annotations

DISTINCT_EVENTS_CTE = "d AS (SELECT DISTINCT * FROM user_events)"

WATERMARK_CTE = f"""{DISTINCT_EVENTS_CTE},
w AS (SELECT *, max(event_ts) OVER (ORDER BY arrival_time, event_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen FROM d)"""

ADD_ONE_TRANSFORM_SQL = "SELECT event_id, source_partition + 1 AS value FROM user_events"

USER_EVENT_COUNTS_PER_SECOND_SQL = f"""
WITH {DISTINCT_EVENTS_CTE}
SELECT date_trunc('second', event_ts) AS window_start,
       date_trunc('second', event_ts) + INTERVAL 1 SECOND AS window_end, user_id,
       count(*) AS events
FROM d GROUP BY 1, 2, 3"""

LATE_USER_EVENTS_SQL = f"""
WITH {WATERMARK_CTE}
SELECT event_id, user_id, event_ts, arrival_time,
       date_trunc('second', event_ts) + INTERVAL 1 SECOND AS window_end
FROM w WHERE date_trunc('second', event_ts) + INTERVAL 1 SECOND <= max_seen"""

LATE_EVENT_RATE_SQL = f"""
WITH l AS ({LATE_USER_EVENTS_SQL})
SELECT date_trunc('second', arrival_time) AS window_start,
       date_trunc('second', arrival_time) + INTERVAL 1 SECOND AS window_end, count(*) AS late
FROM l GROUP BY 1, 2"""

SORTED_USER_EVENTS_SQL = f"""
WITH {WATERMARK_CTE},
k AS (SELECT * FROM w WHERE max_seen IS NULL OR event_ts > max_seen - INTERVAL 1 SECOND)
SELECT row_number() OVER (ORDER BY event_ts, event_id) AS seq, event_id, user_id, event_ts
FROM k"""
