"""Reference SQL (DuckDB dialect) for the trade jobs in `trades.py`."""

from __future__ import annotations

_DISTINCT = """t AS (SELECT DISTINCT trade_id, ts, customer_id, trade_info, arrival_time
      FROM trade_events),
c AS (SELECT DISTINCT update_id, ts, customer_id, customer_info, arrival_time
      FROM customer_updates)"""

TRADE_CUSTOMER_ASOF_SQL = f"""
WITH {_DISTINCT},
m AS (SELECT t.trade_id, t.ts AS trade_ts, t.customer_id, t.trade_info, c.ts AS version_ts,
             c.customer_info,
             row_number() OVER (PARTITION BY t.trade_id
               ORDER BY c.ts DESC NULLS LAST, c.arrival_time DESC, c.update_id DESC) AS rn
      FROM t LEFT JOIN c ON c.customer_id = t.customer_id AND c.ts <= t.ts)
SELECT trade_id, trade_ts, customer_id, trade_info, version_ts, customer_info FROM m
WHERE rn = 1"""

TRADE_CUSTOMER_LATEST_ARRIVAL_SQL = f"""
WITH {_DISTINCT},
m AS (SELECT t.trade_id, t.arrival_time AS trade_arrival, t.customer_id, t.trade_info,
             c.update_id AS version_update_id, c.customer_info,
             row_number() OVER (PARTITION BY t.trade_id
               ORDER BY c.arrival_time DESC NULLS LAST, c.update_id DESC) AS rn
      FROM t LEFT JOIN c ON c.customer_id = t.customer_id AND c.arrival_time <= t.arrival_time)
SELECT trade_id, trade_arrival, customer_id, trade_info, version_update_id, customer_info
FROM m WHERE rn = 1"""

TRADE_ENRICHMENT_UPDATES_SQL = f"""
WITH {_DISTINCT},
instants AS (SELECT trade_id, arrival_time AS emitted_at FROM t
  UNION SELECT t.trade_id, c.arrival_time FROM t JOIN c
    ON c.customer_id = t.customer_id AND c.ts <= t.ts AND c.arrival_time > t.arrival_time),
known AS (SELECT t.*, i.emitted_at, c.update_id, c.customer_info, row_number() OVER (
    PARTITION BY t.trade_id, i.emitted_at
    ORDER BY c.ts DESC NULLS LAST, c.arrival_time DESC, c.update_id DESC) AS place
  FROM instants i JOIN t USING (trade_id) LEFT JOIN c
    ON c.customer_id = t.customer_id AND c.ts <= t.ts AND c.arrival_time <= i.emitted_at),
best AS (SELECT *, row_number() OVER w = 1 OR update_id IS DISTINCT FROM lag(update_id) OVER w AS new
  FROM known WHERE place = 1 WINDOW w AS (PARTITION BY trade_id ORDER BY emitted_at))
SELECT trade_id, CAST(row_number() OVER (PARTITION BY trade_id ORDER BY emitted_at) - 1 AS INTEGER)
         AS revision, emitted_at, customer_id, trade_info, update_id, customer_info
FROM best WHERE new"""

TRADE_VOLUME_BY_TIER_PER_HOUR_SQL = f"""
WITH a AS ({TRADE_CUSTOMER_ASOF_SQL})
SELECT date_trunc('hour', trade_ts) AS window_start,
       CASE WHEN customer_info LIKE '%tier=%'
            THEN lower(regexp_extract(customer_info, 'tier=([^;]*)', 1)) END AS tier,
       count(*) AS trades,
       sum(TRY_CAST(string_split_regex(trim(trade_info), '\\s+')[2] AS BIGINT)) AS quantity
FROM a GROUP BY 1, 2"""
