"""Reference SQL (DuckDB dialect) for the SQL-text jobs in `sql_views.py`."""

from __future__ import annotations

from eventlens.plans.taxi_sql import popular_places_query

POPULAR_PLACES_SQL_SQL = popular_places_query("> 20", True)
