"""Streamed trade enrichment: revisions against a direct search, SQL, and runs over split input."""

from __future__ import annotations

import os
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import Row

from compare import compare, duck_connection, spark_rows
from eventlens.plans import trades, trades_sql
from eventlens.streaming import queries
from eventlens.streaming.trades import (TradeRevisions, revisions,
                                        run_trade_enrichment)
from split import add_part


def test_revisions_match_a_direct_search():
    rng = random.Random(3)
    for _ in range(500):
        versions = sorted((rng.randint(0, 9), rng.randint(0, 12), i, f"v{i}")
                          for i in range(rng.randint(0, 8)))
        ts, arrival = rng.randint(0, 10), rng.randint(0, 12)
        best_at = lambda at: max((v for v in versions if v[0] <= ts and v[1] <= at), default=None)
        expected = [(arrival, best_at(arrival))]
        for at in range(arrival + 1, 14):
            if best_at(at) != expected[-1][1]:
                expected.append((at, best_at(at)))
        assert revisions(ts, arrival, versions) == expected


class ListInMemory(list):
    exists, get, appendList = list.__len__, list.__iter__, list.extend


def test_one_state_key_serves_many_customers():
    given = Row("customer_id", "ts", "arrival", "id", "info", "is_version")
    bucket = TradeRevisions()
    bucket.init(SimpleNamespace(getListState=lambda name, schema: ListInMemory()))
    run = lambda *rows: sorted(tuple(r) for r in bucket.handleInputRows((5,), iter(rows), None))
    assert run(given(1, 10, 11, 100, "t", False), given(2, 10, 12, 101, "u", False),
               given(2, 10, 12, 101, "u", False), given(2, 5, 6, 7, "v", True)) == [
        (100, 1, "t", 0, 11, None, None), (101, 2, "u", 0, 12, 7, "v")]
    # A late version revises the stored trade of its customer only; copies change nothing.
    assert run(given(1, 9, 20, 8, "w", True), given(2, 5, 6, 7, "v", True),
               given(2, 10, 12, 101, "u", False)) == [
        (100, 1, "t", 0, 11, None, None), (100, 1, "t", 1, 20, 8, "w")]
    # Versions are stored as they come, not in order of time.
    run(given(1, 3, 21, 9, "x", True))
    assert run(given(1, 12, 30, 102, "t", False)) == [(102, 1, "t", 0, 30, 8, "w")]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_dir, dataset):
    folder = os.path.join(data_dir, dataset)
    ok, message = compare(queries.trade_enrichment_updates_job(spark, folder), duck_connection(folder),
                          trades_sql.TRADE_ENRICHMENT_UPDATES_SQL)
    assert ok, message


def test_split_and_resumed_runs_end_in_the_asof_join(spark, data_dir, tmp_path):
    source, folder, work = os.path.join(data_dir, "sf0.01"), str(tmp_path / "in"), str(tmp_path / "work")
    for part in (1, 2, 3):
        add_part(source, folder, "trade_events", part, 3)
        # Customer versions come out of step with the trades, some of them long after.
        add_part(source, folder, "customer_updates", part, 3, skew=4)
        if part != 2:
            out = run_trade_enrichment(spark, folder, work, max_files=1)
    rows = out.collect()
    whole = queries.trade_enrichment_updates_job(spark, source)
    assert sorted(spark_rows(out)[1], key=str) == sorted(spark_rows(whole)[1], key=str)
    last = {r.trade_id: r.customer_info for r in sorted(rows, key=lambda r: r.revision)}
    assert last == {r.trade_id: r.customer_info
                    for r in trades.trade_customer_asof_job(spark, source).collect()}
