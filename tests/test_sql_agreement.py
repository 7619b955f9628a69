"""Every job that has reference SQL returns the same rows as that SQL run in DuckDB, on the
regular tables and on the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import importlib
import os

import pytest

from compare import compare, duck_connection

MODULES = ["taxi", "fares", "user_events", "trades", "cars", "bikes", "posts", "control",
           "ingest", "sql_views"]


def _pairs():
    out = []
    for mod in MODULES:
        try:
            jobs = importlib.import_module(f"eventlens.plans.{mod}")
            sqls = importlib.import_module(f"eventlens.plans.{mod}_sql")
        except ModuleNotFoundError:
            continue
        for const in sorted(dir(sqls)):
            if const.endswith("_SQL") and const.isupper():
                name = const[:-4].lower()
                if hasattr(jobs, f"{name}_job"):
                    out.append((mod, name))
    return out


PAIRS = _pairs()
_CONNECTIONS: dict[str, object] = {}


def _con(folder):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck_connection(folder)
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod,name", PAIRS, ids=[n for _, n in PAIRS])
def test_job_matches_reference_sql(spark, data_dir, dataset, mod, name):
    folder = os.path.join(data_dir, dataset)
    job = getattr(importlib.import_module(f"eventlens.plans.{mod}"), f"{name}_job")
    sql = getattr(importlib.import_module(f"eventlens.plans.{mod}_sql"), f"{name.upper()}_SQL")
    ok, msg = compare(job(spark, folder), _con(folder), sql)
    assert ok, msg
