"""The balanced prefix aggregates equal a brute-force scan, whatever the partitioning, including
when one key holds most of the rows."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventlens.operators.ordered import ordered_prefix, sequence_number


def _data(n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = 0 if rng.random() < 0.6 else rng.randint(1, 20)
        rows.append((i, key, rng.randint(0, 500), rng.randint(-50, 50)))
    return rows


@pytest.mark.parametrize("partitions", [1, 3, 8])
@pytest.mark.parametrize("how,inclusive", [("max", False), ("min", True), ("sum", False),
                                           ("sum", True)])
def test_prefix_matches_scan(spark, partitions, how, inclusive):
    rows = _data()
    df = spark.createDataFrame(rows, "id long, k long, t long, v long")
    got = ordered_prefix(df, [F.col("t"), F.col("id")], {"p": F.col("v")}, how=how, keys=["k"],
                         inclusive=inclusive, partitions=partitions).select("id", "p")
    got = {r.id: r.p for r in got.collect()}
    pdf = pd.DataFrame(rows, columns=["id", "k", "t", "v"]).sort_values(["k", "t", "id"])
    want = {}
    for _, g in pdf.groupby("k"):
        acc = None
        for rid, v in zip(g["id"], g["v"]):
            before = acc
            if how == "max":
                acc = v if acc is None else max(acc, v)
            elif how == "min":
                acc = v if acc is None else min(acc, v)
            else:
                acc = v if acc is None else acc + v
            want[rid] = acc if inclusive else (before if how != "sum" else (before or 0))
    assert got == want


def test_sequence_numbers_are_gap_free_per_key(spark):
    rows = _data(1500, seed=3)
    df = spark.createDataFrame(rows, "id long, k long, t long, v long")
    got = sequence_number(df, [F.col("t"), F.col("id")], "seq", keys=["k"], partitions=5)
    pdf = got.toPandas()
    for _, g in pdf.groupby("k"):
        g = g.sort_values(["t", "id"])
        assert list(g["seq"]) == list(range(1, len(g) + 1))
