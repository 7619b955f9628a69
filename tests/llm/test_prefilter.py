"""Rows that surely have no partner are marked; no partner is lost."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventlens.llm.prefilter import with_possible_match


def test_every_partner_is_found(spark):
    keys = spark.range(0, 60_000, 3).select(F.col("id").alias("key")).union(
        spark.createDataFrame([(None,), (3,)], "key long"))
    rows = spark.range(60_000).select(F.when(F.col("id") != 5, F.col("id")).alias("value"))
    got = {r.value: r._match for r in with_possible_match(
        rows, F.col("value"), keys, F.col("key")).collect()}
    assert len(got) == 60_000 and got[None] is False
    assert all(got[k] for k in range(0, 60_000, 3))
    assert sum(got.values()) < 20_200
    assert not any(r._match for r in with_possible_match(
        rows, F.col("value"), keys.limit(0), F.col("key")).collect())
