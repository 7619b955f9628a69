"""Malformed text records are set aside or fail the load; car records read back to the same values."""

from __future__ import annotations

import os

import pytest
from eventlens.plans import text_load

# Made-up records, most of them deliberately damaged.
START = "7,START,2026-03-02 10:00:00,1970-01-01 00:00:00,-73.9,40.7,,NaN,2,11,12"
RIDES = {START: "loaded", START.replace("START", "END"): "loaded", START.replace("START", "start"): "bad_value",
         START + ",": "bad_field_count", START.rsplit(",", 1)[0]: "bad_field_count", "": "bad_field_count",
         START.replace("-73.9", "Infinity"): "loaded", START.replace("-73.9", "west"): "bad_value",
         START.replace("10:00:00", "10:61:00"): "bad_value", START.replace(",2,", ",,"): "bad_value",
         START.replace("7,", ",", 1): "bad_value", None: "bad_field_count"}
FARE = "7,11,12,2026-03-02 10:00:00,CSH,1.5,,9.25"
FARES = {FARE: "loaded", FARE.replace("CSH", ""): "loaded", FARE.replace("1.5", "x1.5"): "bad_value",
         FARE.replace("12,", "12.5,", 1): "bad_value", FARE[:-5]: "bad_field_count"}


def _lines(spark, records):
    return spark.createDataFrame([(r,) for r in records], "value string")


def test_malformed_records_are_set_aside(spark, tmp_path):
    path = str(tmp_path / "load")
    report = text_load.load_text_feeds(_lines(spark, RIDES), _lines(spark, FARES), path).collect()
    assert sorted((r.feed, r.status) for r in report) == sorted(
        [("ride", s) for s in RIDES.values()] + [("fare", s) for s in FARES.values()])
    assert all((r.ride_id, r.taxi_id, r.driver_id) == ((7, 11, 12) if r.status == "loaded" else (None,) * 3)
               for r in report)
    aside = spark.read.parquet(f"{path}/quarantine").collect()
    assert {r.record: r.status for r in aside} == {
        k: v for k, v in (RIDES | FARES).items() if v != "loaded"}
    assert spark.read.parquet(f"{path}/rides").count() == 3


def test_strict_load_fails_on_a_malformed_record(spark, tmp_path):
    good = [r for r, status in RIDES.items() if status == "loaded"]
    text_load.load_text_feeds(_lines(spark, good), _lines(spark, [FARE]), str(tmp_path / "a"), strict=True)
    with pytest.raises(Exception, match="malformed ride record, bad_value"):
        text_load.load_text_feeds(_lines(spark, [*good, START.replace("START", "GO")]), _lines(spark, [FARE]),
                                  str(tmp_path / "b"), strict=True)
