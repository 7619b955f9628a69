"""Text layouts round-trip: records written by the exporters read back to the rows they came
from (up to the documented empty-field rules)."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from eventlens.plans import fares as fare_jobs
from eventlens.plans import ingest
from eventlens.sources import bikes as bike_io
from eventlens.sources.rides import RIDE_COLUMNS


def _bag(df):
    rows = [tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)
            for r in df.collect()]
    return sorted(rows, key=lambda r: tuple(str(v) for v in r))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_ride_records_read_back(spark, data_dir, dataset, tmp_path):
    rides = spark.read.parquet(os.path.join(data_dir, dataset, "taxi_rides.parquet"))
    ingest.ride_records(rides).select(F.col("record").alias("value")).write.text(
        str(tmp_path / "rides"))
    back = ingest.read_ride_records(spark, str(tmp_path / "rides"))
    zero = F.lit(0.0).cast("float")
    want = rides.select(*[c for c in RIDE_COLUMNS if c != "arrival_time"])
    for c in ingest.COORDINATES:
        want = want.withColumn(c, F.coalesce(F.col(c), zero))
    want = want.withColumn("passenger_cnt", F.coalesce("passenger_cnt", F.lit(0).cast("smallint")))
    assert _bag(back) == _bag(want)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_fare_records_read_back(spark, data_dir, dataset, tmp_path):
    fares = spark.read.parquet(os.path.join(data_dir, dataset, "taxi_fares.parquet"))
    fare_jobs.fare_records(fares).select(F.col("record").alias("value")).write.text(
        str(tmp_path / "fares"))
    back = ingest.read_fare_records(spark, str(tmp_path / "fares"))
    zero = F.lit(0.0).cast("float")
    want = fares.select("ride_id", "taxi_id", "driver_id", "start_time",
                        F.when(F.col("payment_type") == "", None).otherwise(F.col("payment_type"))
                        .alias("payment_type"),
                        *[F.coalesce(F.col(c), zero).alias(c) for c in ("tip", "tolls",
                                                                          "total_fare")])
    assert _bag(back) == _bag(want)


def test_bike_csv_files_read_back(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.01")
    trips = spark.read.parquet(os.path.join(folder, "bike_trips.parquet"))
    bike_io.trip_lines(trips).write.text(str(tmp_path / "trips"))
    back = bike_io.read_trips(spark, str(tmp_path / "trips"))
    want = trips
    for c in ("start_station", "end_station", "subscription_type", "zip_code"):
        want = want.withColumn(c, F.when(F.col(c) == "", None).otherwise(F.col(c)))
    assert _bag(back) == _bag(want.select(*back.columns))

    stations = spark.read.parquet(os.path.join(folder, "stations.parquet"))
    stations.drop("notes").write.csv(str(tmp_path / "stations"))
    assert _bag(bike_io.read_stations(spark, str(tmp_path / "stations"))) == _bag(stations)


def test_post_attributes_equal_an_xml_parser(spark, data_dir):
    """Every text attribute, white space at its ends included."""
    import xml.etree.ElementTree as ET

    from eventlens.sources.posts import POST_ATTRIBUTES, posts
    lines = spark.read.parquet(f"{data_dir}/sf0.01/post_lines.parquet")
    raw = {}
    for r in lines.collect():
        if r.line and r.line.strip().startswith("<row") and r.line.strip().endswith("/>"):
            attributes = ET.fromstring(r.line.strip()).attrib
            raw[attributes["Id"]] = attributes
    texts = [(a, n) for a, n, kind in POST_ATTRIBUTES if kind == "string"]
    ident = next(n for a, n, _ in POST_ATTRIBUTES if a == "Id")
    rows = posts(lines).collect()
    assert rows
    for r in rows:
        assert {n: r[n] for _, n in texts} == {n: raw[str(r[ident])].get(a) for a, n in texts}
