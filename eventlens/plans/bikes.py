"""Bike-share jobs: trips joined to stations, usage per bike, the busiest bike, long trips,
station distances and daily flow balance per terminal.

Trips are de-duplicated by trip id first (rows sharing a trip id are copies). Stations are a
small dimension table: joins with it are left to AQE, which broadcasts it when its measured
size is under the broadcast threshold and otherwise keeps a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.geo import great_circle_km
from eventlens.session import read_table

LONG_TRIP_S = 3 * 3600

TRIP_COLUMNS = ["trip_id", "duration", "start_date", "start_station", "start_terminal",
                "end_date", "end_station", "end_terminal", "bike_id", "subscription_type",
                "zip_code"]


def distinct_trips(trips: DataFrame, *cols: str) -> DataFrame:
    """One row per trip id (rows sharing a trip id are copies) with the given columns."""
    keep = list(dict.fromkeys(["trip_id", *(cols or TRIP_COLUMNS)]))
    return trips.select(*keep).distinct()


def bike_trips_with_stations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Trips with the station attributes of their start terminal and of their end terminal."""
    t = distinct_trips(trips, "start_terminal", "end_terminal")
    s = stations.select("station_id", "name", "landmark", "lat", "lon")
    sides = []
    for side, col in (("start", "start_terminal"), ("end", "end_terminal")):
        j = t.join(s, t[col] == s.station_id, "inner")
        sides.append(j.select("trip_id", F.lit(side).alias("side"), "station_id", "name",
                              "landmark", "lat", "lon"))
    return sides[0].unionByName(sides[1])


def bike_station_join_counts(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """How many distinct trips join a station by start terminal and by end terminal."""
    t = distinct_trips(trips, "start_terminal", "end_terminal")
    ids = stations.select("station_id").distinct()
    out = []
    for side, col in (("start", "start_terminal"), ("end", "end_terminal")):
        n = t.join(ids, t[col] == ids.station_id, "left_semi").agg(
            F.count(F.lit(1)).alias("trips"))
        out.append(n.select(F.lit(side).alias("side"), "trips"))
    return out[0].unionByName(out[1])


def bike_usage_seconds(trips: DataFrame) -> DataFrame:
    """Distinct trips and total riding seconds (64-bit) per bike."""
    t = distinct_trips(trips, "bike_id", "duration")
    return t.groupBy("bike_id").agg(F.count(F.lit(1)).alias("trips"),
                                    F.sum(F.col("duration").cast("long")).alias("usage_seconds"))


def busiest_bike(trips: DataFrame) -> DataFrame:
    """Global arg-max of usage; among equal totals the largest bike id wins."""
    usage = bike_usage_seconds(trips)
    best = usage.agg(F.max(F.struct("usage_seconds", "bike_id")).alias("b"))
    return best.filter(F.col("b").isNotNull()).select("b.bike_id", "b.usage_seconds")


def busiest_bike_trips(trips: DataFrame) -> DataFrame:
    """Every distinct trip of the busiest bike."""
    top = busiest_bike(trips).select("bike_id")
    t = distinct_trips(trips, "duration", "start_date", "end_date", "start_terminal",
                       "end_terminal", "bike_id")
    # `top` has at most one row.
    return (t.join(F.broadcast(top), "bike_id", "left_semi")
             .select("trip_id", "duration", "start_date", "end_date", "start_terminal",
                     "end_terminal"))


def bike_count(trips: DataFrame) -> DataFrame:
    """Exact number of distinct bikes."""
    return trips.agg(F.count_distinct("bike_id").alias("bikes"))


def long_bike_trips(trips: DataFrame, seconds: int = LONG_TRIP_S) -> DataFrame:
    """Distinct trips lasting strictly longer than `seconds`."""
    t = distinct_trips(trips, "duration")
    return t.filter(F.col("duration") > seconds).select("trip_id", "duration")


def _station_pairs(stations: DataFrame) -> DataFrame:
    a = stations.select(F.col("station_id").alias("from_id"), F.col("lat").alias("lat1"),
                        F.col("lon").alias("lon1"))
    b = stations.select(F.col("station_id").alias("to_id"), F.col("lat").alias("lat2"),
                        F.col("lon").alias("lon2"))
    return a.crossJoin(b)


def station_distances(stations: DataFrame) -> DataFrame:
    """Great-circle distance for every ordered station pair, self pairs included. The result is
    quadratic by definition; Spark makes the pairs within each task, from a broadcast copy of a
    table below its broadcast threshold."""
    pairs = _station_pairs(stations)
    return pairs.select("from_id", "to_id",
                        great_circle_km("lat1", "lon1", "lat2", "lon2").alias("km"))


def farthest_station_pair(stations: DataFrame) -> DataFrame:
    """The pair (from_id >= to_id) with the largest distance; ties go to the larger ids. The
    pairs are reduced by a partial max in each task and never materialised."""
    pairs = _station_pairs(stations).filter(F.col("from_id") >= F.col("to_id"))
    km = great_circle_km("lat1", "lon1", "lat2", "lon2")
    best = pairs.agg(F.max(F.struct(km.alias("km"), "from_id", "to_id")).alias("b"))
    return best.filter(F.col("b").isNotNull()).select("b.from_id", "b.to_id", "b.km")


def station_daily_flow_balance(trips: DataFrame) -> DataFrame:
    """Per terminal and calendar day: departures, arrivals and the net change in bikes."""
    t = distinct_trips(trips, "start_terminal", "start_date", "end_terminal", "end_date")
    dep = t.select(F.col("start_terminal").alias("terminal"),
                   F.to_date("start_date").alias("day"), F.lit(1).alias("d"), F.lit(0).alias("a"))
    arr = t.select(F.col("end_terminal").alias("terminal"), F.to_date("end_date").alias("day"),
                   F.lit(0).alias("d"), F.lit(1).alias("a"))
    flows = dep.unionByName(arr).groupBy("terminal", "day").agg(
        F.sum("d").cast("long").alias("departures"), F.sum("a").cast("long").alias("arrivals"))
    return flows.withColumn("net", F.col("arrivals") - F.col("departures"))


def trip_durations_by_subscription_per_day(trips: DataFrame) -> DataFrame:
    """Per subscription type (null as its own group) and calendar day of the start: trips,
    mean and longest duration in seconds."""
    t = distinct_trips(trips, "duration", "start_date", "subscription_type")
    return (t.groupBy("subscription_type", F.to_date("start_date").alias("day"))
             .agg(F.count(F.lit(1)).alias("trips"), F.avg("duration").alias("avg_seconds"),
                  F.max("duration").alias("max_seconds")))


def bike_share_reports(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """All bike-share reports in one long table (report, key, value) for printing or saving:
    join counts, usage per bike, the busiest bike and its trips, the farthest stations, the bike
    count and the long trips."""
    def rows(df: DataFrame, report: str, key, value) -> DataFrame:
        return df.select(F.lit(report).alias("report"), key.cast("string").alias("key"),
                         value.cast("double").alias("value"))
    parts = [
        rows(bike_station_join_counts(trips, stations), "station_join_count", F.col("side"),
             F.col("trips")),
        rows(bike_usage_seconds(trips), "usage_seconds", F.col("bike_id"),
             F.col("usage_seconds")),
        rows(busiest_bike(trips), "busiest_bike", F.col("bike_id"), F.col("usage_seconds")),
        rows(busiest_bike_trips(trips), "busiest_bike_trip", F.col("trip_id"),
             F.col("duration")),
        rows(farthest_station_pair(stations), "farthest_station_pair",
             F.concat_ws("-", "from_id", "to_id"), F.col("km")),
        rows(bike_count(trips), "bike_count", F.lit("all"), F.col("bikes")),
        rows(long_bike_trips(trips), "long_trip", F.col("trip_id"), F.col("duration")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bike_trips")


def _stations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stations")


def bike_trips_with_stations_job(spark: SparkSession, folder: str) -> DataFrame:
    return bike_trips_with_stations(_trips(spark, folder), _stations(spark, folder))


def bike_station_join_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return bike_station_join_counts(_trips(spark, folder), _stations(spark, folder))


def bike_usage_seconds_job(spark: SparkSession, folder: str) -> DataFrame:
    return bike_usage_seconds(_trips(spark, folder))


def busiest_bike_job(spark: SparkSession, folder: str) -> DataFrame:
    return busiest_bike(_trips(spark, folder))


def busiest_bike_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    return busiest_bike_trips(_trips(spark, folder))


def bike_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return bike_count(_trips(spark, folder))


def long_bike_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    return long_bike_trips(_trips(spark, folder))


def station_distances_job(spark: SparkSession, folder: str) -> DataFrame:
    return station_distances(_stations(spark, folder))


def farthest_station_pair_job(spark: SparkSession, folder: str) -> DataFrame:
    return farthest_station_pair(_stations(spark, folder))


def station_daily_flow_balance_job(spark: SparkSession, folder: str) -> DataFrame:
    return station_daily_flow_balance(_trips(spark, folder))


def trip_durations_by_subscription_per_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return trip_durations_by_subscription_per_day(_trips(spark, folder))


def bike_share_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    return bike_share_reports(_trips(spark, folder), _stations(spark, folder))
