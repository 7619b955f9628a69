"""Batch jobs over taxi fares, alone and paired with ride STARTs.

Money is summed exactly: each float amount is read as cents (rounded to 2 decimals) and summed as
DECIMAL(18,2). A later fare for a ride replaces an earlier one (`latest_fares`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import geo
from eventlens.functions.timefn import hour_start, utc_day
from eventlens.operators.ordered import ordered_prefix
from eventlens.session import read_table, scratch_path
from eventlens.sources.rides import distinct_kind, latest_fares

MATCH_TOLERANCE_S = 60
WITHHOLD_MODULUS = 1000


def cents(col) -> Column:
    """A float amount as an exact DECIMAL(18,2), rounded half up to whole cents."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c.cast("double"), 2).cast("decimal(18,2)")


def _money_sum(col) -> Column:
    return F.sum(col).cast("decimal(18,2)")


# --- fares alone ---------------------------------------------------------------------------

def hourly_tips(fares: DataFrame, size: str = "1 hour") -> DataFrame:
    """Sum of tips per driver in each tumbling window of fare time, labelled by the window end.
    Works on a stream too when the input carries a watermark on start_time."""
    latest = latest_fares(fares.select("ride_id", "driver_id", "start_time", "tip",
                                       "arrival_time"))
    sums = (latest.groupBy(F.window("start_time", size).alias("w"), "driver_id")
                  .agg(_money_sum(cents(F.coalesce(F.col("tip"), F.lit(0.0)))).alias("tips")))
    return sums.select(F.col("w.end").alias("window_end"), "driver_id", "tips")


def hourly_top_driver(fares: DataFrame) -> DataFrame:
    """The driver with the largest tip sum per hour; ties go to the smallest driver id."""
    per_driver = hourly_tips(fares)
    best = per_driver.groupBy("window_end").agg(
        F.max(F.struct("tips", (-F.col("driver_id")).alias("neg_driver"), "driver_id"))
        .alias("b"))
    return best.select("window_end", "b.driver_id", "b.tips")


def hourly_running_top_driver(fares: DataFrame) -> DataFrame:
    """Within each hour, the tip leader after each fare in arrival order (ties by ride id).

    Both running quantities are balanced prefix aggregates: the driver's running tip sum per
    (hour, driver), then the running maximum of (sum, -driver) per hour.
    """
    latest = latest_fares(fares.select("ride_id", "driver_id", "start_time", "tip",
                                       "arrival_time"))
    f = (latest.withColumn("window_start", hour_start("start_time"))
               .withColumn("tip_c", cents(F.coalesce(F.col("tip"), F.lit(0.0)))))
    order = [F.col("arrival_time"), F.col("ride_id")]
    running = ordered_prefix(f, order, {"driver_tips": F.col("tip_c")}, how="sum",
                             keys=["window_start", "driver_id"], inclusive=True)
    running = running.withColumn("driver_tips", F.col("driver_tips").cast("decimal(18,2)"))
    lead = ordered_prefix(
        running, order,
        {"leader": F.struct(F.col("driver_tips"), (-F.col("driver_id")).alias("neg_driver"),
                            F.col("driver_id"))},
        how="max", keys=["window_start"], inclusive=True)
    return lead.select((F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                       "ride_id", "arrival_time", F.col("leader.driver_id").alias("driver_id"),
                       F.col("leader.driver_tips").alias("tips"))


def fare_corrections(fares: DataFrame) -> DataFrame:
    """Rides whose fare was sent more than once with different content: first and final amounts."""
    distinct = fares.distinct()
    v = F.struct("arrival_time", F.coalesce(F.col("tip"), F.lit(0.0).cast("float")).alias("tip"),
                 "total_fare")
    agg = (distinct.groupBy("ride_id")
                   .agg(F.count(F.lit(1)).alias("versions"), F.min(v).alias("f"),
                        F.max(v).alias("l"))
                   .filter(F.col("versions") >= 2))
    return agg.select("ride_id", "versions", F.col("f.tip").alias("first_tip"),
                      F.col("l.tip").alias("final_tip"), F.col("f.total_fare").alias("first_total"),
                      F.col("l.total_fare").alias("final_total"),
                      F.col("l.arrival_time").alias("final_arrival"))


FARE_REQUIRED = ["ride_id", "taxi_id", "driver_id", "start_time", "total_fare"]


def fare_validity() -> Column:
    """True when a fare row has every required field."""
    cond = F.lit(True)
    for c in FARE_REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return cond


def clean_fares(fares: DataFrame) -> DataFrame:
    """Valid fares, one per ride (the latest arrival wins), empty amounts as 0.0. Idempotent."""
    valid = fares.filter(fare_validity())
    latest = latest_fares(valid)
    zero = F.lit(0.0).cast("float")
    return latest.select("ride_id", "taxi_id", "driver_id", "start_time", "payment_type",
                         F.coalesce(F.col("tip"), zero).alias("tip"),
                         F.coalesce(F.col("tolls"), zero).alias("tolls"),
                         "total_fare", "arrival_time")


def invalid_fares(fares: DataFrame) -> DataFrame:
    """Fare rows missing a required field (the quarantine of the fare ingest)."""
    return fares.filter(~fare_validity())


def fare_record() -> Column:
    """The 8-field text layout of a fare: ids, UTC start time, payment type and amounts;
    nulls become empty fields and floats keep enough digits to read back exactly."""
    def txt(c):
        return F.coalesce(F.col(c).cast("string"), F.lit(""))
    ts = F.coalesce(F.date_format("start_time", "yyyy-MM-dd HH:mm:ss"), F.lit(""))
    return F.concat_ws(",", txt("ride_id"), txt("taxi_id"), txt("driver_id"), ts,
                       F.coalesce(F.col("payment_type"), F.lit("")), txt("tip"), txt("tolls"),
                       txt("total_fare"))


def fare_records(fares: DataFrame) -> DataFrame:
    """Each fare row as an 8-field text record, keyed by ride id."""
    return fares.select("ride_id", fare_record().alias("record"))


def payment_mix_per_day(fares: DataFrame) -> DataFrame:
    """Fares (latest per ride) and exact takings per normalised payment type and UTC day."""
    latest = latest_fares(fares.select("ride_id", "start_time", "payment_type", "total_fare",
                                       "arrival_time"))
    return (latest.groupBy(utc_day("start_time").alias("day"),
                           F.upper(F.trim(F.col("payment_type"))).alias("payment_type"))
                  .agg(F.count(F.lit(1)).alias("fares"),
                       _money_sum(cents("total_fare")).alias("total")))


def driver_hourly_earnings(fares: DataFrame) -> DataFrame:
    """Per driver and hour of fare time (latest fare per ride): fares, takings, tips and tolls,
    each summed exactly in cents; empty tips and tolls count as zero."""
    latest = latest_fares(fares.select("ride_id", "driver_id", "start_time", "tip", "tolls",
                                       "total_fare", "arrival_time"))
    zero = F.lit(0.0)
    return (latest.groupBy(hour_start("start_time").alias("window_start"), "driver_id")
                  .agg(F.count(F.lit(1)).alias("fares"),
                       _money_sum(cents("total_fare")).alias("total"),
                       _money_sum(cents(F.coalesce(F.col("tip"), zero))).alias("tips"),
                       _money_sum(cents(F.coalesce(F.col("tolls"), zero))).alias("tolls")))


# --- rides and fares ---------------------------------------------------------------------

def _starts(rides: DataFrame, *cols: str, where=None) -> DataFrame:
    """START events, one per ride (the earliest delivery decides its values), then `where`."""
    keep = ["ride_id", "is_start", "arrival_time", *cols]
    starts = distinct_kind(rides.select(*dict.fromkeys(keep)), True)
    return starts if where is None else starts.filter(where)


def hourly_revenue_by_pickup_cell(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Paired STARTs inside the box and exact fare revenue per pickup cell and UTC hour."""
    starts = _starts(rides, "start_time", "start_lon", "start_lat",
                     where=geo.in_box("start_lon", "start_lat"))
    paid = latest_fares(fares.select("ride_id", "total_fare", "arrival_time"))
    pairs = starts.join(paid.select("ride_id", "total_fare"), "ride_id")
    return (pairs.groupBy(hour_start("start_time").alias("window_start"),
                          geo.cell_id("start_lon", "start_lat").alias("cell_id"))
                 .agg(F.count(F.lit(1)).alias("rides"),
                      _money_sum(cents("total_fare")).alias("revenue")))


def rides_with_fares(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """One-to-one pairs of each ride's START and its (latest) fare, on ride id."""
    starts = _starts(rides, "taxi_id", "driver_id", "start_time", "passenger_cnt")
    paid = latest_fares(fares).select("ride_id", "payment_type", "tip", "tolls", "total_fare")
    pairs = starts.join(paid, "ride_id")
    return pairs.select("ride_id", "taxi_id", "driver_id", "start_time", "passenger_cnt",
                        "payment_type", "tip", "tolls", "total_fare")


def ride_fare_reconcile(rides: DataFrame, fares: DataFrame,
                        tolerance_s: int = MATCH_TOLERANCE_S,
                        withhold_modulus: int | None = WITHHOLD_MODULUS) -> DataFrame:
    """Matched pairs, rides without fare and fares without ride, tagged by `status`.

    A START and a fare match on ride id when their start times differ by at most the tolerance;
    a pair that fails the time test yields one unmatched row on each side.
    """
    src = rides if withhold_modulus is None else rides.filter(
        F.col("ride_id") % withhold_modulus != 0)
    s = _starts(src, "start_time", "taxi_id", "driver_id").select(
        "ride_id", "start_time", "taxi_id", "driver_id")
    f = latest_fares(fares.select("ride_id", "start_time", "taxi_id", "driver_id", "total_fare",
                                  "arrival_time")).select(
        F.col("ride_id").alias("f_ride"), F.col("start_time").alias("f_start"),
        F.col("taxi_id").alias("f_taxi"), F.col("driver_id").alias("f_driver"), "total_fare")
    gap = F.abs(F.unix_micros("start_time") - F.unix_micros("f_start"))
    cond = (F.col("ride_id") == F.col("f_ride")) & (gap <= tolerance_s * 1_000_000)
    j = s.join(f, cond, "full_outer")
    status = (F.when(F.col("ride_id").isNotNull() & F.col("f_ride").isNotNull(), F.lit("matched"))
               .when(F.col("ride_id").isNotNull(), F.lit("unmatched_ride"))
               .otherwise(F.lit("unmatched_fare")))
    return j.select(F.coalesce("ride_id", "f_ride").alias("ride_id"), status.alias("status"),
                    F.coalesce("start_time", "f_start").alias("start_time"),
                    F.coalesce("taxi_id", "f_taxi").alias("taxi_id"),
                    F.coalesce("driver_id", "f_driver").alias("driver_id"),
                    F.when(F.col("ride_id").isNotNull() & F.col("f_ride").isNull(),
                           F.lit(None).cast("float")).otherwise(F.col("total_fare"))
                    .alias("total_fare"))


def unmatched_fare_rate_per_hour(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Hourly START, fare, matched and orphan counts. STARTs and fares are tagged, unioned and
    reduced per ride id in one grouped pass (one shuffle, no join); each ride then contributes
    its START to the hour of the START and its fare to the hour of the fare."""
    s = rides.filter(F.col("is_start")).select(
        "ride_id", F.lit(True).alias("is_ride"), "start_time", "arrival_time")
    f = fares.select("ride_id", F.lit(False).alias("is_ride"), "start_time", "arrival_time")
    both = s.unionByName(f)
    per_ride = both.groupBy("ride_id").agg(
        F.max(F.col("is_ride").cast("int")).alias("has_start"),
        F.max((~F.col("is_ride")).cast("int")).alias("has_fare"),
        F.min_by(F.when(F.col("is_ride"), F.col("start_time")),
                 F.when(F.col("is_ride"), F.col("arrival_time"))).alias("s_time"),
        F.max_by(F.when(~F.col("is_ride"), F.col("start_time")),
                 F.when(~F.col("is_ride"), F.col("arrival_time"))).alias("f_time"))
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    start_row = F.struct(hour_start("s_time").alias("window_start"), one.alias("starts"),
                         zero.alias("fares"), (F.col("has_fare") == 1).cast("long").alias("matched"),
                         (F.col("has_fare") == 0).cast("long").alias("rides_without_fare"),
                         zero.alias("fares_without_ride"), (F.col("has_start") == 1).alias("_keep"))
    fare_row = F.struct(hour_start("f_time").alias("window_start"), zero.alias("starts"),
                        one.alias("fares"), zero.alias("matched"), zero.alias("rides_without_fare"),
                        (F.col("has_start") == 0).cast("long").alias("fares_without_ride"),
                        (F.col("has_fare") == 1).alias("_keep"))
    rows = per_ride.select(F.inline(F.array(start_row, fare_row))).filter("_keep")
    return rows.groupBy("window_start").agg(
        *[F.sum(c).alias(c) for c in ("starts", "fares", "matched", "rides_without_fare",
                                      "fares_without_ride")])


# --- (spark, folder) jobs ----------------------------------------------------------------------

def _fares(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "taxi_fares")


def _rides(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "taxi_rides")


def hourly_tips_job(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_tips(_fares(spark, folder))


def hourly_top_driver_job(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_top_driver(_fares(spark, folder))


def hourly_running_top_driver_job(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_running_top_driver(_fares(spark, folder))


def fare_corrections_job(spark: SparkSession, folder: str) -> DataFrame:
    return fare_corrections(_fares(spark, folder))


def driver_hourly_earnings_job(spark: SparkSession, folder: str) -> DataFrame:
    return driver_hourly_earnings(_fares(spark, folder))


def payment_mix_per_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return payment_mix_per_day(_fares(spark, folder))


def hourly_revenue_by_pickup_cell_job(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_revenue_by_pickup_cell(_rides(spark, folder), _fares(spark, folder))


def rides_with_fares_job(spark: SparkSession, folder: str) -> DataFrame:
    return rides_with_fares(_rides(spark, folder), _fares(spark, folder))


def ride_fare_reconcile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile and write matched pairs, unmatched rides and unmatched fares to three outputs
    (one folder per status below the checkpoint folder); returns what was written."""
    from eventlens.streaming.io import route
    out = ride_fare_reconcile(_rides(spark, folder), _fares(spark, folder))
    path = route(out, "status", scratch_path(spark, "reconcile"))
    return spark.read.parquet(path).select(*out.columns)


def unmatched_fare_rate_per_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    return unmatched_fare_rate_per_hour(_rides(spark, folder), _fares(spark, folder))
