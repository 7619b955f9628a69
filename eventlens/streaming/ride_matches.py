"""STARTs matched with their ENDs on a stream, and alerts for rides that don't end in time.

The state holds one row per ride that isn't settled: a START without END, or an END without START. A
START is reported as timed out once the stream's event time has passed its limit. If its END turns up
later after all, the report is replaced, so late events are never dropped. The sink holds every report in
a folder per status; alerts are the timed-out rides in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import geo
from eventlens.sources.rides import RIDE_SCHEMA
from eventlens.streaming.io import KeyedTable, run_available, stream_parquet, table_path
from eventlens.streaming.state import MARKS, StateTable, advance_mark, last_batch

OPEN = ("ride_id long, start struct<start_time: timestamp, taxi_id: long, driver_id: long>, "
        "end_time timestamp, reported boolean")
MATCHED, TIMED_OUT = "matched", "timed_out"
# Reports made because the input has ended; those of any batch replace them.
PROVISIONAL = -1


class RideMatchStream:
    """The job's tables below `work`, and what one micro-batch does to them."""

    def __init__(self, spark: SparkSession, work: str, within: str = "2 hours", delay: str = "10 minutes"):
        self.spark, self.delay, self.within = spark, delay, F.expr(f"INTERVAL {within}")
        self.reports = KeyedTable(f"{work}/reports", ["ride_id"])
        self.open = StateTable(spark, f"{work}/open", OPEN)
        self.marks = StateTable(spark, f"{work}/marks", MARKS)

    def take(self, events: DataFrame, batch_id: int) -> None:
        """Process ride events that no earlier batch has delivered."""
        event_time = F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time"))
        final = advance_mark(self.marks, events.agg(F.max(event_time)).first()[0], self.delay, batch_id)[1]
        new = events.select(
            "ride_id", F.when(F.col("is_start"), F.struct("start_time", "taxi_id", "driver_id")).alias(
                "start"), F.when(~F.col("is_start"), F.col("end_time")).alias("end_time"),
            F.lit(False).alias("reported"))
        rides = (self.open.read(batch_id - 1).unionByName(new).groupBy("ride_id").agg(
            *[F.max(c).alias(c) for c in ("start", "end_time", "reported")]).persist())
        complete = F.col("start").isNotNull() & F.col("end_time").isNotNull()
        overdue = F.col("start").isNotNull() & F.coalesce(
            F.col("start.start_time") + self.within <= F.lit(final).cast("timestamp"), F.lit(False))
        self._report(rides.filter(complete | (overdue & ~F.col("reported"))), batch_id)
        self.open.write(rides.filter(~complete).withColumn("reported", F.col("reported") | overdue), batch_id)
        rides.unpersist()

    def _report(self, rides: DataFrame, batch_id: int) -> None:
        start, end = F.col("start.start_time"), F.col("end_time")
        in_time = F.coalesce((end >= start) & (end < start + self.within), F.lit(False))
        self.reports.write_batch(rides.select(
            "ride_id", F.when(in_time, MATCHED).otherwise(TIMED_OUT).alias("status"), "start.start_time",
            F.when(in_time, end).alias("end_time"), "start.taxi_id", "start.driver_id"), batch_id,
            partition_by=["status"])

    def finish(self, batch_id: int) -> None:
        """Report the STARTs that still wait after the last batch. They stay in the state, so that an END
        in later input still counts."""
        self._report(self.open.read(batch_id).filter("start is not null and not reported"), PROVISIONAL)


def run_start_end_matches(spark: SparkSession, folder: str, work: str, max_files: int | None = None,
                          in_box_only: bool = False) -> DataFrame:
    """Match the rides of all files not read before. Returns the sink: one row per START so far."""
    stream = RideMatchStream(spark, work)

    def source() -> DataFrame:
        rides = stream_parquet(spark, table_path(folder, "taxi_rides"), RIDE_SCHEMA, max_files)
        if in_box_only:
            rides = rides.filter(geo.in_box("start_lon", "start_lat") & geo.in_box("end_lon", "end_lat"))
        return rides.dropDuplicates(["ride_id", "is_start"])

    run_available(source, f"{work}/checkpoint", stream.take)
    stream.finish(last_batch(spark, f"{work}/checkpoint"))
    return stream.reports.read(spark).select("ride_id", "status", "start_time", "end_time", "taxi_id",
                                             "driver_id")


def run_long_ride_alerts(spark: SparkSession, folder: str, work: str, max_files: int | None = None
                         ) -> DataFrame:
    """Alerts for rides inside the city box that don't end in time, as they stand in the sink."""
    reports = run_start_end_matches(spark, folder, work, max_files, in_box_only=True)
    return reports.filter(F.col("status") == TIMED_OUT).select("ride_id", "start_time", "taxi_id",
                                                               "driver_id")
