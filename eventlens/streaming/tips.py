"""Hourly tips per driver on a stream: an hour is written once it is complete, and again if it changes.

Fares are stored by hour. When the stream's event time has passed an hour by `delay`, its sums are
computed from its fares and written. A fare or correction that comes later makes its hour new again, so
the sums are right however late fares arrive, and a batch reads only the hours that it writes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.timefn import hour_start
from eventlens.plans.fares import hourly_tips
from eventlens.sources.rides import FARE_SCHEMA
from eventlens.streaming.io import run_available, stream_parquet, table_path
from eventlens.streaming.state import MARKS, StateTable, advance_mark, last_batch

FARES = ("ride_id long, driver_id long, start_time timestamp, tip float, arrival_time timestamp, "
         "hour timestamp, _batch long")
# Hours written because the input has ended; those of any batch replace them.
PROVISIONAL = -1


def _end(hour: str) -> Column:
    return F.col(hour) + F.expr("INTERVAL 1 HOUR")


class HourlyTipsStream:
    """The job's tables below `work`, and what one micro-batch does to them."""

    def __init__(self, spark: SparkSession, work: str, delay: str = "12 hours"):
        self.spark, self.work, self.delay = spark, work, delay
        self.marks = StateTable(spark, f"{work}/marks", MARKS)

    def _fares(self, upto: int) -> DataFrame:
        stored = self.spark.read.schema(FARES).parquet(f"{self.work}/fares")
        return stored.filter(F.col("_batch") <= upto)

    def take(self, fares: DataFrame, batch_id: int) -> None:
        (fares.select("ride_id", "driver_id", "start_time", "tip", "arrival_time",
                      hour_start("start_time").alias("hour"))
         .write.mode("overwrite").partitionBy("hour").parquet(f"{self.work}/fares/_batch={batch_id}"))
        before, final = advance_mark(self.marks, fares.agg(F.max("start_time")).first()[0], self.delay,
                                     batch_id)
        before, final = (F.lit(t).cast("timestamp") for t in (before, final))
        stored, ends = self._fares(batch_id), _end("hour")
        changed = stored.filter(F.col("_batch") == batch_id).select("hour").distinct()
        passed = stored.filter((ends <= final) & F.coalesce(ends > before, F.lit(True))).select("hour")
        self._write(stored, changed.filter(ends <= final).union(passed).distinct(), batch_id)

    def _write(self, stored: DataFrame, hours: DataFrame, batch_id: int) -> None:
        """Write the sums of some hours. One row per hour is a small table at any size, so its values are
        given to the scan, which then reads these hours only."""
        wanted = [row.hour for row in hours.collect()]
        fares = stored.filter(F.col("hour").isin(wanted)) if wanted else stored.limit(0)
        hourly_tips(fares).write.mode("overwrite").parquet(f"{self.work}/hours/_batch={batch_id}")

    def finish(self, batch_id: int) -> None:
        """Write the hours that aren't complete when the input ends."""
        stored, final = self._fares(batch_id), F.lit(self.marks.read(batch_id).first().final)
        self._write(stored, stored.filter(_end("hour") > final.cast("timestamp"))
                    .select("hour").distinct(), PROVISIONAL)

    def hours(self) -> DataFrame:
        """The last sums written for each hour."""
        newest = F.max("_batch").over(Window.partitionBy("window_end"))
        written = self.spark.read.parquet(f"{self.work}/hours")
        return written.withColumn("newest", newest).filter("_batch = newest").select(
            "window_end", "driver_id", "tips")


def run_hourly_tips(spark: SparkSession, folder: str, work: str, max_files: int | None = None,
                    delay: str = "12 hours") -> DataFrame:
    """Add the fares of all files not read before; returns the tips of every hour so far."""
    stream = HourlyTipsStream(spark, work, delay)
    run_available(lambda: stream_parquet(spark, table_path(folder, "taxi_fares"), FARE_SCHEMA, max_files),
                  f"{work}/checkpoint", stream.take)
    stream.finish(last_batch(spark, f"{work}/checkpoint"))
    return stream.hours()
