"""Jobs over user click events: per-second counts, late-row diversion and ordered release.

The watermark a row sees is the greatest event time among the rows that arrived before it (in
arrival order, ties by event id). It is a running maximum over the whole feed, computed as a
balanced prefix aggregate (`ordered_prefix`) instead of an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.timefn import floor_to
from eventlens.operators.ordered import ordered_prefix, sequence_number
from eventlens.session import read_table, scratch_path


def arrival_order():
    """Arrival order of user events: arrival time, ties by event id."""
    return [F.col("arrival_time"), F.col("event_id")]


def distinct_user_events(events: DataFrame) -> DataFrame:
    """Rows with the same event_id are copies; keep one."""
    return events.select("event_id", "event_ts", "user_id", "source_partition",
                         "arrival_time").distinct()


def with_arrival_watermark(events: DataFrame) -> DataFrame:
    """Add `max_seen`: the greatest event_ts among rows earlier in arrival order (null first)."""
    return ordered_prefix(events, arrival_order(), {"max_seen": F.col("event_ts")}, how="max")


def add_one_transform(events: DataFrame) -> DataFrame:
    """A stateless map (source_partition + 1); identical in batch and on a stream."""
    return events.select("event_id", (F.col("source_partition") + 1).cast("long").alias("value"))


def user_event_counts_per_second(events: DataFrame) -> DataFrame:
    ev = distinct_user_events(events)
    counts = ev.groupBy(F.window("event_ts", "1 second").alias("w"), "user_id").agg(
        F.count(F.lit(1)).alias("events"))
    return counts.select(F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), "user_id", "events")


def split_late_user_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(on-time counts per user and second, late rows). A row is late when its one-second
    window had already closed: window end at or before the watermark it saw."""
    ev = with_arrival_watermark(distinct_user_events(events))
    ev = ev.withColumn("window_end", floor_to("event_ts", 1) + F.expr("INTERVAL 1 SECOND"))
    is_late = F.col("max_seen").isNotNull() & (F.col("window_end") <= F.col("max_seen"))
    late = ev.filter(is_late).select("event_id", "user_id", "event_ts", "arrival_time",
                                     "window_end")
    on_time = user_event_counts_per_second(ev.filter(~is_late))
    return on_time, late


def late_user_events(events: DataFrame) -> DataFrame:
    """The late rows of `split_late_user_events`."""
    return split_late_user_events(events)[1]


def late_event_rate(events: DataFrame) -> DataFrame:
    """Late rows per one-second window of arrival time."""
    late = late_user_events(events)
    counts = late.groupBy(F.window("arrival_time", "1 second").alias("w")).agg(
        F.count(F.lit(1)).alias("late"))
    return counts.select(F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), "late")


def sorted_user_events(events: DataFrame, delay_s: float = 1.0) -> DataFrame:
    """Release in event-time order behind a watermark trailing the greatest seen event time by
    `delay_s`; rows at or behind it are dropped. Numbered by a gap-free global sequence."""
    ev = with_arrival_watermark(distinct_user_events(events))
    micros = int(delay_s * 1_000_000)
    wm = F.timestamp_micros(F.unix_micros("max_seen") - F.lit(micros))
    kept = ev.filter(F.col("max_seen").isNull() | (F.col("event_ts") > wm))
    numbered = sequence_number(kept, [F.col("event_ts"), F.col("event_id")], "seq")
    return numbered.select("seq", "event_id", "user_id", "event_ts")


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_events")


def add_one_transform_job(spark: SparkSession, folder: str) -> DataFrame:
    return add_one_transform(_events(spark, folder))


def user_event_counts_per_second_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_event_counts_per_second(_events(spark, folder))


def late_user_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the on-time counts per user and second (main output) and the late rows (side
    output) below the checkpoint folder; returns the late rows."""
    on_time, late = split_late_user_events(_events(spark, folder))
    base = scratch_path(spark, "user_lateness")
    on_time.write.mode("errorifexists").parquet(f"{base}/on_time_counts")
    late.write.mode("errorifexists").parquet(f"{base}/late")
    return spark.read.parquet(f"{base}/late")


def late_event_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_event_rate(_events(spark, folder))


def sorted_user_events_job(spark: SparkSession, folder: str) -> DataFrame:
    return sorted_user_events(_events(spark, folder))
