"""The whole feed of user events in event-time order, and how many events come late, as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.timefn import floor_to
from eventlens.operators.ordered import ordered_prefix, sequence_number
from eventlens.plans.user_events import arrival_order
from eventlens.streaming.io import KeyedTable, run_available, stream_parquet
from eventlens.streaming.jobs import run_late_user_events
from eventlens.streaming.state import StateTable, last_batch

EVENTS = "event_id long, user_id string, event_ts timestamp, arrival_time timestamp"


class SortedEventStream:
    """Releases events once no earlier one can follow: `delay_s` behind the greatest event time seen.

    Events wait in a stored buffer. Each batch releases those behind the watermark in one balanced sort
    and goes on numbering where the last one stopped. An event at or behind the watermark that stood when
    it arrived is dropped, so what is released never changes."""

    def __init__(self, spark: SparkSession, work: str, delay_s: int):
        self.spark, self.delay = spark, F.expr(f"INTERVAL {delay_s} SECONDS")
        self.sorted = KeyedTable(f"{work}/sorted", ["seq"])
        self.buffer = StateTable(spark, f"{work}/buffer", EVENTS)
        self.marks = StateTable(spark, f"{work}/marks", "seen timestamp, released long")

    def take(self, events: DataFrame, batch_id: int) -> None:
        mark = self.marks.read(batch_id - 1).first()
        carried = F.lit(mark and mark.seen).cast("timestamp")
        seen = ordered_prefix(events.select("event_id", "user_id", "event_ts", "arrival_time"),
                              arrival_order(), {"seen": F.col("event_ts")}, how="max")
        late = F.col("event_ts") <= F.greatest("seen", carried) - self.delay
        waiting = self.buffer.read(batch_id - 1).unionByName(
            seen.filter(~F.coalesce(late, F.lit(False))).drop("seen")).persist()
        upto = F.lit(events.agg(F.greatest(F.max("event_ts"), carried)).first()[0]).cast("timestamp")
        due = F.col("event_ts") <= upto - self.delay
        before = mark.released if mark else 0
        self._release(waiting.filter(due), before, batch_id)
        self.buffer.write(waiting.filter(~due), batch_id)
        self.marks.write(waiting.filter(due).agg(
            upto.alias("seen"), (F.count("*") + before).alias("released")), batch_id)
        waiting.unpersist()

    def _release(self, events: DataFrame, before: int, batch_id: int) -> None:
        numbered = sequence_number(events, [F.col("event_ts"), F.col("event_id")])
        self.sorted.write_batch(numbered.select((F.col("seq") + before).alias("seq"), "event_id", "user_id",
                                                "event_ts"), batch_id)

    def finish(self, batch_id: int) -> None:
        """Release what still waits after the last batch. It stays in the buffer, so events of later input
        can come before it and take its numbers."""
        if batch_id >= 0:
            self._release(self.buffer.read(batch_id), self.marks.read(batch_id).first().released, -1)


def run_sorted_user_events(spark: SparkSession, source: str, work: str, max_files: int | None = None,
                           delay_s: int = 1) -> DataFrame:
    """Sort the events of all files not read before, in arrival order, behind those of earlier runs."""
    stream = SortedEventStream(spark, work, delay_s)
    schema = spark.read.parquet(source).schema
    run_available(lambda: stream_parquet(spark, source, schema, max_files).dropDuplicates(["event_id"]),
                  f"{work}/checkpoint", stream.take)
    stream.finish(last_batch(spark, f"{work}/checkpoint"))
    return stream.sorted.read(spark)


def run_late_event_rate(spark: SparkSession, source: str, work: str, max_files: int | None = None
                        ) -> DataFrame:
    """Late events per second of arrival, from the late rows that the stream has diverted."""
    late = run_late_user_events(spark, source, work, max_files)[1]
    start = floor_to("arrival_time", 1)
    return late.groupBy(start.alias("window_start"), (start + F.expr("INTERVAL 1 SECOND")).alias(
        "window_end")).agg(F.count("*").alias("late"))
