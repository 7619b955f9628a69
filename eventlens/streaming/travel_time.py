"""Online travel-time prediction on a stream, with the model kept between runs.

Events wait in a buffer until `delay` of event time has passed, so that most late ones are still taken
in order. Then they are released: STARTs are predicted from the model and the ENDs before them, ENDs
are added to the model. The model, the buffer and the time up to which events are released are stored
per micro-batch, so a stopped run goes on where it ended.

Events that come even later are not lost. A late END is added to the model, and the predictions of its
bucket are made again from the stored events, so the results are those of a run over sorted input.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.plans.taxi import end_sums, predict_minutes, travel_events
from eventlens.sources.rides import RIDE_SCHEMA
from eventlens.streaming.io import (KeyedTable, raise_unless_absent, run_available, stream_parquet,
                                    table_path)
from eventlens.streaming.state import MARKS, StateTable, advance_mark, last_batch

BUCKET = ["cell_id", "sector"]
EVENTS = ("ride_id long, is_start boolean, start_time timestamp, event_time timestamp, cell_id int, "
          "sector int, x double, y double, inside boolean")
MODEL = "cell_id int, sector int, n double, sxy double, sxx double"
PREDICTIONS = "ride_id long, start_time timestamp, predicted_minutes int"
# Predictions for events still in the buffer when the input ends; those of any batch replace them.
PROVISIONAL = -1


class TravelTimeStream:
    """The job's tables below `work`, and what one micro-batch does to them."""

    def __init__(self, spark: SparkSession, work: str, delay: str = "4 hours"):
        self.spark, self.work, self.delay = spark, work, delay
        self.predictions = KeyedTable(f"{work}/predictions", ["ride_id"])
        self.model = StateTable(spark, f"{work}/model", MODEL)
        self.buffer = StateTable(spark, f"{work}/buffer", EVENTS)
        self.released = StateTable(spark, f"{work}/released", MARKS)

    def events(self, before: int | None = None) -> DataFrame:
        """All events taken so far, or those of batches before `before`, partitioned by `day`."""
        schema = f"{EVENTS}, day date, _batch long"
        try:
            stored = self.spark.read.schema(schema).parquet(f"{self.work}/events")
        except AnalysisException as error:
            raise_unless_absent(error)
            return self.spark.createDataFrame([], schema)
        return stored if before is None else stored.filter(F.col("_batch") < before)

    def take(self, rides: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of ride rows."""
        new = self._new_events(rides, batch_id)
        before, upto = advance_mark(self.released, new.agg(F.max("event_time")).first()[0], self.delay,
                                    batch_id)
        upto = F.lit(upto).cast("timestamp")
        inside = new.filter("inside").select(*_names(EVENTS))
        is_late = F.coalesce(F.col("event_time") <= F.lit(before).cast("timestamp"), F.lit(False))
        late, waiting = inside.filter(is_late), self.buffer.read(batch_id - 1).unionByName(
            inside.filter(~is_late))
        due = waiting.filter(F.col("event_time") <= upto)
        model = _added(self.model.read(batch_id - 1), late)
        predicted = predict_minutes(due, model)
        if not late.isEmpty():
            predicted = predicted.unionByName(self._predict_again(late, before, batch_id))
        self.predictions.write_batch(predicted, batch_id)
        self.buffer.write(waiting.filter(F.coalesce(F.col("event_time") > upto, F.lit(True))), batch_id)
        self.model.write(_added(model, due), batch_id)

    def _new_events(self, rides: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the events that no earlier batch has delivered. Deliveries of an event agree
        in its time, so only the days of this batch are searched."""
        events = travel_events(rides).withColumn("day", F.to_date("event_time"))
        first, last = rides.agg(*[f(F.when(F.col("is_start"), F.col("start_time"))
                                    .otherwise(F.col("end_time"))) for f in (F.min, F.max)]).first()
        known = self.events(batch_id).filter(F.col("day").between(
            F.to_date(F.lit(first).cast("timestamp")), F.to_date(F.lit(last).cast("timestamp"))))
        path = f"{self.work}/events/_batch={batch_id}"
        (events.join(known.select("ride_id", "is_start"), ["ride_id", "is_start"], "left_anti")
         .write.mode("overwrite").partitionBy("day").parquet(path))
        return self.events().filter(F.col("_batch") == batch_id)

    def _predict_again(self, late: DataFrame, before, batch_id: int) -> DataFrame:
        """Predictions that late events change: those of their buckets from the earliest of them on."""
        since = late.groupBy(*BUCKET).agg(F.min("event_time").alias("since"))
        past = self.events(batch_id + 1).filter("inside").filter(
            F.col("event_time") <= F.lit(before).cast("timestamp"))
        again = predict_minutes(past.join(since, BUCKET, "left_semi").select(*_names(EVENTS)))
        changed = past.filter("is_start").join(since, BUCKET).filter("event_time >= since")
        return again.join(changed.select("ride_id"), "ride_id", "left_semi")

    def finish(self, batch_id: int) -> None:
        """Predict the STARTs that still wait after the last batch. They stay in the buffer, so later
        input can still come before them."""
        self.predictions.write_batch(
            predict_minutes(self.buffer.read(batch_id), self.model.read(batch_id)), PROVISIONAL)


def _names(schema: str) -> list[str]:
    return [column.strip().split(" ")[0] for column in schema.split(",")]


def _added(model: DataFrame, events: DataFrame) -> DataFrame:
    """The model with the ENDs among `events` added."""
    more = events.filter("not is_start").select(*BUCKET, *[v.alias(k) for k, v in end_sums().items()])
    return model.unionByName(more).groupBy(*BUCKET).agg(
        *[F.sum(c).alias(c) for c in ("n", "sxy", "sxx")])


def run_travel_time_prediction(spark: SparkSession, folder: str, work: str, max_files: int | None = None,
                               delay: str = "4 hours") -> DataFrame:
    """Predict the rides of all files not read before, and return the predictions of all runs. Running it
    again with the same `work` folder goes on with the stored model."""
    stream = TravelTimeStream(spark, work, delay)
    run_available(lambda: stream_parquet(spark, table_path(folder, "taxi_rides"), RIDE_SCHEMA, max_files),
                  f"{work}/checkpoint", stream.take)
    stream.finish(last_batch(spark, f"{work}/checkpoint"))
    return stream.predictions.read(spark)
