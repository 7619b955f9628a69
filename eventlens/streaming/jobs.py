"""Structured Streaming forms of the jobs, with checkpoints so that a stopped run resumes
without lost or repeated output.

Each `run_*` function reads its input tables as file streams, processes everything available
(`availableNow`), writes to an idempotent sink and returns the sink's current contents as a
batch DataFrame. Calling it again with the same `work` folder resumes from the checkpoint and
only processes new input files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import geo
from eventlens.plans.fares import cents, clean_fares, invalid_fares
from eventlens.plans.ingest import clean_ride_events, invalid_ride_events
from eventlens.sources.rides import FARE_SCHEMA, RIDE_SCHEMA
from eventlens.streaming.io import (KeyedTable, raise_unless_absent, run_available, stream_parquet,
                                    table_path)

# Event-time slack of the streaming joins and windows. Events later than this behind the greatest
# event time seen are dropped by Spark's watermark. A fare's event time is its ride's start and it
# arrives after the ride has ended, up to half a day later, so the slack is a day.
DEFAULT_LATENESS = "1 day"


def _rides_stream(spark, folder, max_files=None):
    return stream_parquet(spark, table_path(folder, "taxi_rides"), RIDE_SCHEMA, max_files)


def _fares_stream(spark, folder, max_files=None):
    return stream_parquet(spark, table_path(folder, "taxi_fares"), FARE_SCHEMA, max_files)


# --- stateless ------------------------------------------------------------------------------------

def run_add_one(spark: SparkSession, source: str, work: str) -> DataFrame:
    """The add-one map as a stream: each micro-batch is written under its batch id."""
    from eventlens.plans.user_events import add_one_transform
    schema = spark.read.parquet(source).schema
    out = f"{work}/out"

    def sink(batch, batch_id):
        add_one_transform(batch).write.mode("overwrite").parquet(f"{out}/_batch={batch_id:012d}")

    run_available(lambda: stream_parquet(spark, source, schema), f"{work}/checkpoint", sink)
    return spark.read.parquet(out).drop("_batch")


# --- ingest with upsert ------------------------------------------------------------------------

def run_ride_events_ingest(spark: SparkSession, folder: str, work: str,
                           max_files: int | None = None) -> DataFrame:
    """Validate ride events, quarantine invalid rows and upsert one row per (ride_id, is_start),
    the earliest delivery winning, into `work/table`."""
    table = KeyedTable(f"{work}/table", ["ride_id", "is_start"],
                       [-F.unix_micros("arrival_time")])

    def sink(batch, batch_id):
        batch = batch.persist()
        invalid_ride_events(batch).write.mode("overwrite").parquet(
            f"{work}/quarantine/_batch={batch_id:012d}")
        table.write_batch(clean_ride_events(batch), batch_id)
        batch.unpersist()

    run_available(lambda: _rides_stream(spark, folder, max_files), f"{work}/checkpoint", sink)
    return table.read(spark)


def run_fare_events_ingest(spark: SparkSession, folder: str, work: str,
                           max_files: int | None = None) -> DataFrame:
    """Validate fares, quarantine invalid rows and upsert one fare per ride, the latest arrival
    winning, into `work/table`."""
    table = KeyedTable(f"{work}/table", ["ride_id"], [F.unix_micros("arrival_time")])

    def sink(batch, batch_id):
        batch = batch.persist()
        invalid_fares(batch).write.mode("overwrite").parquet(
            f"{work}/quarantine/_batch={batch_id:012d}")
        table.write_batch(clean_fares(batch), batch_id)
        batch.unpersist()

    run_available(lambda: _fares_stream(spark, folder, max_files), f"{work}/checkpoint", sink)
    return table.read(spark)


# --- windows --------------------------------------------------------------------------------------

def ride_events_per_driver_stream(rides: DataFrame) -> DataFrame:
    """Running count of distinct events per driver, updated per micro-batch (update mode).
    The de-duplication keeps the seen event keys in state for as long as the query runs."""
    return (rides.dropDuplicates(["ride_id", "is_start"])
                 .groupBy("driver_id").agg(F.count(F.lit(1)).alias("events")))


def run_ride_events_per_driver(spark: SparkSession, folder: str, work: str,
                               max_files: int | None = None) -> DataFrame:
    table = KeyedTable(f"{work}/table", ["driver_id"])
    q = (ride_events_per_driver_stream(_rides_stream(spark, folder, max_files))
         .writeStream.outputMode("update").foreachBatch(table.write_batch)
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return table.read(spark)


def _last_watermark(query):
    """The event-time watermark the query ended with (ISO text), or None."""
    for progress in reversed(query.recentProgress or []):
        wm = (progress.get("eventTime") or {}).get("watermark")
        if wm and not wm.startswith("1970-01-01"):
            return wm
    return None


# --- more windows and snapshots on streams ---------------------------------------------------

def _event_time_col() -> F.Column:
    return F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time"))


def popular_places_stream(rides: DataFrame, threshold: int = 20,
                          lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Sliding 15-minute counts every 5 minutes per (cell, START/END) on a stream; each window is
    emitted once the watermark passes its end (append mode). Redeliveries inside the lateness
    bound are dropped before counting."""
    ev = (rides.withColumn("event_time", _event_time_col())
               .withWatermark("event_time", lateness)
               .dropDuplicatesWithinWatermark(["ride_id", "is_start"])
               .filter(geo.in_box("start_lon", "start_lat") & geo.in_box("end_lon", "end_lat")))
    lon = F.when(F.col("is_start"), F.col("start_lon")).otherwise(F.col("end_lon"))
    lat = F.when(F.col("is_start"), F.col("start_lat")).otherwise(F.col("end_lat"))
    counts = (ev.groupBy(geo.cell_id(lon, lat).alias("cell_id"), "is_start",
                         F.window("event_time", "15 minutes", "5 minutes").alias("w"))
                .agg(F.count(F.lit(1)).alias("cnt")))
    return counts.filter(F.col("cnt") >= threshold).select(
        geo.cell_centre_lon("cell_id").alias("lon"), geo.cell_centre_lat("cell_id").alias("lat"),
        F.col("w.end").alias("window_end"), "is_start", "cnt")


def user_event_counts_stream(events: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Events per user per one-second window of event time, emitted when each window closes."""
    ev = (events.withWatermark("event_ts", lateness)
                .dropDuplicatesWithinWatermark(["event_id"]))
    counts = ev.groupBy(F.window("event_ts", "1 second").alias("w"), "user_id").agg(
        F.count(F.lit(1)).alias("events"))
    return counts.select(F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), "user_id", "events")


def driving_sessions_stream(car_lines: DataFrame, gap: str = "15 seconds",
                            lateness: str = "15 minutes") -> DataFrame:
    """Per-car sessions split by silences longer than the gap, with the segment summary; a
    session is emitted once the watermark passes its end (Spark session windows merge events up
    to the gap apart, so a gap of exactly 15 seconds stays in the session)."""
    from eventlens.plans.cars import summarise
    from eventlens.sources.cars import car_events
    ev = (car_events(car_lines).withWatermark("ts", lateness)
                               .dropDuplicatesWithinWatermark(["car_id", "id"]))
    sessions = ev.withColumn("session", F.session_window("ts", gap))
    return summarise(sessions, ["car_id", "session"]).drop("session")


def nearest_taxi_stream(rides: DataFrame, probes: DataFrame) -> DataFrame:
    """Per probe, the closest END after it, re-emitted as new ENDs arrive (update mode); the
    probes are a static side input joined to the stream."""
    ends = rides.filter(~F.col("is_start")).select("ride_id", "taxi_id", "end_time", "end_lon",
                                                   "end_lat")
    pairs = ends.join(F.broadcast(probes), F.col("end_time") >= F.col("issued_at"), "inner")
    km = geo.planar_km(F.col("lon"), F.col("lat"), F.col("end_lon"), F.col("end_lat"))
    d = pairs.select("query_id", "ride_id", "taxi_id", "end_time", km.alias("km")).filter(
        F.col("km").isNotNull() & ~F.isnan("km"))
    best = d.groupBy("query_id").agg(F.min(F.struct("km", "end_time", "ride_id", "taxi_id"))
                                     .alias("b"))
    return best.select("query_id", "b.taxi_id", "b.ride_id", "b.end_time", "b.km")


def run_to_table(stream: DataFrame, work: str, keys: Sequence[str] | None = None,
                 mode: str = "append") -> DataFrame:
    """Run `stream` over everything available into `work/out` and read the result: appended
    rows, or with `keys` an upserted keyed table (update mode)."""
    out = f"{work}/out"
    if keys:
        table = KeyedTable(out, keys)
        sink = table.write_batch
    else:
        def sink(batch, batch_id):
            batch.write.mode("overwrite").parquet(f"{out}/_batch={batch_id:012d}")
    q = (stream.writeStream.outputMode(mode).foreachBatch(sink)
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    spark = stream.sparkSession
    if keys:
        return table.read(spark)
    try:
        return spark.read.parquet(out).drop("_batch")
    except AnalysisException as error:
        raise_unless_absent(error)
        return spark.createDataFrame([], stream.schema)


# --- late rows on a stream, with a saved high-water mark ----------------------------------------

def run_late_user_events(spark: SparkSession, source: str, work: str,
                         max_files: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Divert late user events on a stream; returns (on-time counts per user and second, late
    rows) as they stand after all available input.

    Input files arrive in arrival order. Each micro-batch reads the greatest event time seen by
    earlier batches from a one-row mark saved under its predecessor's batch id, extends it over
    the batch in arrival order (a balanced prefix maximum) and saves its own mark under its own
    id. A replayed batch therefore sees the same mark and rewrites the same outputs. Copies of an
    event (same event_id) are dropped by the stream's de-duplication state.
    """
    from eventlens.functions.timefn import floor_to
    from eventlens.operators.ordered import ordered_prefix
    from eventlens.plans.user_events import arrival_order, user_event_counts_per_second

    schema = spark.read.parquet(source).schema
    marks, late_out, counts_out = f"{work}/marks", f"{work}/late", f"{work}/on_time_counts"

    def previous_mark(batch_id: int):
        if batch_id == 0:
            return None
        path = f"{marks}/_batch={batch_id - 1:012d}"
        try:
            return spark.read.parquet(path).first()["mark"]
        except AnalysisException as error:
            raise_unless_absent(error)
            return previous_mark(batch_id - 1)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("event_id", "event_ts", "user_id", "source_partition",
                             "arrival_time")
        before = previous_mark(batch_id)
        seen = ordered_prefix(batch, arrival_order(), {"in_batch": F.col("event_ts")}, how="max")
        carried = F.lit(before).cast("timestamp") if before is not None else F.lit(None).cast(
            "timestamp")
        seen = seen.withColumn("max_seen", F.greatest(F.col("in_batch"), carried)) \
                   .withColumn("window_end", floor_to("event_ts", 1) + F.expr("INTERVAL 1 SECOND"))
        seen = seen.persist()
        is_late = F.col("max_seen").isNotNull() & (F.col("window_end") <= F.col("max_seen"))
        seen.filter(is_late).select("event_id", "user_id", "event_ts", "arrival_time",
                                    "window_end").write.mode("overwrite").parquet(
            f"{late_out}/_batch={batch_id:012d}")
        user_event_counts_per_second(seen.filter(~is_late)).write.mode("overwrite").parquet(
            f"{counts_out}/_batch={batch_id:012d}")
        mark = seen.agg(F.greatest(F.max("event_ts"), carried).alias("mark"))
        mark.write.mode("overwrite").parquet(f"{marks}/_batch={batch_id:012d}")
        seen.unpersist()

    def build():
        return stream_parquet(spark, source, schema, max_files).dropDuplicates(["event_id"])

    run_available(build, f"{work}/checkpoint", sink)
    late = spark.read.parquet(late_out).drop("_batch")
    partial = spark.read.parquet(counts_out).drop("_batch")
    counts = partial.groupBy("window_start", "window_end", "user_id").agg(
        F.sum("events").alias("events"))
    return counts, late


def hourly_top_driver_stream(fares: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """The best driver per hour on a stream, emitted once the hour is complete (ties to the smaller
    driver id): windowed aggregates for the latest fares, the drivers' sums and the best of them."""
    latest = (fares.withWatermark("start_time", lateness)
                   .groupBy(F.window("start_time", "1 hour").alias("w"), "ride_id")
                   .agg(F.max(F.struct("arrival_time", "driver_id", "tip")).alias("v")))
    sums = (latest.groupBy(F.window(F.window_time("w"), "1 hour").alias("w2"),
                           F.col("v.driver_id").alias("driver_id"))
                  .agg(F.sum(cents(F.coalesce(F.col("v.tip"), F.lit(0.0)))).cast("decimal(18,2)")
                       .alias("tips")))
    best = (sums.groupBy(F.window(F.window_time("w2"), "1 hour").alias("w3"))
                .agg(F.max(F.struct("tips", (-F.col("driver_id")).alias("neg_driver"),
                                    "driver_id")).alias("b")))
    return best.select(F.col("w3.end").alias("window_end"), "b.driver_id", "b.tips")


def reconcile_stream(rides: DataFrame, fares: DataFrame, tolerance_s: int = 60,
                     withhold_modulus: int = 1000, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Rides and fares reconciled on a stream: a full outer stream-stream join on ride id with
    start times at most `tolerance_s` apart. Matched pairs are emitted at once; a START or fare
    without partner is emitted, tagged by `status`, once the watermark passes its time plus the
    tolerance."""
    s = (rides.filter(F.col("is_start") & (F.col("ride_id") % withhold_modulus != 0))
              .select("ride_id", "start_time", "taxi_id", "driver_id")
              .withWatermark("start_time", lateness)
              .dropDuplicatesWithinWatermark(["ride_id"]))
    f = (fares.select(F.col("ride_id").alias("f_ride"), F.col("start_time").alias("f_start"),
                      F.col("taxi_id").alias("f_taxi"), F.col("driver_id").alias("f_driver"),
                      "total_fare", "arrival_time")
              .withWatermark("f_start", lateness))
    cond = ((F.col("ride_id") == F.col("f_ride")) &
            (F.col("f_start") >= F.col("start_time") - F.expr(f"INTERVAL {tolerance_s} SECONDS")) &
            (F.col("f_start") <= F.col("start_time") + F.expr(f"INTERVAL {tolerance_s} SECONDS")))
    j = s.join(f, cond, "fullOuter")
    status = (F.when(F.col("ride_id").isNotNull() & F.col("f_ride").isNotNull(), F.lit("matched"))
               .when(F.col("ride_id").isNotNull(), F.lit("unmatched_ride"))
               .otherwise(F.lit("unmatched_fare")))
    return j.select(F.coalesce("ride_id", "f_ride").alias("ride_id"), status.alias("status"),
                    F.coalesce("start_time", "f_start").alias("start_time"),
                    F.coalesce("taxi_id", "f_taxi").alias("taxi_id"),
                    F.coalesce("driver_id", "f_driver").alias("driver_id"),
                    F.when(F.col("f_ride").isNotNull(), F.col("total_fare")).alias("total_fare"),
                    F.col("arrival_time").alias("fare_arrival"))


def run_reconcile(spark: SparkSession, folder: str, work: str, max_files: int | None = None,
                  end_of_input: bool = True) -> DataFrame:
    """Reconcile as a stream, routing matched pairs, unmatched rides and unmatched fares to three
    outputs below `work/outputs` (one folder per status and batch). Several versions of a fare
    can pair with one START; the latest arrival wins when the outputs are read.

    With `end_of_input`, rows the final watermark has not settled are decided from the tail of
    the input (a pushed-down time-range scan wide enough to hold their partners)."""
    from eventlens.plans.fares import ride_fare_reconcile
    from eventlens.streaming.io import route
    out = f"{work}/outputs"

    def sink(batch, batch_id):
        route(batch, "status", out, batch_id)

    q = (reconcile_stream(_rides_stream(spark, folder, max_files),
                          _fares_stream(spark, folder, max_files))
         .writeStream.foreachBatch(sink).option("checkpointLocation", f"{work}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    cols = ["ride_id", "status", "start_time", "taxi_id", "driver_id", "total_fare"]
    try:
        raw = spark.read.parquet(out)
        rank = F.struct(F.coalesce(F.unix_micros("fare_arrival"), F.lit(0)).alias("a"),
                        *[F.col(c) for c in ("start_time", "taxi_id", "driver_id", "total_fare")])
        emitted = (raw.groupBy("ride_id", "status").agg(F.max(rank).alias("r"))
                      .select("ride_id", "status", "r.start_time", "r.taxi_id", "r.driver_id",
                              "r.total_fare"))
    except AnalysisException as error:
        raise_unless_absent(error)
        emitted = spark.createDataFrame([], "ride_id long, status string, start_time timestamp, "
                                            "taxi_id long, driver_id long, total_fare float")
    if not end_of_input:
        return emitted.select(*cols)
    rides = spark.read.schema(RIDE_SCHEMA).parquet(table_path(folder, "taxi_rides"))
    fares = spark.read.schema(FARE_SCHEMA).parquet(table_path(folder, "taxi_fares"))
    watermark = _last_watermark(q)
    if watermark is not None:
        keep_from = (F.lit(watermark).cast("timestamp") - F.expr(f"INTERVAL {DEFAULT_LATENESS}")
                     - F.expr("INTERVAL 1 HOUR"))
        scan_from = keep_from - F.expr("INTERVAL 2 MINUTES")
        rides = rides.filter(F.col("start_time") >= scan_from)
        fares = fares.filter(F.col("start_time") >= scan_from)
        tail = ride_fare_reconcile(rides, fares).filter(F.col("start_time") >= keep_from)
    else:
        tail = ride_fare_reconcile(rides, fares)
    settled = emitted.select("ride_id", "status")
    return emitted.select(*cols).unionByName(
        tail.join(settled, ["ride_id", "status"], "left_anti").select(*cols))


# --- per-car ordered release with keyed state ---------------------------------------------------

_SORTED_OUT = "car_id string, seq long, line_no long, ts timestamp, speed float"
_SORT_STATE = "max_seen long, next_seq long, pending string"


def car_release(delay_s: int = 30):
    """Keyed state function: per car, drop lines at or behind the watermark (greatest earlier ts
    minus the delay, in line order), hold the rest and release those the watermark has passed
    in (ts, line_no) order with consecutive sequence numbers. Returned as a closure so that it
    ships to Python workers by value."""
    import json

    import pandas as pd

    delay = delay_s * 1_000_000

    def fn(key, batches, state):
        if state.exists:
            max_seen, next_seq, pending = state.get
            pending = json.loads(pending)
        else:
            max_seen, next_seq, pending = None, 1, []
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        rows = pd.concat(frames, ignore_index=True).sort_values("line_no")
        micros = rows["ts"].astype("int64") // 1000
        for line_no, ts, speed in zip(rows["line_no"], micros, rows["speed"]):
            if max_seen is not None and ts <= max_seen - delay:
                continue
            pending.append([int(line_no), int(ts), float(speed)])
            max_seen = ts if max_seen is None else max(max_seen, ts)
        pending.sort(key=lambda p: (p[1], p[0]))
        cut = max_seen - delay
        ready = [p for p in pending if p[1] <= cut]
        pending = [p for p in pending if p[1] > cut]
        out = pd.DataFrame({
            "car_id": [key[0]] * len(ready),
            "seq": list(range(next_seq, next_seq + len(ready))),
            "line_no": [p[0] for p in ready],
            "ts": pd.to_datetime([p[1] for p in ready], unit="us"),
            "speed": [p[2] for p in ready]})
        state.update((int(max_seen), next_seq + len(ready), json.dumps(pending)))
        yield out

    return fn


def run_car_events_sorted(spark: SparkSession, source: str, work: str,
                          max_files: int | None = None, end_of_input: bool = True) -> DataFrame:
    """Per-car event-time reordering as a stream. Input files arrive in line order. With
    `end_of_input`, the lines still held when the input ends are released from the saved state
    (read with the `statestore` reader) after the released ones."""
    from pyspark.sql.streaming.state import GroupStateTimeout

    from eventlens.sources.cars import car_events
    schema = spark.read.parquet(source).schema
    out = f"{work}/out"

    def sink(batch, batch_id):
        batch.write.mode("overwrite").parquet(f"{out}/_batch={batch_id:012d}")

    events = car_events(stream_parquet(spark, source, schema, max_files))
    released = events.groupBy("car_id").applyInPandasWithState(
        car_release(), _SORTED_OUT, _SORT_STATE, "append", GroupStateTimeout.NoTimeout)
    run_available(lambda: released, f"{work}/checkpoint", sink)
    try:
        emitted = spark.read.parquet(out).drop("_batch")
    except AnalysisException as error:
        raise_unless_absent(error)
        emitted = spark.createDataFrame([], _SORTED_OUT)
    if not end_of_input:
        return emitted
    state = spark.read.format("statestore").load(f"{work}/checkpoint")
    # The held lines are saved in release order (ts, then line number).
    held = F.from_json(F.col("value.groupState.pending"), "array<array<double>>")
    rest = state.select(F.col("key.car_id").alias("car_id"),
                        F.col("value.groupState.next_seq").alias("n0"),
                        F.posexplode(held).alias("i", "p"))
    flushed = rest.select(
        "car_id", (F.col("n0") + F.col("i")).alias("seq"), F.col("p")[0].cast("long").alias("line_no"),
        F.timestamp_micros(F.col("p")[1].cast("long")).alias("ts"),
        F.col("p")[2].cast("float").alias("speed"))
    return emitted.unionByName(flushed)


# --- control-table queries over a stream ----------------------------------------------------

def _snapshot_candidates(spark, folder, cuts, fields, work, max_files):
    """Maintain (taxi, segment) -> latest event candidates from the ride stream in a keyed
    table (update mode); segments are cut at the static control instants in `cuts`."""
    from eventlens.operators.snapshots import segment_candidates
    from eventlens.plans.control import _latest_key

    table = KeyedTable(f"{work}/candidates", ["_key", "_seg"], [F.col("best")])

    def build():
        ev = _rides_stream(spark, folder, max_files).withColumn("event_time", _event_time_col())
        ev = ev.select(F.col("taxi_id").alias("_key"), F.col("event_time").alias("_et"),
                       _latest_key(fields).alias("_v"))
        return segment_candidates(ev, cuts)

    q = (build().writeStream.outputMode("update").foreachBatch(table.write_batch)
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return table.read(spark)


def run_ongoing_rides(spark: SparkSession, folder: str, work: str,
                      max_files: int | None = None) -> DataFrame:
    """Ongoing rides with the latest-event candidates kept up to date by a stream; requests are
    answered from the candidates current at each request's time."""
    from eventlens.operators.snapshots import read_snapshots
    from eventlens.plans.control import ONGOING_FIELDS, ongoing_from_snapshots
    from eventlens.sources import controls as ctl

    req = ctl.requests(spark.read.parquet(table_path(folder, "controls")))
    cuts = req.select(F.col("issued_at").alias("_at")).distinct()
    best = _snapshot_candidates(spark, folder, cuts, ONGOING_FIELDS, work, max_files)
    return ongoing_from_snapshots(read_snapshots(best, req, "taxi_id", "issued_at"))


def run_live_ride_query(spark: SparkSession, folder: str, work: str,
                        max_files: int | None = None) -> DataFrame:
    """Live predicates over a ride stream: matching new events (PE) come from a stream-static
    join with the predicates' active intervals; the snapshot matches (PBE) come from candidates
    the stream keeps up to date; QUERY rows echo each predicate."""
    from pyspark.sql import Window

    from eventlens.operators.snapshots import read_snapshots
    from eventlens.sources import controls as ctl
    from eventlens.sources.rides import RIDE_COLUMNS

    preds = ctl.predicates(spark.read.parquet(table_path(folder, "controls")))
    texts = [(r["query_id"], r["predicate"]) for r in preds.orderBy("query_id").collect()]
    test = ctl.predicate_column(texts)
    active = preds.withColumn("until", F.lead("issued_at").over(
        Window.orderBy("issued_at", "query_id")))
    ride_cols = [c for c in RIDE_COLUMNS if c != "taxi_id"]
    echo = preds.select("query_id", F.lit("QUERY").alias("phase"),
                        F.lit(None).cast("long").alias("ride_id"),
                        F.lit(None).cast("boolean").alias("is_start"),
                        F.lit(None).cast("long").alias("taxi_id"),
                        F.lit(None).cast("timestamp").alias("event_time"))

    cuts = preds.select(F.col("issued_at").alias("_at")).distinct()
    best = _snapshot_candidates(spark, folder, cuts, ride_cols + ["event_time"],
                                f"{work}/snapshot", max_files)
    snap = read_snapshots(best, preds.select("query_id", "issued_at"), "taxi_id", "issued_at")
    pbe = (snap.select("query_id", "taxi_id", *[F.col(f"best.{c}").alias(c) for c in ride_cols],
                       F.col("best.event_time").alias("event_time"))
               .filter(test)
               .select("query_id", F.lit("PBE").alias("phase"), "ride_id", "is_start", "taxi_id",
                       "event_time"))

    def build():
        ev = (_rides_stream(spark, folder, max_files)
              .withColumn("event_time", _event_time_col())
              .dropDuplicates(["ride_id", "is_start"]))
        during = (F.col("event_time") >= F.col("issued_at")) & (
            F.col("until").isNull() | (F.col("event_time") < F.col("until")))
        pe_rows = ev.join(F.broadcast(active.select("query_id", "issued_at", "until")), during)
        return pe_rows.filter(test).select("query_id", F.lit("PE").alias("phase"), "ride_id",
                                           "is_start", "taxi_id", "event_time")

    pe = run_to_table(build(), f"{work}/events")
    return echo.unionByName(pbe).unionByName(pe)
