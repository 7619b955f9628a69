"""Batch jobs over taxi ride events: cleansing, grid cells, distances, windows, event order,
long rides, lateness and travel-time prediction.

Each job is a `DataFrame -> DataFrame` function; `*_job(spark, folder)` wrappers read the
`taxi_rides` table from a folder of Parquet tables and apply it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions import geo
from eventlens.functions.timefn import duration_minutes, duration_ms, hour_start, utc_day
from eventlens.operators.ordered import ordered_prefix, sequence_number
from eventlens.session import read_table, scratch_path
from eventlens.sources.rides import distinct_events, distinct_kind, with_event_position

TWO_HOURS_S = 2 * 3600
WITHHOLD_MODULUS = 1000
TRAILING_CELL = 50801


def _rides(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "taxi_rides")


def _both_in_box() -> F.Column:
    return geo.in_box("start_lon", "start_lat") & geo.in_box("end_lon", "end_lat")


# --- projections and filters -------------------------------------------------------------

def ride_cleansing(rides: DataFrame) -> DataFrame:
    """Keep ride events whose start and end points both lie in the city box; rows are judged
    alone, so the same function serves a stream."""
    return rides.filter(_both_in_box())


def ride_geofence_flags(rides: DataFrame) -> DataFrame:
    """Per ride event row (repeats kept): whether its start and its end point lie in the city box."""
    return rides.select("ride_id", "is_start", "arrival_time",
                        geo.in_box("start_lon", "start_lat").alias("start_in_box"),
                        geo.in_box("end_lon", "end_lat").alias("end_in_box"))


def ride_event_cells(rides: DataFrame) -> DataFrame:
    """Each distinct ride event with its event time, its point and the grid cell of that point (no
    bounds check)."""
    ev = with_event_position(distinct_events(rides))
    return ev.select("ride_id", "is_start", "event_time", "lon", "lat",
                     geo.cell_id("lon", "lat").alias("cell_id"))


def cell_centres(rides: DataFrame) -> DataFrame:
    """Grid cells holding distinct ride events inside the city box, with each cell's centre and
    event count."""
    points = with_event_position(rides.select(
        "ride_id", "is_start", "start_lon", "start_lat", "end_lon", "end_lat", "arrival_time"))
    ev = distinct_events(points.select("ride_id", "is_start", "lon", "lat", "arrival_time"))
    cells = (ev.filter(geo.in_box("lon", "lat"))
               .groupBy(geo.cell_id("lon", "lat").alias("cell_id"))
               .agg(F.count(F.lit(1)).alias("events")))
    return cells.select("cell_id", geo.cell_centre_lon("cell_id").alias("centre_lon"),
                        geo.cell_centre_lat("cell_id").alias("centre_lat"), "events")


def _ends(rides: DataFrame, *cols: str, where=None) -> DataFrame:
    """END events, one per ride (its earliest delivery), with the given columns, then filtered
    by `where`. The filter runs after the de-duplication because later deliveries of an event
    may carry other values; the earliest delivery decides."""
    keep = ["ride_id", "is_start", "arrival_time", *cols]
    ends = distinct_kind(rides.select(*dict.fromkeys(keep)), False)
    return ends if where is None else ends.filter(where)


def _starts(rides: DataFrame, *cols: str, where=None) -> DataFrame:
    """START events, one per ride; see `_ends` for `where`."""
    keep = ["ride_id", "is_start", "arrival_time", *cols]
    starts = distinct_kind(rides.select(*dict.fromkeys(keep)), True)
    return starts if where is None else starts.filter(where)


def ride_planar_distance(rides: DataFrame) -> DataFrame:
    """Flat-earth distance in km from start to end point of each finished ride (one END per ride)."""
    ends = _ends(rides, "start_lon", "start_lat", "end_lon", "end_lat")
    return ends.select("ride_id", geo.planar_km("start_lon", "start_lat", "end_lon", "end_lat")
                       .alias("km"))


def ride_direction(rides: DataFrame) -> DataFrame:
    """Heading angle (-1..359) and 45-degree sector from start to end point of each finished ride."""
    ends = _ends(rides, "start_lon", "start_lat", "end_lon", "end_lat")
    angle = geo.direction_angle("start_lon", "start_lat", "end_lon", "end_lat")
    return ends.select("ride_id", angle.alias("angle")).withColumn(
        "sector", geo.direction_sector("angle"))


def ride_durations(rides: DataFrame) -> DataFrame:
    """Duration of each finished ride as signed milliseconds and fractional minutes."""
    ends = _ends(rides, "start_time", "end_time")
    return ends.select("ride_id", duration_ms("start_time", "end_time").alias("duration_ms"),
                       duration_minutes("start_time", "end_time").alias("minutes"))


def ride_starts_withheld(rides: DataFrame, modulus: int = WITHHOLD_MODULUS) -> DataFrame:
    """STARTs, one per ride, without rides whose id is divisible by `modulus`, so that their
    fares stay unmatched downstream."""
    starts = _starts(rides.filter(F.col("ride_id") % modulus != 0),
                     "start_time", "taxi_id", "driver_id")
    return starts.select("ride_id", "start_time", "taxi_id", "driver_id")


def event_order_columns():
    """Total order of ride events: event time, START before END, then ride id."""
    return [F.col("event_time").asc(), F.col("is_start").desc(), F.col("ride_id").asc()]


def ride_event_order(rides: DataFrame) -> DataFrame:
    ev = distinct_events(rides.select("ride_id", "is_start", "start_time", "end_time",
                                      "arrival_time"))
    ev = with_event_position_time(ev)
    numbered = sequence_number(ev, event_order_columns(), "seq")
    return numbered.select("seq", "ride_id", "is_start", "event_time")


def with_event_position_time(ev: DataFrame) -> DataFrame:
    return ev.withColumn("event_time", F.when(F.col("is_start"), F.col("start_time"))
                         .otherwise(F.col("end_time")))


# --- aggregations ------------------------------------------------------------------------

def avg_duration_by_passengers(rides: DataFrame) -> DataFrame:
    """Finished rides and their mean duration in minutes per passenger count (null is a group)."""
    ends = _ends(rides, "start_time", "end_time", "passenger_cnt")
    return (ends.groupBy("passenger_cnt")
                .agg(F.count(F.lit(1)).alias("rides"),
                     F.avg(duration_minutes("start_time", "end_time")).alias("avg_minutes")))


def hourly_ride_counts_by_kind(rides: DataFrame) -> DataFrame:
    """Distinct START and END events per tumbling UTC hour of event time."""
    ev = with_event_position_time(distinct_events(
        rides.select("ride_id", "is_start", "start_time", "end_time", "arrival_time")))
    counts = (ev.groupBy(hour_start("event_time").alias("window_start"), "is_start")
                .agg(F.count(F.lit(1)).alias("events")))
    return counts.select("window_start",
                         (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                         "is_start", "events")


def ride_events_per_driver(rides: DataFrame) -> DataFrame:
    """Distinct events per driver; a finished ride counts twice (START and END)."""
    ev = rides.select("ride_id", "is_start", "driver_id").distinct()
    return ev.groupBy("driver_id").agg(F.count(F.lit(1)).alias("events"))


def latest_event_struct() -> F.Column:
    """Sort key of 'latest event': greatest event time, END beats START at equal time, then the
    earlier arrival, then the smaller ride id; the event's fields ride along."""
    return F.struct(F.col("event_time"), (~F.col("is_start")).alias("is_end"),
                    (-F.unix_micros("arrival_time")).alias("neg_arrival"),
                    (-F.col("ride_id")).alias("neg_ride"),
                    F.col("ride_id"), F.col("is_start"), F.col("lon"), F.col("lat"))


def latest_event_per_taxi(rides: DataFrame) -> DataFrame:
    """Each taxi's latest event. A grouped max with map-side combining, so a taxi with a large
    share of all events is reduced in every task before the shuffle."""
    ev = with_event_position(distinct_events(rides))
    best = ev.groupBy("taxi_id").agg(F.max(latest_event_struct()).alias("b"))
    return best.select("taxi_id", "b.ride_id", "b.is_start", "b.event_time", "b.lon", "b.lat")


def taxi_daily_utilization(rides: DataFrame) -> DataFrame:
    """Finished rides and busy minutes per taxi and UTC day of the start."""
    ends = _ends(rides, "taxi_id", "start_time", "end_time")
    return (ends.groupBy("taxi_id", utc_day("start_time").alias("day"))
                .agg(F.count(F.lit(1)).alias("rides"),
                     F.sum(duration_minutes("start_time", "end_time")).alias("busy_minutes")))


def ride_duration_quantiles_approx(rides: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC day: finished rides and approximate median and 95th-percentile duration in minutes."""
    ends = _ends(rides, "start_time", "end_time")
    q = F.percentile_approx(duration_minutes("start_time", "end_time"),
                            F.array(F.lit(0.5), F.lit(0.95)), accuracy)
    agg = ends.groupBy(utc_day("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rides"), q.alias("q"))
    return agg.select("day", "rides", F.col("q")[0].alias("p50_minutes"),
                      F.col("q")[1].alias("p95_minutes"))


def distinct_taxis_per_hour_approx(rides: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate per hour; a relative standard deviation of 1% keeps the error well
    inside 5%. Repeats need no de-duplication for a distinct count."""
    ev = rides.select(F.when(F.col("is_start"), F.col("start_time"))
                      .otherwise(F.col("end_time")).alias("event_time"), "taxi_id")
    return (ev.groupBy(hour_start("event_time").alias("window_start"))
              .agg(F.approx_count_distinct("taxi_id", rsd).cast("double").alias("taxis_estimate")))


def ride_feed_quality_per_day(rides: DataFrame, late_after_s: int = 60) -> DataFrame:
    """Daily feed health. One grouped pass per ride (a single shuffle on ride_id) gathers both
    events of the ride; the two events are then unfolded and counted per day of event time."""
    outside = (~_both_in_box()).cast("int")

    def side(is_start: bool):
        pick = F.col("is_start") == F.lit(is_start)
        t = "start_time" if is_start else "end_time"
        return [F.sum(pick.cast("long")).alias(f"n{int(is_start)}"),
                F.min(F.when(pick, F.col("arrival_time"))).alias(f"a{int(is_start)}"),
                F.min(F.when(pick, F.col(t))).alias(f"t{int(is_start)}"),
                F.max(F.when(pick, outside)).alias(f"o{int(is_start)}")]

    per_ride = rides.groupBy("ride_id").agg(*side(True), *side(False))

    def event(is_start: bool):
        k, other = int(is_start), int(not is_start)
        return F.struct(F.lit(is_start).alias("is_start"), F.col(f"n{k}").alias("n"),
                        F.col(f"a{k}").alias("first_arrival"), F.col(f"t{k}").alias("event_time"),
                        F.col(f"o{k}").alias("outside"),
                        (F.col(f"n{other}") > 0).alias("has_other"))

    events = per_ride.select(F.inline(F.array(event(True), event(False)))).filter(F.col("n") > 0)
    late = (F.unix_micros("first_arrival") - F.unix_micros("event_time")) > late_after_s * 1_000_000
    return (events.groupBy(utc_day("event_time").alias("day"))
                  .agg(F.sum("n").alias("rows"),
                       F.count(F.lit(1)).alias("events"),
                       (F.sum("n") - F.count(F.lit(1))).alias("repeats"),
                       F.sum(late.cast("long")).alias("late"),
                       F.sum((F.col("is_start") & ~F.col("has_other")).cast("long"))
                        .alias("starts_without_end"),
                       F.sum((~F.col("is_start") & ~F.col("has_other")).cast("long"))
                        .alias("ends_without_start"),
                       F.sum(F.col("outside").cast("long")).alias("outside_box")))


def od_cell_flows_per_hour(rides: DataFrame) -> DataFrame:
    """Finished rides inside the box per (pickup cell, drop-off cell) and UTC hour of the start."""
    ends = _ends(rides, "start_time", "start_lon", "start_lat", "end_lon", "end_lat",
                 where=_both_in_box())
    return (ends.groupBy(hour_start("start_time").alias("window_start"),
                         geo.cell_id("start_lon", "start_lat").alias("from_cell"),
                         geo.cell_id("end_lon", "end_lat").alias("to_cell"))
                .agg(F.count(F.lit(1)).alias("rides")))


def top_pickup_cells_per_hour(rides: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest pickup cells (STARTs inside the box) per UTC hour, ties to the smaller cell."""
    starts = _starts(rides, "start_time", "start_lon", "start_lat",
                     where=geo.in_box("start_lon", "start_lat"))
    counts = (starts.groupBy(hour_start("start_time").alias("window_start"),
                             geo.cell_id("start_lon", "start_lat").alias("cell_id"))
                    .agg(F.count(F.lit(1)).alias("starts")))
    w = Window.partitionBy("window_start").orderBy(F.col("starts").desc(), F.col("cell_id"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
                  .filter(F.col("rank") <= k)
                  .select("window_start", "rank", "cell_id", "starts"))


def popular_places(rides: DataFrame, size: str = "15 minutes", slide: str = "5 minutes",
                   threshold: int = 20, strict: bool = False) -> DataFrame:
    """Sliding counts of events per (cell, START/END); groups with at least `threshold` events
    (more than, when `strict`) are reported at the cell centre."""
    ev = with_event_position(distinct_events(rides.select(
        "ride_id", "is_start", "start_time", "end_time", "start_lon", "start_lat",
        "end_lon", "end_lat", "arrival_time")))
    counts = (ev.filter(_both_in_box())
                .groupBy(geo.cell_id("lon", "lat").alias("cell_id"), "is_start",
                         F.window("event_time", size, slide).alias("w"))
                .agg(F.count(F.lit(1)).alias("cnt")))
    keep = F.col("cnt") > threshold if strict else F.col("cnt") >= threshold
    out = counts.filter(keep).select(
        geo.cell_centre_lon("cell_id").alias("lon"), geo.cell_centre_lat("cell_id").alias("lat"),
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "is_start", "cnt")
    return out


# --- joins over time -------------------------------------------------------------------------

def _long_ride_parts(rides: DataFrame, within_s: int):
    starts = _starts(rides, "start_time", "taxi_id", "driver_id")
    ends = _ends(rides, "end_time").select(F.col("ride_id").alias("e_ride"), "end_time")
    cond = ((F.col("ride_id") == F.col("e_ride")) & (F.col("end_time") >= F.col("start_time"))
            & (F.col("end_time") < F.col("start_time") + F.expr(f"INTERVAL {within_s} SECONDS")))
    return starts, ends, cond


def long_ride_alerts(rides: DataFrame, within_s: int = TWO_HOURS_S) -> DataFrame:
    """STARTs with no END of the same ride in [start, start + within); an END may arrive first
    and an END alone raises nothing. An equi-join on ride id with a time condition."""
    starts, ends, cond = _long_ride_parts(rides, within_s)
    return (starts.join(ends, cond, "left_anti")
                  .select("ride_id", "start_time", "taxi_id", "driver_id"))


def ride_start_end_matches(rides: DataFrame, within_s: int = TWO_HOURS_S) -> DataFrame:
    """Each distinct START as matched (END of the ride within the window, with its time) or
    timed_out."""
    starts, ends, cond = _long_ride_parts(rides, within_s)
    joined = starts.join(ends, cond, "left")
    return joined.select("ride_id",
                         F.when(F.col("e_ride").isNull(), F.lit("timed_out"))
                          .otherwise(F.lit("matched")).alias("status"),
                         "start_time", "end_time")


def trailing_cell_arrivals(rides: DataFrame, cell: int = TRAILING_CELL,
                           span_s: int = 600) -> DataFrame:
    """For each END in `cell`, the ENDs there in [t - span, t], peers at t included.

    A single cell is one hot key, so instead of a window over it the count is a difference of
    two prefix counts: ENDs at or before t minus ENDs before t - span, read at marker rows that
    are ordered with the ENDs (balanced range partitions, see `ordered_prefix`).
    """
    hits = _ends(rides, "end_time", "end_lon", "end_lat",
                 where=geo.cell_id("end_lon", "end_lat") == cell).select("ride_id", "end_time")
    span = F.expr(f"INTERVAL {span_s} SECONDS")
    real = hits.select("ride_id", F.col("end_time").alias("t"), F.lit(1).alias("tag"),
                       F.lit(1).alias("w"))
    lower = hits.select("ride_id", (F.col("end_time") - span).alias("t"), F.lit(0).alias("tag"),
                        F.lit(0).alias("w"))
    upper = hits.select("ride_id", F.col("end_time").alias("t"), F.lit(2).alias("tag"),
                        F.lit(0).alias("w"))
    marks = real.unionByName(lower).unionByName(upper)
    counted = ordered_prefix(marks, [F.col("t"), F.col("tag"), F.col("ride_id")],
                             {"before": F.col("w").cast("long")}, how="sum")
    per_ride = counted.groupBy("ride_id").agg(
        F.max(F.when(F.col("tag") == 2, F.col("before"))).alias("upto"),
        F.max(F.when(F.col("tag") == 0, F.col("before"))).alias("below"),
        F.max(F.when(F.col("tag") == 1, F.col("t"))).alias("end_time"))
    return per_ride.select("ride_id", "end_time", F.lit(str(cell)).alias("cell"),
                           (F.col("upto") - F.col("below")).alias("arrivals"))


def ride_events_by_lateness(rides: DataFrame, delay_s: int = 60) -> DataFrame:
    """Every distinct event with `late` and `behind_ms`: in arrival order (ties by ride id,
    START first), the watermark is the greatest event time seen before, minus the delay; an
    event at or behind it is late. Computed as a balanced prefix maximum rather than a one-task
    window over the whole feed."""
    ev = with_event_position_time(distinct_events(
        rides.select("ride_id", "is_start", "start_time", "end_time", "arrival_time")))
    order = [F.col("arrival_time").asc(), F.col("ride_id").asc(), F.col("is_start").desc()]
    seen = ordered_prefix(ev, order, {"max_seen": F.col("event_time")}, how="max")
    wm = F.col("max_seen") - F.expr(f"INTERVAL {delay_s} SECONDS")
    late = F.coalesce(F.col("event_time") <= wm, F.lit(False))
    return seen.select("ride_id", "is_start", "event_time", "arrival_time", late.alias("late"),
                       F.when(late, F.unix_millis(wm) - F.unix_millis("event_time"))
                        .alias("behind_ms"))


def late_ride_events(rides: DataFrame, delay_s: int = 60) -> DataFrame:
    """The late events of `ride_events_by_lateness`, with how far behind they were."""
    return (ride_events_by_lateness(rides, delay_s).filter(F.col("late"))
            .select("ride_id", "is_start", "event_time", "arrival_time", "behind_ms"))


# --- travel time ---------------------------------------------------------------------------

def _travel_features(df: DataFrame) -> DataFrame:
    """Bucket (end cell, sector of the heading from end to start), distance x in km and, for
    finished rides, minutes y."""
    angle = geo.direction_angle("end_lon", "end_lat", "start_lon", "start_lat")
    return (df.withColumn("cell_id", geo.cell_id("end_lon", "end_lat"))
              .withColumn("sector", geo.direction_sector(angle))
              .withColumn("x", geo.planar_km("start_lon", "start_lat", "end_lon", "end_lat"))
              .withColumn("y", duration_minutes("start_time", "end_time")))


def travel_time_model(rides: DataFrame) -> DataFrame:
    """Per (destination cell, sector) regression through the origin: minutes per km."""
    ends = _ends(rides, "start_time", "end_time", "start_lon", "start_lat", "end_lon", "end_lat",
                 where=_both_in_box())
    feats = _travel_features(ends)
    agg = feats.groupBy("cell_id", "sector").agg(
        F.count(F.lit(1)).alias("rides"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"))
    slope = F.when((F.col("rides") >= 2) & (F.col("sxx") != 0), F.col("sxy") / F.col("sxx"))
    return agg.select("cell_id", "sector", "rides", slope.alias("minutes_per_km"))


def travel_events(rides: DataFrame) -> DataFrame:
    """One row per event with what the travel-time model needs: bucket (`cell_id`, `sector`), distance
    `x`, minutes `y`, event time, and whether both points lie `inside` the city box."""
    ev = distinct_events(rides.select(
        "ride_id", "is_start", "start_time", "end_time", "start_lon", "start_lat", "end_lon",
        "end_lat", "arrival_time"))
    return with_event_position_time(_travel_features(ev)).select(
        "ride_id", "is_start", "start_time", "event_time", "cell_id", "sector", "x", "y",
        F.coalesce(_both_in_box(), F.lit(False)).alias("inside"))


def end_sums() -> dict[str, F.Column]:
    """What a row of `travel_events` adds to the sums of its bucket's model: only ENDs add something."""
    is_end, x, y = ~F.col("is_start"), F.col("x"), F.col("y")
    return {name: F.when(is_end, value).otherwise(F.lit(0.0))
            for name, value in (("n", F.lit(1.0)), ("sxy", x * y), ("sxx", x * x))}


def predict_minutes(events: DataFrame, model: DataFrame | None = None) -> DataFrame:
    """Score each START among `events` with the model of its bucket trained on the ENDs before it.
    `model` holds the sums (`n`, `sxy`, `sxx`) of earlier ENDs per bucket, if there are any. The
    running sums are balanced prefix sums, so a busy destination does not land in one task."""
    sums = ordered_prefix(events, event_order_columns(), end_sums(), how="sum",
                          keys=["cell_id", "sector"]).filter("is_start")
    n, sxy, sxx = (F.col(c) for c in ("n", "sxy", "sxx"))
    if model is not None:
        earlier = model.select("cell_id", "sector", *[F.col(c).alias(f"m_{c}")
                                                      for c in ("n", "sxy", "sxx")])
        sums = sums.join(earlier, ["cell_id", "sector"], "left")
        n, sxy, sxx = (F.col(c) + F.coalesce(f"m_{c}", F.lit(0.0)) for c in ("n", "sxy", "sxx"))
    guess = F.when((n < 2) | (sxx == 0), F.lit(-1)).otherwise((F.col("x") * sxy / sxx).cast("int"))
    return sums.select("ride_id", "start_time", guess.cast("int").alias("predicted_minutes"))


def travel_time_prediction(rides: DataFrame) -> DataFrame:
    """Online prediction replayed in event order over all rides inside the city box."""
    return predict_minutes(travel_events(rides).filter("inside"))


def travel_time_accuracy_per_day(predictions: DataFrame, events: DataFrame) -> DataFrame:
    """Predicted against actual minutes per day of ride start.

    `predictions` come from `predict_minutes`, `events` from `travel_events` (only rides inside the box
    count). A START is scored if it has a prediction and its ride has ended."""
    ends = events.filter("inside and not is_start").select("ride_id", F.col("y").alias("actual"))
    error = F.when(F.col("predicted_minutes") != -1, F.col("predicted_minutes") - F.col("actual"))
    count = lambda test: F.count(F.when(test, 1))
    return (predictions.join(ends, "ride_id", "left").withColumn("error", error)
            .groupBy(F.to_date("start_time").alias("day")).agg(
                F.count("*").alias("starts"), count(F.col("predicted_minutes") != -1).alias("predicted"),
                F.count("error").alias("scored"), F.avg("error").alias("mean_error"),
                F.avg(F.abs("error")).alias("mean_abs_error")))


# --- routes ----------------------------------------------------------------------------------

def route_cell_traffic(rides: DataFrame) -> DataFrame:
    """Rides per grid cell crossed by the straight line between the centres of each ride's start
    and end cells, walked column by column from west to east. The route ends in the destination
    cell. Cells come from `sequence` + `explode`, all native expressions."""
    ends = _ends(rides, "start_lon", "start_lat", "end_lon", "end_lat", where=_both_in_box())
    g = ends.select("ride_id",
                    geo.grid_x("start_lon").alias("x1"), geo.grid_y("start_lat").alias("y1"),
                    geo.grid_x("end_lon").alias("x2"), geo.grid_y("end_lat").alias("y2"))
    first_is_west = F.col("x1") <= F.col("x2")
    g = g.select("ride_id",
                 F.when(first_is_west, F.col("x1")).otherwise(F.col("x2")).alias("xa"),
                 F.when(first_is_west, F.col("y1")).otherwise(F.col("y2")).alias("ya"),
                 F.when(first_is_west, F.col("x2")).otherwise(F.col("x1")).alias("xb"),
                 F.when(first_is_west, F.col("y2")).otherwise(F.col("y1")).alias("yb"))
    cols = g.withColumn("x", F.explode(F.sequence(F.col("xa"), F.col("xb"))))
    # Line through the cell centres; y range covered while crossing column x. Heights are whole
    # numbers of 1 / (2 * width), so a line that meets a corner does so exactly.
    width = (F.col("xb") - F.col("xa")).cast("long")
    rise = (F.col("yb") - F.col("ya")).cast("long")

    def height(half_steps):
        return (2 * F.col("ya") + 1) * width + half_steps * rise

    enters = height(F.greatest(2 * (F.col("x") - F.col("xa")) - 1, F.lit(0)))
    leaves = height(F.least(2 * (F.col("x") - F.col("xa")) + 1, 2 * width))
    y_lo = F.floor(F.least(enters, leaves) / (2 * width))
    # A cell that is only touched at its lower edge or corner isn't crossed.
    y_hi = F.greatest(F.ceil(F.greatest(enters, leaves) / (2 * width)) - 1, y_lo)
    vertical = F.col("xa") == F.col("xb")
    ys = F.when(vertical, F.sequence(F.least("ya", "yb"), F.greatest("ya", "yb"))) \
          .otherwise(F.sequence(y_lo, y_hi))
    cells = cols.select("ride_id", "x", F.explode(ys).alias("y"))
    return (cells.select("ride_id", (F.col("x") + F.col("y") * geo.CELLS_PER_ROW)
                         .cast("int").alias("cell_id"))
                 .groupBy("cell_id").agg(F.count(F.lit(1)).alias("rides")))


# --- (spark, folder) jobs ----------------------------------------------------------------------

def _as_job(fn):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return fn(_rides(spark, folder))
    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = f"Run `{fn.__name__}` over the taxi_rides table in `folder`."
    return run


ride_cleansing_job = _as_job(ride_cleansing)
ride_geofence_flags_job = _as_job(ride_geofence_flags)
ride_event_cells_job = _as_job(ride_event_cells)
cell_centres_job = _as_job(cell_centres)
ride_planar_distance_job = _as_job(ride_planar_distance)
ride_direction_job = _as_job(ride_direction)
ride_durations_job = _as_job(ride_durations)
ride_starts_withheld_job = _as_job(ride_starts_withheld)
ride_event_order_job = _as_job(ride_event_order)
avg_duration_by_passengers_job = _as_job(avg_duration_by_passengers)
hourly_ride_counts_by_kind_job = _as_job(hourly_ride_counts_by_kind)
ride_events_per_driver_job = _as_job(ride_events_per_driver)
latest_event_per_taxi_job = _as_job(latest_event_per_taxi)
taxi_daily_utilization_job = _as_job(taxi_daily_utilization)
ride_duration_quantiles_approx_job = _as_job(ride_duration_quantiles_approx)
distinct_taxis_per_hour_approx_job = _as_job(distinct_taxis_per_hour_approx)
ride_feed_quality_per_day_job = _as_job(ride_feed_quality_per_day)
od_cell_flows_per_hour_job = _as_job(od_cell_flows_per_hour)
top_pickup_cells_per_hour_job = _as_job(top_pickup_cells_per_hour)
long_ride_alerts_job = _as_job(long_ride_alerts)


def ride_start_end_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Match STARTs with ENDs; matched and timed-out STARTs go to separate outputs below the
    checkpoint folder. Returns what was written."""
    from eventlens.streaming.io import route
    out = ride_start_end_matches(_rides(spark, folder))
    path = route(out, "status", scratch_path(spark, "start_end_matches"))
    return spark.read.parquet(path).select(*out.columns)


trailing_cell_arrivals_job = _as_job(trailing_cell_arrivals)


def late_ride_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """Split ride events at the watermark: on-time events and late events (with how far behind
    they were) go to separate outputs below the checkpoint folder; returns the late ones."""
    from eventlens.streaming.io import route
    split = ride_events_by_lateness(_rides(spark, folder)).withColumn(
        "output", F.when(F.col("late"), F.lit("late")).otherwise(F.lit("on_time")))
    path = route(split.drop("late"), "output", scratch_path(spark, "ride_lateness"))
    late = spark.read.parquet(path).filter(F.col("output") == "late")
    return late.select("ride_id", "is_start", "event_time", "arrival_time", "behind_ms")


travel_time_model_job = _as_job(travel_time_model)
travel_time_prediction_job = _as_job(travel_time_prediction)
route_cell_traffic_job = _as_job(route_cell_traffic)


def popular_places_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding 15-minute counts every 5 minutes, kept at 20 or more events."""
    return popular_places(_rides(spark, folder)).select(
        "lon", "lat", "window_end", "is_start", "cnt")
