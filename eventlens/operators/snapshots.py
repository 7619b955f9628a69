"""Keyed snapshots read at given instants: "the latest event of every key as of time q" for many
control times q at once, without re-scanning the events per control.

The control times cut event time into segments (q[i-1], q[i]]. Each event falls in one segment;
a grouped max per (key, segment) keeps one candidate per key and segment (map-side combined, so
a hot key costs no more than any other). A key's candidate stays current from its segment until
the key's next non-empty segment, and each control time picks the candidate current at it.

Two physical forms give the same rows. With a small control table (the usual case) the cuts are
broadcast and matched by range conditions. With a large one, the cuts are numbered, events find
their segment with a balanced suffix minimum (`ordered_prefix`) and candidates are expanded over
the segment numbers they stay current for, so every join is an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.ordered import ordered_prefix, sequence_number
from eventlens.sources.controls import BROADCAST_MAX_ROWS


def latest_as_of(events: DataFrame, key: str, event_time: str, latest: Column,
                 controls: DataFrame, at: str, broadcast_max: int = BROADCAST_MAX_ROWS
                 ) -> DataFrame:
    """For every row of `controls` (with instant column `at`) and every key that has an event at
    or before that instant, the greatest `latest` value among those events.

    Returns the control columns plus `key` and `best` (the winning value of `latest`).
    """
    cuts = controls.select(F.col(at).alias("_at")).distinct()
    ev = events.select(F.col(key).alias("_key"), F.col(event_time).alias("_et"),
                       latest.alias("_v"))
    n_cuts = cuts.count()
    if n_cuts <= broadcast_max:
        return _small_controls(ev, cuts, controls, key, at)
    return _large_controls(ev, cuts, n_cuts, controls, key, at)


def segment_candidates(ev: DataFrame, cuts: DataFrame) -> DataFrame:
    """(key, segment, best) from events (`_key`, `_et`, `_v`) and cut instants (`_at`): each
    event joins the one segment (previous cut, cut] holding it, and the greatest value per key
    and segment is kept. Works on a stream too (static cuts, update mode)."""
    cuts = cuts.withColumn("_prev", F.lag("_at").over(Window.orderBy("_at")))
    cond = (F.col("_et") <= F.col("_at")) & (
        F.col("_prev").isNull() | (F.col("_et") > F.col("_prev")))
    seg = ev.join(F.broadcast(cuts), cond, "inner")
    return seg.groupBy("_key", F.col("_at").alias("_seg")).agg(F.max("_v").alias("best"))


def read_snapshots(best: DataFrame, controls: DataFrame, key: str, at: str) -> DataFrame:
    """Pick, for each control and key, the candidate current at the control's instant: the one
    of the key's latest non-empty segment at or before it."""
    best = best.withColumn("_next", F.lead("_seg").over(Window.partitionBy("_key")
                                                        .orderBy("_seg")))
    hit = (F.col(at) >= F.col("_seg")) & (F.col("_next").isNull() | (F.col(at) < F.col("_next")))
    joined = best.join(F.broadcast(controls), hit, "inner")
    return joined.select(*controls.columns, F.col("_key").alias(key), "best")


def _small_controls(ev, cuts, controls, key, at):
    return read_snapshots(segment_candidates(ev, cuts), controls, key, at)


def _large_controls(ev, cuts, n_cuts, controls, key, at):
    numbered = sequence_number(cuts, [F.col("_at")], "_k")
    # Events and cuts in descending time, cuts first at equal time: the smallest cut number seen
    # so far is the first cut at or after the event.
    marks = (ev.select("_key", "_et", "_v", F.lit(1).alias("_tag"), F.lit(None).cast("long")
                       .alias("_ck"))
               .unionByName(numbered.select(F.lit(None).alias("_key").cast(ev.schema["_key"]
                                                                           .dataType),
                                            F.col("_at").alias("_et"),
                                            F.lit(None).cast(ev.schema["_v"].dataType).alias("_v"),
                                            F.lit(0).alias("_tag"), F.col("_k").alias("_ck"))))
    seg = ordered_prefix(marks, [F.col("_et").desc(), F.col("_tag")],
                         {"_seg": F.col("_ck")}, how="min")
    seg = seg.filter((F.col("_tag") == 1) & F.col("_seg").isNotNull())
    best = seg.groupBy("_key", "_seg").agg(F.max("_v").alias("best"))
    best = best.withColumn("_next", F.lead("_seg").over(Window.partitionBy("_key")
                                                        .orderBy("_seg")))
    # Cut numbers run 1..n_cuts, so a candidate without a later segment stays current to n_cuts.
    # The expansion carries only ids; the candidate joins back on (key, segment).
    spans = best.select("_key", "_seg", F.explode(F.sequence(
        F.col("_seg"), F.coalesce(F.col("_next") - 1, F.lit(n_cuts).cast("long")))).alias("_k"))
    ctl = controls.join(numbered, F.col(at) == F.col("_at"), "inner").drop("_at")
    joined = spans.join(ctl, "_k", "inner").join(best.select("_key", "_seg", "best"),
                                                 ["_key", "_seg"], "inner")
    return joined.select(*controls.columns, F.col("_key").alias(key), "best")
