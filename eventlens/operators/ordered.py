"""Order-dependent aggregates that stay balanced when one key holds a large share of the rows.

Watermarks ("the greatest event time among rows that arrived earlier"), gap-free sequence
numbers, as-of lookups, run ids and trailing counts are all prefix aggregates over a total
order, optionally per key. A plain `Window.partitionBy(key).orderBy(...)` sends every row of a
key to one task, and an unpartitioned window sends the whole table to one task. Here instead:

1. the rows are range-partitioned on (key, order), so a hot key spans many balanced partitions;
2. that layout is checkpointed, which fixes each row's partition id (`_pid`) for both passes;
3. pass one aggregates inside each (partition, key) slice with a window whose groups are bounded
   by the partition size;
4. pass two folds the per-slice totals, a table of at most (partitions + keys) rows, into a
   carry-in per slice, which is joined back and combined with the in-slice value.

Supported aggregates are associative: max, min and sum. Max and min also work on structs, which
gives "latest row before" lookups (as-of joins) and arg-max in one pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import checkpoint_dir

_PID = "_slice_pid"

_AGGS = {"max": F.max, "min": F.min, "sum": F.sum}


def _combine(how: str, local: Column, carry: Column) -> Column:
    if how == "max":
        return F.greatest(local, carry)
    if how == "min":
        return F.least(local, carry)
    return F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))


def range_slices(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                 partitions: int | None = None) -> DataFrame:
    """Range-partition on (keys, order), sort each partition, tag it with `_slice_pid` and
    checkpoint the result so that the partition ids are stable across later passes.

    Without an explicit count, AQE sizes the slices: it coalesces adjacent ranges up to the
    advisory partition size, which keeps them ordered and balanced whatever the input size."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    cols = [F.col(k) for k in keys] + list(order)
    ranged = df.repartitionByRange(partitions, *cols) if partitions else \
        df.repartitionByRange(*cols)
    ranged = (ranged.sortWithinPartitions(*cols)
                .withColumn(_PID, F.spark_partition_id()))
    return ranged.checkpoint(eager=True)


def ordered_prefix(df: DataFrame, order: Sequence[Column], values: Mapping[str, Column],
                   how: str = "max", keys: Sequence[str] = (), inclusive: bool = False,
                   partitions: int | None = None) -> DataFrame:
    """Add one column per entry of `values`: `how` of that expression over the rows of the same
    `keys` that precede the row in `order` (and the row itself when `inclusive`).

    `order` must be a total order within a key (add a unique tiebreak); rows with no preceding
    rows get null for max/min and 0 for sum.
    """
    if how not in _AGGS:
        raise ValueError(f"unsupported aggregate {how!r}")
    agg = _AGGS[how]
    staged = df
    tmp = {}
    for i, (name, expr) in enumerate(values.items()):
        tmp[name] = f"_prefix_in_{i}"
        staged = staged.withColumn(tmp[name], expr)
    sliced = range_slices(staged, keys, order, partitions)
    n = max(1, sliced.rdd.getNumPartitions())  # an empty table has no partitions

    upper = 0 if inclusive else -1
    w_local = (Window.partitionBy(F.col(_PID), *[F.col(k) for k in keys]).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, upper))
    # One slice per task: slice ids are 0..n-1, so a range layout on them is exactly balanced
    # (hashing them would put several slices in some tasks) and satisfies the window's grouping.
    local = sliced.repartitionByRange(n, F.col(_PID))
    for name, src in tmp.items():
        local = local.withColumn(f"_local_{src}", agg(F.col(src)).over(w_local))

    totals = sliced.groupBy(_PID, *keys).agg(*[agg(F.col(src)).alias(f"_part_{src}")
                                               for src in tmp.values()])
    w_carry = (Window.partitionBy(*[F.col(k) for k in keys]).orderBy(F.col(_PID))
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = totals.select(_PID, *keys, *[agg(F.col(f"_part_{src}")).over(w_carry)
                                         .alias(f"_carry_{src}") for src in tmp.values()])
    if not keys:
        # One row per partition: its size is bounded by the partition count.
        carry = F.broadcast(carry)
    # Null-safe: rows with a null key are a group like any other.
    carry = carry.select(F.col(_PID).alias("_carry_pid"), *[
        F.col(k).alias(f"_carry_key_{i}") for i, k in enumerate(keys)],
        *[f"_carry_{src}" for src in tmp.values()])
    same = F.col(_PID) == F.col("_carry_pid")
    for i, k in enumerate(keys):
        same &= F.col(k).eqNullSafe(F.col(f"_carry_key_{i}"))
    out = local.join(carry, same, "left")
    for name, src in tmp.items():
        out = out.withColumn(name, _combine(how, F.col(f"_local_{src}"), F.col(f"_carry_{src}")))
    drop = [_PID, "_carry_pid"] + list(tmp.values()) + \
           [f"_local_{s}" for s in tmp.values()] + [f"_carry_{s}" for s in tmp.values()] + \
           [f"_carry_key_{i}" for i in range(len(keys))]
    return out.drop(*drop)


def sequence_number(df: DataFrame, order: Sequence[Column], name: str = "seq",
                    keys: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """Gap-free 1-based position of each row in `order` (per key), without a one-task window."""
    out = ordered_prefix(df, order, {name: F.lit(1).cast("long")}, how="sum", keys=keys,
                         inclusive=True, partitions=partitions)
    return out.withColumn(name, F.col(name).cast("long"))
