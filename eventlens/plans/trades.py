"""Trade enrichment with customer versions: an event-time as-of join, a latest-arrival join and
an hourly volume report by customer tier.

Both joins are "latest row of the other side at or before me" lookups per customer. They run as
one ordered pass over the union of both sides (`asof_lookup`), so customer 1, who places a large
share of trades, is spread over balanced range partitions instead of one window partition, and
no inequality join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.timefn import hour_start
from eventlens.operators.ordered import ordered_prefix
from eventlens.session import read_table


def asof_lookup(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                right_rank: Sequence[str], right_values: Sequence[str],
                left_id: str, right_id: str) -> DataFrame:
    """For each left row, the right row of the same key with the greatest
    (right_time, *right_rank) among right rows whose right_time <= left_time.

    Adds a struct column `match` (null when there is none) with fields right_time, the rank
    columns and the value columns.
    """
    rfields = [right_time, *right_rank, *right_values]
    lcols = left.columns
    l_side = left.select(*lcols, F.col(key).alias("_k"), F.col(left_time).alias("_t"),
                         F.lit(1).alias("_tag"), F.col(left_id).cast("long").alias("_id"),
                         F.lit(None).cast(right.select(F.struct(*rfields)).schema[0].dataType)
                         .alias("_v"))
    r_side = right.select(*[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in lcols],
                          F.col(key).alias("_k"), F.col(right_time).alias("_t"),
                          F.lit(0).alias("_tag"), F.col(right_id).cast("long").alias("_id"),
                          F.struct(*rfields).alias("_v"))
    both = l_side.unionByName(r_side)
    # Right rows sort before left rows at equal time, so "at or before" includes equal times.
    looked = ordered_prefix(both, [F.col("_t"), F.col("_tag"), F.col("_id")],
                            {"match": F.col("_v")}, how="max", keys=["_k"])
    return looked.filter(F.col("_tag") == 1).select(*lcols, "match")


def distinct_trades(trades: DataFrame) -> DataFrame:
    return trades.select("trade_id", "ts", "customer_id", "trade_info", "arrival_time").distinct()


def distinct_versions(customers: DataFrame) -> DataFrame:
    return customers.select("update_id", "ts", "customer_id", "customer_info",
                            "arrival_time").distinct()


def trade_customer_asof(trades: DataFrame, customers: DataFrame) -> DataFrame:
    """Each trade with the customer version valid at its event time: the greatest version ts at
    or before the trade ts; equal ts resolved by the later arrival, then the larger update id."""
    looked = asof_lookup(distinct_trades(trades), distinct_versions(customers), "customer_id",
                         "ts", "ts", ["arrival_time", "update_id"], ["customer_info"],
                         "trade_id", "update_id")
    return looked.select("trade_id", F.col("ts").alias("trade_ts"), "customer_id", "trade_info",
                         F.col("match.ts").alias("version_ts"),
                         F.col("match.customer_info").alias("customer_info"))


def trade_customer_latest_arrival(trades: DataFrame, customers: DataFrame) -> DataFrame:
    """Each trade with the customer version that had arrived last when the trade arrived."""
    looked = asof_lookup(distinct_trades(trades), distinct_versions(customers), "customer_id",
                         "arrival_time", "arrival_time", ["update_id"], ["customer_info"],
                         "trade_id", "update_id")
    return looked.select("trade_id", F.col("arrival_time").alias("trade_arrival"), "customer_id",
                         "trade_info", F.col("match.update_id").alias("version_update_id"),
                         F.col("match.customer_info").alias("customer_info"))


def customer_tier(info: Column) -> Column:
    """Lower-cased text after `tier=` up to the next `;`; null without a tier."""
    return F.when(info.contains("tier="),
                  F.lower(F.regexp_extract(info, r"tier=([^;]*)", 1)))


def trade_quantity(info: Column) -> Column:
    """The second white-space separated word of the trade text, as an integer (null if not)."""
    words = F.split(F.trim(info), r"\s+")
    return F.try_element_at(words, F.lit(2)).try_cast("long")


def trade_volume_by_tier_per_hour(trades: DataFrame, customers: DataFrame) -> DataFrame:
    enriched = trade_customer_asof(trades, customers)
    return (enriched.groupBy(hour_start("trade_ts").alias("window_start"),
                             customer_tier(F.col("customer_info")).alias("tier"))
                    .agg(F.count(F.lit(1)).alias("trades"),
                         F.sum(trade_quantity(F.col("trade_info"))).alias("quantity")))


def _inputs(spark: SparkSession, folder: str):
    return read_table(spark, folder, "trade_events"), read_table(spark, folder, "customer_updates")


def trade_customer_asof_job(spark: SparkSession, folder: str) -> DataFrame:
    return trade_customer_asof(*_inputs(spark, folder))


def trade_customer_latest_arrival_job(spark: SparkSession, folder: str) -> DataFrame:
    return trade_customer_latest_arrival(*_inputs(spark, folder))


def trade_volume_by_tier_per_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    return trade_volume_by_tier_per_hour(*_inputs(spark, folder))
