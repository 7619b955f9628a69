"""Trades enriched with customer data on a stream, in two ways.

`run_trade_enrichment` doesn't wait. Each trade is answered at once with the best customer version known so far. A version that arrives
later but fits a trade better makes a new revision of its result. The trades of one customer are spread
over `LANES` lanes, each with that customer's versions, so that a customer with a large share of all trades
isn't served by one task. State is kept per bucket of many lanes, which is read and extended at once: most
customers have few trades, and a state key for each of their lanes would cost more than the trades.

A trade's revisions follow from arrival times alone. If the two sources are read out of step, the
trade's earlier revisions are replaced, so the table is the same however the input is split.

`run_asof_join` answers once: a trade waits until `delay` of event time has passed, then it gets the
version valid at its time. Of the versions before that moment only the last one of each customer stays in
the state, older ones are put aside. They are read again only for rows that come later than `delay`.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventlens.plans.trades import trade_customer_asof
from eventlens.session import ROCKSDB, STATE_STORE
from eventlens.streaming.io import (KeyedTable, raise_unless_absent, run_available, stream_parquet,
                                    table_path)
from eventlens.streaming.state import MARKS, StateTable, advance_mark, last_batch

LANES = 16
BUCKETS = 1024

VERSIONS = "ts long, arrival long, update_id long, info string"
TRADES = "trade_id long, ts long, arrival long, info string"
REVISED = ("trade_id long, customer_id long, trade_info string, revision int, emitted_at long, "
           "update_id long, customer_info string")
REVISION = Row(*[column.split()[0] for column in REVISED.split(", ")])


def revisions(ts: int, arrival: int, versions: list[tuple]) -> list[tuple[int, tuple | None]]:
    """(instant, best version) of each result for a trade, the first at its arrival.

    `versions` are (ts, arrival, update_id, info) in rising order. Going back from the trade's time, all
    versions before the first one that had arrived in time are worse than it, so few are looked at."""
    late, first = [], None
    for i in range(bisect_right(versions, ts, key=lambda v: v[0]) - 1, -1, -1):
        if versions[i][1] <= arrival:
            first = versions[i]
            break
        late.append(versions[i])
    out = [(arrival, first)]
    for version in sorted(late, key=lambda v: v[1]):
        if out[-1][1] is None or version > out[-1][1]:
            if out[-1][0] == version[1]:
                out.pop()
            out.append((version[1], version))
    return out


class TradeRevisions(StatefulProcessor):
    """State of one bucket: the versions and trades of some lanes of customers."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.versions = handle.getListState("versions", f"customer_id long, {VERSIONS}")
        self.trades = handle.getListState("trades", f"customer_id long, {TRADES}")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        versions, trades = self._by_customer(self.versions), self._by_customer(self.trades)
        for own in versions.values():
            own.sort()
        known = {v[2] for own in versions.values() for v in own}
        seen = {t[0] for own in trades.values() for t in own}
        new, touched = defaultdict(set), defaultdict(dict)
        for row in rows:
            if row.is_version:
                if row.id not in known:
                    new[row.customer_id].add((row.ts, row.arrival, row.id, row.info))
            elif row.id not in seen:
                seen.add(row.id)
                touched[row.customer_id][row.id] = (row.id, row.ts, row.arrival, row.info)
        if new:
            self.versions.appendList([(c, *v) for c, own in new.items() for v in own])
        if touched:
            self.trades.appendList([(c, *t) for c, own in touched.items() for t in own.values()])
        for customer, added in new.items():
            versions[customer] = sorted([*versions[customer], *added])
            stored = sorted(trades[customer], key=lambda t: t[1])
            for version in added if stored else ():
                upto = self._valid_until(version, versions[customer])
                first = bisect_left(stored, version[0], key=lambda t: t[1])
                last = len(stored) if upto is None else bisect_left(stored, upto, key=lambda t: t[1])
                touched[customer].update((t[0], t) for t in stored[first:last])
        for customer, own in touched.items():
            for i, ts, arrival, info in own.values():
                for n, (at, v) in enumerate(revisions(ts, arrival, versions[customer])):
                    yield REVISION(i, customer, info, n, at, v and v[2], v and v[3])

    @staticmethod
    def _by_customer(state) -> defaultdict[int, list[tuple]]:
        out = defaultdict(list)
        for customer, *values in state.get() if state.exists() else ():
            out[customer].append(tuple(values))
        return out

    @staticmethod
    def _valid_until(version: tuple, versions: list[tuple]) -> int | None:
        """The event time from which a version that had arrived by then is better."""
        later = bisect_right(versions, version[0], key=lambda v: v[0])
        return next((v[0] for v in versions[later:] if v[1] <= version[1]), None)

    def close(self) -> None:
        pass


def trade_revisions_stream(trades: DataFrame, versions: DataFrame) -> DataFrame:
    """All revisions of each trade whose results change in a micro-batch (update mode)."""
    columns = lambda key, info: ["customer_id", F.unix_micros("ts").alias("ts"), F.unix_micros(
        "arrival_time").alias("arrival"), F.col(key).alias("id"), F.col(info).alias("info")]
    both = (trades.select(*columns("trade_id", "trade_info"), F.lit(False).alias("is_version"),
                          F.pmod(F.xxhash64("trade_id"), F.lit(LANES)).cast("int").alias("lane"))
            .unionByName(versions.select(
                *columns("update_id", "customer_info"), F.lit(True).alias("is_version"),
                F.explode(F.sequence(F.lit(0), F.lit(LANES - 1))).alias("lane"))))
    bucket = F.pmod(F.xxhash64("customer_id", "lane"), F.lit(BUCKETS)).alias("bucket")
    return both.withColumn("bucket", bucket).groupBy("bucket").transformWithState(
        TradeRevisions(), REVISED, "Update", "None")


def run_trade_enrichment(spark: SparkSession, folder: str, work: str, max_files: int | None = None
                         ) -> DataFrame:
    """Enrich the trades of all files not read before; returns every revision of every trade so far."""
    table = KeyedTable(f"{work}/trades", ["trade_id"])
    source = lambda name: stream_parquet(spark, table_path(folder, name), spark.read.parquet(
        table_path(folder, name)).schema, max_files)

    def sink(batch: DataFrame, batch_id: int) -> None:
        results = F.sort_array(F.collect_list(F.struct(
            "revision", F.timestamp_micros("emitted_at").alias("emitted_at"), "customer_id", "trade_info",
            "update_id", "customer_info")))
        table.write_batch(batch.groupBy("trade_id").agg(results.alias("results")), batch_id)

    writer = (trade_revisions_stream(source("trade_events"), source("customer_updates")).writeStream
              .outputMode("update").foreachBatch(sink).option("checkpointLocation", f"{work}/checkpoint")
              .trigger(availableNow=True))
    # Only this store keeps several state variables per key. A query takes the setting when it starts.
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = writer.start()
    finally:
        spark.conf.unset(STATE_STORE) if before is None else spark.conf.set(STATE_STORE, before)
    query.awaitTermination()
    return table.read(spark).select("trade_id", F.inline("results"))


TRADE_ROWS = ("trade_id long, ts timestamp, customer_id long, trade_info string, "
              "arrival_time timestamp")
VERSION_ROWS = ("update_id long, ts timestamp, customer_id long, customer_info string, "
                "arrival_time timestamp")


class AsofJoinStream:
    """The tables of the as-of join below `work`, and what one micro-batch does to them."""

    def __init__(self, spark: SparkSession, work: str, delay: str):
        self.spark, self.work, self.delay = spark, work, delay
        self.joined = KeyedTable(f"{work}/joined", ["trade_id"])
        self.waiting = StateTable(spark, f"{work}/waiting", TRADE_ROWS)
        self.versions = StateTable(spark, f"{work}/versions", VERSION_ROWS)
        self.marks = StateTable(spark, f"{work}/marks", MARKS)

    def _put_aside(self, before: int) -> DataFrame:
        """Versions that batches before `before` have taken out of the state."""
        try:
            rows = self.spark.read.schema(f"{VERSION_ROWS}, _batch long").parquet(f"{self.work}/older")
        except AnalysisException as error:
            raise_unless_absent(error)
            return self.spark.createDataFrame([], VERSION_ROWS)
        return rows.filter(F.col("_batch") < before).drop("_batch")

    def take(self, rows: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of trades and versions (`is_version`, `id`, `info`)."""
        kind = lambda test, name: rows.filter(test).select(
            F.col("id").alias(f"{name[0]}_id"), "ts", "customer_id", F.col("info").alias(f"{name[1]}_info"),
            "arrival_time")
        trades = kind("not is_version", ("trade", "trade"))
        new = kind("is_version", ("update", "customer"))
        before, final = advance_mark(self.marks, rows.agg(F.max("ts")).first()[0], self.delay, batch_id)
        is_late = F.coalesce(F.col("ts") <= F.lit(before).cast("timestamp"), F.lit(False))
        due = F.coalesce(F.col("ts") <= F.lit(final).cast("timestamp"), F.lit(False))
        versions = self.versions.read(batch_id - 1).unionByName(new).distinct()
        waiting = self.waiting.read(batch_id - 1).unionByName(trades.filter(~is_late)).distinct()
        joined = trade_customer_asof(waiting.filter(due), versions)
        late = trades.filter(is_late).unionByName(self._changed(new.filter(is_late), batch_id))
        if not late.isEmpty():
            joined = joined.unionByName(trade_customer_asof(
                late, versions.unionByName(self._put_aside(batch_id))))
        self.joined.write_batch(joined, batch_id)
        self.waiting.write(waiting.filter(~due), batch_id)
        newest = Window.partitionBy("customer_id", due).orderBy(
            F.col("ts").desc(), F.col("arrival_time").desc(), F.col("update_id").desc())
        ranked = versions.withColumn("stays", ~due | (F.row_number().over(newest) == 1))
        self.versions.write(ranked.filter("stays").drop("stays"), batch_id)
        ranked.filter("not stays").drop("stays").write.mode("overwrite").parquet(
            f"{self.work}/older/_batch={batch_id}")

    def _changed(self, late: DataFrame, batch_id: int) -> DataFrame:
        """Trades already answered for which a late version may be the right one."""
        if late.isEmpty():
            return self.spark.createDataFrame([], TRADE_ROWS)
        since = late.groupBy("customer_id").agg(F.min("ts").alias("since"))
        return (self.joined.read(self.spark).join(since, "customer_id").filter("trade_ts >= since").select(
            "trade_id", F.col("trade_ts").alias("ts"), "customer_id", "trade_info",
            F.lit(None).cast("timestamp").alias("arrival_time")))

    def finish(self, batch_id: int) -> None:
        """Answer the trades that still wait after the last batch. They stay in the state, so that later
        input can still change them."""
        self.joined.write_batch(trade_customer_asof(self.waiting.read(batch_id),
                                                    self.versions.read(batch_id)), -1)


def run_asof_join(spark: SparkSession, folder: str, work: str, max_files: int | None = None,
                  delay: str = "2 hours") -> DataFrame:
    """Join the trades of all files not read before; returns the rows of `trade_customer_asof` so far."""
    stream = AsofJoinStream(spark, work, delay)

    def source() -> DataFrame:
        read = lambda name, schema: stream_parquet(spark, table_path(folder, name), spark.createDataFrame(
            [], schema).schema, max_files)
        columns = lambda key, info: [F.col(key).alias("id"), "ts", "customer_id", F.col(info).alias("info"),
                                     "arrival_time"]
        return read("trade_events", TRADE_ROWS).select(
            *columns("trade_id", "trade_info"), F.lit(False).alias("is_version")).unionByName(
            read("customer_updates", VERSION_ROWS).select(
                *columns("update_id", "customer_info"), F.lit(True).alias("is_version")))

    run_available(source, f"{work}/checkpoint", stream.take)
    stream.finish(last_batch(spark, f"{work}/checkpoint"))
    return stream.joined.read(spark)
