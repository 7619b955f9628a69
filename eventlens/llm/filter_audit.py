"""Audit of how text filters interact: what each removes in every order in which they can run.

Each text is reduced to a mask with one bit per filter that it fails. Texts are then counted per part
and mask, and everything else works on these few cells. A recursive query extends filter orders letter
by letter: it starts with no filter, adds one that isn't used yet, and carries for each mask whether
the filters so far have removed its texts. Every level of the recursion gives one step's figures.
The number of orders is the factorial of the number of filters, so this is for a handful of them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.stage import stage_table
from eventlens.session import read_table

WHITE_RUN = r"[\x20\x09-\x0D]+"
COPY_FILTER = "E"
METRICS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")

# Orders with the state of every mask: `fails` is for the last filter added, `gone` for those before.
ORDERS_SQL = """
WITH RECURSIVE steps (filter_order, step, mask, gone, fails) MAX RECURSION LEVEL 20 AS (
  SELECT CAST('' AS STRING), 0, mask, false, false FROM {masks}
  UNION ALL
  SELECT concat(filter_order, substr(:letters, bit + 1, 1)), step + 1, mask, gone OR fails,
         (mask & shiftleft(1, bit)) <> 0
  FROM steps LATERAL VIEW explode(sequence(0, length(:letters) - 1)) AS bit
  WHERE NOT contains(filter_order, substr(:letters, bit + 1, 1))
)
SELECT filter_order AS prefix, step, mask, gone, fails FROM steps WHERE step > 0
"""


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text: A fewer than 200 words, B more than half of the words
    repeated, C more than 3% capital letters, D markup characters."""
    words = F.filter(F.split(text, WHITE_RUN), lambda w: w != "")
    counted = F.transform(F.array(words), lambda w: F.struct(
        F.size(w).alias("words"), F.size(F.array_distinct(w)).alias("distinct")))[0]
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": counted["words"] < 200, "B": 100 * counted["distinct"] < 50 * counted["words"],
            "C": 100 * capitals > 3 * F.length(text), "D": text.rlike("[#$%&*|]")}


def failure_cells(docs: DataFrame, part: str, labels: DataFrame, failures: Mapping[str, Column]
                  ) -> DataFrame:
    """(part, mask, docs, good, toxic): the texts of each part and mask, and how many of them are
    labelled as good or toxic. The bits of the mask follow the order of `failures`; the next bit is
    the copy filter, which a row fails if a row with a smaller `doc_id` has the same text.

    Texts are compared by 256-bit digests, so no text is moved. Copies are first counted per
    `doc_id`, then per cell, so a frequent text is a few rows when its smallest `doc_id` is found.
    """
    bits = [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures.values())]
    spread = lambda c: F.when(F.col("doc_id").isNull(), F.pmod(F.xxhash64(c), F.lit(64))).otherwise(0)
    seen = docs.select("doc_id", F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"),
                       F.sha2(F.col("text").cast("binary"), 256).alias("digest"),
                       F.struct(*bits).alias("bits"))
    seen = (seen.select("doc_id", "part", "digest", sum(F.col(f"bits.col{i + 1}")
                                                        for i in range(len(bits))).alias("mask"))
            .groupBy("digest", "part", "mask", "doc_id").agg(F.count("*").alias("rows"))
            .withColumn("spread", spread("digest")))
    marks = (labels.filter("doc_id is not null").groupBy("doc_id")
             .agg(F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
                  F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
             .withColumn("spread", F.lit(0).cast("long")))
    marked = seen.withColumn("spread", F.col("spread").cast("long")).join(
        marks, ["doc_id", "spread"], "left").select(
        "digest", "part", "mask", "doc_id", "rows", F.coalesce("good", F.lit(False)).alias("good"),
        F.coalesce("toxic", F.lit(False)).alias("toxic"))
    cell = ["part", "mask", "good", "toxic"]
    # Per text and cell: all rows, and the smallest id with its rows. Rows without an id pass.
    texts = marked.groupBy("digest", *cell).agg(
        F.sum("rows").alias("rows"), F.min(F.when(F.col("doc_id").isNotNull(), F.struct(
            "doc_id", "rows"))).alias("first"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("rows")).otherwise(0)).alias("unnamed"))
    grouped = texts.groupBy("digest").agg(
        F.min("first.doc_id").alias("smallest"), F.collect_list(F.struct(
            *cell, "rows", "first", "unnamed")).alias("cells"))
    each = grouped.select("smallest", F.inline("cells"))
    passing = F.col("unnamed") + F.when(F.col("first.doc_id") == F.col("smallest"),
                                        F.col("first.rows")).otherwise(0)
    copied = F.struct((F.col("mask") + (1 << len(bits))).alias("mask"),
                      (F.col("rows") - passing).alias("docs"))
    alone = F.struct(F.col("mask").alias("mask"), passing.alias("docs"))
    split = each.select("part", "good", "toxic", F.inline(F.array(alone, copied)))
    count = lambda c: F.sum(F.when(F.col(c), F.col("docs")).otherwise(0))
    return (split.filter("docs > 0").groupBy("part", "mask")
            .agg(F.sum("docs").alias("docs"), count("good").alias("good"), count("toxic").alias("toxic")))


def audit_orders(cells: DataFrame, letters: str) -> DataFrame:
    """One row per part, order of `letters` and step, with zeros, from `failure_cells`:

    - `kept`, `removed`: texts left after this step, and removed by it;
    - `redundant`: texts that fail its filter but were removed before;
    - `unique_fails`: texts that fail this filter only;
    - `good_lost`, `toxic_lost`: removed texts with these labels;
    - `shapley`: what its filter removes, summed over all orders.
    """
    spark = cells.sparkSession
    masks = spark.range(1 << len(letters)).select(F.col("id").cast("int").alias("mask"))
    steps = stage_table(spark.sql(ORDERS_SQL, {"letters": letters}, masks=masks), "filter-orders")
    when = lambda test, value="docs": F.sum(F.when(test, F.col(value)).otherwise(0))
    removes = F.col("fails") & ~F.col("gone")
    # Each prefix is a step of every order that begins with it.
    figures = (cells.join(F.broadcast(steps), "mask").groupBy("part", "prefix", "step")
               .agg(when(~F.col("gone") & ~F.col("fails")).alias("kept"), when(removes).alias("removed"),
                    when(F.col("fails") & F.col("gone")).alias("redundant"),
                    when(F.col("fails") & (F.bit_count("mask") == 1)).alias("unique_fails"),
                    when(removes, "good").alias("good_lost"), when(removes, "toxic").alias("toxic_lost")))
    orders = steps.filter(F.col("step") == len(letters)).select(
        F.col("prefix").alias("filter_order")).distinct()
    prefixes = orders.select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(letters))))
                             .alias("step")).withColumn("prefix", F.expr("left(filter_order, step)"))
    rows = figures.join(F.broadcast(prefixes), ["prefix", "step"])
    letter = F.right("prefix", F.lit(1))
    shapley = (rows.groupBy("part", letter.alias("letter")).agg(F.sum("removed").alias("shapley")))
    return rows.withColumn("letter", letter).join(shapley, ["part", "letter"]).select(
        "part", "filter_order", "step", *METRICS, "shapley")


def audit_filters(docs: DataFrame, part: str, labels: DataFrame) -> DataFrame:
    """The audit of filters A to E over `docs` (`doc_id`, `text`, the column `part`), with `labels`
    (`doc_id`, `quality`, `toxic`); other columns are ignored.

    A null text counts as empty, a null part as the empty string. Rows that repeat `doc_id` and text
    are no copies of each other; a row without `doc_id` is no copy either. A `doc_id` with several
    labels has each that any of them gives. An empty table gives no rows.
    """
    plain = docs.withColumn("text", F.coalesce("text", F.lit("")))
    failures = text_failures(F.col("text"))
    return audit_orders(failure_cells(plain, part, labels, failures), "".join(failures) + COPY_FILTER)


def filter_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """The audit over all documents, per language."""
    return audit_filters(read_table(spark, folder, "documents"), "lang",
                         read_table(spark, folder, "labels"))
