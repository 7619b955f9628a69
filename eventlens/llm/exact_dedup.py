"""Exact de-duplication of texts that stays balanced when one text fills much of the table.

Texts are equal when they are identical after white space is removed. The rows are numbered once and
stored with their digests, since another read of the same table may number them differently. All
steps use that stored table:

1. whole texts are compared to see whether different ones share a digest. Should that ever be so,
   the next steps tell texts apart by digest and text, else by digest alone;
2. every task reduces its own rows to one row per text, and copies of one frequent text go to
   `salts` tasks instead of one;
3. the winners of the salts, at most `salts` rows per text, are combined into one;
4. each row finds its winner.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.stage import stage_table
from eventlens.session import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SALTS = 16
ADDED = ("keep_id", "group_size", "kept", "text_sha256")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def exact_duplicates(docs: DataFrame, salts: int = SALTS,
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """All rows of `docs` (`doc_id`, `text`, any other columns) with four more columns:

    - `keep_id`: the `doc_id` of the row that stays for this text: the longest original text in
      code points, then the smallest `doc_id` (null last);
    - `group_size`: the number of rows with this text;
    - `kept`: whether this row stays. Exactly one row of each group does, also when a row with
      the same `doc_id` is repeated;
    - `text_sha256`: the digest of the text without white space.

    A null text counts as empty. Columns of `docs` with these names are replaced. An empty table
    gives an empty result.
    """
    # Other columns are set aside, so that none is taken for one of the columns added here.
    others = [c for c in docs.columns if c not in ("doc_id", "text", *ADDED)]
    aside = [F.struct(*[F.col(f"`{c}`") for c in others]).alias("_others")] if others else []
    rows = stage_table(docs.select("doc_id", "text", *aside)
                       .withColumn("_row", F.monotonically_increasing_id())
                       .withColumn("_digest", digest(_content())), "exact-dedup")
    texts = rows.select("_digest", _content().alias("_content")).distinct()
    same = ["_digest"]
    if not texts.groupBy("_digest").count().filter("count > 1").isEmpty():
        rows = rows.withColumn("_content", _content())
        same.append("_content")
    return rows.join(_winners(rows, same, salts), same).select(
        *[F.col("_others")[c].alias(c) if c in others else c for c in docs.columns if c not in ADDED],
        F.col("_best.doc_id").alias("keep_id"), F.col("_size").alias("group_size"),
        (F.col("_row") == F.col("_best.row")).alias("kept"), F.col("_digest").alias("text_sha256"))


def _content() -> Column:
    return F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, "")


def _winners(rows: DataFrame, same: list[str], salts: int) -> DataFrame:
    """One row per text, told apart by the columns `same`: the row that stays and the group's size."""
    rank = F.struct((-F.length(F.coalesce("text", F.lit("")))).alias("shorter"),
                    F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("_row").alias("row"))
    salted = (rows.select(*same, rank.alias("_rank"),
                          F.pmod(F.spark_partition_id(), F.lit(salts)).alias("_salt"))
              .groupBy(*same, "_salt")
              .agg(F.min("_rank").alias("_best"), F.count("*").alias("_size")))
    return stage_table(salted.groupBy(*same)
                       .agg(F.min("_best").alias("_best"), F.sum("_size").alias("_size")),
                       "exact-dedup-winners")


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates over all documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return exact_duplicates(docs).drop("text")


EXACT_DUPLICATES_SQL = r"""
WITH t AS (
  SELECT doc_id, length(coalesce(text, '')) AS n,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g') AS content
  FROM documents
)
SELECT doc_id, first_value(doc_id) OVER w AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER w = 1 AS kept, sha256(content) AS text_sha256
FROM t
WINDOW w AS (PARTITION BY content ORDER BY n DESC, doc_id)
"""
