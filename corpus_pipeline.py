"""Prepare a document collection for training a language model.

`run` applies the stages to `<folder>/documents.parquet`, each to what the one before kept, and stores
every stage's result before the next begins. All stages but the last return the columns of the
documents. A stage takes (spark, docs, folder); the folder also holds `labels` and `benchmark`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import bpe, decontaminate, exact_dedup, near_dedup, quality
from eventlens.llm.prefilter import with_possible_match
from eventlens.operators.stage import stage_table
from eventlens.session import limit_text_batches, read_table


def _filtered(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: str
              ) -> DataFrame:
    """The rows of `docs` for which `condition` holds on what `judge` adds. Other columns are set
    aside meanwhile, so that none is taken for a judge's own."""
    used = ["doc_id", "text"]
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    judged = judge(docs.select(*used, F.struct(F.lit(0).alias("doc_id"), *others).alias("_others")))
    return judged.filter(condition).select(
        *[c if c in used else F.col("_others")[c].alias(c) for c in docs.columns])


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality filter keeps."""
    limit_text_batches(spark)
    model = quality.fit_quality(docs, quality.wanted_labels(spark, folder))
    return _filtered(docs, lambda d: quality.judge_quality(d, model), "kept")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal texts."""
    return _filtered(docs, exact_dedup.exact_duplicates, "kept")


# Near copies share 80 of 100 runs of five words.
NEAR_COPIES = {"shingle_words": 5, "similar": 80}


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates. Whole texts are distinct by now, so the hash
    of a text stands for its row, whatever its `doc_id`."""
    limit_text_batches(spark)
    found = near_dedup.near_duplicates(docs, **NEAR_COPIES)
    dropped = stage_table(found.filter("not stays").select("text_id").distinct(), "dropped-texts")

    def others(texts: DataFrame) -> DataFrame:
        """Most rows surely stay and needn't be shuffled."""
        marked = with_possible_match(texts, near_dedup.text_id(F.col("text")), dropped, F.col("text_id"))
        checked = marked.filter("_match").join(
            dropped, near_dedup.text_id(F.col("text")) == dropped["text_id"], "left_anti")
        return marked.filter("not _match").unionByName(checked)

    return _filtered(docs, others, "true")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    limit_text_batches(spark)
    items = read_table(spark, folder, "benchmark")
    return _filtered(docs, lambda d: decontaminate.find_leaks(d, items), "size(leaks) = 0")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' ids with their tokens."""
    limit_text_batches(spark)
    ids = bpe.encode(F.col("text"), bpe.shared_vocabulary(spark))
    return docs.select("doc_id", ids.alias("ids")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality", keep_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over all documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
