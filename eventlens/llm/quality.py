"""Quality filter by importance resampling.

Two generative models over hashed word n-grams, one of wanted texts and one of the raw collection,
give each text a log ratio: how much likelier it is as a wanted text. Gumbel noise is added to the
ratios and the k greatest sums stay, which samples texts without replacement. The noise has scale
`NOISE`, so texts are drawn in proportion to their ratio to the power of 1 / `NOISE`, the fifth. That
is close to keeping the k greatest ratios: only texts near the cut are left to chance. The number k is
how many raw texts have a ratio above the cut that best separates the labelled texts.

Features are the words of a text and its pairs of neighbouring words, each counted once per text.
A word three times running is one feature for all words, so repetition shows. A feature counts
only as far as its ratio exceeds sampling error; rare words therefore don't add up in long texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.words import mixed, texts, words
from eventlens.operators.ordered import sequence_number
from eventlens.operators.stage import stage_table
from eventlens.session import read_table

BUCKETS = 1 << 18
# At most so many labelled texts are used for fitting, chosen by a hash of their ids.
LABELLED_SAMPLE = 50_000
# Standard errors by which a feature's ratio must exceed 1 to count, and texts added to each side.
ERRORS, PRIOR = 4.0, 0.5
# The spread of the sampling noise, in units of the log ratio: at 0 the greatest ratios stay.
NOISE = 0.2
# How much worse it is to lose a wanted text than to keep another, when the cut is chosen.
LOSS = 3.0


class QualityModel(NamedTuple):
    """`weights`: the log ratio per feature. `cut`: separates the labelled texts. `least`: what a
    text's log ratio plus its noise must reach to stay."""

    weights: np.ndarray
    cut: float
    least: float


def _features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, then (row, feature) without repeats, for each group of texts."""
    for group in texts(column):
        found = words(group)
        pair = found.row[1:] == found.row[:-1]
        pairs = mixed(found.hash[1:] ^ found.hash[:-1])[pair] % np.uint64(BUCKETS)
        same = pair & (found.hash[1:] == found.hash[:-1])
        thrice = found.row[2:][same[1:] & same[:-1]]
        row = np.concatenate([found.row, found.row[1:][pair], thrice]).astype(np.uint64)
        feature = np.concatenate([found.hash % np.uint64(BUCKETS), pairs + np.uint64(BUCKETS),
                                  np.full(len(thrice), 2 * BUCKETS - 1, np.uint64)])
        both = np.unique(row * np.uint64(2 * BUCKETS) + feature)
        yield (group.first, (both // np.uint64(2 * BUCKETS)).astype(np.int64),
               (both % np.uint64(2 * BUCKETS)).astype(np.int64))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with each feature, in all and among the wanted ones; the last row counts texts."""
    raw, wanted = np.zeros(2 * BUCKETS + 1, np.int64), np.zeros(2 * BUCKETS + 1, np.int64)
    for batch in batches:
        good = batch["wanted"].fill_null(False).to_numpy(zero_copy_only=False)
        raw[-1] += len(good)
        wanted[-1] += good.sum()
        for first, row, feature in _features(batch["text"]):
            raw[:-1] += np.bincount(feature, minlength=2 * BUCKETS)
            wanted[:-1] += np.bincount(feature[good[first + row]], minlength=2 * BUCKETS)
    feature = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (feature, raw[feature], wanted[feature])], ["feature", "raw",
                                                                          "wanted"])


def _weights(counts: pa.Table) -> np.ndarray:
    """Log ratios from counts of texts, shrunk towards 0 by `ERRORS` standard errors."""
    raw, wanted = np.zeros(2 * BUCKETS + 1), np.zeros(2 * BUCKETS + 1)
    feature = counts["feature"].to_numpy()
    raw[feature], wanted[feature] = counts["raw"].to_numpy(), counts["wanted"].to_numpy()
    expected = raw[:-1] * wanted[-1] / max(raw[-1], 1)
    ratio = np.log((wanted[:-1] + PRIOR) / (expected + PRIOR))
    error = ERRORS / np.sqrt(np.maximum(expected, PRIOR))
    return (np.sign(ratio) * np.maximum(np.abs(ratio) - error, 0)).astype(np.float32)


def log_ratio(text: Column, weights) -> Column:
    """The log ratio of a text under broadcast feature weights."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        out = np.zeros(len(column))
        for first, row, feature in _features(column):
            np.add.at(out, first + row, weights.value[feature])
        return pa.array(out)

    return score(text)


def _noise(seed: int) -> Column:
    """Gumbel noise that a repeated task draws again alike."""
    bits = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52))
    return -NOISE * F.log(-F.log((bits + 0.5) / F.lit(float(1 << 52))))


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = LABELLED_SAMPLE,
                seed: int = 1) -> QualityModel:
    """Fit on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `wanted`).

    The raw model counts all texts; at most `sample` labels are used. Without labels of both kinds
    every text stays. Where a `doc_id` has several labels, it is wanted if all say so.
    """
    spark = docs.sparkSession
    chosen = (labels.filter("doc_id is not null and wanted is not null")
              .groupBy("doc_id").agg(F.min("wanted").alias("wanted"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")
    counts = (marked.select("text", "wanted")
              .mapInArrow(_count, "feature long, raw long, wanted long")
              .groupBy("feature").agg(F.sum("raw").alias("raw"), F.sum("wanted").alias("wanted")))
    # There can be half a million features: as Arrow columns, not as a Python object for each row.
    weights = _weights(counts.toArrow())
    shared = spark.sparkContext.broadcast(weights)
    scored = stage_table(
        marked.select("wanted", log_ratio(F.col("text"), shared).alias("ratio"),
                      _noise(seed).alias("noise")), "quality-scores")
    cut = _best_cut(scored.filter("wanted is not null").select("wanted", "ratio").toArrow())
    stay = scored.filter(F.col("ratio") >= cut).count()
    if stay == 0:
        return QualityModel(weights, cut, float("inf") if np.isfinite(cut) else cut)
    ranked = sequence_number(scored.select((F.col("ratio") + F.col("noise")).alias("sum")),
                             [F.col("sum").desc()], "place")
    return QualityModel(weights, cut, ranked.filter(F.col("place") == stay).first()["sum"])


def _best_cut(labelled: pa.Table) -> float:
    """The ratio at which the shares of wanted texts below and of others above cost least."""
    ratio, wanted = labelled["ratio"].to_numpy(), labelled["wanted"].to_numpy().astype(bool)
    good, bad = np.sort(ratio[wanted]), np.sort(ratio[~wanted])
    if not len(good) or not len(bad):
        return float("-inf")
    at = np.unique(ratio)
    lost = np.searchsorted(good, at) / len(good)
    let_in = 1 - np.searchsorted(bad, at) / len(bad)
    best = int(np.argmin(LOSS * lost + let_in))
    # Between the best cut and the next lower ratio.
    return float(at[best] if best == 0 else (at[best] + at[best - 1]) / 2)


def judge_quality(docs: DataFrame, model: QualityModel, seed: int = 1) -> DataFrame:
    """`docs` with `log_ratio` and `kept`. `doc_id` and `text` are used; columns with the new names
    are replaced. A null or empty text has ratio 0. Equal rows are judged alike."""
    shared = docs.sparkSession.sparkContext.broadcast(model.weights)
    rated = docs.withColumn("log_ratio", log_ratio(F.col("text"), shared))
    return rated.withColumn("kept", F.col("log_ratio") + _noise(seed) >= model.least)


def wanted_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled documents; those of good quality that aren't toxic are wanted."""
    return read_table(spark, folder, "labels").select(
        "doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("wanted"))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log ratio and decision for all documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return judge_quality(docs, fit_quality(docs, wanted_labels(spark, folder))).drop("text")
