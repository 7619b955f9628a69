"""Importance resampling towards the distribution of a target collection.

Texts are described by their words and pairs of neighbouring words, hashed into buckets by CRC-32. How
much more frequent a bucket is in the target than in the collection gives it a gain; a text's weight is
the mean gain of its features. Gumbel noise from the document's id is added to the weight, and the
greatest sums are drawn, which samples without replacement and gives the same draw each time.

Checksums are computed for many features at once: different features of equal length form a matrix
of bytes, and one step per column advances the checksums of all its rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.words import Texts, texts
from eventlens.operators.ordered import sequence_number
from eventlens.operators.stage import stage_table
from eventlens.session import read_table

BUCKETS = 10_000
MIN_WORDS = 20
# The share of the documents with enough words that is drawn, in percent.
SHARE = 25
SEED = 7

# ASCII letters and digits, and all bytes of other characters, belong to words.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
# Longer features are so few that a matrix step per byte would cost more than taking them singly.
_LONG = 512


def _crc_table() -> np.ndarray:
    """What each byte value adds to a CRC-32 (reflected polynomial 0xEDB88320)."""
    value = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        value = (value >> np.uint32(1)) ^ np.where(value & np.uint32(1), np.uint32(0xEDB88320),
                                                   np.uint32(0))
    return value


_CRC = _crc_table()


def crc32_spans(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span of `data`, for all spans of equal length together."""
    out = np.zeros(len(start), np.uint32)
    order = np.argsort(length, kind="stable")
    sizes, first = np.unique(length[order], return_index=True)
    for size, own in zip(sizes, np.split(order, first[1:])):
        if size > _LONG:
            out[own] = [zlib.crc32(data[s:s + size]) for s in start[own]]
            continue
        crc = np.full(len(own), 0xFFFFFFFF, np.uint32)
        for column in data[np.arange(size)[:, None] + start[own]]:
            crc = _CRC[(crc ^ column) & np.uint32(0xFF)] ^ (crc >> np.uint32(8))
        out[own] = ~crc
    return out


class Features(NamedTuple):
    """Row (within its group of texts) and bucket of each feature, repeats included."""

    row: np.ndarray
    bucket: np.ndarray


def features(group: Texts) -> Features:
    """The words and pairs of neighbouring words of a group of lower-cased texts."""
    inside = _IN_WORD[group.data]
    edge = np.zeros(len(inside) + 1, bool)
    edge[group.offsets] = True
    before = np.concatenate([[False], inside])[:-1]
    start = np.flatnonzero(inside & (edge[:-1] | ~before))
    after = np.concatenate([inside, [False]])[1:]
    end = np.flatnonzero(inside & (edge[1:] | ~after)) + 1
    row = np.searchsorted(group.offsets, start, "right") - 1
    if not len(start):
        return Features(row, row)
    # All words with one blank after each, so that a pair of words is one span of bytes.
    length = end - start
    at = np.concatenate([[0], np.cumsum(length + 1)[:-1]])
    data = np.full(at[-1] + length[-1] + 1, ord(" "), np.uint8)
    data[np.arange(length.sum()) + np.repeat(np.arange(len(at)), length)] = group.data[
        np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())]
    word, first = _distinct_words(data, at, length)
    pair = np.flatnonzero(row[1:] == row[:-1])
    _, first_pair, pairs = np.unique(word[pair] * len(first) + word[pair + 1], return_index=True,
                                     return_inverse=True)
    left = pair[first_pair]
    crc = crc32_spans(data, np.concatenate([at[first], at[left]]), np.concatenate(
        [length[first], length[left] + 1 + length[left + 1]])) % np.uint32(BUCKETS)
    return Features(np.concatenate([row, row[pair]]),
                    crc[np.concatenate([word, pairs + len(first)])].astype(np.int64))


def _distinct_words(data: np.ndarray, at: np.ndarray, length: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray]:
    """A number for each different word at each place, and one place per number."""
    number, places, known = np.zeros(len(at), np.int64), [], 0
    order = np.argsort(length, kind="stable")
    sizes, first = np.unique(length[order], return_index=True)
    for size, own in zip(sizes, np.split(order, first[1:])):
        rows = data[at[own][:, None] + np.arange(size)].view(f"S{size}").ravel()
        _, one, same = np.unique(rows, return_index=True, return_inverse=True)
        number[own] = same + known
        places.append(own[one])
        known += len(one)
    return number, np.concatenate(places)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features per bucket of all texts of a task."""
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for group in texts(batch["text"]):
            total += np.bincount(features(group).bucket, minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)],
                                     ["bucket", "features"])


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    rows = (docs.select("text").mapInArrow(_count, "bucket long, features long")
            .groupBy("bucket").agg(F.sum("features").alias("features")).toPandas())
    counts = np.zeros(BUCKETS, np.int64)
    counts[rows.bucket] = rows.features
    return counts


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the collection, with
    one feature added to every bucket."""
    ratio = ((target + 1.0) * (raw.sum() + BUCKETS)) / ((raw + 1.0) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def importance_ranks(docs: DataFrame, target: DataFrame, share: int = SHARE,
                     min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """`doc_id`, `n_features`, `weight`, `score` and `rank` for each row of `docs` (`doc_id`, `text`),
    resampled towards the texts of `target` (`text`). `rank` counts the drawn rows by falling score,
    then by `doc_id`, null last; rows that aren't drawn have none.

    A null text counts as empty: no features, weight 0, never drawn. A null `doc_id` takes the noise
    of an empty one. Repeated rows are drawn each on their own. Other columns are ignored, an empty
    `docs` gives no rows; with an empty `target` all buckets are equally likely there.
    """
    gains = docs.sparkSession.sparkContext.broadcast(
        bucket_gains(bucket_counts(docs), bucket_counts(target)))

    @F.arrow_udf("struct<n_features: long, weight: long>")
    def weigh(column: pa.Array) -> pa.Array:
        n, total = np.zeros(len(column), np.int64), np.zeros(len(column), np.int64)
        for group in texts(column):
            found = features(group)
            np.add.at(n, group.first + found.row, 1)
            np.add.at(total, group.first + found.row, gains.value[found.bucket])
        return pa.StructArray.from_arrays([pa.array(n), pa.array(total // np.maximum(n, 1))],
                                          ["n_features", "weight"])

    drawn = F.conv(F.left(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"),
                   F.lit(""))), 256), F.lit(8)), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / F.lit(4294967296.0))))
    scored = stage_table(
        docs.select("doc_id", weigh("text").alias("w"), noise.alias("noise"))
        .select("doc_id", "w.n_features", "w.weight", (F.col("w.weight") + F.col("noise")).alias("score")),
        "importance-scores")
    # A text of n words has n + (n - 1) features.
    enough = F.col("n_features") >= 2 * min_words - 1
    size = share * scored.filter(enough).count() // 100
    order = [(~enough).cast("int"), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    return sequence_number(scored, order, "place").select(
        "doc_id", "n_features", "weight", "score",
        F.when(F.col("place") <= size, F.col("place")).alias("rank"))


def importance_sample(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The rows of `docs` that `importance_ranks` draws, with all their columns. Rows that share a
    `doc_id` stay together, rows without one are left out."""
    ranks = importance_ranks(docs, target, **options).filter("rank is not null").select("doc_id")
    return docs.join(ranks, "doc_id", "left_semi").select(*docs.columns)


def importance_ranks_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, resampled towards the benchmark texts."""
    return importance_ranks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
