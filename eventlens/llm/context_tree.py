"""Language-model scores from context-tree weighting over bytes.

Each byte is eight binary choices. For each choice and each context of 0 to `DEPTH` preceding bytes
there is a Krichevsky-Trofimov estimate from the training texts. Each context weighs its own
estimate against what its longer contexts give, by the probability that either gives all training
data, so every text is scored by a mixture over all depths.

Texts are held in blocks. A block reports its distinct byte n-grams and words, these are counted and
valued in shards that hold whole subtrees, and the values go back to the blocks that asked for them.
So nothing that grows with the corpus is collected or broadcast, and a frequent n-gram is one row per
block. Only the nodes of the two shortest contexts, at most 65,536, pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.words import Texts, mixed, texts, words
from eventlens.operators.stage import stage_table
from eventlens.session import read_table

DEPTH = 4
HALF = np.log(0.5)
WORD, GRAM = 0, 1


class Shallow(NamedTuple):
    """For contexts of one byte and of none: weight of the own estimate, and counts of 0 and 1, by
    the last byte and the bits already known."""

    weight: list[np.ndarray]
    zeros: list[np.ndarray]
    ones: list[np.ndarray]


def byte_grams(group: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(row, n-gram) of each byte of each text and of a zero byte that ends it. The byte is the
    lowest of the n-gram, the ones before it follow; before a text stand zero bytes."""
    sizes = np.diff(group.offsets)
    ends = np.cumsum(sizes + DEPTH + 1) - 1
    row = np.repeat(np.arange(len(sizes)), sizes + 1)
    at = np.arange(len(row)) + (row + 1) * DEPTH
    padded = np.zeros(int(ends[-1]) + 1, np.int64)
    is_end = np.zeros(len(row), bool)
    is_end[np.cumsum(sizes + 1) - 1] = True
    padded[at[~is_end]] = group.data
    grams = np.zeros(len(row), np.int64)
    for back in range(DEPTH + 1):
        grams |= padded[at - back] << (8 * back)
    return row, grams


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after raising the argument by 8."""
    product = np.ones_like(x)
    for k in range(8):
        product *= x + k
    y = x + 8
    return ((y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y)
            - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(product))


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gives a sequence with these counts."""
    return (log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0)
            - np.log(np.pi))


def _node(gram: np.ndarray, depth: int, level: int) -> np.ndarray:
    """Context of `depth` bytes above a byte that holds the first `level` bits after a leading 1."""
    known = (gram & 0xFF) >> (8 - level) | 1 << level
    return (gram >> 8 & (1 << 8 * depth) - 1) << 8 | known


def _subtrees(gram: np.ndarray, count: np.ndarray, shallow: Shallow | None
              ) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """Log10 probability of each distinct n-gram's byte (if `shallow` is given), and for contexts of
    two bytes: node of the one-byte context, counts and log weighted probability."""
    score, summary = np.zeros(len(gram)), []
    for level in range(8):
        bit = gram >> (7 - level) & 1
        below = None
        for depth in range(DEPTH, 1, -1):
            nodes, at = np.unique(_node(gram, depth, level), return_inverse=True)
            ones = np.bincount(at, count * bit, len(nodes))
            zeros = np.bincount(at, count * (1 - bit), len(nodes))
            own = _log_estimate(zeros, ones)
            chance = (np.where(bit, ones[at], zeros[at]) + 0.5) / (zeros + ones + 1)[at]
            if below is None:
                mixture, weighted = chance, own
            else:
                parent = np.searchsorted(nodes, below[0] & (1 << 8 * (depth + 1)) - 1)
                weighted = HALF + np.logaddexp(own, np.bincount(parent, below[1], len(nodes)))
                weight = np.exp(HALF + own - weighted)[at]
                mixture = weight * chance + (1 - weight) * mixture
            below = nodes, weighted
        summary.append((nodes & 0xFFFF, zeros, ones, weighted))
        if shallow is not None:
            for depth in (1, 0):
                node = _node(gram, depth, level)
                zeros, ones = shallow.zeros[depth][node], shallow.ones[depth][node]
                chance = (np.where(bit, ones, zeros) + 0.5) / (zeros + ones + 1)
                weight = shallow.weight[depth][node]
                mixture = weight * chance + (1 - weight) * mixture
            score += np.log10(mixture)
    return score, summary


def _shallow(summary) -> Shallow:
    """Weigh the two shortest contexts from the sums over all contexts of two bytes."""
    zeros, ones, below = (np.zeros(1 << 16) for _ in range(3))
    zeros[summary.node], ones[summary.node] = summary.zeros, summary.ones
    below[summary.node] = summary.weighted
    out = Shallow([], [], [])
    for _ in range(2):
        own = _log_estimate(zeros, ones)
        weighted = HALF + np.logaddexp(own, below)
        out.weight.insert(0, np.exp(HALF + own - weighted))
        out.zeros.insert(0, zeros)
        out.ones.insert(0, ones)
        if len(zeros) > 256:
            zeros, ones, below = (x.reshape(256, 256).sum(axis=0) for x in (zeros, ones, weighted))
    return out


def _collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, kind, key, count in training texts) of the distinct words and n-grams of a batch."""
    for batch in batches:
        blocks = batch["block"].to_numpy()
        train = ~batch["held_out"].to_numpy(zero_copy_only=False)
        for block in np.unique(blocks):
            own = np.flatnonzero(blocks == block)
            part, trains = batch["text"].take(pa.array(own)), train[own]
            found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {WORD: [], GRAM: []}
            for group in texts(part):
                word = words(group)
                for kind, row, key in ((WORD, word.row, word.hash.view(np.int64)),
                                       (GRAM, *byte_grams(group))):
                    found[kind].append(_summed(key, trains[group.first + row]))
            for kind, pieces in found.items():
                key, count = _summed(*map(np.concatenate, zip(*pieces)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(key), block, np.int32)),
                     pa.array(np.full(len(key), kind, np.int32)), pa.array(key),
                     pa.array(count.astype(np.int64))], ["block", "kind", "key", "count"])


def _summed(key: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(key)
    key = key[order]
    begins = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else order
    return key[begins], np.add.reduceat(count[order].astype(np.float64), begins) if len(
        key) else np.zeros(0)


def _shard(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Table, dict[int, tuple]]:
    """A shard's rows, and per kind: its rows, the distinct keys, their counts, and each row's."""
    table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
    kinds = {}
    for kind in (WORD, GRAM) if table else ():
        rows = np.flatnonzero(table["kind"].to_numpy() == kind)
        key, at = np.unique(table["key"].to_numpy()[rows], return_inverse=True)
        kinds[kind] = rows, key, np.bincount(at, table["count"].to_numpy()[rows], len(key)), at
    return table, kinds


def _summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums for the shortest contexts. Node -1 has the number of training words and of distinct
    ones."""
    _, kinds = _shard(batches)
    out = []
    if kinds:
        count = kinds[WORD][2]
        out.append([np.array([x]) for x in (-1, count.sum(), (count > 0).sum(), 0.0)])
        out += _subtrees(kinds[GRAM][1], kinds[GRAM][2], None)[1]
    for node, zeros, ones, weighted in out:
        yield pa.RecordBatch.from_arrays(
            [pa.array(node.astype(np.int64)), *[pa.array(x.astype(np.float64)) for x in
                                                (zeros, ones, weighted)]],
            ["node", "zeros", "ones", "weighted"])


def _valued(shallow) -> callable:
    def value(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The value of each key for the blocks that hold it: a word's count, or the log10
        probability of an n-gram's last byte."""
        table, kinds = _shard(batches)
        if not kinds:
            return
        values = np.zeros(len(table))
        rows, _, count, at = kinds[WORD]
        values[rows] = count[at]
        rows, gram, count, at = kinds[GRAM]
        values[rows] = _subtrees(gram, count, shallow.value)[0][at]
        out = table.select(["block", "kind", "key"]).append_column("value", pa.array(values))
        yield from out.to_batches(max_chunksize=100_000)

    return value


class _Lookup:
    """Values by 64-bit key: keys are ordered by their hash, whose first bits index the order."""

    def __init__(self, key: np.ndarray, value: np.ndarray):
        hashes = mixed(key.view(np.uint64))
        order = np.argsort(hashes)
        self.hash, self.value = hashes[order], value[order]
        self.shift = np.uint64(64 - max(1, len(key).bit_length() + 1))
        self.first = np.searchsorted(self.hash >> self.shift, np.arange(
            1 << 64 - int(self.shift), dtype=np.uint64))

    def __call__(self, key: np.ndarray) -> np.ndarray:
        hashes = mixed(key.view(np.uint64))
        at = self.first[hashes >> self.shift]
        wrong = np.flatnonzero(self.hash[at] != hashes)
        while len(wrong):
            at[wrong] += 1
            wrong = wrong[self.hash[at[wrong]] != hashes[wrong]]
        return self.value[at]


def _score(total: float, distinct: float, ends: int) -> callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows are ordered by block, with a block's values before its texts."""
        block, pieces, lookup = None, [], None
        scale = total + 0.1 * (distinct + 1)
        for batch in batches:
            for part in _by_block(batch):
                if part["block"][0].as_py() != block:
                    block, pieces, lookup = part["block"][0].as_py(), [], None
                if part["kind"][0].as_py() is not None:
                    pieces.append([part[c].to_numpy() for c in ("kind", "key", "value")])
                    continue
                if lookup is None:
                    kind, key, value = map(np.concatenate, zip(*pieces))
                    lookup = [_Lookup(key[kind == k], value[kind == k]) if (kind == k).any()
                              else None for k in (WORD, GRAM)]
                    pieces = []
                n = len(part)
                tokens, known = np.ones(n, np.int64), np.full(n, int(ends > 0), np.int64)
                base, log_p = np.full(n, np.log10((ends + 0.1) / scale)), np.zeros(n)
                size = np.zeros(n, np.int64)
                for group in texts(part["text"]):
                    own = slice(group.first, group.first + len(group.offsets) - 1)
                    length = own.stop - own.start
                    word = words(group)
                    if len(word.row):
                        count = lookup[WORD](word.hash.view(np.int64))
                        tokens[own] += np.bincount(word.row, minlength=length)
                        known[own] += np.bincount(word.row[count > 0], minlength=length)
                        base[own] += np.bincount(word.row, np.log10((count + 0.1) / scale), length)
                    row, gram = byte_grams(group)
                    log_p[own] = np.bincount(row, lookup[GRAM](gram), length)
                    size[own] = np.diff(group.offsets) + 1
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["held_out"],
                     *map(pa.array, (tokens, known, np.full(n, int(total)), base, log_p,
                                     -log_p / np.log10(2) / size))],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score",
                     "score", "bits_per_byte"])

    return score


def _by_block(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows of one block that all are values or all texts."""
    if not len(batch):
        return
    mark = batch["block"].to_numpy() * 2 + batch["kind"].is_null().to_numpy(zero_copy_only=False)
    cuts = [0, *(np.flatnonzero(mark[1:] != mark[:-1]) + 1).tolist(), len(batch)]
    for begin, end in zip(cuts, cuts[1:]):
        yield batch.slice(begin, end - begin)


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores for each row of `docs` (`doc_id`, `text`, `held_out`), learned from the rows that
    aren't held out. A-Z are lower-cased, a null text counts as empty, a null `held_out` as false.

    Returns `doc_id`, `held_out`, and:

    - `n_tokens`, `n_known`: words and one end per text, and those of them that training texts hold;
    - `train_tokens`: all tokens of the training texts;
    - `base_score`: log10 probability by smoothed token frequency;
    - `score`, `bits_per_byte`: log10 probability by the weighted context tree, and its code length.

    Rows that repeat a text count each time. Words are told apart by a 64-bit hash. An empty table
    gives an empty result.
    """
    held = docs.select("doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), "text",
                       F.spark_partition_id().alias("block"))
    held = stage_table(held, "text-blocks", "zstd")
    counts = stage_table(held.select("block", "held_out", "text").mapInArrow(
        _collect, "block int, kind int, key long, count long"), "block-counts", "zstd")
    # All contexts that end in the same two bytes are in one shard.
    shard = F.when(F.col("kind") == GRAM, F.shiftright("key", 8).bitwiseAND(0xFFFF)).otherwise(
        F.col("key"))
    sharded = counts.withColumn("shard", shard).repartition("shard").drop("shard")
    summary = (sharded.mapInArrow(_summarize, "node long, zeros double, ones double, "
                                  "weighted double").groupBy("node")
               .agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "weighted")]).toPandas())
    ends = held.filter("not held_out").count()
    vocabulary = summary[summary.node == -1]
    shallow = _shallow(summary[summary.node >= 0])
    spark = docs.sparkSession
    values = sharded.mapInArrow(_valued(spark.sparkContext.broadcast(shallow)),
                                "block int, kind int, key long, value double")
    asked = values.unionByName(held, allowMissingColumns=True)
    ordered = asked.repartition("block").sortWithinPartitions("block", F.col("kind").asc_nulls_last())
    return ordered.mapInArrow(
        _score(vocabulary.zeros.sum() + ends, vocabulary.ones.sum() + (ends > 0), ends),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double, bits_per_byte double")


def score_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; a tenth of them, chosen by a checksum of the id, is held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    checksum = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    return score_texts(docs.withColumn("held_out", checksum % 10 == 0))
