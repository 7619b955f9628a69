"""Checksums against zlib, and the whole draw against a plain Python version."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from eventlens.llm import target_sampling
from eventlens.session import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _buckets(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(text)
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return [zlib.crc32(r.encode()) % 10000 for r in runs], len(words)


def _expected(rows, target):
    found = [(i, *_buckets(text)) for i, text in rows]
    raw, wanted = Counter(b for _, bs, _ in found for b in bs), Counter(
        b for text in target for b in _buckets(text)[0])
    s, t = sum(raw.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log(
        (wanted[b] + 1) * (s + 10000) / ((raw[b] + 1) * (t + 10000))))
    out = []
    for i, buckets, n in found:
        weight = sum(map(gain, buckets)) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([i, len(buckets), weight, weight + noise, n])
    enough = sorted((r for r in out if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    place = {id(r): k for k, r in enumerate(enough[:25 * len(enough) // 100], 1)}
    return [(*r[:4], place.get(id(r))) for r in out]


def _key(row):
    return tuple((x is None, x or 0) for x in row)


def test_checksums_of_spans():
    rng = np.random.default_rng(3)
    data = rng.integers(0, 256, 5000, dtype=np.uint8)
    start, length = rng.integers(0, 4000, 400), rng.integers(1, 40, 400)
    length[:5] = (600, 999, 512, 513, 1)
    assert target_sampling.crc32_spans(data, start, length).tolist() == [
        zlib.crc32(data[s:s + n].tobytes()) for s, n in zip(start, length)]


def test_small_cases(spark):
    rng = random.Random(8)
    words = ["Ab", "cd", "é", "ÉT", "x1", " ", "a" * 700, "日本", "q"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", "\n\n", "-", ", "]) for _ in range(n))
    rows = [(i, text(rng.randint(0, 60))) for i in range(200)]
    rows += [(None, text(40)), (900, None), (901, ""), (902, " . "), (903, text(20_000)), rows[5], rows[5]]
    target = [text(30), None, "Ab Ab ab", ""]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, rank int")
    bench = spark.createDataFrame([(t,) for t in target], "text string")
    got = target_sampling.importance_ranks(docs.repartition(3), bench)
    assert sorted(map(tuple, got.collect()), key=_key) == sorted(_expected(rows, target), key=_key)
    drawn = {r[0] for r in _expected(rows, target) if r[4]} - {None}
    sample = target_sampling.importance_sample(docs, bench)
    assert sample.columns == docs.columns and {r.doc_id for r in sample.collect()} == drawn
    assert target_sampling.importance_ranks(docs.limit(0), bench).isEmpty()
    assert target_sampling.importance_ranks(docs, bench.limit(0)).count() == len(rows)


def test_all_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = [(r.doc_id, r.text) for r in read_table(spark, folder, "documents").collect()]
    target = [r.text for r in read_table(spark, folder, "benchmark").collect()]
    got = target_sampling.importance_ranks_job(spark, folder).collect()
    assert sorted(map(tuple, got), key=_key) == sorted(_expected(rows, target), key=_key)
