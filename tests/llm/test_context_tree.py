"""Context-tree scores against a direct recursive version, and token counts against plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from functools import cache

import pytest

from eventlens.llm import context_tree
from eventlens.session import read_table

D = context_tree.DEPTH


def _grams(text):
    data = bytes(D) + re.sub("[A-Z]", lambda m: m.group().lower(), text or "").encode() + b"\0"
    return [(data[i - D:i], data[i]) for i in range(D, len(data))]


def _scorer(train):
    grams = Counter(g for t in train for g in _grams(t))
    counts = Counter()
    for (context, byte), n in grams.items():
        for level in range(8):
            for depth in range(D + 1):
                counts[context[D - depth:], 1 << level | byte >> 8 - level,
                       byte >> 7 - level & 1] += n
    lengthen = {}
    for context, node, _ in counts:
        if context:
            lengthen.setdefault((context[1:], node), set()).add(context)

    def estimate(context, node):
        a, b = counts[context, node, 0], counts[context, node, 1]
        return (math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1)
                - math.log(math.pi))

    @cache
    def weighted(context, node):
        own = estimate(context, node)
        if len(context) == D:
            return own
        rest = sum(weighted(c, node) for c in lengthen.get((context, node), ()))
        high = max(own, rest)
        return high + math.log(.5 * math.exp(own - high) + .5 * math.exp(rest - high))

    def score(text):
        total = 0.0
        for context, byte in _grams(text):
            for level in range(8):
                node, bit = 1 << level | byte >> 8 - level, byte >> 7 - level & 1
                mixture = None
                for depth in range(D, -1, -1):
                    c = context[D - depth:]
                    chance = (counts[c, node, bit] + .5) / (counts[c, node, 0]
                                                            + counts[c, node, 1] + 1)
                    weight = 1 if mixture is None else math.exp(
                        math.log(.5) + estimate(c, node) - weighted(c, node))
                    mixture = weight * chance + (1 - weight) * (mixture or 0)
                total += math.log10(mixture)
        return total

    return score


def _tokens(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def _check_base(rows, texts):
    train = Counter(t for r in rows if not r.held_out for t in _tokens(texts[r.doc_id]))
    total = sum(train.values())
    for r in rows:
        tokens = _tokens(texts[r.doc_id])
        assert (r.n_tokens, r.train_tokens) == (len(tokens), total)
        assert r.n_known == sum(train[t] > 0 for t in tokens)
        assert r.base_score == pytest.approx(sum(
            math.log10((train[t] + .1) / (total + .1 * (len(train) + 1))) for t in tokens))


def test_scores_match_direct_version(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices(["the ", "cat ", "Sat", "\n", "é", "on "], k=rng.randint(1, 30)))
             for _ in range(40)] + [None, "", "never seen!", "x" * 3000]
    docs = spark.createDataFrame([(i, t, i % 4 == 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, held_out boolean").repartition(3)
    rows = context_tree.score_texts(docs).collect()
    assert len(rows) == len(texts)
    score = _scorer([texts[r.doc_id] for r in rows if not r.held_out])
    for r in rows:
        assert r.score == pytest.approx(score(texts[r.doc_id]), rel=1e-6)
    _check_base(rows, texts)
    assert context_tree.score_texts(docs.limit(0)).isEmpty()


def test_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    texts = {r.doc_id: r.text for r in read_table(spark, folder, "documents").collect()}
    rows = context_tree.score_texts_job(spark, folder).collect()
    _check_base(rows, texts)
    held = [r for r in rows if r.held_out]
    assert len(rows) == len(texts) and 0.05 < len(held) / len(rows) < 0.15
    # Far fewer than 8 bits a byte, on texts the model hasn't seen.
    assert sum(r.bits_per_byte for r in held) / len(held) < 4
