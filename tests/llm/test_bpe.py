"""BPE against the tokenizers library, word splitting against its pattern."""

from __future__ import annotations

import cProfile
import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from eventlens.llm import bpe
from eventlens.session import read_table


@pytest.fixture(scope="module")
def vocabulary(spark):
    return bpe.shared_vocabulary(spark)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _check(docs, vocabulary, tokenizer):
    rows = docs.select("text", bpe.encode(docs.text, vocabulary).alias("ids")).withColumn(
        "back", bpe.decode(bpe.F.col("ids"), vocabulary)).collect()
    for r in rows:
        assert r.ids == tokenizer.encode(r.text or "", add_special_tokens=False).ids, r.text
        assert r.back == tokenizer.decode(r.ids, skip_special_tokens=False) == (r.text or "")
    return len(rows)


def test_made_up_texts(spark, vocabulary, tokenizer):
    rng = random.Random(3)
    pieces = ["'s", "'ll", "'re", "'v", "'", " ", "  ", "\n", " ", "\x1c", "\x85", "é", "a",
              "aaaa", "the", "THE", "12", "²", "一", "😀", "!?", "<|endoftext|>", "<|endof", "́"]
    made = ["".join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(4000)]
    made += [None, "", "x" * 30_000, " " * 5000, "ab" * 20_000, "<|endoftext|>", "it's", "'tis"]
    docs = spark.createDataFrame([(t,) for t in made], "text string")
    assert _check(docs, vocabulary, tokenizer) == len(made)
    empty = docs.limit(0).withColumn("doc_id", bpe.F.lit(1))
    assert bpe.token_digests(empty, vocabulary).count() == 0


def test_tokens_of_a_large_batch_come_in_pieces(vocabulary, tokenizer):
    made = [f"made-up text {i} " * 2000 for i in range(100)] + [None]
    pieces = list(bpe.encoded(iter([pa.array(made)]), vocabulary.value))
    assert max(len(p) for p in pieces) < 30
    assert [t for p in pieces for t in p.to_pylist()] == [
        tokenizer.encode(t or "", add_special_tokens=False).ids for t in made]


def test_new_words_are_encoded_together(vocabulary, tokenizer):
    rng = random.Random(5)
    made = ["".join(rng.choices("etaoin", k=9)) for _ in range(20_000)]
    profile = cProfile.Profile()
    ids, = profile.runcall(lambda: list(bpe.encoded(iter([pa.array([" ".join(made)])]), vocabulary.value)))
    assert ids.to_pylist() == [tokenizer.encode(" ".join(made), add_special_tokens=False).ids]
    assert sum(entry.callcount for entry in profile.getstats()) < len(made)


def test_forgotten_words_are_encoded_again(vocabulary, tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 3)
    made = ["one two three", "four<|endoftext|>five", None, "one <|endoftext|> two", "six"]
    pieces = bpe.encoded(iter([pa.array([t], pa.string()) for t in made]), vocabulary.value)
    assert [t for p in pieces for t in p.to_pylist()] == [
        tokenizer.encode(t or "", add_special_tokens=False).ids for t in made]


def test_documents(spark, data_dir, vocabulary, tokenizer):
    docs = read_table(spark, f"{data_dir}/sf0.01", "documents")
    assert _check(docs, vocabulary, tokenizer) == docs.count()
