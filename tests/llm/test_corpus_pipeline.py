"""The whole pipeline on odd rows, and its decisions on documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventlens.llm import decontaminate
from eventlens.session import read_table


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_stages(spark, data_dir, folder):
    folder = f"{data_dir}/{folder}"
    docs = read_table(spark, folder, "documents").withColumn("kept", F.lit("clash")).cache()
    left = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.dtypes == docs.dtypes and out.filter("kept <> 'clash'").isEmpty(), name
        docs = corpus_pipeline.stage_table(out, "test")
        assert 0 < docs.count() < left, name
        left = docs.count()
    items = [decontaminate.normalized(r.text) for r in read_table(spark, folder, "benchmark").collect()]
    texts = [decontaminate.normalized(r.text) for r in docs.select("text").collect()]
    assert not any(i and i in t for i in items for t in texts)
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.count() == left


def test_near_copies_with_a_longer_passage_added(spark):
    # Made-up texts: 100 words, and the same with 22 more, so 96 of 118 runs of five words are shared.
    words = [f"w{i}" for i in range(122)]
    docs = spark.createDataFrame([(1, " ".join(words[:100])), (2, " ".join(words)), (3, "other")],
                                 "doc_id long, text string")
    left = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(r.doc_id for r in left.collect()) == [1, 3]
