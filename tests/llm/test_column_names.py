"""Exact copies are found whatever other columns a table has, and these come back unchanged."""

from __future__ import annotations

from eventlens.llm.exact_dedup import exact_duplicates


def test_clashing_columns(spark):
    names = ["_row", "_size", "_best", "_digest", "_content", "_others", "_rank", "_salt", "a.b"]
    docs = spark.createDataFrame(
        [(1, "a b", *range(9)), (2, "ab", *range(9, 18)), (3, None, *[None] * 9)],
        ["doc_id", "text", *names])
    got = exact_duplicates(docs)
    assert got.columns == [*docs.columns, "keep_id", "group_size", "kept", "text_sha256"]
    rows = sorted(tuple(r)[:-1] for r in got.collect())
    assert rows == [(1, "a b", *range(9), 1, 2, True), (2, "ab", *range(9, 18), 1, 2, False),
                    (3, None, *[None] * 9, 3, 1, True)]
