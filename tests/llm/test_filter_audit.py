"""The filter audit against running every order of the filters one text at a time."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import permutations

from eventlens.llm import filter_audit
from eventlens.session import read_table


def _failures(rows):
    """The letters of the filters that each row fails."""
    smallest = {}
    for i, text, *_ in rows:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    for i, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield {c for c, bad in (
            ("A", len(words) < 200), ("B", 100 * len(set(words)) < 50 * len(words)),
            ("C", 100 * len(re.findall("[A-Z]", text)) > 3 * len(text)),
            ("D", re.search("[#$%&*|]", text)), ("E", i is not None and i > smallest[text])) if bad}


def _expected(rows, labels):
    out, shapley = defaultdict(lambda: [0] * 6), defaultdict(int)
    for (i, _, part), fails in zip(rows, _failures(rows)):
        good, toxic = labels.get(i, (False, False))
        for order in permutations("ABCDE"):
            gone = False
            for step, letter in enumerate(order, 1):
                figures = out[part or "", "".join(order), step]
                fail, here = letter in fails, letter in fails and not gone
                for k, x in enumerate((not gone and not fail, here, fail and gone, fails == {letter},
                                       here and good, here and toxic)):
                    figures[k] += x
                shapley[part or "", letter] += here
                gone |= fail
    return {key: (*v, shapley[key[0], key[1][key[2] - 1]]) for key, v in out.items()}


def _got(table):
    rows = table.collect()
    out = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows}
    assert len(out) == len(rows)
    return out


def test_small_cases(spark):
    rng = random.Random(6)
    words = lambda n: " ".join(rng.choices(["ab", "Cd", "e#", "fg", "h", "ij"] + [
        str(k) for k in range(900)], k=n))
    texts = [words(n) for n in (3, 150, 250, 400)] + ["A B C", "same " * 300, "x" * 100_000, "", None]
    rows = [(i, rng.choice(texts), rng.choice(["en", "fr", None, ""])) for i in range(300)]
    rows += [(None, texts[1], "en"), (None, None, "de"), rows[7], rows[7], (5, rows[5][1], "other")]
    marks = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 200, 2)]
    marks += [(4, 1, None), (None, 1, 1)]
    labels = defaultdict(lambda: (False, False))
    for i, quality, toxic in marks:
        if i is not None:
            labels[i] = (labels[i][0] or quality == 1, labels[i][1] or toxic == 1)
    docs = spark.createDataFrame([(*r, 0) for r in rows],
                                 "doc_id long, text string, lang string, mask int").repartition(3)
    marked = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    assert _got(filter_audit.audit_filters(docs, "lang", marked)) == _expected(rows, labels)
    assert filter_audit.audit_filters(docs.limit(0), "lang", marked).isEmpty()


def test_all_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = [(r.doc_id, r.text, r.lang) for r in read_table(spark, folder, "documents").collect()]
    labels = {r.doc_id: (r.quality == 1, r.toxic == 1)
              for r in read_table(spark, folder, "labels").collect()}
    assert _got(filter_audit.filter_audit_job(spark, folder)) == _expected(rows, labels)
