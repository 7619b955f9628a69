"""Counts, frequent lines and verdicts against a plain Python version."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from eventlens.llm import line_rules
from eventlens.session import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _plain(line):
    return " ".join(WORD.findall(line.lower()))


def _counts(text):
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [s for s in text.split("\n") if WORD.search(s)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


def _check(given, judged, limit):
    """`given`: (doc_id, host, text) rows; `judged`: the rows with their verdicts."""
    holders = defaultdict(set)
    for _, host, text in given:
        for line in (text or "").split("\n"):
            if _plain(line):
                holders[host or "", _plain(line)].add(text)
    spared = defaultdict(int)
    assert len(judged) == len(given)
    for r in judged:
        text = r.text or ""
        assert tuple(r[c] for c in line_rules.RULE_COLUMNS[:5]) == _counts(text), r.doc_id
        n_words, repeated = r.n_words, r.n_repeat_words
        assert r.base_failed == (n_words < 50 or 100 * repeated > 50 * n_words)
        kept_lines, removed, missing = [], 0, set()
        left = r.clean_text.split("\n")
        for line in text.split("\n"):
            key = (r.host or "", _plain(line))
            if len(holders.get(key, ())) > limit:
                if line in left:
                    spared[key, text] += 1
                else:
                    missing.add(key[1])
                    continue
            kept_lines.append(line)
        assert r.clean_text == "\n".join(kept_lines)
        removed = sum(len(line.split(" ")) for line in missing)
        assert r.n_removed_words == removed
        assert r.kept == (not r.base_failed and n_words - removed >= 50
                          and 2 * (n_words - removed) >= n_words)
    # Exactly one text keeps each frequent line.
    frequent = {key for key, texts in holders.items() if len(texts) > limit}
    assert Counter(key for key, _ in spared) == Counter(frequent)


def test_small_cases(spark):
    rng = random.Random(5)
    prose = lambda n: " ".join("".join(rng.choices("abcdeé", k=5)) for _ in range(n))
    menu = "Home  | News |\tContact"
    rows = [(i, "h1", f"{menu}\n{prose(60)}\n home | news | contact") for i in range(8)]
    rows += [(20 + i, "h2", f"{menu}\n{prose(60)}") for i in range(4)]
    notice = prose(90)
    rows += [(30 + i, None, f"{notice}\n{prose(55)}") for i in range(7)]
    rows += [(40, "h1", None), (40, "h1", ""), (41, "h3", "a b c a b c a"), (42, "h3", "x " * 3000),
             (None, "h3", "\n \n\x0b"), (43, "h3", "one\ntwo\none\none \n\n"), rows[0], rows[0]]
    rows += [(50 + i, "h4", prose(55)) for i in range(2)] + [(60 + i, "h4", "same\n" + rows[3][2])
                                                            for i in range(9)]
    docs = spark.createDataFrame([(i, h, t, "mine") for i, h, t in rows],
                                 "doc_id long, host string, text string, Kept string").repartition(3)
    judged = line_rules.judge_lines(docs, "host", limit=5)
    assert [c for c in judged.columns if c.lower() == "kept"] == ["kept"]
    rows_out = judged.collect()
    _check(rows, rows_out, 5)
    assert sum(r.kept for r in rows_out if r.host is None) == 1
    assert line_rules.judge_lines(docs.limit(0), "host").isEmpty()


def test_all_documents(spark, data_dir):
    docs = read_table(spark, f"{data_dir}/sf0.01", "documents").withColumnRenamed("source", "host")
    given = [(r.doc_id, r.host, r.text) for r in docs.collect()]
    _check(given, line_rules.judge_lines(docs, "host", limit=2).collect(), 2)
