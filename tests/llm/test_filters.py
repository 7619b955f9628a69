"""Quality filter, benchmark leaks and URL rules on small made-up rows."""

from __future__ import annotations

import random
import tracemalloc
from itertools import combinations

from pyspark.sql import functions as F

from eventlens.llm import decontaminate, quality, url_rules
from eventlens.session import read_table


def _words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


def _edited(rng, text, edits):
    for _ in range(edits):
        i = rng.randrange(len(text))
        text = text[:i] + rng.choice(["", "z", text[i] + "z"]) + text[i + 1:]
    return text


def _distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        row, old = [i], row
        for j, t in enumerate(text, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (p != t)))
    return min(row)


def test_best_distance_is_the_edit_distance_to_a_part():
    rng = random.Random(1)
    for _ in range(300):
        a = "".join(rng.choices("abc ", k=rng.randint(1, 20)))
        b = "".join(rng.choices("abc ", k=rng.randint(0, 40)))
        assert decontaminate.best_distance(a, b, 99) == _distance(a, b)


def test_leaks_match_brute_force(spark):
    rng = random.Random(2)
    items = [(i, _words(rng, 25)) for i in range(6)] + [(7, None), (8, "  "), (1, None)]
    texts = [None, "", "a", _words(rng, 5000)]
    for i, item in items[:6]:
        for edits in (0, 3, 5, 6, 8, 12):
            texts.append(f"{_words(rng, 8)}\n{_edited(rng, item, edits).upper()}  {_words(rng, 9)}")
    texts += [items[0][1] + items[1][1], items[2][1].replace(" ", "\n "), items[2][1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for r in decontaminate.find_leaks(docs, bench).collect():
        text = decontaminate.normalized(r.text)
        expected = [] if len(text) > 9000 else [
            (i, d) for i, t in items[:6]
            if (d := _distance(t, text)) <= int(len(t) * decontaminate.EDIT_SHARE)]
        assert [tuple(x) for x in r.leaks] == expected, r.doc_id
    assert decontaminate.find_leaks(docs, bench.limit(0)).filter("size(leaks) > 0").isEmpty()


def test_many_features_take_little_memory_to_fit(spark):
    # Made-up words: 600,000 different ones, so that nearly every feature is counted.
    docs = spark.range(0, 60, 1, 4).select(F.col("id").alias("doc_id"), F.expr(
        "array_join(transform(sequence(1, 10000), i -> concat('w', id * 10000 + i)), ' ')").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2 == 0).alias("wanted"))
    # This is how a session is set unless it asks for Arrow.
    arrow = "spark.sql.execution.arrow.pyspark.enabled"
    before = spark.conf.get(arrow)
    spark.conf.set(arrow, "false")
    tracemalloc.start()
    try:
        quality.fit_quality(docs, labels)
        assert tracemalloc.get_traced_memory()[1] < 80e6
    finally:
        tracemalloc.stop()
        spark.conf.set(arrow, before)


def test_quality_on_held_out_texts(spark):
    rng = random.Random(4)
    common = _words(rng, 300).split()
    rows = [(i, " ".join(rng.choices(common, k=60) + (
        rng.choices(["rubbish", "junk", "trash"], k=6) if i % 5 == 0 else []))) for i in range(1500)]
    rows += [(None, None), (2000, ""), (3, rows[3][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(i, i % 5 != 0) for i in range(0, 700)] + [(None, True)],
                                   "doc_id long, wanted boolean")
    model = quality.fit_quality(docs, labels)
    out = quality.judge_quality(docs, model).filter("doc_id >= 700 and doc_id < 1500").collect()
    right = sum(r.kept == (r.doc_id % 5 != 0) for r in out)
    assert right >= 0.97 * len(out)
    everything = quality.fit_quality(docs, labels.limit(0))
    assert quality.judge_quality(docs, everything).filter("not kept").isEmpty()
    assert quality.judge_quality(docs.limit(0), quality.fit_quality(docs.limit(0), labels)
                                 ).isEmpty()


def test_url_parts_and_given_rules(spark):
    urls = ["HTTP://WWW.Example.COM/en/1?x=/", "http://example.com/en/", "http://a.example.com/en/x",
            "http://x.net/es/2#a", "http://x.net/es", "http://com", "nothing", None, "",
            "http://notexample.com/en/", "x://É.org?a://b.com/"]
    expected = [("www.example.com", "/en/1", "www.example.com/en/", "allow"),
                ("example.com", "/en/", "example.com/en/", "block"),
                ("a.example.com", "/en/x", "example.com/en/", "block"),
                ("x.net", "/es/2", "net/es/", "block"), ("x.net", "/es", None, "allow"),
                ("com", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
                ("", "", None, "allow"), ("notexample.com", "/en/", "com/", "allow"),
                ("É.org", "", None, "allow")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    none = spark.createDataFrame([], "key string, tokens array<string>")
    got = url_rules.judge_urls(pages, none).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == expected


def test_mined_url_rules(spark):
    rows = [(f"http://s{i}.org/{'win' if i % 3 == 0 else 'news'}/{'now' if i % 2 else 'old'}/{i}",
             i % 6 == 3) for i in range(600)] + [(None, True), ("http://a.org/x", None)]
    mined = url_rules.mine_rules(spark.createDataFrame(rows, "url string, blocked boolean"))
    pages = spark.createDataFrame([(1, "http://new.org/win/now/9"), (2, "http://new.org/win/old/9"),
                                   (3, "http://new.org/news/now/9"), (1, "http://new.org/win/now/9")],
                                  "page_id long, url string")
    got = sorted((r.page_id, r.verdict) for r in url_rules.judge_urls(pages, mined).collect())
    assert got == [(1, "block"), (1, "block"), (2, "allow"), (3, "allow")]


def _verdicts(spark, mined, urls):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return [r.verdict for r in url_rules.judge_urls(pages, mined).orderBy("page_id").collect()]


def test_frequent_templates_leave_room_for_rarer_rules(spark):
    # Made-up URLs: three templates of 14 words each, and a rarer word that is blocked as well.
    slugs = ["-".join(f"{t}{chr(97 + i)}" for i in range(14)) for t in ("x", "y", "z")]
    rows = [(f"http://h{i}.org/{slugs[i % 3]}/{i}", True) for i in range(300)]
    rows += [(f"http://h{i}.org/rare/{i}", True) for i in range(20)]
    rows += [(f"http://h{i}.org/news/{i}", False) for i in range(300)]
    mined = url_rules.mine_rules(spark.createDataFrame(rows, "url string, blocked boolean"))
    assert _verdicts(spark, mined, ["http://new.org/rare/1", "http://new.org/xa/1",
                                    "http://new.org/news/1"]) == ["block", "block", "allow"]


def test_telling_words_of_long_urls_are_mined(spark):
    # Made-up URLs: 14 words that most URLs hold, then a pair of words that only blocked ones hold.
    common = "-".join(f"w{chr(97 + i)}" for i in range(14))
    rows = [(f"http://h{i}.org/{common}/{('win', 'news')[i % 2]}/{('now', 'old')[i // 2 % 2]}/{i}",
             i % 4 == 0) for i in range(400)]
    rows += [(f"http://h{i}.org/{common}/{i}", False) for i in range(100)]
    mined = url_rules.mine_rules(spark.createDataFrame(rows, "url string, blocked boolean"))
    assert _verdicts(spark, mined, ["http://new.org/win/now/1", "http://new.org/win/old/1",
                                    f"http://new.org/{common}/1"]) == ["block", "allow", "allow"]


def test_mined_rules_are_the_shortest_of_all_combinations(spark):
    rng = random.Random(9)
    rows = []
    for i in range(400):
        own = {w for w in "abcdefg" if rng.random() < 0.5} | {"z"}
        rows.append((own, ({"a", "b"} <= own or {"c", "d", "e"} <= own) and rng.random() < 0.97))
    labelled = spark.createDataFrame([(f"http://x/{'/'.join(sorted(own))}", b) for own, b in rows],
                                     "url string, blocked boolean")
    expected = []
    for size in range(1, 9):
        for tokens in map(set, combinations("abcdefgz", size)):
            labels = [b for own, b in rows if tokens <= own]
            if (sum(labels) >= 8 and sum(labels) >= 0.9 * len(labels)
                    and not any(e <= tokens for e in expected)):
                expected.append(tokens)
    got = url_rules.mine_rules(labelled, min_support=0.02).collect()
    assert sorted(sorted(t[5:] for t in r.tokens) for r in got) == sorted(map(sorted, expected))
