"""Near duplicates against a brute-force version; components against union-find."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from eventlens.llm import near_dedup
from eventlens.llm.components import connected_components
from eventlens.session import read_table


def _set(text, n=4):
    lower = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def _components(n, links):
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


def _expected(rows, n=4, similar=85):
    """Brute force over all pairs; rows are ordered by doc_id."""
    sets = [_set(t, n) for _, t in rows]
    where = {}
    for i, s in enumerate(sets):
        for shingle in s:
            where.setdefault(shingle, []).append(i)
    links = []
    for i, s in enumerate(sets):
        for j in {j for shingle in s for j in where[shingle] if j < i}:
            if 100 * len(s & sets[j]) >= similar * len(s | sets[j]):
                links.append((i, j))
    roots = _components(len(rows), links)
    return sorted((d, len(s), rows[r][0]) for (d, _), s, r in zip(rows, sets, roots))


def _got(docs, *likeness):
    return sorted(tuple(r)[:3] for r in near_dedup.near_duplicates(docs, *likeness).collect())


def test_components(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(100, 160)] + [(0, i) for i in range(1, 40)]
    links += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)] + [(7, 7)]
    got = {r.node: r.root for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert [got.get(i, i) for i in range(400)] == _components(400, links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_families_of_copies(spark, monkeypatch):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdé", k=5)) for _ in range(400)]
    texts = [None, "", " \n", "one", "ONE ", "a b c", "a b c d e f g h i j k l m n o p"]
    for size in (5, 9, 14, 30, 80, 300, 900):
        for _ in range(4):
            base = rng.choices(vocabulary, k=size)
            for _ in range(12):
                copy = list(base)
                for _ in range(rng.randint(0, 1 + size // 35)):
                    copy[rng.randrange(size)] = rng.choice(vocabulary)
                texts.append((" ", "\n")[rng.random() < 0.2].join(copy[rng.randint(0, 2):]))
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    expected = _expected(rows)
    assert _got(docs) == expected
    assert _got(docs, 5, 80) == _expected(rows, 5, 80)
    monkeypatch.setattr(near_dedup, "BLOCK", 3)
    assert _got(docs) == expected
    assert _got(docs.limit(0)) == []


def test_rows_compared_grow_with_a_family_not_its_square(spark, monkeypatch):
    """Made-up copies of one text, each with an edit of its own, and one text too far from all of them."""
    compared, remaining = [], near_dedup._remaining
    monkeypatch.setattr(near_dedup, "BLOCK", 20)

    def counting(*how):
        rows, compare = spark.sparkContext.accumulator(0), remaining(*how)
        compared.append(rows)

        def counted(batches):
            def seen(batch):
                rows.add(len(batch))
                return batch
            return compare(map(seen, batches))
        return counted

    monkeypatch.setattr(near_dedup, "_remaining", counting)
    total = []
    for copies in (100, 400):
        base = [f"w{i}" for i in range(100)]
        texts = [" ".join(base), " ".join(base[:70] + [f"far{i}" for i in range(30)])]
        texts += [" ".join([*base[:k % 97 + 1], f"x{k}", f"y{k}", *base[k % 97 + 3:]]) for k in range(copies)]
        rows = list(enumerate(texts))
        compared.clear()
        assert _got(spark.createDataFrame(rows, "doc_id long, text string")) == _expected(rows)
        total.append(sum(rows.value for rows in compared))
    assert 0 < total[1] < 8 * total[0]


def test_documents(spark, data_dir):
    docs = read_table(spark, f"{data_dir}/sf0.01", "documents").select("doc_id", "text")
    assert _got(docs) == _expected(sorted(tuple(r) for r in docs.collect()))


def test_bit_sketches_tell_long_texts_apart():
    # Made-up texts: six unrelated ones, and copies whose sketches differ in length.
    rng = random.Random(8)
    made = [[f"{rng.randrange(10**6)}" for _ in range(8000)] for _ in range(6)]
    for size in (530, 1050, 4150):
        base = [f"{rng.randrange(10**6)}" for _ in range(size)]
        made += [base, base[:size - size // 10]]
    ids = pa.array(range(len(made)), pa.int64())
    batch = pa.record_batch([ids, ids, pa.array([" ".join(m) for m in made])], ["doc_id", "text_id", "text"])
    profile = pa.Table.from_batches(near_dedup._profile(iter([batch]), 4, 85))
    a, b = zip(*[(i, j) for j in range(len(made)) for i in range(j)])
    ends = {f"{name}_{c}": profile[column].take(pa.array(end)).combine_chunks() for c, end in (("a", a), ("b", b))
            for name, column in (("size", "n_shingles"), ("bits", "bits"))}
    pairs = pa.record_batch({"a": pa.array(a), "b": pa.array(b), **ends})
    possible, = near_dedup._possible(iter([pairs]), 85)
    assert possible["a"].to_pylist() == [6, 8, 10] and possible["b"].to_pylist() == [7, 9, 11]
