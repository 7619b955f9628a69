"""Near duplicates by Jaccard similarity of word shingles, found with parity sketches.

A sketch is a row of words; each shingle of a text is XORed into one of them by its hash. Shingles
that two texts share cancel out, so the number of words in which two sketches differ is at most the
number of shingles that only one text has. Texts similar enough to link therefore agree in some
word of their sketches, if these have more words than such a pair may have differing shingles. That
number depends on the sizes, so sketches are made and joined per size band.

No link is lost, and groups of copies aren't compared pair by pair:

1. texts with equal shingles are one node from the start, within a task before anything is shuffled;
2. in each group of nodes with a common sketch word, all are compared with the node that is in the most
   groups. That is usually the text the others were copied from, which most of them still resemble. A
   small bit sketch, whose Hamming distance is a lower bound in the same way, rules out most pairs. Long
   texts have longer ones, or they would fill up and rule out nothing. Of
   several such partners a node takes the closest, so that its text moves once;
3. nodes that are linked by now need no comparison. In groups that still hold several components,
   the remaining pairs are tested with the bit sketch, in blocks of bounded size. Nodes of a group's
   largest component meet only those outside it. At first only the closest pairs that would join all
   components of a block go on, fewer than it has components. This is repeated while it finds
   links, then every pair that is still left goes on. Nodes without such pairs leave the group;
4. what passes is verified with the shingles of the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.components import connected_components
from eventlens.llm.prefilter import with_possible_match
from eventlens.llm.words import Texts, mixed, shingles, texts, words
from eventlens.operators.stage import stage_table
from eventlens.session import read_table

SHINGLE_WORDS = 4
# A link needs this share of common shingles, as a fraction of whole numbers: 85 of 100.
SIMILAR, OF = 85, 100
# Sizes grow by this factor within a band, or by more if linked sets can differ more in size.
BAND_GROWTH = 1.3
# Least and most bits of the second sketch, and nodes of one group that are compared in one block.
BITS, MOST_BITS = 1024, 1 << 16
BLOCK = 2048


@cache
def bands(similar: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size bands: smallest size, words per sketch and greatest symmetric difference of a link."""
    low, words, differ = [], [], []
    size, growth = 1, max(BAND_GROWTH, OF / similar)
    while size < 2**31:
        high = max(size, int(size * growth))
        # A link between sizes a and b has a symmetric difference of at most this share of a + b.
        most = (OF - similar) * (high + high * OF // similar) // (OF + similar)
        low.append(size)
        differ.append(most)
        words.append(most + 2 + most // 32 if most else 0)
        size = high + 1
    return np.array(low), np.array(words), np.array(differ)


def sketch_keys(row: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, similar: int
                ) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of the sketch words by which linked sets meet."""
    low, words, differ = bands(similar)
    own = np.searchsorted(low, sizes, "right") - 1
    out = []
    for back in (0, 1):
        band = own - back
        # A set also enters the band below if it can be linked to that band's sets.
        top = low[np.minimum(band + 1, len(low) - 1)] - 1
        enters = (sizes > 0) & (band >= 0) & (sizes * similar <= top * OF)
        count = np.where(enters, words[band], 0)
        begin = np.cumsum(count) - count
        sketch = np.zeros(int(count.sum()), np.uint64)
        some = count[row] > 0
        r, h = row[some], hashes[some]
        at = begin[r] + ((h >> np.uint64(32)) * count[r].astype(np.uint64) >> np.uint64(32)
                         ).astype(np.int64)
        np.bitwise_xor.at(sketch, at, mixed(h))
        owner = np.repeat(np.arange(len(sizes)), count)
        place = np.arange(len(sketch)) - begin[owner]
        empty = sketch == 0
        # Linked sets agree in at least words - differ places. Empty ones are left out unless a set
        # has so many that all the places it shares with another could be empty.
        empties = np.bincount(owner[empty], minlength=len(sizes))
        keep = ~empty | (empties >= words[band] - differ[band])[owner]
        tag = (band[owner].astype(np.uint64) << np.uint64(32)) | place.astype(np.uint64)
        out.append((owner[keep], mixed(sketch ^ mixed(tag + np.uint64(1)))[keep]))
    return np.concatenate([o for o, _ in out]), np.concatenate([k for _, k in out])


def shingle_sets(group: Texts, shingle_words: int
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, hash) of the distinct shingles of each text, and their number per text."""
    n_texts = len(group.offsets) - 1
    row, hashes = shingles(words(group), shingle_words, n_texts)
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    row, hashes = row[new], hashes[new]
    return row, hashes, np.bincount(row, minlength=n_texts)


def bit_sketches(row: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Per set one bit for each remainder of the hashes: whether an odd number of shingles has it.

    A sketch has two to four bits for each shingle, since unrelated long texts would look alike in a short
    one. Lengths are powers of two, so that a longer sketch can be folded to a shorter one."""
    length = 1 << np.ceil(np.log2(np.clip(2 * sizes, BITS, MOST_BITS))).astype(np.int64)
    end = np.cumsum(length)
    bits = np.zeros(int(length.sum()), np.uint8)
    place = (hashes & (length[row] - 1).astype(np.uint64)).astype(np.int64)
    np.bitwise_xor.at(bits, (end - length)[row] + place, 1)
    packed = np.packbits(bits).tobytes()
    return [packed[(e - n) // 8:e // 8] for e, n in zip(end.tolist(), length.tolist())]


def folded(sketches: pa.Array, length: int) -> np.ndarray:
    """Bit sketches of at least `length` bytes as rows of 64-bit words, folded to that length."""
    own = pc.binary_length(sketches).to_numpy(zero_copy_only=False)
    out = np.zeros((len(own), length // 8), np.uint64)
    for n in np.unique(own):
        rows = np.flatnonzero(own == n)
        data = np.frombuffer(b"".join(sketches.take(pa.array(rows)).to_pylist()), np.uint64)
        out[rows] = np.bitwise_xor.reduce(data.reshape(len(rows), n // length, -1), axis=1)
    return out


def _profile(batches: Iterator[pa.RecordBatch], shingle_words: int, similar: int
             ) -> Iterator[pa.RecordBatch]:
    """Per text: number of shingles, hash of the whole set, and for the first text of a task with
    that set its sketch words and bits."""
    seen: set[int] = set()
    for batch in batches:
        for group in texts(batch["text"]):
            row, hashes, sizes = shingle_sets(group, shingle_words)
            node = np.zeros(len(sizes), np.uint64)
            np.add.at(node, row, mixed(hashes + np.uint64(1)))
            node = mixed(node ^ sizes.astype(np.uint64))
            fresh = np.zeros(len(sizes), bool)
            for i, h in enumerate(node.tolist()):
                fresh[i] = sizes[i] > 0 and h not in seen
                seen.add(h)
            own = fresh[row]
            owner, keys = sketch_keys(row[own], hashes[own], np.where(fresh, sizes, 0),
                                      similar)
            order = np.argsort(owner, kind="stable")
            ends = np.cumsum(np.bincount(owner, minlength=len(sizes)))
            bits = [b if f else None for b, f in zip(
                bit_sketches(row[own], hashes[own], np.where(fresh, sizes, 0)), fresh)]
            yield pa.RecordBatch.from_arrays([
                *[batch[c].slice(group.first, len(sizes)) for c in ("doc_id", "text_id")],
                pa.array(sizes.astype(np.int64)),
                pa.array(node.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)),
                                         pa.array(keys[order].view(np.int64))),
                pa.array(bits, pa.binary())],
                ["doc_id", "text_id", "n_shingles", "node", "keys", "bits"])


def _linked(size_a: np.ndarray, size_b: np.ndarray, differ: np.ndarray, similar: int
            ) -> np.ndarray:
    """Whether sets of these sizes with so many shingles in only one of them are linked."""
    total = size_a + size_b
    return OF * (total - differ) >= similar * (total + differ)


def _possible(batches: Iterator[pa.RecordBatch], similar: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size_a, size_b = batch["size_a"].to_numpy(), batch["size_b"].to_numpy()
        length = pc.min_element_wise(*map(pc.binary_length, (batch["bits_a"], batch["bits_b"]))
                                     ).to_numpy(zero_copy_only=False)
        apart = np.zeros(len(batch), np.int64)
        for n in np.unique(length):
            rows = np.flatnonzero(length == n)
            one, other = (folded(batch[c].take(pa.array(rows)), n) for c in ("bits_a", "bits_b"))
            apart[rows] = np.bitwise_count(one ^ other).sum(axis=1, dtype=np.int64)
        keep = _linked(size_a, size_b, np.maximum(apart, np.abs(size_a - size_b)), similar)
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(apart)],
                                         ["a", "b", "apart"]).filter(pa.array(keep))


def _verify(batches: Iterator[pa.RecordBatch], shingle_words: int, similar: int
            ) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = batch["a"], batch["b"]
        good = []
        for k in range(len(batch)):
            both, = texts(pa.array([batch["text_a"][k].as_py(), batch["text_b"][k].as_py()]), 1 << 40)
            _, hashes, sizes = shingle_sets(both, shingle_words)
            common = sizes.sum() - len(np.unique(hashes))
            good.append(bool(_linked(*sizes, sizes.sum() - 2 * common, similar)))
        yield pa.RecordBatch.from_arrays([a, b], ["a", "b"]).filter(pa.array(good, pa.bool_()))


def _remaining(closest: bool, similar: int) -> callable:
    def remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs of different components within each block that the bit sketches can't rule out. If only
        the closest are asked for, each node that has a pair comes paired with itself too. Rows arrive
        ordered by block."""
        rest = None
        for batch in batches:
            table = pa.Table.from_batches(
                [batch] if rest is None else [rest, batch]).combine_chunks()
            block = table["block"].to_numpy()
            last = int(np.searchsorted(block, block[-1])) if len(block) else 0
            yield from _block_pairs(table.slice(0, last), closest, similar)
            rest = next(iter(table.slice(last).combine_chunks().to_batches()), None)
        if rest is not None:
            yield from _block_pairs(pa.Table.from_batches([rest]), closest, similar)

    return remaining


def _block_pairs(table: pa.Table, closest: bool, similar: int) -> Iterator[pa.RecordBatch]:
    """The pairs of whole blocks. Blocks with equally long shortest sketches are worked on together."""
    if not len(table):
        return
    block = table["block"].to_numpy()
    begin = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
    shortest = np.minimum.reduceat(pc.binary_length(table["bits"]).to_numpy(), begin)
    shortest = np.repeat(shortest, np.diff(np.append(begin, len(block))))
    for length in np.unique(shortest):
        yield from _pairs(table.filter(pa.array(shortest == length)), length, closest, similar)


def _pairs(table: pa.Table, length: int, closest: bool, similar: int) -> Iterator[pa.RecordBatch]:
    block, key, node, root, size = (table[c].to_numpy() for c in (
        "block", "key", "node", "root", "n_shingles"))
    bits = folded(table["bits"].combine_chunks(), length)
    at_once = max(1, 200_000 * BITS // 8 // length)
    end = np.searchsorted(block, block, "right")
    partners = end - np.arange(len(block)) - 1
    done = np.concatenate([[0], np.cumsum(partners)])
    found = [np.zeros(0, np.int64)] * 3
    paired = np.zeros(len(block), bool)
    first = 0
    while first < len(block):
        last = max(first + 1, int(np.searchsorted(done, done[first] + at_once, "right")) - 1)
        count = partners[first:last]
        i = np.repeat(np.arange(first, last), count)
        j = i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(count) - count, count)
        keep = root[i] != root[j]
        i, j = i[keep], j[keep]
        apart = np.bitwise_count(bits[i] ^ bits[j]).sum(axis=1, dtype=np.int64)
        keep = _linked(size[i], size[j], np.maximum(apart, np.abs(size[i] - size[j])), similar)
        i, j, apart = i[keep], j[keep], apart[keep]
        if closest:
            paired[i] = paired[j] = True
            found = [np.concatenate(f) for f in zip(found, (i, j, apart))]
            joins = _forest(root[found[0]], root[found[1]], found[2])
            found = [f[joins] for f in found]
        else:
            yield _node_pairs(key[i], node[i], node[j])
        first = last
    if closest:
        yield _node_pairs(key[found[0]], node[found[0]], node[found[1]])
        yield _node_pairs(key[paired], node[paired], node[paired])


def _node_pairs(key: np.ndarray, one: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(key), pa.array(np.minimum(one, other)),
                                       pa.array(np.maximum(one, other))], ["key", "a", "b"])


def _forest(one: np.ndarray, other: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Which of these links make up a cheapest spanning forest: each tree takes its cheapest link
    to another until none is left."""
    order = np.argsort(cost, kind="stable")
    names, ends = np.unique(np.concatenate([one[order], other[order]]), return_inverse=True)
    a, b = ends[:len(order)], ends[len(order):]
    tree, taken = np.arange(len(names)), [order[:0]]
    while len(link := np.flatnonzero(tree[a] != tree[b])):
        cheapest = np.full(len(names), len(order))
        for end in (a, b):
            np.minimum.at(cheapest, tree[end[link]], link)
        joined = np.flatnonzero(cheapest < len(order))
        cheapest = cheapest[joined]
        taken.append(order[np.unique(cheapest)])
        into = np.arange(len(names))
        into[joined] = tree[a[cheapest]] + tree[b[cheapest]] - joined
        # Of two trees that take the same link, the lower one is the root.
        mutual = (into[into] == np.arange(len(names))) & (np.arange(len(names)) < into)
        into[mutual] = np.flatnonzero(mutual)
        while (into[into] != into).any():
            into = into[into]
        tree = into[tree]
    return np.concatenate(taken)


def text_id(text: Column) -> Column:
    return F.xxhash64(text)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similar: int = SIMILAR
                    ) -> DataFrame:
    """`doc_id`, `n_shingles`, `component_id`, `text_id` and `stays` for each row of `docs`
    (`doc_id`, `text`).

    Words are runs of characters other than blanks and line breaks, with A-Z lower-cased. A text's
    set holds its distinct runs of `shingle_words` words; a shorter text is one run, and one without
    words (also null) has none and is linked with nothing. Two texts link if they share at least
    `similar` of 100 shingles. `component_id` is the least `doc_id` that links lead to, itself included. Rows that
    repeat a text are linked; a null `doc_id` never names a component that has another.

    `text_id` is a hash of the text. `stays` marks one text of each component, that of the row with
    the least `doc_id`; texts without words all stay.
    """
    named_texts = docs.select("doc_id", text_id(F.col("text")).alias("text_id"), "text")
    profile = stage_table(named_texts.mapInArrow(
        lambda batches: _profile(batches, shingle_words, similar),
        "doc_id long, text_id long, n_shingles long, node long, keys array<long>, bits binary"), "sketches")
    by_key = Window.partitionBy("key")
    shared = (profile.select(F.explode("keys").alias("key"), "node")
              .select("key", "node", F.min("node").over(by_key).alias("least"),
                      F.max("node").over(by_key).alias("greatest"))
              .filter("least < greatest").select("key", "node").distinct())
    # Groups with the same members are one, named by a hash of them.
    groups = stage_table(shared.select(
        F.bit_xor(F.xxhash64("node")).over(by_key).alias("key"), "node").distinct(), "groups")
    candidates = stage_table(
        profile.filter("bits is not null").groupBy("node")
        .agg(F.min("text_id").alias("text_id"), F.min("n_shingles").alias("n_shingles"),
             F.min("bits").alias("bits"))
        .join(groups.select("node"), "node", "left_semi"), "candidates")
    star = (groups.withColumn("times", F.count("*").over(Window.partitionBy("node")))
            .withColumn("hub", F.max(F.struct("times", "node")).over(by_key)["node"])
            .filter("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct())
    closest_star = (_possible_pairs(star, candidates, similar).groupBy("b")
                    .agg(F.min(F.struct("apart", "a")).alias("least")).select("least.a", "b"))
    verified = lambda pairs: _verified(pairs, candidates, named_texts, shingle_words, similar)
    links = verified(closest_star)
    roots = connected_components(links)
    closest = True
    while True:
        pairs = stage_table(_between_components(_open_groups(groups, roots), candidates, closest, similar),
                            "open-pairs")
        more = verified(pairs.filter("a < b").select("a", "b").distinct())
        some = not more.isEmpty()
        if some:
            links = links.unionByName(more)
            roots = connected_components(links)
        if not closest:
            break
        # Nodes without a possible pair never get one, since components only grow.
        groups = pairs.filter("a = b").select("key", F.col("a").alias("node"))
        closest = some

    named = (profile.select("doc_id", "text_id", "n_shingles", "node").join(
        roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    least = named.groupBy("root").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id")).alias("least"))
    empty = F.col("n_shingles") == 0
    return named.join(least, "root").select(
        "doc_id", "n_shingles",
        F.when(empty, F.col("doc_id")).otherwise(F.col("least.doc_id")).alias("component_id"),
        "text_id", (empty | F.col("text_id").eqNullSafe(F.col("least.text_id"))).alias("stays"))


def _possible_pairs(pairs: DataFrame, candidates: DataFrame, similar: int) -> DataFrame:
    """The pairs of nodes (`a`, `b`) that the bit sketches can't rule out, and how many bits differ."""
    one, other = (candidates.select(F.col("node").alias(c), F.col("n_shingles").alias(f"size_{c}"),
                                    F.col("bits").alias(f"bits_{c}")) for c in "ab")
    return pairs.join(one, "a").join(other, "b").select(
        "a", "b", "size_a", "size_b", "bits_a", "bits_b").mapInArrow(
        lambda batches: _possible(batches, similar), "a long, b long, apart long")


def _verified(pairs: DataFrame, candidates: DataFrame, named_texts: DataFrame, shingle_words: int,
              similar: int) -> DataFrame:
    """The pairs of nodes (`a`, `b`) whose texts are similar enough, as a stored table. The pairs are
    stored first as well, so that only texts of their nodes are shuffled, and their copies are reduced
    before."""
    pairs = stage_table(pairs, "possible-links")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    ends = stage_table(candidates.select("node", "text_id").join(ends, "node", "left_semi"), "link-ends")
    bodies = stage_table(
        with_possible_match(named_texts, F.col("text_id"), ends, F.col("text_id"))
        .filter("_match").groupBy("text_id").agg(F.min("text").alias("text"))
        .join(ends, "text_id").select("node", "text"), "link-texts")
    one, other = (bodies.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return stage_table(
        pairs.join(one, "a").join(other, "b").select("a", "b", "text_a", "text_b").mapInArrow(
            lambda batches: _verify(batches, shingle_words, similar), "a long, b long"), "verified-links")


def _open_groups(groups: DataFrame, roots: DataFrame) -> DataFrame:
    """The groups that still hold several components, with the `root` of each node, that of the group's
    largest component (`main`), and into how many parts to divide this component and the other nodes."""
    members = groups.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    parts = lambda size: F.ceil(size / BLOCK).cast("int")
    several = (members.groupBy("key", "root").agg(F.count("*").alias("size"))
               .groupBy("key").agg(F.max(F.struct("size", "root")).alias("main"), F.sum("size").alias("size"))
               .filter("main.size < size")
               .select("key", F.col("main.root").alias("main"), parts(F.col("main.size")).alias("main_parts"),
                       parts(F.col("size") - F.col("main.size")).alias("other_parts")))
    return stage_table(members.join(several, "key"), "open-groups")


def _between_components(groups: DataFrame, candidates: DataFrame, closest: bool, similar: int
                        ) -> DataFrame:
    """Pairs that share a sketch word (`key`), lie in different components and may yet be linked: all,
    or the closest ones that would join the components within a block, and each node that has a pair
    with itself.

    Two parts of a group make a block. Two parts of the main component have nothing to compare."""
    inside = F.col("root") == F.col("main")
    part = (F.when(inside, F.pmod(F.hash("node"), "main_parts"))
            .otherwise(F.col("main_parts") + F.pmod(F.hash("node"), "other_parts")))
    others = F.sequence(F.when(inside, F.col("main_parts")).otherwise(0),
                        F.col("main_parts") + F.col("other_parts") - 1)
    placed = (groups.withColumn("mine", part).withColumn("other", F.explode(others))
              .filter("mine <> other")
              .withColumn("block", F.xxhash64("key", F.least("mine", "other"),
                                              F.greatest("mine", "other"))))
    ordered = (placed.select("block", "key", "node", "root")
               .join(candidates.select("node", "n_shingles", "bits"), "node")
               .repartition("block").sortWithinPartitions("block"))
    return ordered.mapInArrow(_remaining(closest, similar), "key long, a long, b long").distinct()


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(read_table(spark, folder, "documents"))
