"""Benchmark decontamination by pigeonhole edit matching.

A passage with at most k edits leaves one of k + 1 pieces of the test item untouched. Each item is
therefore cut into k + 1 pieces, texts are searched for all pieces at once, and only where a piece
is found is the item compared in full, with the bit-parallel edit distance of Myers. Nothing within
the edit budget is missed.

Letter case and the amount of white space don't count. Items are searched for in blocks of bounded
size, each broadcast and matched against all texts in place: texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import read_table

# Edits allowed per character of an item.
EDIT_SHARE = 0.05
# Characters of all items in one broadcast block.
BLOCK_CHARS = 8_000_000
HITS = "array<struct<item_id:bigint,edits:int>>"


def normalized(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def best_distance(pattern: str, text: str, most: int) -> int | None:
    """Fewest edits that turn `pattern` into some part of `text`, if at most `most`."""
    if pattern in text:
        return 0
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    # Bit i tells whether row i of the distance table is one more (up) or less (down) than row i-1.
    up, down, score = full, 0, len(pattern)
    best = score
    for c in text:
        equal = masks.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right_up, right_down = down | ~(diagonal | up) & full, up & diagonal
        score += bool(right_up & top) - bool(right_down & top)
        best = min(best, score)
        right_up, right_down = right_up << 1, right_down << 1
        vertical = equal | down
        up = (right_down | ~(vertical | right_up)) & full
        down = right_up & vertical & full
    return best if best <= most else None


class ItemIndex:
    """All pieces of a block of items in one automaton."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float):
        self.items = [(i, text, int(len(text) * edit_share)) for i, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, most) in enumerate(self.items):
            cuts = [len(text) * k // (most + 1) for k in range(most + 2)]
            for begin, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[begin:end], []).append((n, end))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def search(self, text: str) -> list[tuple[int, int]]:
        """(item_id, edits) of each item that a part of `text` matches, with the fewest edits."""
        found: dict[int, int] = {}
        tried: set[tuple[int, int]] = set()
        for at, places in self.automaton.iter(text) if len(self.automaton) else ():
            for n, end in places:
                _, item, most = self.items[n]
                # Starts of the passage that this piece suggests; near ones share one comparison.
                start = at + 1 - end
                cell = start // (2 * most + 1)
                if found.get(n) == 0 or (n, cell) in tried:
                    continue
                tried.add((n, cell))
                begin = cell * (2 * most + 1) - most
                window = text[max(0, begin):begin + 4 * most + len(item) + 1]
                edits = best_distance(item, window, most)
                if edits is not None:
                    found[n] = min(edits, found.get(n, edits))
        return sorted((self.items[n][0], edits) for n, edits in found.items())


def leaks(text: Column, items: list[tuple[int, str]], edit_share: float) -> Column:
    @F.arrow_udf(HITS)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = ItemIndex(items, edit_share)
        for column in batches:
            yield pa.array([[{"item_id": i, "edits": e} for i, e in index.search(
                normalized(column[k].as_py()))] for k in range(len(column))],
                pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())])))

    return search(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """`docs` (`text`, any other columns) with `leaks`: an array of (item_id, edits) for each item
    of `benchmark` (`item_id`, `text`) that some part of the text matches, ordered by item_id.

    At most `edit_share` edits per character of the item are allowed, rounded down. Null and empty
    texts match nothing, and null or empty items aren't searched for. Repeated items with one id and
    text count once. A column named `leaks` is replaced.
    """
    blocks: list[list[tuple[int, str]]] = [[]]
    room = BLOCK_CHARS
    for row in benchmark.select("item_id", "text").distinct().toLocalIterator():
        item = normalized(row.text)
        if not item:
            continue
        if len(item) > room and blocks[-1]:
            blocks.append([])
            room = BLOCK_CHARS
        blocks[-1].append((row.item_id, item))
        room -= len(item)
    found = [leaks(F.col("text"), sorted(set(b), key=str), edit_share) for b in blocks]
    return docs.withColumn("leaks", F.array_sort(reduce(F.concat, found)) if len(found) > 1
                           else found[0])


def leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in each document, for all documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.col("leaks.item_id").alias("item_ids"),
                        F.array_min(F.col("leaks.edits")).alias("fewest_edits"))
