"""Byte-level BPE encoding by speculation.

Each distinct word is first cut greedily into its longest vocabulary entries, all words in one pass of
an automaton. That cut is what merging gives if every two neighbouring tokens are compatible: no merge
across their border comes before the merges that use up the border's tokens. All borders of all words
are tested at once with numpy, and only words with a failing border are merged step by step.

The vocabulary is a tokenizer file with a `BPE` model and a byte-level pre-tokenizer, read once on
the driver and broadcast; its size doesn't depend on the data.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.words import span_hashes, texts
from eventlens.session import read_table

# Encoded words that a task remembers, about 40 bytes each; beyond this it starts again, which changes no
# result.
REMEMBERED = 500_000
NEVER = np.iinfo(np.int32).max
SPACE, LETTER, NUMBER, OTHER = range(4)


def _char_kinds() -> np.ndarray:
    """Space, letter, number or other for every code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for c in range(0x110000):
        kinds[c] = {"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(c))[0], OTHER)
    spaces = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
              0x202F, 0x205F, 0x3000]
    kinds[spaces] = SPACE
    return kinds


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Token bytes, merges, and what the border test needs.

    `edges[0][t]` lists the tokens that stand at the right edge of `t` while it is built, the whole
    token first, and `ends[0][t]` the rank of the merge that uses each up; `edges[1]` and `ends[1]`
    are the same for left edges.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = _byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.ids = {as_bytes(t): i for t, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*self.ids.values(), *self.special.values()], default=-1) + 1
        self.bytes = [b""] * size
        for token, i in self.ids.items():
            self.bytes[i] = token
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        merges: dict[tuple[int, int], tuple[int, int]] = {}
        parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = map(as_bytes, merge if isinstance(merge, list) else merge.split(" "))
            pair, made = (self.ids[left], self.ids[right]), self.ids[left + right]
            merges.setdefault(pair, (rank, made))
            parts.setdefault(made, (*pair, rank))
        self._chains(parts, size)
        keys = np.array([a * size + b for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks = np.array([r for r, _ in merges.values()], np.int32)[order]
        self.pair_made = np.array([m for _, m in merges.values()], np.int64)[order]
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        self.kinds = _char_kinds()
        self.sizes = np.array(list(map(len, self.bytes)), np.int64)
        # Greedy cuts use only tokens that merging can make from their own bytes.
        tokens = list(self.ids)
        count, merged = self.merge(np.frombuffer(b"".join(tokens), np.uint8),
                                   np.array(list(map(len, tokens)), np.int64))
        first = merged[np.cumsum(count) - count]
        self.usable = {t: i for (t, i), n, m in zip(self.ids.items(), count.tolist(), first.tolist())
                       if n == 1 and m == i}

    @cached_property
    def cutter(self) -> ahocorasick.Automaton:
        """Finds the longest usable tokens in a string that has a letter for each byte. Each worker
        makes its own."""
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, i in self.usable.items():
            automaton.add_word(token.decode("latin-1"), i)
        automaton.make_automaton()
        return automaton

    def _chains(self, parts: dict[int, tuple[int, int, int]], size: int) -> None:
        self.edges, self.ends = [], []
        for side in (1, 0):
            chains = []
            for token in range(size):
                chain, end = [], NEVER
                while True:
                    chain.append((token, end))
                    if token not in parts:
                        break
                    end, token = parts[token][2], parts[token][side]
                chains.append(chain)
            deep = max(map(len, chains))
            table = np.array([c + [(-1, -1)] * (deep - len(c)) for c in chains], np.int64)
            self.edges.append(table[:, :, 0])
            self.ends.append(table[:, :, 1])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of the merge of each pair (`NEVER`: there is none) and the token it makes."""
        key = left * len(self.bytes) + right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NEVER), self.pair_made[at]

    def merge(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact BPE of words that lie end to end in `data`: the number of tokens of each, and all tokens.

        The merge of lowest rank comes first, everywhere it applies, from the left. A merge can't bring
        back one of lower rank, so each rank of a word is done once."""
        tokens, owner = self.byte_ids[data], np.repeat(np.arange(len(sizes)), sizes)
        rank, made = np.full(len(tokens), NEVER), np.zeros(len(tokens), np.int64)
        changed = np.arange(len(tokens))
        done = [(owner[:0], tokens[:0])]
        while len(tokens):
            last = np.append(owner[1:] != owner[:-1], True)
            rank[changed[last[changed]]] = NEVER
            changed = changed[~last[changed]]
            rank[changed], made[changed] = self._ranks(tokens[changed], tokens[changed + 1])
            begins = np.flatnonzero(np.append(True, last[:-1]))
            least = np.repeat(np.minimum.reduceat(rank, begins), np.diff(np.append(begins, len(tokens))))
            ended = least == NEVER
            done.append((owner[ended], tokens[ended]))
            hit = (rank == least) & ~ended
            # In a run of overlapping hits, as in "aaaa", every second one holds.
            first = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]),
                                                   np.arange(len(hit)), 0))
            hit &= (np.arange(len(hit)) - first) % 2 == 0
            tokens = np.where(hit, made, tokens)
            stay = ~ended & ~np.append(False, hit[:-1])
            tokens, owner, rank, made, hit = (x[stay] for x in (tokens, owner, rank, made, hit))
            # Only pairs with a new token have another rank now.
            changed = np.flatnonzero(hit | np.append(hit[1:], False))
        return _by_owner(done, len(sizes))

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves the border between each `left` and `right` token alone."""
        good = np.ones(len(left), bool)
        for i in range(self.edges[0].shape[1]):
            some = np.flatnonzero(good & (self.edges[0][left, i] >= 0))
            for j in range(self.edges[1].shape[1]):
                some = some[self.edges[1][right[some], j] >= 0]
                if not len(some):
                    break
                a, b = left[some], right[some]
                rank, _ = self._ranks(self.edges[0][a, i], self.edges[1][b, j])
                # Of equal merges the leftmost comes first: the border's, before the right token's.
                crossed = (rank < self.ends[0][a, i]) & (rank <= self.ends[1][b, j])
                good[some[crossed & (rank < NEVER)]] = False
        return good

    def encode_words(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of tokens of each word, and all tokens. The words lie end to end in `data`."""
        # Between words stands a sign that isn't a byte, so no token is found across their border.
        apart = np.insert(data.astype("<u2"), np.cumsum(sizes), 256).tobytes().decode("utf-16-le")
        found = np.fromiter(self.cutter.iter_long(apart), "i8,i8")
        tokens, owner = found["f1"], np.repeat(np.arange(len(sizes)), sizes + 1)[found["f0"]]
        border = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, at = np.unique(tokens[border] * len(self.bytes) + tokens[border + 1],
                              return_inverse=True)
        good = self.compatible(pairs // len(self.bytes), pairs % len(self.bytes))
        failing = np.bincount(owner, self.sizes[tokens], len(sizes)) != sizes
        failing[owner[border[~good[at]]]] = True
        count, merged = self.merge(data[np.repeat(failing, sizes)], sizes[failing])
        right = ~failing[owner]
        return _by_owner([(owner[right], tokens[right]),
                          (np.repeat(np.flatnonzero(failing), count), merged)], len(sizes))

    def split(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start bytes of the words of some texts, and which of them are special tokens.

        A word is a run of letters, of numbers or of other signs, with one blank before it if there
        is one; white space before that is a word of its own. English endings such as 's are split
        off where their apostrophe begins a word.
        """
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        raw = data.tobytes()
        chars = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
        begins = np.zeros(len(chars) + 1, bool)
        begins[np.searchsorted(lead, offsets)] = True
        special = np.zeros(len(chars) + 1, bool)
        inside = np.zeros(len(chars) + 1, bool)
        for token in self.special:
            at = raw.find(token.encode())
            while at >= 0:
                first, last = np.searchsorted(lead, (at, at + len(token.encode())))
                if not begins[first + 1:last].any():
                    begins[[first, last]] = special[first] = True
                    inside[first + 1:last] = True
                at = raw.find(token.encode(), at + 1)
        if not len(chars):
            return lead, special[:0]
        kind = self.kinds[chars]
        starts = begins[:-1] | np.append(True, kind[1:] != kind[:-1])
        after = np.flatnonzero((kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~begins[1:-1]) + 1
        starts[after - 1] = True
        starts[after] = chars[after - 1] != 0x20
        self._split_endings(chars, kind, begins, starts)
        starts &= ~inside[:-1]
        return lead[starts], special[:-1][starts]

    @staticmethod
    def _split_endings(chars, kind, begins, starts) -> None:
        padded = np.append(chars, [0, 0])
        at = np.flatnonzero((chars == ord("'")) & starts & ~begins[1:])
        one, two = padded[at + 1], padded[at + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(at), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        long &= ~begins[np.minimum(at + 2, len(chars))]
        for some, size in ((at[short], 2), (at[long], 3)):
            starts[some + 1] = False
            some = some[some + size < len(chars)]
            starts[some[kind[some + size] == LETTER] + size] = True


def _by_owner(parts: list[tuple[np.ndarray, np.ndarray]], owners: int) -> tuple[np.ndarray, np.ndarray]:
    """Join (owner, token) arrays: the number of tokens of each owner, and all tokens in their order."""
    owner, tokens = map(np.concatenate, zip(*parts))
    return np.bincount(owner, minlength=owners), tokens[np.argsort(owner, kind="stable")]


class _Encoded:
    """Words that were encoded before, told apart by a 64-bit hash: sorted hashes, and where in `flat` the
    tokens of each begin and how many there are."""

    def __init__(self, vocab: Vocabulary):
        special = [t.encode() for t in vocab.special]
        end = np.cumsum([len(t) for t in special], dtype=np.int64)
        start = np.append(0, end)[:-1]
        hashes = _word_hashes(np.frombuffer(b"".join(special), np.uint8), start, end, True)
        self.hashes, self.begins, self.sizes = (np.zeros(0, t) for t in (np.uint64, np.int64, np.int64))
        self.flat = np.zeros(0, np.int32)
        order, ids = np.argsort(hashes), np.array([*vocab.special.values()], np.int64)
        self.add(hashes[order], np.ones(len(order), np.int64), ids[order])

    def missing(self, hashes: np.ndarray) -> np.ndarray:
        """Which of these hashes are new."""
        at = np.searchsorted(self.hashes, hashes)
        there = at < len(self.hashes)
        there[there] = self.hashes[at[there]] == hashes[there]
        return np.flatnonzero(~there)

    def add(self, hashes: np.ndarray, sizes: np.ndarray, tokens: np.ndarray) -> None:
        """Remember words with these sorted hashes."""
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.begins = np.insert(self.begins, at, len(self.flat) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.flat = np.append(self.flat, tokens.astype(np.int32))


def _word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, special) -> np.ndarray:
    """A special token has another hash than the same letters as a word."""
    return span_hashes(data, start, end) ^ np.asarray(special).astype(np.uint64)


def encode(text: Column, vocabulary) -> Column:
    """Token ids (`array<int>`) of a text column under a broadcast `Vocabulary`. Special tokens are
    recognised in texts. A null or empty text has no tokens."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encoded(batches, vocabulary.value)

    return ids(text)


def encoded(batches: Iterator[pa.Array], vocab: Vocabulary) -> Iterator[pa.Array]:
    """Token ids of each text. They are passed on for each group of texts, so that those of a whole
    batch are never in memory."""
    known = _Encoded(vocab)
    for column in batches:
        for group in texts(column, lower=False):
            start, marked = vocab.split(group.data, group.offsets)
            end = np.append(start[1:], len(group.data))
            hashes, first, which = np.unique(_word_hashes(group.data, start, end, marked),
                                             return_index=True, return_inverse=True)
            if len(known.hashes) > REMEMBERED:
                known = _Encoded(vocab)
            new = known.missing(hashes)
            if len(new):
                begins, sizes = start[first[new]], (end - start)[first[new]]
                data = gathered(group.data, begins, sizes, np.arange(len(new)))
                known.add(hashes[new], *vocab.encode_words(data, sizes))
            at = np.searchsorted(known.hashes, hashes)[which]
            flat = gathered(known.flat, known.begins, known.sizes, at)
            # Texts begin where words begin.
            before = np.append(0, np.cumsum(known.sizes[at]))
            offsets = before[np.searchsorted(start, group.offsets)].astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def gathered(flat: np.ndarray, begins: np.ndarray, sizes: np.ndarray, which: np.ndarray
             ) -> np.ndarray:
    """Lists number `which` of the lists in `flat` that have these begins and sizes, end to end."""
    own = sizes[which]
    shift = np.repeat(begins[which] - (np.cumsum(own) - own), own)
    return flat[shift + np.arange(len(shift))]


def decode(ids: Column, vocabulary) -> Column:
    """The text of token ids; bytes that aren't UTF-8 become replacement characters. A null list
    gives an empty text."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = vocabulary.value.bytes
        flat = np.frombuffer(b"".join(token), np.uint8)
        sizes = vocabulary.value.sizes
        begins = np.cumsum(sizes) - sizes
        for column in batches:
            yield pa.array([gathered(flat, begins, sizes, column[k].values.to_numpy()).tobytes()
                            .decode("utf-8", "replace") if column[k].is_valid else ""
                            for k in range(len(column))], pa.string())

    return decoded(ids)


def shared_vocabulary(spark: SparkSession, path: str | None = None):
    """Read a tokenizer file and broadcast it; by default byte_bpe_50k.json in $TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return spark.sparkContext.broadcast(Vocabulary(path))


def token_digests(docs: DataFrame, vocabulary) -> DataFrame:
    """Encode and decode the texts of `docs`: `doc_id`, `n_tokens`, and digests of the ids (decimal,
    joined by commas) and of the decoded text."""
    coded = docs.select("doc_id", encode(F.col("text"), vocabulary).alias("ids"))
    read = coded.withColumn("decoded", decode(F.col("ids"), vocabulary))
    return read.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_digests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of all documents."""
    return token_digests(read_table(spark, folder, "documents"), shared_vocabulary(spark))
