"""Words of Arrow text columns as numpy arrays: no Python object per word.

A word is a run of bytes other than `[\x20\x09-\x0D]`, with A-Z lower-cased. A null text has none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in groups of about so many bytes, which bounds the memory of a task. A longer
# text is a group of its own.
CHUNK_BYTES = 1 << 19
# Sums of powers modulo 2**64 can't tell some regular spans of about a thousand bytes apart, so longer
# spans than this are hashed one by one.
LONG_SPAN = 256

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BYTE_VALUE = np.random.default_rng(17).integers(0, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 3
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class Texts(NamedTuple):
    """Texts of consecutive rows: `first` row, their bytes, and where each text begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Row (within its group), start and end byte, and 64-bit hash of each word, in text order."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def texts(column: pa.Array, chunk_bytes: int = CHUNK_BYTES, lower: bool = True
          ) -> Iterator[Texts]:
    """Split a string column into groups of whole texts, with A-Z lower-cased if asked for."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        own = offsets[first:last + 1]
        part = data[own[0]:own[-1]]
        yield Texts(first, _LOWER[part] if lower else part, own - own[0])
        first = last


def words(group: Texts) -> Words:
    data, offsets = group.data, group.offsets
    inside = ~_SPACE[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    start = np.flatnonzero(inside & (begins[:-1] | ~before))
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    end = np.flatnonzero(inside & (begins[1:] | ~after)) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(row, start, end, span_hashes(data, start, end))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes."""
    up, down = _powers(max(CHUNK_BYTES, len(data)) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:len(data)], out=sums[1:])
    out = mixed((sums[end] - sums[start]) * down[start])
    for i in np.flatnonzero(end - start > LONG_SPAN).tolist():
        digest = hashlib.blake2b(data[start[i]:end[i]].tobytes(), digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    return out


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on every bit given."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


def shingles(found: Words, n: int, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of each run of `n` words within a text; a shorter text is one run, a text
    without words has none. Repeated runs are repeated here."""
    count = np.bincount(found.row, minlength=n_texts)
    total = len(found.row)
    rolled = np.zeros(total, np.uint64)
    last_of_text = np.cumsum(count)[found.row] if total else found.row
    place = np.arange(total)
    for k in range(n):
        there = place + k < last_of_text
        rolled = rolled * np.uint64(_BASE) + np.where(
            there, found.hash[np.minimum(place + k, max(total - 1, 0))], np.uint64(0))
    whole = place + n <= last_of_text
    short = (count[found.row] < n) & (place == last_of_text - count[found.row]) if total else whole
    keep = whole | short
    return found.row[keep], mixed(rolled[keep])


def _powers(size: int) -> list[np.ndarray]:
    """At least `size` powers of an odd base and of its inverse, modulo 2**64. One table is kept and
    grows with the longest text."""
    if len(_POWERS[0]) < size:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS
