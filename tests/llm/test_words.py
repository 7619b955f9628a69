"""Hashes of words tell different words apart."""

from __future__ import annotations

import numpy as np

from eventlens.llm.words import span_hashes


def test_regular_long_words_differ():
    # Sums of powers modulo 2**64 give these two words the same value.
    bits = [bin(i).count("1") % 2 for i in range(2048)]
    one, other = (bytes(b"ab"[b ^ flip] for b in bits) for flip in (0, 1))
    data = np.frombuffer(one + other + one, np.uint8)
    start = np.array([0, 2048, 4096])
    hashes = span_hashes(data, start, start + 2048)
    assert hashes[0] == hashes[2] != hashes[1]
