"""Word shingles of whole texts as 64-bit hashes, computed with numpy."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_random = np.random.default_rng(20_240_401)
_BYTES = _random.integers(1, 2**63, 256, np.uint64)
_PLACES = _random.integers(1, 2**63, 64, np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, base: np.uint64, n: int) -> np.ndarray:
    """Powers 0 to n - 1 of ``base`` modulo 2**64; the table grows by doubling."""
    if len(_powers[kind]) < n:
        size = 1 << (n - 1).bit_length()
        factors = np.full(size, base)
        factors[0] = 1
        _powers[kind] = np.multiply.accumulate(factors)
    return _powers[kind][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(text: str) -> np.ndarray:
    """Hash of every word ``[^\\x20\\x09-\\x0D]+`` after lower-casing A-Z, in order."""
    data = np.frombuffer(text.encode("utf-8", "replace").lower(), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _BLANK[data], [True]]).view(np.int8)))
    starts, stops = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    # A word's polynomial hash is a difference of running sums, moved back to power 0.
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * _power("up", _BASE, len(data)))])
    return mixed((sums[stops] - sums[starts]) * _power("down", _INVERSE, len(data))[starts])


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words.

    A text with fewer words has its whole word sequence as the only shingle; a
    text without words has none.
    """
    hashes = word_hashes(text or "")
    span = min(words, len(hashes))
    if not span:
        return hashes
    n = len(hashes) - span + 1
    total = np.full(n, span, np.uint64)
    for k in range(span):
        total += hashes[k:k + n] * _PLACES[k]
    return np.unique(mixed(total))
