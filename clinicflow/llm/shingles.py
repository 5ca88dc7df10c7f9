"""Hashed shingles of whole texts, computed on all bytes of a text at once with numpy."""

from __future__ import annotations

import numpy as np

#: Words in a shingle.
WORDS = 5

_SEEDED = np.random.default_rng(20240229)
_BYTE = _SEEDED.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[ord("A"): ord("Z") + 1] = _BYTE[ord("a"): ord("z") + 1]  # capitals count as small letters
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    x = (x ^ (x >> np.uint64(29))) * _BASE
    return x ^ (x >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_CACHE = {"n": 0}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if _CACHE["n"] < n:
        _CACHE.update(n=n, up=_powers(_BASE, n), down=_powers(_BASE_INVERSE, n))
    return _CACHE["up"], _CACHE["down"]


def _word_hashes(data: np.ndarray) -> np.ndarray:
    """One hash per run of bytes that are not white space."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of five words, or of its fewer words.

    Words are runs of other bytes than ASCII white space, with A-Z lower-cased.  A text
    without words, or null, has an empty set.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    words = _word_hashes(data)
    if not len(words):
        return words
    size = min(WORDS, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        out = out * _BASE + words[k: len(words) - size + 1 + k]
    return np.unique(mix(out))
