"""Word hashes of many texts at once, computed on their bytes.

Words are runs without ASCII white space, with A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes of text hashed in one go, unless a single text is longer.
CHUNK = 1 << 20
_FACTOR = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_BYTES[_SPACE] = 0
_BYTES[65:91] = _BYTES[97:123]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < size:
        for name, factor in (("up", _FACTOR), ("down", pow(_FACTOR, -1, 2**64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def in_chunks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of texts whose lengths add up to about one chunk."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= CHUNK:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def hash_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, text after text, and the number of words in each text."""
    raw = [(t or "").encode() for t in texts]
    data = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
    space = _SPACE[data]
    inside = ~space
    inside[1:] &= space[:-1]
    starts = np.flatnonzero(inside)
    ends = np.cumsum([len(r) + 1 for r in raw])
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    up, down = _power(max(CHUNK + (CHUNK >> 1), len(data)))
    sums = np.add.reduceat(_BYTES[data] * up[:len(data)], starts)
    return mix(sums * down[starts]) | np.uint64(1), counts


def shingles(hashes: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words and their number in each text.

    A text with fewer words gives one shingle of all its words.
    """
    last = np.repeat(np.cumsum(counts), counts)
    at = np.arange(len(hashes))
    total = np.zeros(len(hashes), np.uint64)
    for k in range(width):
        here = np.zeros(len(hashes), np.uint64)
        here[:max(0, len(hashes) - k)] = hashes[k:]
        here[at + k >= last] = 0
        total = total * np.uint64(0xC2B2AE3D27D4EB4F) + here
    first = np.repeat(np.cumsum(counts) - counts, counts)
    valid = (at + width <= last) | (at == first)
    return mix(total[valid]), np.where(counts, np.maximum(counts - width + 1, 1), 0)
