"""Word n-grams of many texts at once, as 64-bit hashes in numpy arrays.

Words are runs of anything but space, tab, line feed, vertical tab, form feed
and carriage return, with A-Z lowered. A word's hash is a polynomial over its
bytes, taken as the difference of two running sums, so no word becomes a
Python object. Hashes are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CHUNK_BYTES = 1 << 20  # of text hashed at a time; one longer text is a chunk of its own
_rng = np.random.default_rng(2_718_281)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    kept = _powers.get(int(base))
    if kept is None or len(kept) < n:
        size = max(n, CHUNK_BYTES + 4096)
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        kept = np.cumprod(steps)
        if size <= 4 * CHUNK_BYTES:
            _powers[int(base)] = kept
    return kept[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words start (one
    more entry than texts)."""
    raw = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n".join(raw).lower() + b"\n", dtype=np.uint8)
    space = _SPACE[data]
    edges = np.diff(space.astype(np.int8), prepend=1)
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    sums = np.concatenate(([np.uint64(0)], np.cumsum(_BYTE[data] * _power(_BASE, len(data)))))
    if len(ends) > len(starts):
        ends = ends[1:]
    hashes = (sums[ends] - sums[starts]) * _power(_INVERSE, len(data))[starts]
    begins = np.cumsum([0] + [len(r) + 1 for r in raw])
    return mix(hashes), np.searchsorted(starts, begins)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the n-grams of one run of words; the whole run if shorter."""
    n = min(n, len(words))
    if n == 0:
        return words
    total = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        total = (total * _BASE) ^ words[i:len(words) - n + 1 + i]
    return mix(total)


def chunks(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of ``texts`` of about CHUNK_BYTES each."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > CHUNK_BYTES:
            yield first, i
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, len(texts)
