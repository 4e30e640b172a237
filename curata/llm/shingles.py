"""Vectorised hashing of words and word shingles in Arrow batches of text.

Words are runs of anything but ASCII white space, with A-Z lower-cased.  Bytes
are hashed with a polynomial over 64-bit numbers: prefix sums over a block of
text give every word's hash at once, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE = 5

#: Texts are hashed in blocks of about this many bytes, which bounds memory.
_BLOCK = 1 << 21

_SEED = np.random.default_rng(20_240_229)
_BYTE = _SEED.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_STEP = _SEED.integers(1, 2**63, SHINGLE, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _hash_block(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word of a block of bytes."""
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _powers(_BASE, len(data)), out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts])


def word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """The word hashes of each text in turn; null counts as empty."""
    pending: list[bytes] = []
    size = 0
    for text in texts:
        body = text.as_buffer() if text.is_valid else b""
        pending.append(body)
        size += len(body) + 1
        if size >= _BLOCK:
            yield from _hash_texts(pending)
            pending, size = [], 0
    yield from _hash_texts(pending)


def _hash_texts(bodies: list[bytes]) -> Iterator[np.ndarray]:
    if not bodies:
        return
    data = np.frombuffer(b" ".join(bodies), np.uint8)
    starts, hashes = _hash_block(data)
    ends = np.cumsum([len(b) + 1 for b in bodies])
    yield from np.split(hashes, np.searchsorted(starts, ends[:-1]))


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``SHINGLE`` words; a shorter text is
    one shingle, a text without words none."""
    n = min(len(words), SHINGLE)
    if n == 0:
        return words
    runs = len(words) - n + 1
    total = np.full(runs, n, np.uint64)
    for i in range(n):
        total += words[i : i + runs] * _STEP[i]
    return np.unique(mix(total))
