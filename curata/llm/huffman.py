"""Canonical, length-limited Huffman codes for integer ids, in NumPy.

Codes are at most ``LIMIT`` bits long, so one table look-up decodes an id.
Blocks are decoded independently, and inside a block many stretches at once:
``STRIDE`` ids apart, a checkpoint stores where the next id's bits begin.
"""

from __future__ import annotations

import numpy as np

LIMIT = 18
STRIDE = 128


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """The best code lengths of at most ``limit`` bits (package-merge); 0 for ids
    that never occur."""
    ids = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(ids) < 2:
        lengths[ids] = 1
        return lengths
    if len(ids) > 1 << limit:
        raise ValueError(f"{len(ids)} ids don't fit codes of {limit} bits")
    ids = ids[np.argsort(counts[ids], kind="stable")]
    coins = counts[ids].astype(np.int64)
    # Per level: which entries of the merged, sorted list are coins (not packages).
    levels, merged = [], coins
    is_coin = np.ones(len(coins), bool)
    for _ in range(limit - 1):
        levels.append(is_coin)
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([coins, packages])
        order = np.argsort(both, kind="stable")
        merged, is_coin = both[order], order < len(coins)
    levels.append(is_coin)
    take = 2 * (len(ids) - 1)
    for is_coin in reversed(levels):
        chosen = int(is_coin[:take].sum())
        lengths[ids[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id; each id's code follows from the lengths."""
    ids = np.flatnonzero(lengths)
    ids = ids[np.argsort(lengths[ids], kind="stable")]
    width = int(lengths.max(initial=0))
    room = np.int64(1) << (width - lengths[ids].astype(np.int64))
    codes = np.zeros(len(lengths), np.uint64)
    codes[ids] = (np.cumsum(room) - room) >> (width - lengths[ids].astype(np.int64))
    return codes


def encode(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bits of ``ids`` and the checkpoints: the bit at which every
    ``STRIDE``-th id begins."""
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    if not len(ids):
        return b"", ends
    starts, code = ends - size, codes[ids]
    word, over = starts >> 6, (starts & 63) + size - 64
    bits = np.where(over <= 0, code << np.maximum(-over, 0).astype(np.uint64), code >> np.maximum(over, 0).astype(np.uint64))
    out = np.zeros((int(ends[-1]) >> 6) + 2, np.uint64)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    out[word[first]] = np.add.reduceat(bits, first)
    spill = np.flatnonzero(over > 0)
    out[word[spill] + 1] += code[spill] << (64 - over[spill]).astype(np.uint64)
    return out.astype(">u8").tobytes()[: (int(ends[-1]) + 7) // 8], starts[::STRIDE]


def decoding_table(lengths: np.ndarray) -> np.ndarray:
    """For each value of the next ``LIMIT`` bits: the id, and its length in the
    lowest five bits."""
    table = np.zeros(1 << LIMIT, np.int64)
    ids = np.flatnonzero(lengths)
    ids = ids[np.argsort(lengths[ids], kind="stable")]
    filled = np.repeat(ids << 5 | lengths[ids], 1 << (LIMIT - lengths[ids].astype(np.int64)))
    table[: len(filled)] = filled
    return table


def decode(data: bytes, n: int, checkpoints: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The ``n`` ids of a block, all stretches between checkpoints in step."""
    raw = np.frombuffer(data + bytes(8), np.uint8).astype(np.uint32)
    ahead = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
    at, last = checkpoints.astype(np.int64), len(ahead) - 1
    out = np.empty((STRIDE, len(at)), np.int64)
    for i in range(STRIDE):
        found = table[(ahead[np.minimum(at >> 3, last)] >> (32 - LIMIT - (at & 7)).astype(np.uint32)) & ((1 << LIMIT) - 1)]
        out[i] = found >> 5
        at += found & 31
    return out.T.reshape(-1)[:n]
