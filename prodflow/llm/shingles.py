"""Word n-grams of a text as 64-bit hashes, and MinHash signatures of them.

Words are maximal runs of non-white-space characters (ASCII white space).  All
work is NumPy on the UTF-8 bytes, so a text costs a few array passes.
"""

from __future__ import annotations

import hashlib

import numpy as np

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)
_PIECE = 1 << 20  # bytes hashed at once

_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_ODD, 4096), _powers(_INVERSE, 4096)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(data: bytes) -> np.ndarray:
    """One hash per word, in text order; memory beyond the result is bounded by a piece."""
    global _UP, _DOWN
    raw, found, at = np.frombuffer(data, np.uint8), [], 0
    while at < len(raw):
        end = min(at + _PIECE, len(raw))
        while end < len(raw) and not _SPACE[raw[end]]:  # never cut inside a word
            step = np.flatnonzero(_SPACE[raw[end:end + 4096]])
            end = end + int(step[0]) if len(step) else min(end + 4096, len(raw))
        piece = raw[at:end]
        at = end
        if len(_UP) < len(piece):
            size = max(len(piece), 2 * len(_UP))
            _UP, _DOWN = _powers(_ODD, size), _powers(_INVERSE, size)
        space = np.ones(len(piece) + 2, np.int8)
        space[1:-1] = _SPACE[piece]
        edges = np.flatnonzero(np.diff(space))
        starts, ends = edges[0::2], edges[1::2]
        if len(starts):
            sums = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(_BYTE[piece] * _UP[:len(piece)], out=sums[1:])
            # Dividing by the power at the start makes a word's hash independent of its place.
            found.append(_mix((sums[ends] - sums[starts]) * _DOWN[starts] + (ends - starts).astype(np.uint64)))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingle_set(data: bytes, words: int) -> np.ndarray:
    """Sorted distinct hashes of the ``words``-word n-grams.

    A text with fewer words has one n-gram of all its words; one without words
    has none.
    """
    hashes = word_hashes(data)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    n = len(hashes) - size + 1
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total += hashes[k:k + n] * _PLACE[k % 64]
    return np.unique(_mix(total))


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit key of the whole set: equal sets have equal keys."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


class MinHash:
    """``size`` MinHash values of 32 bits per set."""

    def __init__(self, size: int, seed: int = 7):
        rng = np.random.Generator(np.random.PCG64(seed))
        self.size = size
        self._a = (rng.integers(0, 1 << 32, size, dtype=np.uint32) | np.uint32(1))[:, None]
        self._b = rng.integers(0, 1 << 32, size, dtype=np.uint32)[:, None]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        low = (shingles >> np.uint64(32)).astype(np.uint32)
        best = np.full(self.size, 0xFFFFFFFF, np.uint32)
        for at in range(0, len(low), 2048):
            np.minimum(best, (self._a * low[at:at + 2048] + self._b).min(axis=1), out=best)
        return best
