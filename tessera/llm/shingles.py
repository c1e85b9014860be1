"""Word shingles of whole texts as 64-bit numbers.

A-Z count as lower case, and words are runs of characters other than the space
and U+0009 to U+000D. A text of fewer words than a shingle has one, its whole
sequence; a text without words has none.
"""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, dtype=bool)
_SPACE[list(b" \t\n\x0b\x0c\r")] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes of a text hashed in one step, which bounds the working arrays.
_BLOCK = 1 << 17
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each number over all 64 bits, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(2 * n, base, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def word_hashes(text: str) -> np.ndarray:
    """A number for each word of ``text``, in order."""
    raw = np.frombuffer(text.encode().lower(), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[raw].view(np.int8), prepend=1, append=1))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        last = int(np.searchsorted(starts, starts[first] + _BLOCK))
        begin, end = starts[first], ends[last - 1]
        power, inverse = _power_tables(end - begin + 1)
        # A word's polynomial is a difference of running sums, moved to power 0.
        sums = np.zeros(end - begin + 1, dtype=np.uint64)
        np.cumsum((raw[begin:end].astype(np.uint64) + np.uint64(1)) * power[:end - begin], out=sums[1:])
        own = slice(first, last)
        hashes[own] = (sums[ends[own] - begin] - sums[starts[own] - begin]) * inverse[starts[own] - begin]
        first = last
    return mix(hashes)


def shingles(text: str, words: int) -> np.ndarray:
    """The distinct shingles of ``words`` words, in ascending order."""
    hashes = word_hashes(text)
    size = min(words, len(hashes))
    if not size:
        return hashes
    total = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + hashes[i:len(hashes) - size + 1 + i]
    return np.unique(mix(total))
