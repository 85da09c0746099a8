"""Vectorised hashing of the words and word shingles of a text.

A word is a run of bytes other than space and ``\\x09``-``\\x0d``, with A-Z lower-cased.
Its 64-bit hash depends on its bytes alone, so hashes agree between tasks and runs.
"""

from __future__ import annotations

import numpy as np

PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _INVERSE)}
#: For each byte, 0 if it is white space and 1 if it is part of a word.
WORD = np.ones(256, np.uint8)
WORD[[0x20, *range(0x09, 0x0E)]] = 0


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (an invertible finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _table(base: int, size: int) -> np.ndarray:
    if len(_powers[base]) < size:
        factors = np.full(max(size, 1 << 16), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return _powers[base][:size]


def word_runs(data: bytes, classes: np.ndarray = WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the words of ``data``, which takes some ten times its size in memory."""
    codes = np.frombuffer(data, np.uint8)
    kind = np.zeros(len(codes) + 2, np.uint8)
    kind[1:-1] = classes[codes]
    edges = np.flatnonzero(kind[1:] != kind[:-1])
    inside = kind[edges + 1] > 0
    starts = edges[inside]
    if not len(starts):
        return starts, starts, np.empty(0, np.uint64)
    ends = edges[1:][inside[:-1]]
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * _table(_BASE, len(codes)), out=sums[1:])
    return starts, ends, mix((sums[ends] - sums[starts]) * _table(_INVERSE, len(codes))[starts])


def pieces(data: bytes, limit: int = PIECE) -> list[bytes]:
    """Cut a long text at white space into parts of about ``limit`` bytes; no word is split."""
    parts, start = [], 0
    while len(data) - start > limit:
        cut = start + limit
        while cut < len(data) and WORD[data[cut]]:
            cut += 1
        parts.append(data[start:cut])
        start = cut
    return [*parts, data[start:]]


def word_hashes(data: bytes, classes: np.ndarray = WORD) -> np.ndarray:
    """One hash per word of ``data``, in order.

    ``classes`` maps each byte to a class: 0 separates, and a run of equal classes is a word.
    """
    found = [word_runs(part, classes)[2] for part in pieces(data.lower())]
    return found[0] if len(found) == 1 else np.concatenate(found)


def shingle_hashes(words: np.ndarray, width: int = 5) -> np.ndarray:
    """One hash for each run of ``width`` words; with fewer words, one for the whole sequence."""
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + words[k:len(words) - width + 1 + k]
    return mix(total)
