"""Word shingles of whole texts as 64-bit hashes, and their MinHash signatures."""

from __future__ import annotations

import numpy as np

from tidemark.llm.packed import IS_SPACE, BYTE_CODES, mix, rows_of, run_hashes, word_starts

_LOWER = np.arange(256)
_LOWER[65:91] += 32
LOWER_CODES = np.where(IS_SPACE, np.uint64(0), BYTE_CODES[_LOWER])


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text: (hashes sorted within a text, offsets per text).

    Words are runs without white space, A-Z in lower case.  A text with fewer
    than ``words`` words has its whole word sequence as one shingle; a text
    without words has none.
    """
    rows = len(offsets) - 1
    starts = word_starts(data, offsets)
    hashes = run_hashes(LOWER_CODES[data], starts)
    row = rows_of(starts, offsets)
    first = np.searchsorted(row, np.arange(rows + 1))
    counts = np.diff(first)
    span = np.minimum(np.maximum(counts, 1), words)[row]
    position = np.arange(len(row)) - first[:-1][row]
    keep = position <= counts[row] - span
    at = np.flatnonzero(keep)
    total = mix(span[at].astype(np.uint64))
    for step in range(words):
        inside = step < span[at]
        following = hashes[np.minimum(at + step, max(len(hashes) - 1, 0))]
        total = np.where(inside, mix(total * np.uint64(3) + following), total)
    order = np.lexsort((total, row[at]))
    total, owner = total[order], row[at][order]
    fresh = np.ones(len(total), dtype=bool)
    fresh[1:] = (total[1:] != total[:-1]) | (owner[1:] != owner[:-1])
    total, owner = total[fresh], owner[fresh]
    return total, np.searchsorted(owner, np.arange(rows + 1))


def min_hashes(shingles: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """A ``size``-value MinHash signature (32-bit values) for each non-empty set."""
    filled = np.flatnonzero(np.diff(bounds))
    out = np.zeros((len(bounds) - 1, size), np.uint32)
    if not len(filled):
        return out
    high, low = (shingles >> np.uint64(32)).astype(np.uint32), shingles.astype(np.uint32)
    seeds = mix(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    for i, seed in enumerate(seeds):
        values = high * np.uint32((int(seed) >> 32) | 1)
        values ^= values >> np.uint32(15)
        values += low * np.uint32((int(seed) & 0xFFFFFFFF) | 1)
        values ^= values >> np.uint32(16)
        values *= np.uint32(0x85EBCA6B)
        out[filled, i] = np.minimum.reduceat(values, bounds[:-1][filled])
    return out
