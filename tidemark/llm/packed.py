"""Vectorised text helpers over Arrow string columns.

A batch of texts is viewed as one array of UTF-8 bytes plus row offsets, so
words, lines and n-grams are hashed for thousands of texts at once without a
Python object per word.  Work is done in blocks of about ``BLOCK_BYTES`` whole
texts, which bounds the memory of the intermediate arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

# White space that separates words: space and the control characters 0x09-0x0D.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = 0x9E3779B97F4A7C13
_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    out = values.astype(np.uint64, copy=True)
    out ^= out >> np.uint64(30)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


# One random 64-bit value per byte.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, up to ``size``."""
    if len(_POWERS[0]) < size:
        length = 1 << (size - 1).bit_length()
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(length, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[0][:size], _POWERS[1][:size]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def blocks(offsets: np.ndarray, target: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of whole texts that hold about ``target`` bytes each."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + target, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def block_texts(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) for each block of a string column."""
    data, offsets = text_bytes(column)
    for first, last in blocks(offsets):
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]


def rows_of(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The row that holds each byte position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def word_starts(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = IS_SPACE) -> np.ndarray:
    """Byte positions where words begin; a word never crosses two texts.

    ``gaps`` tells for each byte value whether it separates words.
    """
    inside = ~gaps[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = inside[firsts]
    return np.flatnonzero(begins)


def run_hashes(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of the codes from each start to the next one; zero codes count as absent."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = powers(len(codes))
    return mix(np.add.reduceat(codes * up, starts) * down[starts])


def sliding_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash (unscrambled) of every window of ``length`` codes, by doubling widths."""
    count = len(codes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total, done = np.zeros(count, np.uint64), 0
    part, width = codes, 1
    while done < length:
        if length & width:
            total += part[done:done + count] * np.uint64(pow(_BASE, done, 1 << 64))
            done += width
        if done < length:
            part = part[:-width] + part[width:] * np.uint64(pow(_BASE, width, 1 << 64))
            width *= 2
    return total
