"""Counts that describe whole texts: words, signs, repeated lines and phrases."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tidemark.llm.packed import BYTE_CODES, IS_SPACE, block_texts, mix, rows_of, run_hashes, word_starts

# Signs that mark left-over markup and tables rather than prose.
SYMBOLS = b"#*$%&|<>"

COUNTS = ("n_chars", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
          "n_distinct_words", "n_upper", "n_lower", "n_marks", "n_digits", "n_closed")


def _among(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


_SYMBOL = _among(SYMBOLS)
_UPPER, _LOWER, _DIGIT = _among(bytes(range(65, 91))), _among(bytes(range(97, 123))), _among(b"0123456789")
_MARK = _among(bytes(range(33, 127))) & ~_UPPER & ~_LOWER & ~_DIGIT
_CLOSING = _among(b".!?")
_FIRST = ~_among(bytes(range(128, 192)))  # bytes that begin a character
_WORD_CODES = np.where(IS_SPACE, np.uint64(0), BYTE_CODES)
_LINE_CODES = BYTE_CODES.copy()
_LINE_CODES[10] = 0


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(flags, dtype=np.int64))
    return np.diff(total[offsets])


def _distinct(hashes: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Number of different hashes in each row."""
    keys = mix(hashes + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first = np.unique(keys, return_index=True)
    return np.bincount(row[first], minlength=rows)


def _repeated_words(words: np.ndarray, row: np.ndarray, rows: int, size: int = 3) -> np.ndarray:
    """Words per row inside a window of ``size`` words that occurs twice or more in the row."""
    if len(words) < size:
        return np.zeros(rows, np.int64)
    last = len(words) - size + 1
    keys = row[:last].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for step in range(size):
        keys = mix(keys * np.uint64(3) + words[step:last + step])
    within = np.flatnonzero(row[:last] == row[size - 1:])
    order = within[np.argsort(keys[within])]
    same = keys[order][1:] == keys[order][:-1]
    covered = np.zeros(len(words), dtype=bool)
    for found in (order[1:][same], order[:-1][same]):
        for step in range(size):
            covered[found + step] = True
    return np.bincount(row[covered], minlength=rows)


def block_stats(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    rows = len(offsets) - 1
    if not len(data):
        return {name: np.zeros(rows, np.int64) for name in COUNTS}
    space, first = IS_SPACE[data], _FIRST[data]
    starts = word_starts(data, offsets)
    row = rows_of(starts, offsets)
    words = run_hashes(_WORD_CODES[data], starts)

    begins = np.zeros(len(data), dtype=bool)
    begins[1:] = data[:-1] == 10
    begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    lines = np.flatnonzero(begins)
    filled = np.diff(np.append(0, np.cumsum(~space, dtype=np.int64))[np.append(lines, len(data))]) > 0
    line_row = rows_of(lines, offsets)[filled]
    line_hashes = run_hashes(_LINE_CODES[data], lines)[filled]
    n_lines = np.bincount(line_row, minlength=rows)

    ending = np.zeros(len(data), dtype=bool)
    ending[:-1] = ~space[:-1] & space[1:]
    ending[offsets[1:][offsets[1:] > offsets[:-1]] - 1] = True
    return {
        "n_chars": _per_row(first, offsets),
        "n_words": np.bincount(row, minlength=rows),
        "word_chars": _per_row(first & ~space, offsets),
        "n_symbols": _per_row(_SYMBOL[data], offsets),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - _distinct(line_hashes, line_row, rows),
        "n_repeat_words": _repeated_words(words, row, rows),
        "n_distinct_words": _distinct(words, row, rows),
        "n_upper": _per_row(_UPPER[data], offsets),
        "n_lower": _per_row(_LOWER[data], offsets),
        "n_marks": _per_row(_MARK[data], offsets),
        "n_digits": _per_row(_DIGIT[data], offsets),
        "n_closed": _per_row(ending & _CLOSING[data], offsets),
    }


def text_stats(column: pa.Array) -> dict[str, np.ndarray]:
    """Every count of ``COUNTS`` for each text of a string column; null counts as empty."""
    parts = [block_stats(data, offsets) for _, _, data, offsets in block_texts(column)]
    return {name: np.concatenate([np.zeros(0, np.int64), *(part[name] for part in parts)])
            for name in COUNTS}


def text_features(column: pa.Array) -> np.ndarray:
    """Statistics as ratios that do not depend on a text's length, one row per text."""
    s = {name: values.astype(np.float64) for name, values in text_stats(column).items()}
    words, chars = np.maximum(s["n_words"], 1), np.maximum(s["word_chars"], 1)
    lines, letters = np.maximum(s["n_lines"], 1), np.maximum(s["n_upper"] + s["n_lower"], 1)
    return np.column_stack([
        np.log1p(s["n_words"]), chars / words, s["n_symbols"] / words, s["n_marks"] / chars,
        s["n_dup_lines"] / lines, s["n_repeat_words"] / words, s["n_distinct_words"] / words ** 0.8,
        s["n_upper"] / letters, s["n_digits"] / chars, s["n_closed"] / words, np.log1p(words / lines),
        letters / chars])
