"""Counts that describe the form of a text, taken in one vectorised pass."""

from __future__ import annotations

import numpy as np

from .text import SPACE, Texts, lines, per_row, repeated, windows, words

REPEAT_WORDS = 3

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), range(65, 91))
_DIGIT = np.isin(np.arange(256), range(48, 58))
_MARK = np.isin(np.arange(256), list(b"!?.,;:'\"()[]{}-_/\\@+=~^`"))
_FIRST = (np.arange(256) & 0xC0) != 0x80

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_digits",
    "n_marks",
)


def row_counts(texts: Texts) -> dict[str, np.ndarray]:
    """One array for each of `COUNTS`, with a value for each row.

    `n_repeat_words` counts words inside windows of three words that occur
    twice or more in their row, the first occurrence included. `n_lines` and
    `n_dup_lines` count lines that hold a word; a duplicate equals an earlier line.
    """
    found, data = words(texts), texts.data
    first, key = windows(found, REPEAT_WORDS)
    again, _ = repeated(found.row[first], key)
    covered = np.zeros(len(found.row), dtype=bool)
    for k in range(REPEAT_WORDS):
        covered[first[again] + k] = True
    line = lines(texts)
    _, before = repeated(line.row, line.hash)
    count = lambda row: np.bincount(row, minlength=texts.n).astype(np.int64)
    return {
        "n_words": count(found.row),
        "word_chars": per_row(texts, _FIRST[data] & ~SPACE[data]),
        "n_symbols": per_row(texts, _SYMBOL[data]),
        "n_dup_lines": count(line.row[before]),
        "n_repeat_words": count(found.row[covered]),
        "n_lines": count(line.row),
        "n_upper": per_row(texts, _UPPER[data]),
        "n_digits": per_row(texts, _DIGIT[data]),
        "n_marks": per_row(texts, _MARK[data]),
    }


def shares(counts: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Ratios that don't depend on a text's length; 0 where there is nothing to divide by."""
    over = lambda a, b: counts[a] / np.maximum(counts[b], 1)
    return {
        "symbol_share": over("n_symbols", "word_chars"),
        "upper_share": over("n_upper", "word_chars"),
        "digit_share": over("n_digits", "word_chars"),
        "mark_share": over("n_marks", "word_chars"),
        "dup_line_share": over("n_dup_lines", "n_lines"),
        "repeat_share": over("n_repeat_words", "n_words"),
        "word_length": over("word_chars", "n_words"),
    }
