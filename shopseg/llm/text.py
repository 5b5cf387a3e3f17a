"""Vectorised reading of text inside Arrow tasks.

Texts are taken as their UTF-8 bytes, straight from the Arrow buffers, and
cut into runs of rows of about a megabyte, so that memory stays bounded by the
longest single text. Words are maximal runs of bytes other than ASCII white
space (space, and 9 to 13).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

RUN_BYTES = 1 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_rng = np.random.default_rng(20_240_229)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _rng.integers(1, 2**63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Texts:
    """Consecutive rows of one batch: their bytes and where each row starts."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Pieces:
    """Words or lines: the row, the hash, and where the bytes start and end."""

    row: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray


def text_runs(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[Texts]:
    """Runs of rows of up to `run_bytes`, or one longer row. Nulls are empty."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, starts, data = column.buffers()
    offsets = np.frombuffer(starts, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    bytes_ = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + run_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(first, bytes_[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can be used."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _hashes(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Hash of each run of bytes; the runs, all filled, follow one another in `data`."""
    if not len(start):
        return np.zeros(0, np.uint64)
    place = np.arange(len(data)) - np.repeat(start, length)
    value = _BYTE[data] * _PLACE[place & 4095]
    if length.max() > 4096:
        value *= (place >> 12).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    value ^= value >> np.uint64(29)
    return mix(np.add.reduceat(value, start) + length.astype(np.uint64) * _ODD)


def words(texts: Texts, lower: bool = False, filler: np.ndarray = ~SPACE) -> Pieces:
    """All words, in order. `lower` folds A to Z only; `filler` tells which bytes words consist of."""
    filled = filler[texts.data]
    begins = filled.copy()
    begins[1:] &= ~filled[:-1]
    heads = texts.offsets[:-1][texts.offsets[:-1] < len(filled)]
    begins[heads] = filled[heads]
    start = np.flatnonzero(begins)
    data = texts.data[filled]
    compact = np.cumsum(filled)[start] - 1 if len(start) else start
    length = np.diff(np.append(compact, len(data)))
    row = np.searchsorted(texts.offsets, start, side="right") - 1
    return Pieces(row, _hashes(LOWER[data] if lower else data, compact, length), start, start + length)


def lines(texts: Texts) -> Pieces:
    """Lines between line feeds, without those that hold no word."""
    cut = texts.data == 10
    start = np.union1d(np.flatnonzero(cut) + 1, texts.offsets[:-1])
    start = start[start < len(cut)]
    end = np.append(start[1:], len(cut))
    filled = np.append(0, np.cumsum(~SPACE[texts.data]))
    end = end - (cut[end - 1] if len(end) else 0)
    keep = filled[end] > filled[start]
    start, end = start[keep], end[keep]
    length = end - start
    inside = np.repeat(start - np.append(0, np.cumsum(length)[:-1]), length) + np.arange(length.sum())
    row = np.searchsorted(texts.offsets, start, side="right") - 1
    return Pieces(row, _hashes(texts.data[inside], np.cumsum(length) - length, length), start, end)


def windows(found: Pieces, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word, and hash, of each run of `size` words of one row."""
    n = len(found.row) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first = np.flatnonzero(found.row[:n] == found.row[size - 1 :])
    total = found.hash[first]
    for k in range(1, size):
        total = mix(total) + found.hash[first + k] * _ODD
    return first, mix(total)


def per_row(texts: Texts, flags: np.ndarray) -> np.ndarray:
    """How many of each row's bytes are flagged."""
    total = np.append(0, np.cumsum(flags))
    return total[texts.offsets[1:]] - total[texts.offsets[:-1]]


def repeated(row: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each (row, key): whether it occurs again anywhere, and whether it has occurred before."""
    both = mix(key + row.astype(np.uint64) * _ODD)
    order = np.argsort(both, kind="stable")
    same = both[order][1:] == both[order][:-1]
    again, before = np.zeros(len(both), bool), np.zeros(len(both), bool)
    before[order[1:]] = same
    again[order[1:]] = same
    again[order[:-1]] |= same
    return again, before


def limit_batches(spark: SparkSession, size: int = 16 << 20) -> None:
    """Let this session hand texts to Python in batches of about `size` bytes, or one longer row.

    The limit on rows alone would let a batch of long texts fill a worker's memory.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(size))
