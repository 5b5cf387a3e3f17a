"""Words that differ by one letter, found by equal signatures instead of comparing all pairs.

A word's letters, each with the number of its occurrence, are a binary vector. One
inserted, deleted or replaced letter changes at most two places of it. So the
places are partitioned into `PARTS` parts, and each word gets a signature for
every choice of parts that leaves out two: near words agree in at least one. A change
also leaves the first or the last half of a word alone, so each signature comes
with either half. Words with equal signatures meet in a join and are verified there.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import stored
from .text import limit_batches, mix

PARTS = 4
#: A task's counts are passed on and started anew when they hold so many words.
COUNTED_WORDS = 500_000

_LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def word_counts(documents: DataFrame, text: str = "text", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """`word` and `n` of all runs of letters, A to Z in lower case, that are long and frequent enough. Null texts have none."""
    limit_batches(documents.sparkSession)

    def passed(counts: Counter) -> pa.RecordBatch:
        words = Counter()
        for word, n in counts.items():
            if len(word) >= least_length:
                words[word.encode().lower()] += n
        return pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.binary()).cast(pa.string()), pa.array(words.values(), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for value in batch.column(0):
                counts.update(_LETTERS.findall(value.as_py() or ""))
                if len(counts) >= COUNTED_WORDS:
                    yield passed(counts)
                    counts.clear()
        yield passed(counts)

    words = documents.select(text).mapInArrow(count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def _sums(values: np.ndarray, start: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, start) if len(start) else np.zeros(0, np.uint64)


def signatures(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """Signatures of each word: as one of two words of equal length or the shorter of two (0), and as the longer (1).

    Near words of equal length share a signature of kind 0. If one has a letter more,
    its signature of kind 1 equals one of kind 0 of the other.
    """
    length = np.array([len(word) for word in words], np.int64)
    start = np.cumsum(length) - length
    letter = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
    row = np.repeat(np.arange(len(words)), length)
    at = np.arange(len(letter)) - start[row]

    order = np.lexsort((letter, row))
    first = np.ones(len(letter), bool)
    first[1:] = (letter[order][1:] != letter[order][:-1]) | (row[order][1:] != row[order][:-1])
    head = np.flatnonzero(first)
    occurrence = np.arange(len(letter)) - np.repeat(head, np.diff(np.append(head, len(letter))))
    place = mix((letter[order] * 4096 + occurrence).astype(np.uint64) + _ODD)
    part = (place >> np.uint64(40)) % np.uint64(PARTS)
    parts = [_sums(np.where(part == p, place, np.uint64(0)), start) for p in range(PARTS)]

    spot = mix((letter * 4096 + at).astype(np.uint64) ^ _ODD)
    from_end = mix((letter * 4096 + length[row] - at).astype(np.uint64) ^ _ODD)
    for kind in (0, 1):
        shorter = length - kind
        half = shorter // 2
        low = _sums(np.where(at < half[row], spot, np.uint64(0)), start)
        high = _sums(np.where(length[row] - at <= (shorter - half)[row], from_end, np.uint64(0)), start)
        for number, kept in enumerate(combinations(range(PARTS), PARTS - 2)):
            letters = mix(sum(parts[p] for p in kept) + np.uint64(number) * _ODD)
            for side, ends in enumerate((low, high)):
                yield kind, mix(letters + mix(ends + np.uint64(side)) + shorter.astype(np.uint64) * _ODD)


def _signed(words: DataFrame) -> DataFrame:
    """`word`, `kind` and `signature`, with a row for each signature."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                column = batch.column(0)
                for kind, signature in signatures(column.to_pylist()):
                    yield pa.RecordBatch.from_arrays([column, pa.array(np.full(len(column), kind, np.int32)), pa.array(signature.view(np.int64))], names=["word", "kind", "signature"])

    return words.select("word").mapInArrow(sign, "word string, kind int, signature long")


def near_words(words: DataFrame) -> DataFrame:
    """Each pair `a`, `b` of words that are one inserted, deleted or replaced letter apart, once.

    A word has many signatures, but Spark estimates their size by the small file of
    words and would broadcast them all through the driver; so this join is merged.
    """
    signed = _signed(words)
    left = signed.filter("kind = 0").select(F.col("word").alias("a"), "signature")
    right = signed.select(F.col("word").alias("b"), "kind", "signature")
    met = left.join(right.hint("merge"), "signature").filter("(kind = 1 or a < b) and levenshtein(a, b, 1) = 1")
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """`word` and `root`, the last word that `form` leads to, for words that have a form.

    Each step doubles the way that is covered. A form is at least twice as frequent
    as its word, so ways are short and never lead back.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(roots.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = step.select("word", "root")
        if not step.filter("moved").limit(1).count():
            return roots


def spelling_variants(words: DataFrame) -> DataFrame:
    """Group the spellings in `words` (`word`, `n`) under their most frequent near word.

    Returns `word`, `form`, `root`, `n`, `n_near` and `form_n`. `form` is the most
    frequent near word, the first in code-point order of equals, if it is at least
    twice as frequent as the word, else null. `root` is the end of the chain of
    forms, or the word itself. Words are not null and occur once.
    """
    words = stored(words.select("word", "n"))
    pairs = stored(near_words(words))
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Words compress well, so a small file can hold more of them than the driver should collect.
    counted = both.join(words.select(F.col("word").alias("b"), F.col("n").alias("n_b")).hint("merge"), "b")
    best = counted.groupBy(F.col("a").alias("word")).agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n_b")).alias("n"), "b")).alias("best"))
    fits = -F.col("best.n") >= 2 * F.col("n")
    formed = stored(
        words.join(best.hint("merge"), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(fits, F.col("best.b")).alias("form"), F.when(fits, -F.col("best.n")).alias("form_n")
        )
    )
    roots = _roots(formed.filter("form is not null"))
    return formed.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
