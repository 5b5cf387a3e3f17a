"""Byte strings that an earlier document already holds, removed wherever they repeat.

Every 50-byte string has a smallest hash among the 20-byte strings inside it.
Neighbouring strings with the same smallest hash form a span, and equal strings
have equal smallest hashes, so only spans that meet under one hash are compared.
Most of them are equal as a whole. Where they differ, the first span of each kind
is cut into smaller ones by longer inner strings, and at last into single strings.

Almost all of the room that this takes is in the spans and texts that are shuffled.
So a span is two numbers, with the bits that are mostly zero at the end, and texts
travel compressed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .text import Texts, mix, text_runs

STRING_BYTES = 50

#: Lengths of the inner strings whose smallest hash brings spans together, step by step.
#: The last step compares single strings.
INNER_BYTES = (20, 36, 49)

#: A mark is one number, from its lowest bit: 28 bits of the content's hash, 5 of the count less one,
#: 31 of the first string's start.
CONTENT_BITS, COUNT_BITS, START_BITS = 28, 5, 31

#: Texts are hashed in runs of about this size, whose arrays fit the processor's cache.
RUN_BYTES = 1 << 16

CODEC = "zstd"

_FACTORS = np.random.default_rng(11).integers(1, 2**63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _eights(data: np.ndarray) -> np.ndarray:
    """A hash for each string of 8 bytes, by where it starts."""
    if len(data) < 8:
        return np.zeros(0, np.uint64)
    eight = data.astype(np.uint64)
    for shift in (1, 2, 4):
        eight = eight[:-shift] | (eight[shift:] << np.uint64(8 * shift))
    return mix(eight * _FACTORS[0])


def _rolling(eights: np.ndarray, size: int) -> np.ndarray:
    """A hash for each string of `size` bytes, more than 8, from the hashes of those of 8 bytes."""
    n = max(len(eights) + 8 - size, 0)
    total = eights[:n].copy()
    for k, at in enumerate([*range(8, size - 8, 8), size - 8]):
        total += eights[at : at + n] * _FACTORS[k + 1]
    return mix(total)


def _minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every `width` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - width + reach], values[width - reach :])


def _inner_hashes(eights: np.ndarray, size: int) -> np.ndarray:
    """A hash for each string of `size` bytes, small for those whose smallest 8 bytes stand at an end.

    Such strings lie further apart than others, so their hashes make fewer and longer spans.
    """
    smallest = _minima(eights, size - 7)
    at_end = (eights[: len(smallest)] == smallest) | (eights[size - 8 :] == smallest)
    return (_rolling(eights, size) >> np.uint64(1)) | (~at_end).astype(np.uint64) << np.uint64(63)


def _bounds(places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First string and number of strings of the span at each place, and whether an earlier text holds it too."""
    return places >> (COUNT_BITS + 1), ((places >> 1) & ((1 << COUNT_BITS) - 1)) + 1, places & 1 == 1


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def spans(texts: Texts, inner: int) -> tuple[np.ndarray, ...]:
    """Row, smallest hash and mark of each span of all strings."""
    counts = np.maximum(np.diff(texts.offsets) - STRING_BYTES + 1, 0)
    at, row = _ranges(texts.offsets[:-1], counts), np.repeat(np.arange(texts.n), counts)
    if not len(at):
        return (np.zeros(0, np.int64),) * 3
    eights = _eights(texts.data)
    least = _minima(_inner_hashes(eights, inner), STRING_BYTES - inner + 1)[at]
    whole = _rolling(eights, STRING_BYTES)[at]
    if inner == INNER_BYTES[-1]:
        first = np.arange(len(at))
    else:
        begins = np.ones(len(at), bool)
        begins[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1])
        first = np.flatnonzero(begins)
        # Spans of repetitive text can be of any length; a mark counts up to 32 strings.
        pieces = (np.diff(np.append(first, len(at))) - 1 >> COUNT_BITS) + 1
        first = np.repeat(first, pieces) + (_ranges(np.zeros(len(first), np.int64), pieces) << COUNT_BITS)
    size = np.diff(np.append(first, len(at)))
    content = mix(np.add.reduceat(whole, first)) >> np.uint64(COUNT_BITS + START_BITS)
    start = at[first] - texts.offsets[row[first]]
    mark = (((start << COUNT_BITS) | (size - 1)) << CONTENT_BITS) | content.astype(np.int64)
    return row[first], least[first].view(np.int64), mark


def _open_spans(texts: Texts, places: pa.ListArray, inner: int) -> tuple[np.ndarray, ...]:
    """Like `spans`, for the strings in the spans at `places` of each row alone, without those that are gone."""
    place, base = places.flatten().to_numpy(), np.repeat(texts.offsets[:-1], np.diff(places.offsets.to_numpy()))
    start, size, gone = _bounds(place)
    start, size = (start + base)[~gone], size[~gone]
    order = np.argsort(start)
    start, end = start[order], (start + size)[order]
    # Spans that follow each other are read as one passage.
    first = np.flatnonzero(np.append(True, start[1:] != end[:-1])[: len(start)])
    begin, length = start[first], np.append(end[first[1:] - 1], end[-1:]) - start[first] + STRING_BYTES - 1
    passages = Texts(0, texts.data[_ranges(begin, length)], np.append(0, np.cumsum(length)))
    passage, least, mark = spans(passages, inner)
    row = np.searchsorted(texts.offsets, begin, side="right") - 1
    return row[passage], least, mark + ((begin - texts.offsets[row])[passage] << (COUNT_BITS + CONTENT_BITS))


def _packed(texts: DataFrame) -> DataFrame:
    """`id`, `n_bytes` and the compressed text, which takes about two thirds of the room in a shuffle."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec(CODEC)
        for batch in batches:
            values = [value.as_buffer() for value in batch.column(1).cast(pa.large_binary())]
            packed = pa.array([codec.compress(value, asbytes=True) for value in values], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([value.size for value in values], pa.int64()), packed], names=["id", "n_bytes", "packed"])

    return texts.mapInArrow(pack, "id long, n_bytes long, packed binary")


def _unpacked(batch: pa.RecordBatch) -> Iterator[tuple[int, Texts]]:
    """Runs of texts of a batch that starts with the columns of `_packed`."""
    codec, sizes = pa.Codec(CODEC), batch.column(1).to_numpy()
    ends, first = np.cumsum(sizes), 0
    while first < len(sizes):
        before = ends[first] - sizes[first]
        last = max(int(np.searchsorted(ends, before + RUN_BYTES, side="right")), first + 1)
        data = b"".join(codec.decompress(batch.column(2)[k].as_buffer(), int(sizes[k]), asbytes=True) for k in range(first, last))
        yield Texts(first, np.frombuffer(data, np.uint8), np.append(0, ends[first:last] - before))
        first = last


def _spans(texts: DataFrame, inner: int) -> DataFrame:
    """Spans of all strings of each text, or of the undecided ones where texts come packed and with their places."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.num_columns > 2
            for run in _unpacked(batch) if known else text_runs(batch.column(1), RUN_BYTES):
                row, least, mark = _open_spans(run, batch.column(3).slice(run.first, run.n), inner) if known else spans(run, inner)
                ids = batch.column(0).slice(run.first, run.n).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([ids, pa.array(least), pa.array(mark)], names=["id", "least", "mark"])

    return texts.mapInArrow(cut, "id long, least long, mark long")


def _compared(spans_: DataFrame) -> DataFrame:
    """By text, the places of spans that a smaller id holds too, and of those to be cut smaller.

    The lowest bit of a place tells the former; the count and the start follow as in a mark.
    """
    alike, equal = Window.partitionBy("least"), Window.partitionBy("least", "content")
    met = spans_.repartition("least").withColumn("content", F.col("mark").bitwiseAND((1 << CONTENT_BITS) - 1)).select(
        "id", "mark", (F.col("id") > F.min("id").over(equal)).alias("later"),
        ((F.min("content").over(alike) != F.max("content").over(alike)) & (F.min("id").over(alike) < F.max("id").over(alike))).alias("differ"),
    )
    place = F.shiftrightunsigned("mark", CONTENT_BITS) * 2 + F.col("later").cast("long")
    # Single places take less room in the shuffle than lists of one or two.
    return met.filter("later or differ").select(_key(), place.alias("place")).repartition("key").groupBy("key").agg(F.collect_list("place").alias("places"))


def _key() -> Column:
    """The id without nulls, so that all joins read one and the same shuffle."""
    return F.coalesce("id", F.lit(-(2**63))).alias("key")


def without_repeats(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text without the bytes of any 50-byte string that starts in a text with a smaller id.

    Returns `id_column`, `n_bytes`, `n_removed`, `n_spans` (runs of removed bytes)
    and `kept`, the bytes that are left. Texts are judged as they come, in UTF-8;
    null texts are empty. Ids are integers and tell rows apart.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    keyed = _packed(texts).select("id", "n_bytes", "packed", _key())
    joined, spans_, places = keyed, _spans(texts, INNER_BYTES[0]), []
    for step, inner in enumerate(INNER_BYTES):
        if step:
            spans_ = _spans(keyed.join(found, "key").select("id", "n_bytes", "packed", "places"), inner)
        found = _compared(spans_)
        places.append(F.coalesce(f"places{step}", F.array().cast("array<long>")))
        joined = joined.join(found.withColumnRenamed("places", f"places{step}"), "key", "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in _unpacked(batch):
                out = []
                for k in range(run.n):
                    data = run.data[run.offsets[k] : run.offsets[k + 1]]
                    change = np.zeros(len(data) + 1, np.int64)
                    start, size, later = _bounds(batch.column(3)[run.first + k].values.to_numpy())
                    np.add.at(change, start[later], 1)
                    np.add.at(change, (start + size)[later] + STRING_BYTES - 1, -1)
                    gone = np.cumsum(change[:-1]) > 0
                    runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                    out.append((len(data), int(gone.sum()), runs, data[~gone].tobytes()))
                columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(run.first, run.n), *columns], names=[id_column, "n_bytes", "n_removed", "n_spans", "kept"])

    return joined.select("id", "n_bytes", "packed", F.concat(*places).alias("places")).mapInArrow(remove, f"`{id_column}` long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier ones, with a digest of what is left."""
    left = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
