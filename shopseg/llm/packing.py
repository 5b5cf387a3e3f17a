"""Documents packed into training sequences of a fixed mixture.

Each source is a queue of tokens. A deficit round-robin serves every queue its
quota in each window, and what rounding leaves unserved is carried to the next
window as a deficit. The quotas follow the sources' shares of all tokens, so all
queues run dry together, in the last window. Because documents may be cut
anywhere, what a queue has been served after any number of windows has a closed
form; tasks place their own documents without waiting for one another, and
deficits carry across partitions as they do across windows.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources import cut_lineage
from .text import limit_batches
from .tokenize import encoder

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
#: Sources with fewer tokens a sequence than this share one queue, in which their documents take turns.
LEAST_QUOTA = 16
#: The shared queue is put in order in bins of about so many tokens.
BIN_TOKENS = 1 << 22
#: Beyond so many rows, the places where partitions start are joined by shuffling, not broadcast.
BROADCAST_ROWS = 500_000


def tokenized(documents: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text: str = "text", source: str = "source", end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Each row's token ids with `end_id` after them, and where it stands in its partition's queue.

    Returns `id`, `source` (null as ''), `ids` (little-endian, two bytes each if the
    vocabulary allows, else four), `n`, `part` and `before`. Null texts are empty.
    """
    limit_batches(documents.sparkSession)
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"), F.spark_partition_id().alias("part"), F.col(text).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer_file)
        width = "<u2" if max(own.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        end, served = np.array([end_id], width).tobytes(), Counter()
        for batch in batches:
            ids, before = [], []
            for name, text_ in zip(batch.column(1).to_pylist(), batch.column(3)):
                ids.append(np.frombuffer(own.encode(text_.as_py() or ""), "<u4").astype(width).tobytes() + end)
                before.append(served[name])
                served[name] += len(ids[-1]) // len(end)
            sizes = [len(i) // len(end) for i in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(before, pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())], names=["id", "source", "part", "before", "n", "ids"])

    return rows.mapInArrow(encode, f"id {rows.schema['id'].dataType.simpleString()}, source string, part int, before long, n long, ids binary")


def _share(windows: np.ndarray, part: int, whole: int) -> np.ndarray:
    """floor(windows * part / whole) without overflow, for part <= whole < 2**42."""
    high, low = windows >> 20, windows & ((1 << 20) - 1)
    first = high * part
    return ((first // whole) << 20) + (((first % whole) << 20) + low * part) // whole


@dataclass
class Schedule:
    """What each queue has been served after each window. `ends`: running totals of the queues' tokens."""

    windows: int
    ends: list[int]

    def _below(self, queue: int, window: np.ndarray) -> np.ndarray:
        """Tokens served from the queues up to and with `queue`, before `window`."""
        if queue < 0:
            return np.zeros_like(window)
        many, rest = divmod(self.ends[queue], self.windows)
        return window * many + _share(window, rest, self.windows)

    def served(self, queue: int, window: np.ndarray) -> np.ndarray:
        return self._below(queue, window) - self._below(queue - 1, window)

    def window_of(self, queue: int, token: np.ndarray) -> np.ndarray:
        """The window that a queue's tokens fall into."""
        size = self.ends[queue] - (self.ends[queue - 1] if queue else 0)
        guess = np.clip((token * (self.windows / size)).astype(np.int64), 0, self.windows - 1)
        while (late := self.served(queue, guess) > token).any():
            guess -= late
        while (early := self.served(queue, guess + 1) <= token).any():
            guess += early
        return guess

    def pieces(self, queue: int, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cut rows that take up `size` tokens from `start` on: row, first token, length, window, offset."""
        first, last = self.window_of(queue, start), self.window_of(queue, start + size - 1)
        count = last - first + 1
        row = np.repeat(np.arange(len(start)), count)
        window = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        begin = np.maximum(self.served(queue, window), start[row])
        end = np.minimum(self.served(queue, window + 1), (start + size)[row])
        offset = self._below(queue - 1, window + 1) - self._below(queue - 1, window) + begin - self.served(queue, window)
        keep = end > begin
        return tuple(x[keep] for x in (row, begin - start[row], end - begin, window, offset))


def _ahead() -> Column:
    """Tokens of a source in the partitions before this one."""
    return F.sum("n").over(Window.partitionBy("source").orderBy("part")) - F.col("n")


def interleaved(tokens: DataFrame, parts: DataFrame, size: int) -> DataFrame:
    """Where rows of the sources in `parts` stand in one queue of `size` tokens: `part`, `source`, `before`, `n`, `at`.

    Rows are ordered by their relative place in their source, so each stretch of
    the queue holds the sources in proportion, as far as whole rows allow. A phase
    for each source spreads those that have only a few rows.
    """
    bins = -(-size // BIN_TOKENS)
    sources = parts.select("part", "source", _ahead().alias("ahead"), F.sum("n").over(Window.partitionBy("source")).alias("whole"))
    phase = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / (1 << 20)
    place = (F.col("ahead") + F.col("before") + phase * F.col("n")) / F.col("whole")
    rows = tokens.select("part", "source", "before", "n").join(sources, ["part", "source"]).withColumn("place", place)
    rows = cut_lineage(rows.select("part", "source", "before", "n", "place", F.least(F.floor(F.col("place") * bins), F.lit(bins - 1)).alias("bin")))
    sums = sorted(map(tuple, rows.groupBy("bin").agg(F.sum("n")).collect()))
    first = accumulate((n for _, n in sums), initial=0)
    offsets = tokens.sparkSession.createDataFrame([(b, at) for (b, _), at in zip(sums, first)], "bin long, first long")
    inside = F.sum("n").over(Window.partitionBy("bin").orderBy("place", "source", "part", "before")) - F.col("n")
    return cut_lineage(rows.withColumn("inside", inside).join(F.broadcast(offsets), "bin").select("part", "source", "before", "n", (F.col("first") + F.col("inside")).alias("at")))


def pack(documents: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text: str = "text", source: str = "source", sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """All tokens of all rows, each in one piece of one sequence.

    Returns `id_column`, `start`, `length`, `ids` (little-endian unsigned 32-bit),
    `doc_tokens`, `sequence_id` and `offset`. Sequences fill evenly: together they
    lack fewer tokens than one sequence holds. Rows with equal ids stay apart.
    """
    tokens = cut_lineage(tokenized(documents, tokenizer_file, id_column, text, source, end_id))
    parts = cut_lineage(tokens.groupBy("part", "source").agg(F.sum("n").alias("n")))
    total = parts.agg(F.sum("n")).first()[0] or 1
    large = parts.groupBy("source").agg(F.sum("n").alias("n")).filter(F.col("n") * sequence_tokens >= LEAST_QUOTA * total).orderBy("source").collect()
    queues = documents.sparkSession.createDataFrame([(r["source"], k + 1) for k, r in enumerate(large)], "source string, queue int")
    ends = [total - sum(r["n"] for r in large)]
    for r in large:
        ends.append(ends[-1] + r["n"])
    schedule = Schedule(-(-total // sequence_tokens), ends)

    # A partition's rows stand in their source's queue after those of all partitions before it.
    starts = cut_lineage(parts.join(F.broadcast(queues), "source").select("part", "source", "queue", _ahead().alias("from")))
    starts = F.broadcast(starts) if starts.count() <= BROADCAST_ROWS else starts
    placed = tokens.join(starts, ["part", "source"]).select("id", "queue", (F.col("from") + F.col("before")).alias("at"), "n", "ids")
    if ends[0]:
        places = interleaved(tokens, parts.join(F.broadcast(queues), "source", "left_anti"), ends[0])
        places = F.broadcast(places) if places.count() <= BROADCAST_ROWS else places
        shared = tokens.drop("n").join(places, ["part", "source", "before"])
        placed = placed.unionByName(shared.select("id", F.lit(0).alias("queue"), "at", "n", "ids"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queue, at, size = (batch.column(k).to_numpy() for k in (1, 2, 3))
            for one in np.unique(queue):
                chosen = np.flatnonzero(queue == one)
                row, start, length, window, offset = schedule.pieces(int(one), at[chosen], size[chosen])
                row = chosen[row]
                ids = [np.frombuffer(b, "<u2" if len(b) == 2 * n else "<u4").astype("<u4") for b, n in zip(batch.column(4).take(chosen).to_pylist(), size[chosen])]
                of = np.searchsorted(chosen, row)
                cuts = [ids[r][a : a + n].tobytes() for r, a, n in zip(of, start, length)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(start), pa.array(length), pa.array(cuts, pa.binary()), pa.array(size[row]), pa.array(window), pa.array(offset)], names=[id_column, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    kind = placed.schema["id"].dataType.simpleString()
    return placed.mapInArrow(cut, f"`{id_column}` {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its token ids."""
    pieces = pack(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
