"""Token ids of whole documents in flat binary files that can be memory-mapped.

A folder holds, for each run of consecutive documents, three files:

- `*.tokens`: all token ids, unsigned, of 2 bytes where the vocabulary allows it, else 4
- `*.ends`: for each document, the number of ids up to its end, as 64-bit integers
- `*.documents`: the ids of the documents, as 64-bit integers

All numbers are little-endian. The table `manifest` lists the runs in order. Prefix
sums over it give each run its base: how many documents and ids come before it. A
training job finds any token by its position without reading anything else.

Tasks write under names of their own, and only the manifest says which files
count, so a task that runs twice does no harm.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources import checkpoint_dir, cut_lineage
from .text import limit_batches
from .tokenize import lower_case_encoder

READ_BYTES = 4 << 20

_RUN = "name string, run long, width long, n_nulls long, n_documents long, n_tokens long"


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text: str = "text") -> None:
    """Encode each whole text, add `end_id`, and write the ids to a new `folder` in ascending order of `id_column`.

    `tokenizer` is the path of a file that every executor can read, for a lower-case
    BPE whose words end in a mark. `folder` is a path or address shared by the cluster.
    Null and empty texts consist of `end_id` alone. Documents without an id come
    first; those that share one lie next to each other, in an order of their texts.
    """
    spark = documents.sparkSession
    limit_batches(spark)
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, files = lower_case_encoder(tokenizer), None
        store, _ = fs.FileSystem.from_uri(folder)
        dtype = "<u2" if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        last, name = np.array([end_id], "<u4").tobytes(), uuid.uuid4().hex
        nulls = documents = tokens = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            files = files or [store.open_output_stream(f"{root}/{name}.{kind}") for kind in ("tokens", "ends", "documents")]
            ids = batch.column(0)
            ends = np.zeros(len(ids), "<i8")
            for k, value in enumerate(batch.column(1)):
                encoded = np.frombuffer(encoder.encode(value.as_py() or "") + last, "<u4")
                files[0].write(encoded.astype(dtype).tobytes())
                tokens += len(encoded)
                ends[k] = tokens
            files[1].write(ends.tobytes())
            files[2].write(ids.fill_null(0).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
            nulls, documents = nulls + ids.null_count, documents + len(ids)
        if files:
            for file in files:
                file.close()
            counts = {"run": TaskContext.get().partitionId(), "width": np.dtype(dtype).itemsize, "n_nulls": nulls, "n_documents": documents, "n_tokens": tokens}
            yield pa.RecordBatch.from_pydict({"name": [name]} | {key: [value] for key, value in counts.items()})

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    order = ["id", F.xxhash64("text")]
    runs = cut_lineage(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, _RUN))
    # One row for each file, so that a single task can sum them.
    before = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    base = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    runs.select("*", base("n_documents").alias("first_document"), base("n_tokens").alias("first_token")).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """`doc_id`, `start` (ids of all documents before it) and `ids` (little-endian unsigned 32-bit) of each document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        local = isinstance(store, fs.LocalFileSystem)
        for run in (row for batch in batches for row in batch.to_pylist()):
            tokens, ends, documents = (
                pa.memory_map(path) if local else store.open_input_file(path) for path in (f"{root}/{run['name']}.{kind}" for kind in ("tokens", "ends", "documents"))
            )
            end = np.frombuffer(ends.read(), "<i8")
            start = np.append(0, end[:-1])
            first = 0
            while first < len(end):
                most = start[first] + READ_BYTES // run["width"]
                last = max(int(np.searchsorted(end, most, side="right")), first + 1)
                size = int(end[last - 1] - start[first])
                ids = np.frombuffer(tokens.read_at(size * run["width"], int(start[first]) * run["width"]), f"<u{run['width']}").astype("<u4")
                keys = np.frombuffer(documents.read_at(8 * (last - first), 8 * first), "<i8")
                cuts = pa.py_buffer((4 * np.append(0, end[first:last] - start[first])).astype("<i4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, mask=np.arange(first, last) < run["n_nulls"]), pa.array(start[first:last] + run["first_token"]), pa.Array.from_buffers(pa.binary(), last - first, [None, cuts, pa.py_buffer(ids.tobytes())])],
                    names=["doc_id", "start", "ids"],
                )
                first = last

    runs = spark.read.parquet(f"{folder}/manifest")
    return runs.repartition(max(runs.count(), 1)).mapInArrow(read, "doc_id long, start long, ids binary")


def token_file_report(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files, and describe each as it is read back from them.

    The files go to a new folder under the checkpoint folder. `tokenizers` is the
    folder of the tokenizer file, TOKENIZER_DIR unless given.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    target = f"{checkpoint_dir(spark).rstrip('/')}/tokens-{uuid.uuid4().hex}"
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), target, path, end_id=2)
    return read_token_files(spark, target).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
