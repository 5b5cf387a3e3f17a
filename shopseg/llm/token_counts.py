"""Token totals by source, language and tokenizer, kept current by changes.

A ledger is a Parquet folder to which each batch of changes adds one small file
of signed sums. Totals are sums over the ledger, so a batch costs no more than
its own rows. A batch that is committed again, after a failure or by mistake,
counts once: readers take one attempt for each batch. Nothing is overwritten
or deleted.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import checkpoint_dir
from .tokenize import encoder

GROUP = ["source", "lang", "tokenizer"]
SUMS = ["n_documents", "n_tokens"]
TOKENIZER = "byte_bpe_50k"


def inserts(documents: DataFrame) -> DataFrame:
    """Changes that add documents: `sign`, `source`, `lang`, `text`."""
    return documents.select(F.lit(1).alias("sign"), "source", "lang", "text")


def deletes(documents: DataFrame) -> DataFrame:
    """Changes that take documents away, given as they were when added."""
    return documents.select(F.lit(-1).alias("sign"), "source", "lang", "text")


def revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Changes that replace documents: the old rows leave and the new ones come."""
    return deletes(old).unionByName(inserts(new))


def signed_sums(changes: DataFrame, tokenizer: str = TOKENIZER, folder: str | None = None) -> DataFrame:
    """Sums of `sign` and of `sign` times the tokens of each whole text, by `GROUP`.

    `folder` holds `tokenizer`.json, and is TOKENIZER_DIR unless given. Null texts
    have no tokens; null sources and languages form groups of their own.
    """
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{tokenizer}.json")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        for batch in batches:
            lengths = [len(encode(text.as_py() or "")) // 4 for text in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(lengths, pa.int64())], names=["sign", "source", "lang", "n_tokens"])

    rows = changes.select(F.col("sign").cast("int"), "source", "lang", "text")
    counted = rows.mapInArrow(count, "sign int, source string, lang string, n_tokens long")
    return (
        counted.groupBy("source", "lang")
        .agg(F.sum("sign").alias("n_documents"), F.sum(F.col("sign") * F.col("n_tokens")).alias("n_tokens"))
        .select("source", "lang", F.lit(tokenizer).alias("tokenizer"), *SUMS)
    )


def commit(sums: DataFrame, ledger: str, batch: str) -> None:
    """Add the sums of `batch` to the ledger, in a single file that appears whole or not at all."""
    marked = sums.select(F.lit(batch).alias("batch"), F.lit(uuid.uuid4().hex).alias("attempt"), *GROUP, *SUMS)
    marked.coalesce(1).write.mode("append").parquet(ledger)


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Current totals by `GROUP`, without groups that have become empty."""
    entries = spark.read.parquet(ledger)
    counted = entries.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    sums = entries.join(counted, ["batch", "attempt"], "left_semi").groupBy(*GROUP).agg(*(F.sum(c).alias(c) for c in SUMS))
    return sums.filter("n_documents <> 0 or n_tokens <> 0")


def corpus_token_totals(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Commit all documents as one batch of inserts, and return the totals.

    Without `ledger` a new one is started in the checkpoint folder.
    """
    ledger = ledger or f"{checkpoint_dir(spark)}/token-ledger-{uuid.uuid4().hex}"
    commit(signed_sums(inserts(spark.read.parquet(f"{folder}/documents.parquet"))), ledger, "documents")
    return totals(spark, ledger)
