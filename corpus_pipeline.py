"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it has written. `run` keeps the stages'
tables in a new folder under the session's checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.llm import decontamination, line_dedup, packing, shingle_join, toxicity
from shopseg.sources import checkpoint_dir, stored

#: Documents that score this much or more are rejected as toxic.
TOXIC_SCORE = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier, fitted on the labelled ones, doesn't find toxic."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.keep_clean(docs, model, TOXIC_SCORE)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share."""
    kept = line_dedup.kept_lines(docs, line_dedup.keep_bitmaps(docs), counts=False)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies, that with the smallest id; null ids come last.

    Rows count one by one, also those that share an id or have none.
    """
    # Written before use, so that tasks that run again see the same numbers.
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("own")))
    groups = shingle_join.similar_documents(rows.select("row", "own.text"), id_column="row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = rows.select("row", "own.doc_id").join(groups, "row").groupBy("component_id").agg(F.min_by("row", order).alias("row"))
    return rows.join(first, "row", "left_semi").select("own.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, judged by their texts, so that rows without an id count too."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    leaks = decontamination.contaminated(docs.select(digest.alias("digest"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_column="digest")
    return docs.select(digest.alias("digest"), F.struct("*").alias("own")).join(leaks.select("digest").distinct(), "digest", "left_anti").select("own.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents, with their token ids and their places in training sequences."""
    return packing.pack(docs, packing.tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`; returns the packed pieces."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
