"""Lines that many documents share, dropped by means of per-document bitmaps.

Line hashes are dealt out by range, together with the document, so that a line
found in a third of all documents still spreads over many tasks. Within a task
they come sorted by hash, document and position, and only the first occurrence
in each document goes on to be counted. What comes back to the documents is not
text but bitmaps: 64 lines to a word, and only words that lose a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources import cut_lineage

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_DOCUMENTS = 10


def text_lines(text: Column) -> Column:
    """The text's lines, between line feeds; one empty line for null and empty texts."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What counts when lines are compared: no blanks at the ends, and A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def _identity(documents: DataFrame, id_column: str, text: str) -> DataFrame:
    """Tells rows apart by id and text, so that repeated ids with other texts do no harm."""
    return documents.select(F.col(id_column).alias("id"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("version"), F.col(text).alias("text"))


def keep_bitmaps(documents: DataFrame, id_column: str = "doc_id", text: str = "text", min_documents: int = MIN_DOCUMENTS, min_length: int = 1, keep_first: bool = False) -> DataFrame:
    """Which lines stay, for each document that loses any: `id`, `version`, `keep`.

    A line goes when its key has `min_length` code points and occurs in
    `min_documents` documents; with `keep_first` its first occurrence stays, by id
    and position. `keep` maps a line's number over 64 to a bit for each of the 64
    lines; words that are absent keep all. Rows equal in id and text are one document.
    """
    rows = _identity(documents, id_column, text)
    keys = F.transform(text_lines(F.col("text")), lambda line: F.when(F.length(line_key(line)) >= min_length, F.xxhash64(line_key(line))))
    found = rows.select("id", "version", F.posexplode(keys).alias("line", "hash")).filter("hash is not null")
    found = cut_lineage(found.repartitionByRange("hash", "id", "version").sortWithinPartitions("hash", "id", "version", "line"))
    first = F.row_number().over(Window.partitionBy("hash", "id", "version").orderBy("line")) == 1
    place = F.struct("id", "version", "line")
    common = (
        found.withColumn("first", first).filter("first")
        .groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("kept"))
        .filter(F.col("n") >= min_documents)
    )
    lost = found.join(common, "hash")
    if keep_first:
        lost = lost.filter(~place.eqNullSafe(F.col("kept")))
    words = lost.groupBy("id", "version", F.shiftright("line", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, line & 63)")).alias("lost"))
    return words.groupBy("id", "version").agg(F.map_from_entries(F.collect_list(F.struct("word", F.bitwise_not("lost")))).alias("keep"))


def kept_lines(documents: DataFrame, bitmaps: DataFrame, id_column: str = "doc_id", text: str = "text", counts: bool = True) -> DataFrame:
    """All columns of `documents`, their texts without the lines that go, and with `counts` also `lines_before`, `lines_kept`."""
    own = F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("own")
    rows = documents.select(own, F.col(id_column).alias("id"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("version"))
    marks = bitmaps.withColumnsRenamed({"id": "marked", "version": "marked_version"})
    joined = rows.join(marks, F.col("id").eqNullSafe(F.col("marked")) & (F.col("version") == F.col("marked_version")), "left")
    lines = text_lines(F.col("own")[text])
    bits = lambda at: F.coalesce(F.try_element_at("keep", F.shiftright(at, 6)), F.lit(-1))
    kept = F.when(F.col("keep").isNull(), lines).otherwise(F.filter(lines, lambda _, at: F.getbit(bits(at), at.bitwiseAND(F.lit(63))) == 1))
    out = joined.select("own", F.size(lines).cast("long").alias("lines_before"), kept.alias("kept"))
    text_ = F.when(F.col("own")[text].isNull(), F.lit(None)).otherwise(F.array_join("kept", "\n")).alias(text)
    added = ["lines_before", F.size("kept").cast("long").alias("lines_kept")] if counts else []
    return out.select(*(text_ if c == text else F.col("own")[c].alias(c) for c in documents.columns), *added)


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's lines before, lines dropped, and a digest of what is left."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    left = kept_lines(documents, keep_bitmaps(documents))
    return left.select("doc_id", F.col("lines_before").alias("n_lines"), (F.col("lines_before") - F.col("lines_kept")).alias("n_dropped"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
