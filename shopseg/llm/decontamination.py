"""Benchmark items inside documents, also with other numbers, names and units.

Texts become templates: numbers, names and units turn into typed placeholders,
marks go and capitals fall. Windows of template words of documents and items are
joined by hash. A document holds an item when the shared windows cover enough of
the item's words, and when its slots are filled consistently: each value of
the item stands for one value of the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import cut_lineage

WINDOW_WORDS = 5
LEAST_COVER = 0.8
LEAST_CONSISTENT = 0.8
#: Beyond so many rows, a side is joined by shuffling, not broadcast.
BROADCAST_ROWS = 500_000

UNITS = "mm cm m km g kg mg t l ml s sec min h hr hrs hours minutes seconds days weeks months years miles feet inches pounds ounces dollars euros cents percent mph kmh".split()

SLOTS = ("0", "0n", "0u")

_BLANKS = " \t\n\x0b\x0c\r"
_MARKS = r"[^\s\p{L}\p{N}]+"
_NAME = r" (?<=[\p{Ll}\p{N},;] )\p{Lu}\S*"
_NUMBER = rf"(^|\s)\p{{N}}+(?:{'|'.join(UNITS)})?(?=\s|$)"
_UNIT = rf" (?<=\b0 )(?:{'|'.join(UNITS)})(?=\s|$)"


def _words(text: Column) -> Column:
    return F.split(F.btrim(text, F.lit(_BLANKS)), r"\s+")


def plain_words(text: Column) -> Column:
    """Words between white space, without marks."""
    return _words(F.regexp_replace(F.coalesce(text, F.lit("")), _MARKS, ""))


def template_words(text: Column) -> Column:
    """As many words as `plain_words`: `0` for numbers, `0n` for names, `0u` for units, the rest in lower case.

    A name is a capitalised word inside a sentence; a unit follows a number.
    """
    typed = F.regexp_replace(F.coalesce(text, F.lit("")), _NAME, " 0n")
    typed = F.lower(F.regexp_replace(typed, _MARKS, ""))
    return _words(F.regexp_replace(F.regexp_replace(typed, _NUMBER, "$10"), _UNIT, " 0u"))


def template_windows(texts: DataFrame, at: str) -> DataFrame:
    """The columns of `texts` other than `text`, `size` in words, and a row for each run of `WINDOW_WORDS` words.

    `at` names the column for the run's first word, from 0. Shorter texts have no rows.
    """
    kept = [F.col(c) for c in texts.columns if c != "text"]
    # A column of its own, so that no window computes the words anew.
    words = texts.select(*kept, F.transform(template_words(F.col("text")), lambda word: F.xxhash64(word)).alias("words"))
    starts = F.when(F.size("words") >= WINDOW_WORDS, F.sequence(F.lit(1), F.size("words") - WINDOW_WORDS + 1))
    runs = F.transform(starts, lambda start: F.xxhash64(F.slice("words", start, WINDOW_WORDS)))
    return words.select(*kept, F.size("words").alias("size"), F.posexplode(runs).alias(at, "hash"))


def _small(table: DataFrame) -> DataFrame:
    """A checkpointed table, marked for broadcasting if it is small enough."""
    table = cut_lineage(table)
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _covered(starts: Column) -> Column:
    """How many words the windows that begin at `starts`, in rising order, cover together."""
    gaps = F.zip_with(F.slice(starts, 2, F.size(starts)), F.slice(starts, 1, F.size(starts) - 1), lambda b, a: F.least(b - a, F.lit(WINDOW_WORDS)))
    return F.aggregate(gaps, F.lit(WINDOW_WORDS), lambda total, gap: total + gap)


def contaminated(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text", item_column: str = "item_id", item_text: str = "text", least_cover: float = LEAST_COVER, least_consistent: float = LEAST_CONSISTENT) -> DataFrame:
    """One row for each document and item that it holds: `id_column`, `item_column`, `cover`, `consistent`.

    `cover` is the share of the item's words in shared windows; `consistent` the
    share of its slots there whose value agrees with the usual one, 1 without slots.
    A window can occur at many places, so slots are read along alignments, which
    are places at one distance from the item's: along each that covers enough alone,
    and along all together, where a window follows the alignment that shares most.
    The most consistent reading counts.
    Items under `WINDOW_WORDS` words are never found. Null texts are empty; rows
    with a null id are left out, and rows with equal ids are judged as one.
    """
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text).alias("item_text"))
    marks = _small(template_windows(items.withColumnRenamed("item_text", "text"), "item_at"))
    # `copy` tells apart the texts of rows with equal ids.
    texts = documents.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("copy"), F.col(text).alias("text")).filter("id is not null")

    shared = template_windows(texts, "at").drop("size").join(marks, "hash")
    lines = shared.groupBy("id", "item", "size", "copy", (F.col("at") - F.col("item_at")).alias("shift"))
    lines = cut_lineage(lines.agg(F.array_sort(F.collect_set("item_at")).alias("starts")))
    line = F.struct(F.size("starts").alias("n"), (-F.col("shift")).alias("back"), "copy")
    best = lines.select("id", "item", "size", line.alias("line"), F.explode("starts").alias("item_at")).groupBy("id", "item", "size", "item_at").agg(F.max("line").alias("line"))
    held = best.groupBy("id", "item", "size").agg(F.array_sort(F.collect_list("item_at")).alias("starts"))
    held = _small(held.select("id", "item", (_covered(F.col("starts")) / F.col("size")).alias("cover")).filter(F.col("cover") >= least_cover))

    place = lambda item_at, shift: F.struct(item_at.alias("item_at"), (item_at + shift).alias("at"))
    alone = lines.filter(_covered(F.col("starts")) / F.col("size") >= least_cover).join(held, ["id", "item"])
    alone = alone.select("id", "item", "cover", "copy", F.struct("copy", "shift").alias("line"), F.transform("starts", lambda at: place(at, F.col("shift"))).alias("places"))
    together = best.join(held, ["id", "item"]).groupBy("id", "item", "cover", F.col("line.copy").alias("copy")).agg(F.collect_list(place(F.col("item_at"), -F.col("line.back"))).alias("places"))
    together = together.withColumn("line", F.lit(None).cast(alone.schema["line"].dataType))
    readings = _small(alone.unionByName(together).groupBy("id", "item", "cover", "copy").agg(F.collect_list(F.struct("line", "places")).alias("readings")))

    # Only documents that hold an item are read again, for what fills its slots.
    both = texts.join(readings, ["id", "copy"]).join(items, "item")
    both = cut_lineage(both.select("id", "item", "cover", "readings", plain_words(F.col("text")).alias("words"), plain_words(F.col("item_text")).alias("item_words"), template_words(F.col("item_text")).alias("template")))
    each = lambda places: F.transform(places, lambda p: F.transform(F.sequence(F.lit(0), F.lit(WINDOW_WORDS - 1)), lambda k: F.struct(
        F.get("template", p["item_at"] + k).alias("kind"), F.lower(F.get("item_words", p["item_at"] + k)).alias("item_value"), F.lower(F.get("words", p["at"] + k)).alias("value"))))
    slots = F.transform("readings", lambda r: F.struct(r["line"].alias("line"), F.filter(F.flatten(each(r["places"])), lambda slot: slot["kind"].isin(*SLOTS)).alias("slots")))
    filled = both.select("id", "item", "cover", F.explode(slots).alias("reading")).select("id", "item", "cover", "reading.line", F.explode_outer("reading.slots").alias("slot"))
    pairs = filled.groupBy("id", "item", "cover", "line", "slot.item_value", "slot.value").agg(F.count("slot").alias("n"))
    usual = pairs.groupBy("id", "item", "cover", "line", "item_value").agg(F.max("n").alias("usual"), F.sum("n").alias("n"))
    judged = usual.groupBy("id", "item", "cover", "line").agg(F.when(F.sum("n") > 0, F.sum("usual") / F.sum("n")).otherwise(1.0).alias("consistent"))
    judged = judged.groupBy("id", "item", "cover").agg(F.max("consistent").alias("consistent"))
    return judged.filter(F.col("consistent") >= least_consistent).select(F.col("id").alias(id_column), F.col("item").alias(item_column), "cover", "consistent")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
