"""Quality rules whose cutoffs carry a guarantee.

Each rule rejects texts whose share of something (symbols, capitals, repeated
words ...) is above a cutoff. A text goes when any rule rejects it, so cutoffs are
chosen together, for each stratum, on labelled rows: a set of cutoffs is allowed
only when the exact binomial (Clopper-Pearson) upper bound of the share of good
texts that any of them rejects is within `max_false_rejection`, at a confidence
corrected for every possible set and every stratum. From no cutoff on, the step
that rejects the most further bad texts for each good one is taken, the mildest in
a tie, as long as the set stays allowed. Rules that no step reaches are off there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import cut_lineage
from .counts import COUNTS, row_counts, shares
from .text import text_runs

#: Cutoffs tried for each rule, from strict to mild.
CUTOFFS = {
    "symbol_share": (0.01, 0.02, 0.05, 0.1, 0.2, 0.3),
    "upper_share": (0.1, 0.2, 0.3, 0.5, 0.7, 0.9),
    "digit_share": (0.05, 0.1, 0.2, 0.3, 0.5, 0.7),
    "mark_share": (0.1, 0.15, 0.2, 0.3, 0.4, 0.5),
    "dup_line_share": (0.1, 0.2, 0.3, 0.4, 0.5, 0.7),
    "repeat_share": (0.05, 0.1, 0.2, 0.3, 0.4, 0.5),
    "word_length": (7.0, 8.0, 10.0, 12.0, 15.0, 20.0),
}

MAX_FALSE_REJECTION = 0.05
CONFIDENCE = 0.95
#: Beyond so many strata their cutoffs are joined by shuffling, not broadcast.
BROADCAST_STRATA = 10_000

_MEASURED = ", ".join([f"{c} long" for c in COUNTS] + [f"{c} double" for c in CUTOFFS])


def measure(documents: DataFrame, id_column: str = "doc_id", text: str = "text", stratum: str = "lang") -> DataFrame:
    """Counts and shares of each whole text: `id_column`, `stratum`, then one column each.

    Null texts count as empty and null strata as ''. Other columns are left out.
    """
    rows = documents.select(F.col(id_column), F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), F.col(text).alias("text"))
    kind = rows.schema[id_column].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_runs(batch.column(2)):
                counts = row_counts(texts)
                values = counts | shares(counts)
                keys = batch.slice(texts.first, texts.n)
                yield pa.RecordBatch.from_arrays(
                    [keys.column(0), keys.column(1), *(pa.array(values[c]) for c in (*COUNTS, *CUTOFFS))],
                    names=[id_column, "stratum", *COUNTS, *CUTOFFS],
                )

    return rows.mapInArrow(count, f"`{id_column}` {kind}, stratum string, {_MEASURED}")


def rejection_is_bounded(rejected: int, good: int, limit: float, risk: float) -> bool:
    """Whether the exact upper confidence bound of a rate, `rejected` of `good`, is at most `limit`.

    That is so exactly when seeing so few rejections at a true rate of `limit`
    has a probability of at most `risk`.
    """
    if good == 0:
        return False
    log = lambda k: math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1) + k * math.log(limit) + (good - k) * math.log1p(-limit)
    return math.fsum(math.exp(log(k)) for k in range(rejected + 1)) <= risk


def fit_cutoffs(measured: DataFrame, labelled: DataFrame, id_column: str = "doc_id", label: str = "quality", max_false_rejection: float = MAX_FALSE_REJECTION, confidence: float = CONFIDENCE) -> DataFrame:
    """One row for each stratum with a cutoff per rule; infinity where a rule is off.

    `labelled` has `id_column` and `label`, 1 for good and 0 for bad; null labels don't count.
    """
    # How many of each rule's cutoffs, from the strictest on, a text exceeds.
    levels = [sum((F.col(rule) > cutoff).cast("int") for cutoff in cutoffs).alias(rule) for rule, cutoffs in CUTOFFS.items()]
    known = labelled.select(id_column, F.col(label).cast("int").alias("label")).filter("label in (0, 1)")
    table = cut_lineage(measured.join(known, id_column).select("stratum", "label", *levels).groupBy("stratum", "label", *CUTOFFS).agg(F.count(F.lit(1)).alias("n")))
    tried = math.prod(len(cutoffs) + 1 for cutoffs in CUTOFFS.values()) * max(1, table.select("stratum").distinct().count())
    risk = (1 - confidence) / tried

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        level, n, good = rows[list(CUTOFFS)].to_numpy(), rows["n"].to_numpy(), rows["label"].to_numpy() == 1
        rejected, all_good = np.zeros(len(rows), bool), int(n[good].sum())
        chosen = dict.fromkeys(CUTOFFS, math.inf)
        while True:
            best, step = (0.0, 0), None
            for k, (rule, cutoffs) in enumerate(CUTOFFS.items()):
                for mildness, cutoff in enumerate(cutoffs):
                    new = (level[:, k] > mildness) & ~rejected
                    caught, lost = int(n[new & ~good].sum()), int(n[new & good].sum())
                    worth = (caught / (lost + 1), mildness)
                    if caught and worth > best and rejection_is_bounded(int(n[rejected & good].sum()) + lost, all_good, max_false_rejection, risk):
                        best, step = worth, (rule, cutoff, new)
            if step is None:
                return pd.DataFrame([{"stratum": rows["stratum"].iloc[0]} | chosen])
            chosen[step[0]] = step[1]
            rejected |= step[2]

    return table.groupBy("stratum").applyInPandas(choose, "stratum string, " + ", ".join(f"{c} double" for c in CUTOFFS))


def apply_cutoffs(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add `rules_failed`, the names of the rules that reject each row. Strata without cutoffs reject nothing."""
    limits = cut_lineage(cutoffs.select("stratum", *(F.col(c).alias(f"max_{c}") for c in CUTOFFS)))
    limits = F.broadcast(limits) if limits.count() <= BROADCAST_STRATA else limits
    failed = F.array_compact(F.array(*(F.when(F.col(c) > F.col(f"max_{c}"), F.lit(c)) for c in CUTOFFS)))
    return measured.join(limits, "stratum", "left").withColumn("rules_failed", failed).drop(*(f"max_{c}" for c in CUTOFFS))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts, whether it fails the fixed base rules, and whether it is kept."""
    measured = cut_lineage(measure(spark.read.parquet(f"{folder}/documents.parquet")))
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = apply_cutoffs(measured, fit_cutoffs(measured, labels))
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (~base & (F.size("rules_failed") == 0)).alias("kept"), "rules_failed",
    )
