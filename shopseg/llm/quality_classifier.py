"""A factorisation machine that scores how good a text is.

Features are hashed words and binned statistics of the text's form and length.
The machine adds a weight for each feature and an interaction, of low rank, for
each pair of features; all pairs together cost one pass over the features,
because the sum over pairs of <v_i, v_j> x_i x_j equals half of
|sum v_i x_i|^2 - sum |v_i x_i|^2.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .counts import row_counts, shares
from .text import Texts, text_runs, words

WORD_BITS = 14
BINS = 16
RANK = 8
#: The model is fitted on at most so many labelled rows, those with the smallest hash of their id.
SAMPLE_ROWS = 20_000

#: A statistic's upper end; values are binned by their square root up to it.
_SCALES = {"symbol_share": 0.5, "upper_share": 1.0, "digit_share": 0.5, "mark_share": 0.5, "dup_line_share": 1.0, "repeat_share": 1.0, "word_length": 24.0, "log_words": 12.0}
N_FEATURES = (1 << WORD_BITS) + BINS * len(_SCALES)


@dataclass
class Features:
    """Rows of sparse features: row r has `index[offsets[r]:offsets[r + 1]]`, with values beside them."""

    index: np.ndarray
    value: np.ndarray
    offsets: np.ndarray


def features(texts: Texts) -> Features:
    """Distinct hashed words, their squared values summing to 1, and one bin for each statistic."""
    counts = row_counts(texts)
    stats = shares(counts) | {"log_words": np.log1p(counts["n_words"])}
    found = words(texts, lower=True)
    keys = np.unique((found.row.astype(np.int64) << WORD_BITS) | (found.hash >> np.uint64(64 - WORD_BITS)).astype(np.int64))
    row, index = keys >> WORD_BITS, keys & ((1 << WORD_BITS) - 1)
    distinct = np.bincount(row, minlength=texts.n)
    value = 1 / np.sqrt(np.maximum(distinct, 1))[row]
    for k, (name, scale) in enumerate(_SCALES.items()):
        place = np.minimum((np.sqrt(np.clip(stats[name] / scale, 0, 1)) * BINS).astype(np.int64), BINS - 1)
        index = np.append(index, (1 << WORD_BITS) + k * BINS + place)
        row, value = np.append(row, np.arange(texts.n)), np.append(value, np.ones(texts.n))
    order = np.argsort(row, kind="stable")
    return Features(index[order].astype(np.int32), value[order].astype(np.float32), np.append(0, np.cumsum(distinct + len(_SCALES))))


@dataclass
class FactorisationMachine:
    bias: float
    weight: np.ndarray
    factors: np.ndarray

    def parts(self, x: Features) -> tuple[np.ndarray, np.ndarray]:
        """Each row's raw score, and its sum of weighted factors."""
        scaled = self.factors[x.index] * x.value[:, None]
        total = np.add.reduceat(scaled, x.offsets[:-1])
        squares = np.add.reduceat((scaled**2).sum(1), x.offsets[:-1])
        linear = np.add.reduceat(self.weight[x.index] * x.value, x.offsets[:-1])
        return self.bias + linear + 0.5 * ((total**2).sum(1) - squares), total

    def score(self, x: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.parts(x)[0], -30, 30)))


def fit(x: Features, label: np.ndarray, epochs: int = 8, rate: float = 0.05, shrink: float = 1e-5, batch: int = 256) -> FactorisationMachine:
    """Logistic loss, minimised by AdaGrad over shuffled small batches.

    Without rows of both labels every score is the share of label 1 (0.5 with no row).
    """
    share = (label.sum() + 0.5) / (len(label) + 1)
    rng = np.random.default_rng(7)
    model = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(N_FEATURES, np.float32), np.zeros((N_FEATURES, RANK), np.float32))
    if len(set(label.tolist())) < 2:
        return model
    model.factors = rng.normal(0, 0.02, (N_FEATURES, RANK)).astype(np.float32)
    past_w, past_v, past_b = np.full(N_FEATURES, 1e-4, np.float32), np.full((N_FEATURES, RANK), 1e-4, np.float32), 1e-4
    for _ in range(epochs):
        order = rng.permutation(len(label))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            size = (x.offsets[1:] - x.offsets[:-1])[chosen]
            offsets = np.append(0, np.cumsum(size))
            inside = np.repeat(x.offsets[chosen] - offsets[:-1], size) + np.arange(offsets[-1])
            part = Features(x.index[inside], x.value[inside], offsets)
            raw, total = model.parts(part)
            error = ((1 / (1 + np.exp(-np.clip(raw, -30, 30))) - label[chosen]) / len(chosen)).astype(np.float32)
            pull = np.repeat(error, size) * part.value
            used, where = np.unique(part.index, return_inverse=True)
            grad_w = np.bincount(where, pull, len(used)) + shrink * model.weight[used]
            each = pull[:, None] * (np.repeat(total, size, axis=0) - model.factors[part.index] * part.value[:, None])
            grad_v = np.stack([np.bincount(where, each[:, k], len(used)) for k in range(RANK)], 1) + shrink * model.factors[used]
            past_w[used] += grad_w**2
            past_v[used] += grad_v**2
            past_b += float(error.sum()) ** 2
            model.weight[used] -= (rate * grad_w / np.sqrt(past_w[used])).astype(np.float32)
            model.factors[used] -= (rate * grad_v / np.sqrt(past_v[used])).astype(np.float32)
            model.bias -= rate * float(error.sum()) / past_b**0.5
    return model


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_runs(batch.column(1)):
            x = features(texts)
            cut = lambda values: [values[a:b].tobytes() for a, b in zip(x.offsets[:-1], x.offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, texts.n), pa.array(cut(x.index), pa.binary()), pa.array(cut(x.value), pa.binary())], names=["label", "index", "value"])


def train(documents: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Fit on at most `sample_rows` labelled rows. Null labels don't count; null texts are empty."""
    known = labelled.select(id_column, F.col(label).cast("int").alias("label")).filter("label in (0, 1)")
    sample = known.orderBy(F.xxhash64(id_column), id_column).limit(sample_rows)
    rows = documents.select(id_column, F.col(text).alias("text")).join(F.broadcast(sample), id_column).select("label", "text")
    got = rows.mapInArrow(_encoded, "label int, index binary, value binary").toArrow().to_pydict()
    index = [np.frombuffer(b, np.int32) for b in got["index"]]
    value = [np.frombuffer(b, np.float32) for b in got["value"]]
    label_, order = np.array(got["label"], np.float32), sorted(range(len(index)), key=lambda i: (got["index"][i], got["label"][i]))
    x = Features(
        np.concatenate([index[i] for i in order]) if order else np.zeros(0, np.int32),
        np.concatenate([value[i] for i in order]) if order else np.zeros(0, np.float32),
        np.append(0, np.cumsum([len(index[i]) for i in order])).astype(np.int64),
    )
    return fit(x, label_[order])


def score(documents: DataFrame, model: FactorisationMachine, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """`id_column` and `score`, from 0 (bad) to 1 (good), of every whole text; null texts are empty."""
    rows = documents.select(id_column, F.col(text).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_runs(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, texts.n), pa.array(shared.value.score(features(texts)).astype(np.float64))], names=[id_column, "score"])

    return rows.mapInArrow(scored, f"`{id_column}` {rows.schema[id_column].dataType.simpleString()}, score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; one in five, by a hash of its id, is held out from learning."""
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(documents, labels.filter(~held_out))
    return score(documents, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
