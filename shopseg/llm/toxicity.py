"""Toxicity by weak supervision.

Lexicons of suspicious words and word beginnings are gathered from labelled
texts. Together with patterns of form they become voters. A generative model
estimates, from how the voters agree, how often each votes in toxic and in
clean texts and which voters repeat one another, and gives every sampled text
a posterior label. A linear classifier learns those posteriors and scores
all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .counts import row_counts, shares
from .text import Texts, limit_batches, mix, text_runs, words

TERM_BITS = 20
#: Word beginnings of so many bytes are terms beside whole words.
STEMS = (4, 5, 6)
#: Beginnings that a text uses so often or more are terms of their own: one use can be chance.
USES = (2, 3, 5)
#: Lexicons and models are fitted on at most so many labelled rows, those with the smallest hash of their id.
SAMPLE_ROWS = 12_000
LEXICONS = 6

#: Patterns vote when a share is above its mark.
PATTERNS = {"upper_share": 0.5, "symbol_share": 0.1, "mark_share": 0.2, "repeat_share": 0.3, "digit_share": 0.2}

_PART = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])


def terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Row and hashed term of every word, word beginning and repeated beginning; words are runs of letters."""
    found = words(texts, lower=True, filler=_PART)
    length = found.end - found.start
    data = np.append(texts.data, np.zeros(8, np.uint8))
    head = np.zeros(len(length), np.uint64)
    row, term = [found.row], [found.hash]
    for k in range(max(STEMS)):
        letter = data[found.start + k]
        head |= np.where((letter >= 65) & (letter < 91), letter + 32, letter).astype(np.uint64) << np.uint64(8 * k)
        if k + 1 in STEMS:
            enough = length > k
            row.append(found.row[enough])
            term.append(mix(head[enough] + np.uint64((k + 1) << 56)))
    short = lambda hashes: (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64)
    used, times = np.unique((np.concatenate(row[1:]) << TERM_BITS) + short(np.concatenate(term[1:])), return_counts=True)
    for uses in USES:
        often = used[times >= uses]
        row.append(often >> TERM_BITS)
        term.append(mix((often & ((1 << TERM_BITS) - 1)).astype(np.uint64) + np.uint64(uses << 56)))
    return np.concatenate(row), short(np.concatenate(term))


def pattern_votes(texts: Texts) -> np.ndarray:
    """One column for each of `PATTERNS`."""
    of = shares(row_counts(texts))
    return np.stack([of[name] > mark for name, mark in PATTERNS.items()], 1)


def gather_terms(row: np.ndarray, term: np.ndarray, toxic: np.ndarray, least: int = 3, cover: int = 6) -> np.ndarray:
    """Terms that mark toxic texts, chosen greedily until each such text holds `cover` of them.

    A term counts only by the toxic texts that still lack terms, so copies of one
    toxic text don't bring in all its words. Chosen terms occur in `least`
    such texts at least, and twenty times as often in toxic texts as in clean ones.
    """
    n_toxic, n_clean = max(1, toxic.sum()), max(1, (~toxic).sum())
    size = 1 << TERM_BITS
    share = np.bincount(term[toxic[row]], minlength=size) / n_toxic
    usual = (np.bincount(term[~toxic[row]], minlength=size) + 0.5) / n_clean
    marks = share > 20 * usual
    keep = toxic[row] & marks[term]
    row, term = row[keep], term[keep]
    lacking, chosen = np.full(len(toxic), cover), []
    while len(term):
        gain = np.bincount(term, minlength=size)
        best = int(gain.argmax())
        if gain[best] < least:
            break
        chosen.append(best)
        lacking[row[term == best]] -= 1
        keep = (lacking[row] > 0) & (term != best)
        row, term = row[keep], term[keep]
    return np.array(chosen, np.int64)


@dataclass
class LabelModel:
    """How often each voter votes in toxic and in clean texts, and how much its vote counts."""

    prior: float
    toxic: np.ndarray
    clean: np.ndarray
    weight: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        yes, no = np.log(self.toxic / self.clean), np.log((1 - self.toxic) / (1 - self.clean))
        raw = np.log(self.prior / (1 - self.prior)) + np.where(votes, yes, no) @ self.weight
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def fit_label_model(votes: np.ndarray, start: np.ndarray, tolerance: float = 1e-6) -> LabelModel:
    """Expectation maximisation from the posteriors `start`, until they settle.

    Steps shrink by a fixed share each time, so that it ends whatever the votes are.

    What voters still share once the label is known is their correlation; a
    voter's weight is divided by the sum of its correlations, its own included.
    """
    belief, votes = np.clip(start, 0.02, 0.98), votes.astype(np.float64)
    change, step = 1.0, 0.5
    while change > tolerance:
        rate = lambda w: (w @ votes + 0.5) / (w.sum() + 1)
        toxic, clean = rate(belief), rate(1 - belief)
        left = votes - np.outer(belief, toxic) - np.outer(1 - belief, clean)
        spread = left.T @ left / len(votes)
        scale = np.sqrt(np.diag(spread)) + 1e-9
        together = np.clip(spread / np.outer(scale, scale), 0, 1)
        np.fill_diagonal(together, 1)
        model = LabelModel(float(np.clip(belief.mean(), 0.001, 0.999)), toxic, clean, 1 / together.sum(1))
        move = step * (model.posterior(votes > 0) - belief)
        belief, change, step = belief + move, float(np.abs(move).max()), 0.97 * step
    return model


@dataclass
class ToxicityModel:
    """A linear classifier over chosen terms and patterns. `slot` numbers the terms from 1."""

    slot: np.ndarray
    weight: np.ndarray
    bias: float

    def inputs(self, row: np.ndarray, term: np.ndarray, patterns: np.ndarray) -> np.ndarray:
        x = np.zeros((len(patterns), len(self.weight)), np.float32)
        used = self.slot[term] > 0
        x[row[used], self.slot[term[used]] - 1] = 1
        x[:, len(self.weight) - patterns.shape[1] :] = patterns
        return x

    def score(self, texts: Texts) -> np.ndarray:
        raw = self.inputs(*terms(texts), pattern_votes(texts)) @ self.weight + self.bias
        return 1 / (1 + np.exp(-np.clip(raw.astype(np.float64), -30, 30)))


def fit(row: np.ndarray, term: np.ndarray, patterns: np.ndarray, toxic: np.ndarray, steps: int = 400) -> ToxicityModel:
    """Lexicons, voters, label model and classifier. Without toxic texts every score is near 0."""
    chosen = gather_terms(row, term, toxic)
    slot = np.zeros(1 << TERM_BITS, np.int32)
    slot[chosen] = np.arange(1, len(chosen) + 1)
    share = float((toxic.sum() + 0.5) / (len(toxic) + 1))
    model = ToxicityModel(slot, np.zeros(len(chosen) + len(PATTERNS), np.float32), float(np.log(share / (1 - share))))
    if not len(chosen) or toxic.all():
        return model
    x = model.inputs(row, term, patterns)
    lexicons = [x[:, k : len(chosen) : LEXICONS].any(1) for k in range(min(LEXICONS, len(chosen)))]
    votes = np.column_stack([*lexicons, patterns])
    target = fit_label_model(votes, 0.9 * toxic + 0.05).posterior(votes)
    weight, bias = model.weight.astype(np.float64), model.bias
    fast_w, fast_b = np.full(len(weight), 1e-6), 1e-6
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(x @ weight + bias, -30, 30))) - target
        grad_w, grad_b = x.T @ error / len(x) + 1e-5 * weight, error.mean()
        fast_w += grad_w**2
        fast_b += grad_b**2
        weight -= 0.5 * grad_w / np.sqrt(fast_w)
        bias -= 0.5 * grad_b / fast_b**0.5
    return ToxicityModel(slot, weight.astype(np.float32), float(bias))


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_runs(batch.column(2)):
            keys = np.unique(np.stack(terms(texts)) if texts.n and len(texts.data) else np.zeros((2, 0), np.int64), axis=1)
            cut = np.searchsorted(keys[0], np.arange(texts.n + 1))
            found = [keys[1][a:b].astype(np.int32).tobytes() for a, b in zip(cut[:-1], cut[1:])]
            part = batch.slice(texts.first, texts.n)
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(found, pa.binary()), pa.array([v.tobytes() for v in pattern_votes(texts)], pa.binary())], names=["id", "label", "terms", "patterns"])


def train(documents: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on at most `sample_rows` labelled rows. Null labels don't count; null texts are empty."""
    limit_batches(documents.sparkSession)
    known = labelled.select(F.col(id_column).cast("string").alias("id"), F.col(label).cast("int").alias("label")).filter("label in (0, 1)")
    sample = known.orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    rows = documents.select(F.col(id_column).cast("string").alias("id"), F.col(text).alias("text")).join(F.broadcast(sample), "id").select("id", "label", "text")
    got = rows.mapInArrow(_encoded, "id string, label int, terms binary, patterns binary").toArrow().sort_by([("id", "ascending"), ("terms", "ascending")]).to_pydict()
    found = [np.frombuffer(b, np.int32) for b in got["terms"]]
    patterns = np.array([np.frombuffer(b, bool) for b in got["patterns"]]).reshape(-1, len(PATTERNS))
    row = np.repeat(np.arange(len(found)), [len(f) for f in found])
    return fit(row, np.concatenate(found).astype(np.int64) if found else np.zeros(0, np.int64), patterns, np.array(got["label"], np.int64) == 1)


def score(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """`id_column` and `score`, from 0 (clean) to 1 (toxic), of every whole text; null texts are empty."""
    limit_batches(documents.sparkSession)
    rows = documents.select(id_column, F.col(text).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_runs(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, texts.n), pa.array(shared.value.score(texts))], names=[id_column, "score"])

    return rows.mapInArrow(scored, f"`{id_column}` {rows.schema[id_column].dataType.simpleString()}, score double")


def keep_clean(documents: DataFrame, model: ToxicityModel, limit: float, text: str = "text") -> DataFrame:
    """The rows whose text scores less than `limit`, with all their columns."""
    limit_batches(documents.sparkSession)
    shared, at = documents.sparkSession.sparkContext.broadcast(model), documents.columns.index(text)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = [shared.value.score(texts) < limit for texts in text_runs(batch.column(at))]
            if clean:
                yield batch.filter(pa.array(np.concatenate(clean)))

    return documents.mapInArrow(kept, documents.schema)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; one in three, by a hash of its id, is held out from learning."""
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train(documents, labels.filter(~held_out))
    return score(documents, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
