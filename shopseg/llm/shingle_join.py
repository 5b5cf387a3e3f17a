"""Documents linked by the Jaccard similarity of their word n-grams, without listing all pairs.

Documents with equal sets fall together first. Each remaining set is put in one
global order, rare n-grams first, and indexed by a short prefix: similar sets
must share an n-gram there. Candidates pass a length filter, a positional filter
and a suffix filter (counts of n-grams in equal slices of the hash range bound the
overlap), and are then verified on the whole sets, once.

A group of thousands of near copies has millions of links, but components need
only enough of them. So each document is first verified against one leader with
which it shares the most prefix n-grams. Then only pairs that share a prefix n-gram
and are not yet in one component are verified; no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..sources import cut_lineage
from .text import Texts, limit_batches, mix, text_runs, windows, words

#: n-grams are ranked by the count of their bucket, of so many bits, over all documents.
COUNT_BITS = 18
SLICES = 64
#: Beyond so many rows, ids are joined by shuffling, not broadcast.
BROADCAST_ROWS = 1_000_000


def ngram_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each distinct n-gram, by row and hash. Shorter texts have one n-gram: all their words."""
    found = words(texts, lower=True)
    count = np.bincount(found.row, minlength=texts.n)
    first, key = windows(found, size)
    row = found.row[first]
    for n in range(1, size):
        short = np.flatnonzero(count[found.row] == n)
        if len(short):
            head = short[::n]
            total = np.full(len(head), n, np.uint64)
            for k in range(n):
                total = mix(total) + found.hash[head + k]
            row, key = np.append(row, found.row[head]), np.append(key, mix(total))
    order = np.lexsort((key, row))
    row, key = row[order], key[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (key[1:] != key[:-1])
    return row[new], key[new]


def _bucket_counts(texts: DataFrame, size: int) -> np.ndarray:
    """In how many documents' sets the n-grams of each bucket occur; a table of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for run in text_runs(batch.column(1)):
                total += np.bincount((ngram_sets(run, size)[1] >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["bucket", "n"])

    got = texts.mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[got["bucket"].to_numpy()] = got["n"].to_numpy()
    return counts


def _described(texts: DataFrame, size: int, percent: int, counts: np.ndarray) -> DataFrame:
    """Each document's set size, signature, slice counts and rare-first prefix."""
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in text_runs(batch.column(1)):
                row, key = ngram_sets(run, size)
                n = np.bincount(row, minlength=run.n)
                start = np.append(0, np.cumsum(n))
                add = lambda values: np.diff(np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))[start])
                slices = np.bincount(row * SLICES + (key >> np.uint64(58)).astype(np.int64), minlength=run.n * SLICES).astype("<u4").reshape(-1, SLICES)
                rank = shared.value[(key >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]
                key_ = key[np.lexsort((key, rank, row))].view(np.int64)
                prefix = np.where(n > 0, n + (-percent * n // 100) + 1, 0)
                inside = np.arange(len(key_)) - start[row] < prefix[row]
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(prefix)), pa.int32()), pa.array(key_[inside]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(run.first, run.n), pa.array(n, pa.int64()), pa.array(add(mix(key)).view(np.int64)), pa.array(add(mix(key ^ np.uint64(0x5851F42D4C957F2D))).view(np.int64)), pa.array([s.tobytes() for s in slices], pa.binary()), lists],
                    names=["id", "n", "sign_a", "sign_b", "slices", "prefix"],
                )

    return texts.mapInArrow(describe, "id long, n long, sign_a long, sign_b long, slices binary, prefix array<long>")


def _plausible(pairs: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """Suffix filter: pairs `a`, `b` whose slice counts allow the needed overlap."""
    sides = [described.select(F.col("id").alias(c), F.col("n").alias(f"n_{c}"), F.col("slices").alias(f"slices_{c}")) for c in "ab"]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), "<u4").reshape(-1, SLICES) for k in (4, 5))
                most = np.minimum(a, b).sum(1).astype(np.int64)
                sizes = batch.column(2).to_numpy() + batch.column(3).to_numpy()
                yield batch.select([0, 1]).filter(pa.array(100 * most >= percent * (sizes - most)))

    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "n_a", "n_b", "slices_a", "slices_b").mapInArrow(keep, "a long, b long")


def _verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs that are similar enough, by their whole sets."""
    pairs = cut_lineage(pairs)
    ids = cut_lineage(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in text_runs(batch.column(1)):
                row, key = ngram_sets(run, size)
                cut = np.searchsorted(row, np.arange(run.n + 1))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(run.first, run.n), pa.array([key[i:j].tobytes() for i, j in zip(cut[:-1], cut[1:])], pa.binary())], names=["id", "keys"])

    whole = cut_lineage(texts.join(ids, "id").select("id", "text").mapInArrow(sets, "id long, keys binary"))

    def same(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                a, b = (np.frombuffer(z.as_py(), np.uint64) for z in (x, y))
                place = np.minimum(np.searchsorted(a, b), len(a) - 1)
                both = int((a[place] == b).sum())
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    sides = [whole.select(F.col("id").alias(c), F.col("keys").alias(f"keys_{c}")) for c in "ab"]
    return cut_lineage(pairs.join(sides[1], "b").join(sides[0], "a").select("a", "b", "keys_a", "keys_b").mapInArrow(same, "a long, b long"))


def similar_documents(documents: DataFrame, id_column: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """`id_column`, `n_shingles` (set size) and `component_id`, the smallest id reachable by links.

    Two documents link when their sets of `size`-word n-grams have a Jaccard
    similarity of `percent` / 100 or more. Null, empty and blank texts have
    empty sets and link with nothing. Ids are integers and tell rows apart.
    """
    limit_batches(documents.sparkSession)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    described = cut_lineage(_described(texts, size, percent, _bucket_counts(texts, size)))
    classes = cut_lineage(described.filter("n > 0").groupBy("sign_a", "sign_b", "n").agg(F.min("id").alias("class")))
    single = described.join(classes.select(F.col("class").alias("id")), "id", "left_semi")

    entries = single.select("id", "n", F.posexplode("prefix").alias("at", "gram"))
    shared = entries.groupBy("gram").agg(F.count(F.lit(1)).alias("many")).filter("many > 1")
    entries = cut_lineage(entries.join(shared, "gram"))

    # One leader for each document. An original shares more with its copies than
    # they do with one another, so the document that shares most leads an n-gram.
    reach = entries.groupBy("id").agg(F.sum("many").alias("reach"))
    leaders = entries.join(reach, "id").groupBy("gram").agg(F.max(F.struct("reach", "n", "id")).alias("lead"))
    fits = 100 * F.least("lead.n", "n") >= percent * F.greatest("lead.n", "n")
    votes = entries.join(leaders, "gram").filter((F.col("lead.id") != F.col("id")) & fits)
    votes = votes.groupBy(F.col("lead.id").alias("a"), F.col("id").alias("b")).agg(F.count(F.lit(1)).alias("votes"))
    stars = votes.groupBy("b").agg(F.max(F.struct("votes", (-F.col("a")).alias("a"))).alias("best")).select((-F.col("best.a")).alias("a"), "b")
    links = _verified(_plausible(stars, single, percent), texts, size, percent)

    # What still lies apart, though it shares an n-gram.
    grouped = _components(links)
    placed = entries.join(grouped, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component")
    groups = placed.groupBy("gram", "group").agg(F.count(F.lit(1)).alias("many"))
    mixed = groups.groupBy("gram").agg(F.max(F.struct("many", "group")).alias("most"), F.count(F.lit(1)).alias("groups")).filter("groups > 1")
    apart = cut_lineage(placed.join(mixed.select("gram", F.col("most.group").alias("main")), "gram"))
    left = apart.filter("group <> main").select("gram", *(F.col(c).alias(f"x_{c}") for c in ("id", "n", "at", "group")))
    need = F.ceil(F.lit(percent) * (F.col("n") + F.col("x_n")) / F.lit(100 + percent))
    rest = F.least(F.col("n") - F.col("at"), F.col("x_n") - F.col("x_at"))
    once = (F.col("group") == F.col("main")) | (F.col("x_id") < F.col("id"))
    fits = (100 * F.least("n", "x_n") >= percent * F.greatest("n", "x_n")) & (rest >= need)
    pairs = left.join(apart, "gram").filter((F.col("group") != F.col("x_group")) & once & fits)
    pairs = pairs.select(F.least("id", "x_id").alias("a"), F.greatest("id", "x_id").alias("b")).distinct()
    links = links.unionByName(_verified(_plausible(pairs, single, percent), texts, size, percent))

    members = described.join(classes, ["sign_a", "sign_b", "n"], "left").select("id", "n", "class")
    ends = _components(links).select(F.col("id").alias("class"), "component")
    out = members.join(ends, "class", "left")
    return out.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component", "class", "id").alias("component_id"))


def _components(links: DataFrame) -> DataFrame:
    """`id` and `component` of everything that is linked."""
    nodes = links.select(F.explode(F.array("a", "b")).alias("node"))
    return connected_components(nodes, links.select(F.col("a").alias("src"), F.col("b").alias("dst"))).withColumnRenamed("node", "id")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose three-word n-grams agree to nine tenths, by component."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"), size=3, percent=90)
