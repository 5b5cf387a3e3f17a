"""Exact DBSCAN on Spark.

A point is core when at least ``min_samples`` points, itself included, lie
within ``eps``; core points within ``eps`` of each other share a cluster;
a non-core point within ``eps`` of a core point joins the lowest-numbered
such cluster; everything else is noise (-1).  Clusters are numbered 0, 1,
2 ... by their smallest core id, which is what a sequential scan over
id-sorted points produces.

Distributed plan:

1. Identical vectors collapse into one weighted point, so a hot group of
   copies (one value held by a third of all rows) costs one row.
2. Points fall into cells so small that any two points of a cell are within
   ``eps``.  Occupied cells are joined with each other by blocks of cells;
   pairs whose bounding boxes lie too far apart go.
3. A cell of ``min_samples`` points or more is all core.  Only points of
   other cells, fewer than ``min_samples`` each, count their neighbours.
4. All core points of a cell share a cluster, so clusters are components of
   cells.  Most links show between one core point of each cell.  Points are
   compared only for cells that could touch and still lie in different
   components.

Pairs of points are aggregated where they are found and never written.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources import stored
from .components import connected_components
from .ranking import global_rank

# Distances within this much of eps count as within eps.
SLACK = 1e-9


def weighted_points(points: DataFrame, cols: list[str], id_col: str) -> DataFrame:
    """Distinct vectors with their multiplicity and smallest id."""
    return points.groupBy(*[F.col(c).cast("double").alias(c) for c in cols]).agg(
        F.count(F.lit(1)).alias("w"), F.min(id_col).alias("vid")
    )


def _within(a: tuple[str, str], b: tuple[str, str], d: int, eps: float) -> Column:
    """Whether two boxes, given by their lowest and highest corners, come within ``eps``.

    A point is a box whose corners are equal.
    """
    total = F.lit(0.0)
    for i in range(d):
        gap = F.greatest(F.col(b[0])[i] - F.col(a[1])[i], F.col(a[0])[i] - F.col(b[1])[i], F.lit(0.0))
        total = total + gap * gap
    return total <= F.lit((eps + SLACK) ** 2)


def _corners(d: int) -> list[Column]:
    return [
        F.array(*[F.min(F.col("at")[i]) for i in range(d)]).alias("low"),
        F.array(*[F.max(F.col("at")[i]) for i in range(d)]).alias("high"),
    ]


def _near_cells(boxes: DataFrame, d: int, eps: float, parts: int) -> DataFrame:
    """Every cell with itself and each cell in reach: ``cell``, its ``weight``, ``other`` and that one's box."""
    block = F.transform("cell", lambda c: F.floor(c / F.lit(parts)))
    steps = F.array(*[F.array(*[F.lit(v).cast("long") for v in o]) for o in itertools.product((-1, 0, 1), repeat=d)])
    own = boxes.select("cell", "weight", F.col("low").alias("own_low"), F.col("high").alias("own_high"), block.alias("_b"), F.explode(steps).alias("_o"))
    own = own.withColumn("block", F.zip_with("_b", "_o", lambda a, b: a + b)).drop("_b", "_o")
    others = boxes.select(F.col("cell").alias("other"), "low", "high", block.alias("block"))
    return own.join(others, "block").filter(_within(("own_low", "own_high"), ("low", "high"), d, eps)).select(
        "cell", "weight", "other", "low", "high"
    )


def _neighbours(points: DataFrame, near: DataFrame, others: DataFrame, d: int, eps: float) -> DataFrame:
    """Each of ``points`` as ``of``, with all columns of ``near`` and of the ``others`` within ``eps`` of it."""
    own = points.select(F.col("vid").alias("of"), "cell", F.col("at").alias("own_at"))
    reached = own.join(near, "cell").filter(_within(("own_at", "own_at"), ("low", "high"), d, eps)).drop("low", "high")
    return reached.join(others.withColumnRenamed("cell", "other"), "other").filter(
        _within(("own_at", "own_at"), ("at", "at"), d, eps)
    )


def _cell_components(cores: DataFrame, near: DataFrame, d: int, eps: float) -> DataFrame:
    """``cell`` and ``component``, the smallest core id of the cell's cluster."""
    heads = stored(
        cores.groupBy("cell").agg(F.min("vid").alias("node"), F.min_by("at", "vid").alias("head"), *_corners(d))
    )
    left = heads.select("cell", F.col("node").alias("src"), F.col("head").alias("head_a"), F.col("low").alias("low_a"), F.col("high").alias("high_a"))
    right = heads.select(F.col("cell").alias("other"), F.col("node").alias("dst"), F.col("head").alias("head_b"), "low", "high")
    pairs = (
        near.filter("cell < other").select("cell", "other").join(left, "cell").join(right, "other")
        .filter(_within(("low_a", "high_a"), ("low", "high"), d, eps))
        .select("cell", "other", "low", "high", "src", "dst", _within(("head_a", "head_a"), ("head_b", "head_b"), d, eps).alias("linked"))
    )
    pairs = stored(pairs)
    found = stored(connected_components(heads.select("node"), pairs.filter("linked").select("src", "dst")))
    apart = (
        pairs.filter("not linked")
        .join(found.select(F.col("node").alias("src"), F.col("component").alias("a")), "src")
        .join(found.select(F.col("node").alias("dst"), F.col("component").alias("b")), "dst")
        .filter("a <> b").select("cell", "other", "low", "high", "a", "b")
    )
    links = _neighbours(cores, apart, cores.select("cell", "at"), d, eps).select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct()
    merged = connected_components(found.select(F.col("component").alias("node")), links)
    return (
        heads.select("cell", "node").join(found.withColumnRenamed("component", "first"), "node")
        .join(merged.withColumnRenamed("node", "first"), "first").select("cell", "component")
    )


def dbscan_vectors(points: DataFrame, cols: list[str], eps: float, min_samples: int, id_col: str) -> DataFrame:
    """Per distinct vector: ``(cols..., vid, w, is_core, cluster)``."""
    return label_weighted(weighted_points(points, cols, id_col), cols, eps, min_samples)


def label_weighted(weighted: DataFrame, cols: list[str], eps: float, min_samples: int) -> DataFrame:
    """``dbscan_vectors`` for points that ``weighted_points`` has merged already."""
    d = len(cols)
    parts = math.ceil(math.sqrt(d))
    cell = F.array(*[F.floor(F.col(c) / F.lit((eps + SLACK) / parts)).cast("long") for c in cols])
    vectors = stored(weighted.withColumns({"cell": cell, "at": F.array(*cols)}))
    boxes = vectors.groupBy("cell").agg(F.sum("w").alias("weight"), *_corners(d))
    near = stored(_near_cells(boxes, d, eps, parts))

    # Points of heavy cells are core without counting, and have no row here.
    counts = (
        _neighbours(vectors, near.filter(F.col("weight") < min_samples), vectors.select("cell", "at", "w"), d, eps)
        .groupBy(F.col("of").alias("vid")).agg(F.sum("w").alias("_n"))
    )
    flagged = stored(
        vectors.join(counts, "vid", "left").withColumn("is_core", F.coalesce(F.col("_n") >= min_samples, F.lit(True))).drop("_n")
    )
    cores = flagged.filter("is_core")
    comps = stored(_cell_components(cores, near, d, eps))
    numbers = global_rank(comps.select("component").distinct(), [F.asc("component")], "_rank").select(
        "component", (F.col("_rank") - 1).cast("int").alias("cluster")
    )
    cell_labels = stored(comps.join(numbers, "component").select("cell", "cluster"))

    # A border vector takes the lowest cluster among the core vectors near it.
    border = (
        _neighbours(flagged.filter("not is_core"), near, cores.select("cell", "at").join(cell_labels, "cell"), d, eps)
        .groupBy(F.col("of").alias("vid")).agg(F.min("cluster").alias("_border"))
    )
    cluster = F.when(F.col("is_core"), F.col("cluster")).otherwise(F.coalesce("_border", F.lit(-1)))
    return flagged.join(cell_labels, "cell", "left").join(border, "vid", "left").select(
        *cols, "vid", "w", "is_core", cluster.cast("int").alias("cluster")
    )


def dbscan(
    points: DataFrame,
    cols: list[str],
    eps: float = 0.6,
    min_samples: int = 5,
    id_col: str = "customer_unique_id",
) -> DataFrame:
    """``(id, is_core, cluster)`` for every point; copies share their vector's label."""
    labelled = dbscan_vectors(points, cols, eps, min_samples, id_col)
    keyed = points.select(id_col, *[F.col(c).cast("double").alias(c) for c in cols])
    return keyed.join(labelled.select(*cols, "is_core", "cluster"), cols).select(id_col, "is_core", "cluster")


def cluster_summary(labels: DataFrame, weight: str | None = None) -> DataFrame:
    """Clusters, noise count and true noise and clustered ratios.

    A row stands for as many points as its ``weight`` says, or for one.
    """
    points = F.lit(1) if weight is None else F.col(weight)
    return labels.agg(
        F.coalesce(F.sum(points), F.lit(0)).alias("n"),
        F.count_distinct(F.when(F.col("cluster") >= 0, F.col("cluster"))).alias("nb_clusters"),
        F.coalesce(F.sum(F.when(F.col("cluster") == -1, points)), F.lit(0)).alias("nb_noise"),
    ).select(
        "n",
        "nb_clusters",
        "nb_noise",
        F.try_divide(F.col("nb_noise").cast("double"), F.col("n").cast("double")).alias("noise_ratio"),
        (F.lit(1.0) - F.try_divide(F.col("nb_noise").cast("double"), F.col("n").cast("double"))).alias(
            "clustered_ratio"
        ),
    )
