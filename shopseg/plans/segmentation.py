"""Ready-to-run segmentation queries over a folder of the five tables.

The baseline is the active reviewers whose last purchase is at or before
the split month, with a person id and a known monetary value.  Density
clusters are found on their robust-scaled features.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import parse_split_month, ts_literal
from ..operators import dbscan as db
from ..operators import comparison, fuzzy, neighbours, profiles, rfms, scaling, validity
from ..operators.nearest import nearest_within
from ..operators.profile import feature_correlation
from ..sources import checkpoint_dir, cut_lineage, read_tables, stored, write_json_row, write_table

DEFAULT_SPLIT = "2017-12"
EPS = 0.6
MIN_SAMPLES = 5


def baseline(spark: SparkSession, path: str, split_date: str = DEFAULT_SPLIT, month_end: bool = False) -> DataFrame:
    """The clustering input for a split month, materialised once."""
    t = read_tables(spark, path)
    active = rfms.active_reviewers(rfms.rfms_table(t))
    return cut_lineage(rfms.clustering_input(rfms.baseline_cutoff(active, split_date, month_end)))


def _named_by_split(spark: SparkSession, out_dir: str | None, name: str, split_date: str) -> str:
    out_dir = out_dir or f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    return f"{out_dir.rstrip('/')}/{name}_until_{split_date}"


def robust_scaling(spark: SparkSession, path: str, split_date: str = DEFAULT_SPLIT, out_dir: str | None = None) -> DataFrame:
    """Scale the baseline, and write each feature's median and quartile spread for scoring later rows."""
    base = baseline(spark, path, split_date)
    fitted = scaling.fit_robust_scaling(base, scaling.MODEL_FEATURES)
    kept = [(c, fitted.median[c], fitted.spread[c]) for c in scaling.MODEL_FEATURES]
    write_json_row(spark.createDataFrame(kept, "feature string, median double, spread double"), _named_by_split(spark, out_dir, "robust_scaling", split_date))
    return fitted.transform(base, features=scaling.MODEL_FEATURES)


def robust_scaling_approx(spark: SparkSession, path: str, split_date: str = DEFAULT_SPLIT) -> DataFrame:
    return scaling.robust_scaling(baseline(spark, path, split_date), approximate=True)


def yeo_johnson_fit(spark: SparkSession, path: str, split_date: str = DEFAULT_SPLIT) -> DataFrame:
    return scaling.yeo_johnson_fit_table(baseline(spark, path, split_date))


def yeo_johnson_transform(spark: SparkSession, path: str, split_date: str = DEFAULT_SPLIT) -> DataFrame:
    return scaling.yeo_johnson_transform(baseline(spark, path, split_date))


def feature_assembly(spark: SparkSession, path: str, split_date: str = DEFAULT_SPLIT) -> DataFrame:
    return scaling.feature_assembly(baseline(spark, path, split_date))


def segment(
    base: DataFrame, eps: float = EPS, min_samples: int = MIN_SAMPLES
) -> tuple[DataFrame, scaling.RobustScaling, DataFrame]:
    """Robust-scale a baseline and cluster it.

    Returns the labelled rows with unscaled features, the fitted scaling
    (kept for scoring later rows) and the scaled points with core flags.
    """
    scaler = scaling.fit_robust_scaling(base, scaling.MODEL_FEATURES)
    points = scaler.transform(base, features=scaling.MODEL_FEATURES)
    labels = cut_lineage(db.dbscan(points, scaling.MODEL_FEATURES, eps, min_samples))
    rows = base.join(labels, "customer_unique_id").select(
        "customer_unique_id", "recency", "frequency", "monetary", "review_score", "cluster"
    )
    scaled = points.join(labels, "customer_unique_id")
    return rows, scaler, scaled


def dbscan_segments(spark: SparkSession, path: str, split_date: str = DEFAULT_SPLIT, out_dir: str | None = None) -> DataFrame:
    """Cluster the baseline, write the labels as a table named by the split date, and return it."""
    rows, _, _ = segment(baseline(spark, path, split_date))
    return spark.read.schema(rows.schema).parquet(write_table(rows, _named_by_split(spark, out_dir, "clusters_labels", split_date)))


def cluster_summary(spark: SparkSession, path: str, split_date: str = DEFAULT_SPLIT) -> DataFrame:
    return db.cluster_summary(dbscan_segments(spark, path, split_date))


def dbscan_eps_sweep(
    spark: SparkSession, path: str, eps_values=(0.3, 0.45, 0.6, 0.8, 1.0), split_date: str = DEFAULT_SPLIT
) -> DataFrame:
    """Clusters and noise for several radii on the same scaled points.

    Copies are merged once for all radii, and counted by their weight.
    """
    base = baseline(spark, path, split_date)
    scaler = scaling.fit_robust_scaling(base, scaling.MODEL_FEATURES)
    points = scaler.transform(base, features=scaling.MODEL_FEATURES)
    vectors = stored(db.weighted_points(points, scaling.MODEL_FEATURES, "customer_unique_id"))
    parts = []
    for eps in eps_values:
        labels = db.label_weighted(vectors, scaling.MODEL_FEATURES, eps, MIN_SAMPLES)
        labels = stored(labels.dropna(subset=scaling.MODEL_FEATURES).select("w", "cluster"))
        sizes = labels.filter(F.col("cluster") >= 0).groupBy("cluster").agg(F.sum("w").alias("_s"))
        largest = sizes.agg(F.max("_s")).scalar()
        parts.append(
            db.cluster_summary(labels, "w").select(
                F.lit(float(eps)).alias("eps"),
                "n",
                "nb_clusters",
                "nb_noise",
                F.coalesce(largest, F.lit(0)).cast("bigint").alias("largest_cluster"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rfms_feature_correlation(spark: SparkSession, path: str, split_date: str = DEFAULT_SPLIT) -> DataFrame:
    return feature_correlation(baseline(spark, path, split_date), rfms.FEATURES)


def _labelled(spark: SparkSession, path: str, split_date: str):
    base = baseline(spark, path, split_date)
    rows, scaler, scaled = segment(base)
    return base, rows, scaler, scaled


def dbcv_score(spark: SparkSession, path: str, split_date: str = DEFAULT_SPLIT) -> DataFrame:
    _, _, _, scaled = _labelled(spark, path, split_date)
    return validity.dbcv(scaled, scaling.MODEL_FEATURES)


def dbcv_sampled(spark: SparkSession, path: str, split_date: str = DEFAULT_SPLIT, cap: int = 2000) -> DataFrame:
    """DBCV on about ``cap`` points per cluster, weighted by the true sizes;
    reports how many points were used and whether any cluster was cut."""
    _, _, _, scaled = _labelled(spark, path, split_date)
    sample = cut_lineage(validity.sample_per_cluster(scaled, cap))
    score = validity.dbcv(sample, scaling.MODEL_FEATURES, weights_from=scaled)
    sizes = scaled.filter(F.col("cluster") >= 0).groupBy("cluster").agg(F.count(F.lit(1)).alias("_m"))
    cut = sizes.agg(F.count_if(F.col("_m") > cap)).scalar()
    used = sample.agg(F.count(F.lit(1))).scalar()
    return score.select(
        "dbcv_score",
        F.lit(cap).alias("sample_cap"),
        used.alias("n_points_used"),
        cut.alias("n_clusters_sampled"),
    )


def clustering_metrics(spark: SparkSession, path: str, split_date: str = DEFAULT_SPLIT, out_dir: str | None = None) -> DataFrame:
    """The per-split quality record (cluster counts, true ratios, DBCV), written as JSON named by the split date."""
    _, rows, _, scaled = _labelled(spark, path, split_date)
    row = metrics_row(rows, scaled, split_date)
    return spark.read.schema(row.schema).json(write_json_row(row, _named_by_split(spark, out_dir, "clustering_performance", split_date)))


def metrics_row(rows: DataFrame, points: DataFrame, split_date: str, cols: list[str] = scaling.MODEL_FEATURES) -> DataFrame:
    """Quality of the labels in ``rows``, whose clusters lie in ``cols`` of ``points``."""
    summary = db.cluster_summary(rows)
    score = validity.dbcv(points, cols).scalar()
    return summary.withColumn("dbcv_score", score).select(
        F.lit(split_date).alias("split_date"),
        F.col("nb_clusters").cast("bigint").alias("nb_clusters"),
        F.col("nb_noise").cast("bigint").alias("nb_noise"),
        "noise_ratio",
        "clustered_ratio",
        "dbcv_score",
    )


def cluster_profile(spark: SparkSession, path: str, split_date: str = DEFAULT_SPLIT) -> DataFrame:
    _, rows, _, _ = _labelled(spark, path, split_date)
    return profiles.cluster_profile(rows)


def personas(spark: SparkSession, path: str, split_date: str = DEFAULT_SPLIT) -> DataFrame:
    _, rows, _, _ = _labelled(spark, path, split_date)
    return profiles.personas(profiles.cluster_profile(rows), rows)


def later_customers(spark: SparkSession, path: str, after: str, until: str | None = None) -> DataFrame:
    """Active reviewers with an id and a monetary value whose last purchase
    falls after the ``after`` split cutoff (and at or before ``until``'s)."""
    t = read_tables(spark, path)
    active = rfms.active_reviewers(rfms.rfms_table(t))
    lo = ts_literal(parse_split_month(after))
    cond = F.col("order_purchase_timestamp") > lo
    if until is not None:
        cond = cond & (F.col("order_purchase_timestamp") <= ts_literal(parse_split_month(until)))
    return rfms.clustering_input(active.filter(cond).select(*rfms.BASELINE_COLUMNS))


def assign_to_segments(new_rows: DataFrame, scaler: scaling.RobustScaling, scaled: DataFrame, eps: float = EPS) -> DataFrame:
    """Stable cluster ids for new rows: the cluster of the nearest baseline
    core point within ``eps`` (frozen scaling), else -1."""
    new_pts = scaler.transform(new_rows, features=scaling.MODEL_FEATURES)
    cores = scaled.filter("is_core").select("customer_unique_id", *scaling.MODEL_FEATURES, "cluster")
    hit = nearest_within(
        new_pts, cores.withColumnRenamed("customer_unique_id", "_core_id"), scaling.MODEL_FEATURES, eps,
        "customer_unique_id", "_core_id", ["cluster"],
    )
    return new_pts.select("customer_unique_id").join(hit, "customer_unique_id", "left").select(
        "customer_unique_id", F.coalesce(F.col("cluster"), F.lit(-1)).cast("int").alias("cluster")
    )


def assign_new_customers(spark: SparkSession, path: str, split_date: str = DEFAULT_SPLIT) -> DataFrame:
    _, _, scaler, scaled = _labelled(spark, path, split_date)
    return assign_to_segments(later_customers(spark, path, split_date), scaler, scaled)


def write_segmentation(rows: DataFrame, metrics: DataFrame, out_dir: str, split_date: str) -> dict[str, str]:
    """Write the labels as a Parquet table and the metrics as a JSON record,
    each named by the split date."""
    labels_path = f"{out_dir.rstrip('/')}/clusters_labels_until_{split_date}"
    metrics_path = f"{out_dir.rstrip('/')}/clustering_performance_until_{split_date}"
    write_table(rows, labels_path)
    write_json_row(metrics, metrics_path)
    return {"labels": labels_path, "metrics": metrics_path}


def _feature_points(spark: SparkSession, path: str, split_date: str) -> DataFrame:
    vec = scaling.feature_assembly(baseline(spark, path, split_date))
    return vec.select("customer_unique_id", *[F.col("features")[i].alias(c) for i, c in enumerate(scaling.MODEL_FEATURES)])


def nearest_neighbour_graph(spark: SparkSession, path: str, split_date: str = DEFAULT_SPLIT, k: int = 50) -> DataFrame:
    pts = cut_lineage(_feature_points(spark, path, split_date))
    return neighbours.nearest_neighbours(pts, scaling.MODEL_FEATURES, k)


def fuzzy_neighbour_weights(spark: SparkSession, path: str, split_date: str = DEFAULT_SPLIT, k: int = 50) -> DataFrame:
    pts = cut_lineage(_feature_points(spark, path, split_date))
    return fuzzy.fuzzy_weights(neighbours.neighbour_lists(pts, scaling.MODEL_FEATURES, k), k)


def _assembled(spark: SparkSession, path: str, split_date: str) -> DataFrame:
    return cut_lineage(scaling.feature_assembly(baseline(spark, path, split_date)))


def kmeans_segments(spark: SparkSession, path: str, split_date: str = DEFAULT_SPLIT, k: int = 5) -> DataFrame:
    return comparison.kmeans_segments(_assembled(spark, path, split_date), k)


def gaussian_mixture_segments(spark: SparkSession, path: str, split_date: str = DEFAULT_SPLIT, k: int = 5) -> DataFrame:
    return comparison.gaussian_mixture_segments(_assembled(spark, path, split_date), k)


def compare_models(spark: SparkSession, path: str, split_date: str = DEFAULT_SPLIT, k: int = 5) -> DataFrame:
    """K-Means, Gaussian mixture, bisecting K-Means and DBSCAN on the same
    baseline vectors, each with cluster count, noise share, silhouette and
    density-based validity; ``best`` marks the highest validity."""
    feats = _assembled(spark, path, split_date)
    cols = scaling.MODEL_FEATURES
    pts = cut_lineage(feats.select("customer_unique_id", *[F.col("features")[i].alias(c) for i, c in enumerate(cols)]))
    candidates = {
        "kmeans": comparison.kmeans_segments(feats, k),
        "gaussian_mixture": comparison.gaussian_mixture_segments(feats, k).select("customer_unique_id", "cluster"),
        "bisecting_kmeans": comparison.bisecting_segments(feats, k),
        "dbscan": db.dbscan(pts, cols, EPS, MIN_SAMPLES).select("customer_unique_id", "cluster"),
    }
    rows = []
    for name, labels in candidates.items():
        labels = cut_lineage(labels)
        summary = db.cluster_summary(labels).first()
        score = validity.dbcv(pts.join(labels, "customer_unique_id"), cols).first()[0]
        rows.append(
            (name, int(summary["nb_clusters"]), float(summary["noise_ratio"] or 0.0), comparison.silhouette(feats, labels), score)
        )
    ranked = sorted(rows, key=lambda r: (r[4] is None, -(r[4] or 0.0), -(r[3] or -1.0)))
    best = ranked[0][0]
    return spark.createDataFrame(
        [(*r, r[0] == best) for r in rows],
        "model string, nb_clusters int, noise_ratio double, silhouette double, dbcv_score double, best boolean",
    )
