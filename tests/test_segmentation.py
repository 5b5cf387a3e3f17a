"""Scaling, density clustering and validity against hand-worked values and
brute-force NumPy versions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from brute import dbscan_brute
from conftest import assert_same_rows, data_dir, duck
from shopseg.operators import scaling
from shopseg.operators.dbscan import cluster_summary, dbscan, label_weighted, weighted_points
from shopseg.plans import segmentation

COLS = ["a", "b", "c", "d"]
SCHEMA = "customer_unique_id string, a double, b double, c double, d double"


def _points(spark, X, prefix="p"):
    ids = [f"{prefix}{i:04d}" for i in range(len(X))]
    rows = [(ids[i], *map(float, X[i])) for i in range(len(X))]
    return ids, spark.createDataFrame(rows, SCHEMA)


def test_robust_scaling_examples(spark):
    df = spark.createDataFrame([(str(i), float(v)) for i, v in enumerate([1, 2, 4, 10])], "customer_unique_id string, x double")
    got = [r.x for r in scaling.robust_scaling(df, ["x"]).orderBy("customer_unique_id").collect()]
    assert got == pytest.approx([-0.533333, -0.266667, 0.266667, 1.866667], abs=1e-6)
    df = spark.createDataFrame([(str(i), float(v)) for i, v in enumerate([1, 1, 1, 1, 3])], "customer_unique_id string, x double")
    got = [r.x for r in scaling.robust_scaling(df, ["x"]).orderBy("customer_unique_id").collect()]
    assert got == [0.0, 0.0, 0.0, 0.0, 2.0]


def test_yeo_johnson_power_map(spark):
    # (x, lambda) -> value before standardising
    cases = [(3, 0.5, 2.0), (3, 0, math.log(4)), (3, -1, 0.75), (-3, 2, -math.log(4)), (3, 1, 3.0)]
    for x, lam, want in cases:
        got = spark.range(1).select(scaling.yeo_johnson_column(F.lit(float(x)), lam).alias("v")).first().v
        assert got == pytest.approx(want, rel=1e-12)


def test_yeo_johnson_mostly_ones(spark):
    df = spark.createDataFrame(
        [(str(i), 1.0 if i < 97 else 2.0, float(i)) for i in range(100)],
        "customer_unique_id string, frequency double, monetary double",
    )
    model = scaling.fit_yeo_johnson(df)
    assert model.lambdas["frequency"] == pytest.approx(-82.2, abs=0.1)
    out = scaling.yeo_johnson_transform(df).toPandas()
    assert np.isfinite(out.frequency).all() and out.frequency.nunique() == 2
    x = np.arange(100.0)

    def llf(lam):
        psi = np.log1p(x) if lam == 0 else ((1 + x) ** lam - 1) / lam
        return -50 * np.log(psi.var()) + (lam - 1) * np.log1p(x).sum()

    grid = np.linspace(0, 1.5, 15001)
    best = grid[np.argmax([llf(g) for g in grid])]
    assert model.lambdas["monetary"] == pytest.approx(best, abs=2e-4)


def test_dbscan_line_fixture(spark):
    xs = [0, 0.125, 0.25, 0.375, 0.5, 1.0, 1.5, 1.625, 1.75, 1.875, 2.0, 5.0]
    ids, df = _points(spark, [[x, 0, 0, 0] for x in xs])
    labels = dbscan(df, COLS, eps=0.5, min_samples=5)
    got = {r.customer_unique_id: r.cluster for r in labels.collect()}
    assert [got[i] for i in ids] == [0] * 6 + [1] * 5 + [-1]
    s = cluster_summary(labels).first()
    assert (s.nb_clusters, s.nb_noise) == (2, 1) and s.noise_ratio == pytest.approx(1 / 12)


def test_merged_copies_are_counted_by_their_weight(spark):
    xs = [0, 0, 0, 0, 0.25, 0.5, 2, 2, 2, 2, 2, 9, 9]
    _, df = _points(spark, [[x, 0, 0, 0] for x in xs])
    merged = label_weighted(weighted_points(df, COLS, "customer_unique_id"), COLS, 0.5, 5)
    got = cluster_summary(merged, "w").first()
    assert (got.n, got.nb_clusters, got.nb_noise) == (13, 2, 2)
    assert got == cluster_summary(dbscan(df, COLS, 0.5, 5)).first()
    nothing = cluster_summary(merged.filter("false"), "w").first()
    assert (nothing.n, nothing.nb_clusters, nothing.nb_noise, nothing.noise_ratio) == (0, 0, 0, None)


def test_dbscan_matches_brute_force_with_copies(spark):
    rng = np.random.default_rng(1)
    X = np.round(rng.normal(size=(500, 4)) * 0.7, 1)
    X[:40] = X[0]
    ids, df = _points(spark, X)
    got = {r.customer_unique_id: r.cluster for r in dbscan(df, COLS, eps=0.6, min_samples=5).collect()}
    want, _ = dbscan_brute(ids, X, 0.6, 5)
    assert got == want


def test_dbscan_segments_match_brute_force(spark):
    path = data_dir("sf0.01")
    rows = segmentation.dbscan_segments(spark, path).toPandas()
    pts = segmentation.robust_scaling(spark, path).toPandas()
    want, _ = dbscan_brute(list(pts.customer_unique_id), pts[scaling.MODEL_FEATURES].values, 0.6, 5)
    assert dict(zip(rows.customer_unique_id, rows.cluster)) == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_robust_scaling_matches_oracle(spark, scale):
    df = segmentation.robust_scaling(spark, data_dir(scale))
    assert_same_rows(df, duck(scale), scaling.ROBUST_SCALING_SQL)
