"""Distances that lie on the radius, and shares of bins that are nearly empty."""

import math

import numpy as np
import pytest
from brute import dbscan_brute

from shopseg.operators import dbscan


@pytest.mark.parametrize("eps", [0.3, 0.5, 0.9])
def test_clusters_of_points_in_tenths_match_brute_force(spark, eps):
    draw = np.random.default_rng(5)
    near = draw.normal(0, 1.2, (260, 3)).round(1)
    X = np.vstack([near, near[:40], draw.uniform(-6, 6, (150, 3)).round(1)])
    ids = [f"p{k:04d}" for k in draw.permutation(len(X))]
    points = spark.createDataFrame([(i, *map(float, x)) for i, x in zip(ids, X)], "id string, x double, y double, z double")
    got = {r["id"]: r["cluster"] for r in dbscan.dbscan(points, ["x", "y", "z"], eps, 5, "id").collect()}
    want, _ = dbscan_brute(ids, X, eps, 5)
    assert got == (want if isinstance(want, dict) else dict(zip(ids, want)))
