"""The fitted model in a pipeline, saved, reloaded and published. All customers are made up for the tests."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F
from shopseg.plans.estimator import CustomerSegmentation

ROWS = "customer_unique_id string, recency long, frequency long, monetary double, review_score double"
KINDS = [(20, 1, 30.0, 5.0), (300, 1, 2000.0, 1.0), (150, 9, 300.0, 3.0)]


def customers(spark, rng, name, n):
    rows = []
    for kind, (recency, frequency, monetary, score) in enumerate(KINDS):
        for k in range(n):
            value = monetary * float(np.exp(rng.normal() * 0.1))
            rows.append((f"{name}{kind}-{k:03d}", recency + int(rng.integers(0, 15)), frequency + int(rng.integers(0, 2)), value, score))
    return spark.createDataFrame(rows, ROWS)


@pytest.fixture(scope="module")
def fitted(spark):
    return Pipeline(stages=[CustomerSegmentation(neighbours=10, eps=1.0)]).fit(customers(spark, np.random.default_rng(1), "b", 60))


def test_reloaded_models_score_alike_and_find_the_groups(spark, fitted, tmp_path):
    later = customers(spark, np.random.default_rng(2), "l", 15)
    before = fitted.stages[0].fitted.baseline.collect()
    fitted.save(f"{tmp_path}/pipeline")
    loaded = PipelineModel.load(f"{tmp_path}/pipeline")
    assert loaded.stages[0].getOrDefault("eps") == 1.0
    once, again = (sorted(map(tuple, m.transform(later).collect())) for m in (fitted, loaded))
    assert once == again and len(once) == 45
    assert sorted(map(tuple, before)) == sorted(map(tuple, loaded.stages[0].fitted.baseline.collect()))
    centre = {kind: np.mean([(r["y0"], r["y1"], r["y2"]) for r in before if r["customer_unique_id"][1] == str(kind)], 0) for kind in range(3)}
    places = [(int(r[0][1]), np.array(r[5:8])) for r in once]
    assert np.mean([min(centre, key=lambda c: ((centre[c] - y) ** 2).sum()) == kind for kind, y in places]) > 0.9
