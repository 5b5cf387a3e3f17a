"""Cohorts, delivery effects, score grids and source checks."""

import pytest
from conftest import assert_same_rows, data_dir, duck

from shopseg.operators import insights
from shopseg.plans import reports


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("build,sql", [(reports.cohort_retention, insights.COHORT_RETENTION_SQL), (reports.delivery_satisfaction, insights.DELIVERY_SATISFACTION_SQL)])
def test_insight_equals_sql(spark, scale, build, sql):
    assert_same_rows(build(spark, data_dir(scale)), duck(scale), sql)


def test_scores_are_shares_of_persons_who_do_worse(spark):
    rows = [("a", 5, 1, 10.0, 5.0), ("b", 9, 1, 10.001, None), ("c", 1, 1, 30.0, 1.0), ("d", 9, 1, None, 1.0), ("e", 7, 2, 20.0, 3.0), (None, 1, 1, 1.0, 1.0)]
    got = insights.rfms_scores(spark.createDataFrame(rows, "customer_unique_id string, recency int, frequency int, monetary double, review_score double"))
    assert {tuple(r) for r in got.collect()} == {("a", 4, 1, 1, 4), ("b", 1, 1, 1, None), ("c", 5, 1, 4, 1), ("d", 1, 1, None, 1), ("e", 3, 5, 3, 3)}


def test_scores_are_found_by_value(spark):
    counts = spark.createDataFrame([("a", 1.0, 4), ("a", 2.0, 1), ("a", None, 3), ("b", 7.0, 2)], "k string, value double, n long")
    got = {(r.k, r.value): r.score for r in insights.value_scores(counts, ["k"]).collect()}
    assert got == {("a", 1.0): 1, ("a", 2.0): 5, ("a", None): None, ("b", 7.0): 1}
