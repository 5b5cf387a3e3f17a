"""Segment profiles and persona names.

A profile describes each cluster by its size, its share of all labelled
customers and the mean and median of each unscaled feature.  Personas name
clusters by ordered rules that compare a cluster's medians with quartiles
of the whole labelled population, so the rules adapt to the data instead of
hard-coding amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["recency", "frequency", "monetary", "review_score"]

PERSONAS = [
    "Premium Loyalists",
    "High-Value Buyers",
    "At-Risk Customers",
    "Early-Churners",
    "Bargain Hunters",
]


def cluster_profile(labels: DataFrame) -> DataFrame:
    """Per cluster (noise included): size, share, mean and median of each feature."""
    aggs = [F.count(F.lit(1)).alias("size")]
    for c in FEATURES:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"mean_{c}"), F.percentile(x, F.lit(0.5)).alias(f"median_{c}")]
    per = labels.groupBy("cluster").agg(*aggs)
    total = labels.agg(F.count(F.lit(1))).scalar()
    cols = ["cluster", "size", (F.col("size") / total).alias("share")]
    for c in FEATURES:
        cols += [F.col(f"mean_{c}"), F.col(f"median_{c}").cast("double").alias(f"median_{c}")]
    return per.select(*cols)


def personas(profile: DataFrame, labels: DataFrame) -> DataFrame:
    """Name each cluster by the first rule it meets.

    * Premium Loyalists: buy more often than the typical customer (median
      frequency above the population's), spend in the top quarter and rate
      at or above the population median.
    * High-Value Buyers: median spend in the population's top quarter.
    * At-Risk Customers: median recency in the population's oldest quarter.
    * Early-Churners: median satisfaction in the population's lowest quarter.
    * Bargain Hunters: median spend in the population's lowest quarter.

    Clusters meeting no rule keep the name of the rule they come closest to
    (the spend rules first); noise is "Unsegmented".
    """
    quartiles = {
        c: labels.agg(F.percentile(F.col(c).cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))).scalar()
        for c in FEATURES
    }
    j = profile

    def p(c: str, i: int):
        return quartiles[c][i]

    rule = (
        F.when(F.col("cluster") < 0, F.lit("Unsegmented"))
        .when(
            (F.col("median_frequency") > p("frequency", 1))
            & (F.col("median_monetary") >= p("monetary", 2))
            & (F.col("median_review_score") >= p("review_score", 1)),
            F.lit(PERSONAS[0]),
        )
        .when(F.col("median_monetary") >= p("monetary", 2), F.lit(PERSONAS[1]))
        .when(F.col("median_recency") >= p("recency", 2), F.lit(PERSONAS[2]))
        .when(F.col("median_review_score") <= p("review_score", 0), F.lit(PERSONAS[3]))
        .when(F.col("median_monetary") <= p("monetary", 0), F.lit(PERSONAS[4]))
        .when(F.col("median_monetary") >= p("monetary", 1), F.lit(PERSONAS[1]))
        .otherwise(F.lit(PERSONAS[4]))
    )
    return j.select(
        "cluster",
        "size",
        "share",
        rule.alias("persona"),
        "median_recency",
        "median_frequency",
        "median_monetary",
        "median_review_score",
    )


CLUSTER_PROFILE_COLUMNS = ["cluster", "size", "share"] + [f"{k}_{c}" for c in FEATURES for k in ("mean", "median")]
