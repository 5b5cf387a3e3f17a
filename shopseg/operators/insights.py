"""What marketing asks of the order history: cohorts, score grids and the effect of late deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources import cut_lineage, stored
from .drift import running_sums
from .orders import order_review_scores

#: Feature, name of its score, and whether a larger value is worse.
SCORES = (("recency", "recency_score", True), ("frequency", "frequency_score", False), ("monetary", "monetary_score", False), ("review_score", "satisfaction_score", False))


def cohort_retention(orders: DataFrame, customers: DataFrame, spend: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: active persons, their share and spend.

    ``spend`` has ``order_id`` and ``monetary``.  Orders without a customer
    record are left out."""
    bought = (
        orders.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .join(spend.select("order_id", "monetary"), "order_id", "left")
        .groupBy("customer_unique_id", F.date_trunc("month", "order_purchase_timestamp").cast("timestamp_ntz").alias("month"))
        .agg(F.sum(F.col("monetary").cast("decimal(28,2)")).alias("spend"))
    )
    first = bought.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = bought.join(first, "customer_unique_id").groupBy("cohort_month", since.cast("int").alias("months_since"))
    active = active.agg(F.count(F.lit(1)).alias("n_active"), F.sum("spend").cast("decimal(38,2)").alias("spend"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "n_active", (F.col("n_active") / F.col("cohort_size")).alias("retention"), "spend"
    )


def delivery_satisfaction(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Delivered orders and their mean review score by days after the promised date."""
    late = F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date"))
    delivered = orders.select("order_id", late.alias("days_late")).filter("days_late is not null")
    return (
        delivered.join(order_review_scores(reviews), "order_id", "left")
        .groupBy("days_late")
        .agg(F.count(F.lit(1)).alias("n_orders"), F.count("review_score").alias("n_reviewed"), F.avg(F.col("review_score").cast("double")).alias("mean_review_score"))
    )


def better_is_more() -> list[Column]:
    """The scored features as numbers of which the larger is the better one."""
    return [F.col(f).cast("double") if not larger_is_worse else (-F.col(f)).cast("double").alias(f) for f, _, larger_is_worse in SCORES]


def value_scores(counts: DataFrame, keys: list[str]) -> DataFrame:
    """``counts``, one row for each ``value`` of ``keys`` held by ``n`` persons, with the value's ``score`` from 1 to 5.

    Ranks come from running sums over distinct values, so persons are never sorted."""
    present = counts.filter("value is not null")
    known = present.groupBy(*keys).agg(F.sum("n").alias("known"))
    ranked = running_sums(present, keys, "value", ["n"]).join(known, keys)
    score = F.expr("1 + (5 * (cum_n - n)) div known").cast("int")
    missing = counts.filter("value is null").withColumn("score", F.lit(None).cast("int"))
    return ranked.select(*counts.columns, score.alias("score")).unionByName(missing)


def rfms_scores(rfms: DataFrame) -> DataFrame:
    """Each person's scores from 1 to 5: five times the share of persons who do strictly worse.

    Persons with equal values score alike, and a missing value has no score."""
    persons = rfms.filter("customer_unique_id is not null").withColumn("monetary", F.col("monetary").cast("decimal(38,2)"))
    out = stored(persons.select("customer_unique_id", *better_is_more()))
    values = out.unpivot([], [f for f, _, _ in SCORES], "feature", "value")
    scores = stored(value_scores(cut_lineage(values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))), ["feature"]))
    for feature, score, _ in SCORES:
        of_value = scores.filter((F.col("feature") == feature) & F.col("value").isNotNull())
        out = out.join(of_value.select(F.col("value").alias(feature), F.col("score").alias(score)), feature, "left")
    return out.select("customer_unique_id", *(s for _, s, _ in SCORES))


COHORT_RETENTION_SQL = """
WITH i AS (SELECT order_id, sum(price + freight_value) AS v FROM order_items GROUP BY order_id),
p AS (SELECT order_id, sum(payment_value) AS v FROM order_payments GROUP BY order_id),
b AS (SELECT customer_unique_id AS c, date_trunc('month', order_purchase_timestamp) AS m, coalesce(p.v, i.v) AS v
      FROM shop_orders JOIN shop_customers USING (customer_id) LEFT JOIN i USING (order_id) LEFT JOIN p USING (order_id)),
f AS (SELECT *, min(m) OVER (PARTITION BY c) AS cohort FROM b),
s AS (SELECT cohort, count(DISTINCT c) AS size FROM f GROUP BY cohort)
SELECT CAST(cohort AS TIMESTAMP) AS cohort_month, CAST(date_diff('month', cohort, m) AS INTEGER) AS months_since, size AS cohort_size,
       count(DISTINCT c) AS n_active, count(DISTINCT c) / size AS retention, CAST(sum(v) AS DECIMAL(38,2)) AS spend
FROM f JOIN s USING (cohort) GROUP BY cohort, m, size
"""

DELIVERY_SATISFACTION_SQL = """
WITH r AS (SELECT order_id, round_even(avg(review_score), 1) AS score FROM order_reviews GROUP BY order_id)
SELECT CAST(order_delivered_customer_date AS DATE) - CAST(order_estimated_delivery_date AS DATE) AS days_late,
       count(*) AS n_orders, count(score) AS n_reviewed, avg(score) AS mean_review_score
FROM shop_orders LEFT JOIN r USING (order_id) WHERE order_delivered_customer_date IS NOT NULL GROUP BY 1
"""
