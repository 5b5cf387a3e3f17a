"""Lookups, rankings and frequency tables over the raw tables.

Filters are plain column predicates so Catalyst pushes them into the
Parquet scan; top-k reports use ``orderBy().limit()``, which Spark plans as
a per-partition top-k merged at the end (no full sort).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .orders import order_item_totals, order_payment_totals
from .ranking import global_rank


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Number of orders per non-NULL status, largest first."""
    return (
        orders.filter(F.col("order_status").isNotNull())
        .groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("n_orders"))
        .orderBy(F.desc("n_orders"), "order_status")
    )


def review_score_counts(reviews: DataFrame) -> DataFrame:
    """Number of review rows per non-NULL score, largest first."""
    return (
        reviews.filter(F.col("review_score").isNotNull())
        .groupBy("review_score")
        .agg(F.count(F.lit(1)).alias("n_reviews"))
        .orderBy(F.desc("n_reviews"), "review_score")
    )


def order_statuses(orders: DataFrame) -> DataFrame:
    """The distinct non-NULL statuses that occur."""
    return orders.select("order_status").filter(F.col("order_status").isNotNull()).distinct()


def orders_by_status(orders: DataFrame, status: str = "unavailable") -> DataFrame:
    """Orders with exactly this status (case and blanks matter)."""
    return orders.filter(F.col("order_status") == F.lit(status))


def orders_by_id_list(orders: DataFrame, ids: Iterable[str] | DataFrame) -> DataFrame:
    """Orders whose id is in ``ids``: a list, or a one-column DataFrame of ids.

    A left semi-join, so repeated ids never repeat rows.
    """
    if isinstance(ids, DataFrame):
        keys = ids.select(F.col(ids.columns[0]).alias("order_id"))
        return orders.join(keys, "order_id", "left_semi")
    keys = orders.sparkSession.createDataFrame([(i,) for i in ids], "order_id string")
    return orders.join(keys, "order_id", "left_semi")


def payment_order_ids(payments: DataFrame) -> DataFrame:
    return payments.select("order_id").distinct()


def item_order_ids(items: DataFrame) -> DataFrame:
    return items.select("order_id").distinct()


def orders_missing_dates(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders never approved, never handed to a carrier, or without payment."""
    paid = payment_order_ids(payments).withColumn("_paid", F.lit(True))
    flagged = orders.join(paid, "order_id", "left").select(
        "order_id",
        "order_status",
        F.col("order_approved_at").isNull().alias("never_approved"),
        F.col("order_delivered_carrier_date").isNull().alias("never_shipped"),
        F.col("_paid").isNull().alias("unpaid"),
    )
    return flagged.filter(F.col("never_approved") | F.col("never_shipped") | F.col("unpaid"))


def orders_preview(orders: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` orders with the smallest ids."""
    return orders.orderBy("order_id").limit(n)


def orders_ranked_by_payment(payments: DataFrame) -> DataFrame:
    """Every paid order, ranked from the largest payment total down."""
    totals = order_payment_totals(payments).select("order_id", "payment_value")
    return global_rank(totals, [F.desc("payment_value"), F.asc("order_id")], "payment_rank")


def top_orders_by_amount(items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest orders by item total, then by item count."""
    top = (
        order_item_totals(items)
        .orderBy(F.desc("total_amount"), F.desc("number_of_items"), F.asc("order_id"))
        .limit(k)
    )
    w = Window.orderBy(F.desc("total_amount"), F.desc("number_of_items"), F.asc("order_id"))
    return top.select(
        "order_id", "total_amount", "number_of_items", F.row_number().over(w).cast("int").alias("amount_rank")
    )


def smallest_payment_totals(payments: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` orders with the smallest payment totals, zero totals included."""
    bottom = (
        order_payment_totals(payments)
        .select("order_id", "payment_value")
        .orderBy(F.asc("payment_value"), F.asc("order_id"))
        .limit(k)
    )
    # The window runs over at most k rows.
    w = Window.orderBy(F.asc("payment_value"), F.asc("order_id"))
    return bottom.select("order_id", "payment_value", F.row_number().over(w).cast("int").alias("amount_rank"))


def orders_with_n_payments(payments: DataFrame, n: int = 4) -> DataFrame:
    """Orders paid in exactly ``n`` payment rows (repeats included)."""
    if n < 1:
        raise ValueError("n must be a positive integer")
    return (
        payments.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") == n)
        .select("order_id")
    )


def zero_paid_orders(payments: DataFrame) -> DataFrame:
    """Orders whose payments sum to exactly zero."""
    return (
        order_payment_totals(payments)
        .filter(F.col("payment_value") == 0)
        .select("order_id")
    )


def split_payment_drilldown(payments: DataFrame, n: int = 29) -> DataFrame:
    """Payment rows of orders paid in exactly ``n`` rows, with their order's
    total; one shuffle on ``order_id`` serves both the count and the total."""
    w = Window.partitionBy("order_id")
    return (
        payments.select(
            "order_id",
            "payment_sequential",
            "payment_type",
            "payment_installments",
            "payment_value",
            F.count(F.lit(1)).over(w).alias("_n"),
            F.sum("payment_value").over(w).cast("decimal(38,2)").alias("order_payment_total"),
        )
        .filter(F.col("_n") == n)
        .drop("_n")
        .orderBy("order_id", "payment_sequential")
    )


ORDER_STATUS_COUNTS_SQL = """
SELECT order_status, CAST(count(*) AS BIGINT) AS n_orders FROM shop_orders
WHERE order_status IS NOT NULL GROUP BY order_status
"""

REVIEW_SCORE_COUNTS_SQL = """
SELECT review_score, CAST(count(*) AS BIGINT) AS n_reviews FROM order_reviews
WHERE review_score IS NOT NULL GROUP BY review_score
"""

ORDER_STATUSES_SQL = "SELECT DISTINCT order_status FROM shop_orders WHERE order_status IS NOT NULL"

ORDERS_BY_STATUS_SQL = "SELECT * FROM shop_orders WHERE order_status = 'unavailable'"

ORDERS_BY_REVIEWED_IDS_SQL = "SELECT * FROM shop_orders WHERE order_id IN (SELECT order_id FROM order_reviews)"

ORDERS_MISSING_DATES_SQL = """
SELECT o.order_id, o.order_status,
       o.order_approved_at IS NULL AS never_approved,
       o.order_delivered_carrier_date IS NULL AS never_shipped,
       p.order_id IS NULL AS unpaid
FROM shop_orders o LEFT JOIN (SELECT DISTINCT order_id FROM order_payments) p USING (order_id)
WHERE o.order_approved_at IS NULL OR o.order_delivered_carrier_date IS NULL OR p.order_id IS NULL
"""

ORDERS_PREVIEW_SQL = "SELECT * FROM shop_orders ORDER BY order_id LIMIT 5"

ORDERS_RANKED_BY_PAYMENT_SQL = """
SELECT order_id, payment_value,
       CAST(row_number() OVER (ORDER BY payment_value DESC, order_id) AS BIGINT) AS payment_rank
FROM (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(38,2)) AS payment_value
      FROM order_payments GROUP BY order_id)
"""

TOP_ORDERS_BY_AMOUNT_SQL = """
SELECT order_id, total_amount, number_of_items,
       CAST(row_number() OVER (ORDER BY total_amount DESC, number_of_items DESC, order_id) AS INTEGER) AS amount_rank
FROM (SELECT order_id, CAST(sum(price + freight_value) AS DECIMAL(38,2)) AS total_amount,
             CAST(max(order_item_id) AS INTEGER) AS number_of_items
      FROM order_items GROUP BY order_id)
QUALIFY amount_rank <= 10
"""

SMALLEST_PAYMENT_TOTALS_SQL = """
SELECT order_id, payment_value,
       CAST(row_number() OVER (ORDER BY payment_value, order_id) AS INTEGER) AS amount_rank
FROM (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(38,2)) AS payment_value
      FROM order_payments GROUP BY order_id)
QUALIFY amount_rank <= 8
"""

ORDERS_WITH_4_PAYMENTS_SQL = "SELECT order_id FROM order_payments GROUP BY order_id HAVING count(*) = 4"

ZERO_PAID_ORDERS_SQL = """
SELECT order_id FROM order_payments GROUP BY order_id HAVING sum(payment_value) = 0
"""

SPLIT_PAYMENT_DRILLDOWN_SQL = """
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value,
       CAST(sum(payment_value) OVER (PARTITION BY order_id) AS DECIMAL(38,2)) AS order_payment_total
FROM order_payments
QUALIFY count(*) OVER (PARTITION BY order_id) = 29
"""
