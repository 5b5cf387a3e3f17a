"""Order-grain reductions: every side is reduced to one row per order before
it is joined, so items, payments and reviews never multiply an order.

The three reductions keyed by ``order_id`` are hash-partitioned on that key;
joined to the orders table they share one partitioning, so the order-grain
wide row costs one shuffle per input and no re-shuffle between the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import line_amount, mean_tenths_half_even, whole_days
from ..sources import ShopTables

MONEY_SUM = "decimal(38,2)"


def order_line_amounts(items: DataFrame) -> DataFrame:
    """Amount of each sold unit, price plus freight; one row per item row."""
    return items.select(
        "order_id",
        "order_item_id",
        "product_id",
        line_amount().cast("decimal(19,2)").alias("amount"),
    )


def order_item_totals(items: DataFrame) -> DataFrame:
    """Per order: the largest item position and the exact item total.

    ``number_of_items`` is the largest ``order_item_id``, not a row count
    (positions 1 and 3 give 3); ``basket_features`` has the true count.
    """
    return items.groupBy("order_id").agg(
        F.max("order_item_id").cast("int").alias("number_of_items"),
        F.sum(line_amount()).cast(MONEY_SUM).alias("total_amount"),
    )


def order_payment_totals(payments: DataFrame) -> DataFrame:
    """Per order: the exact sum of its payments and the number of payment rows."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").cast(MONEY_SUM).alias("payment_value"),
        F.count(F.lit(1)).alias("n_payment_rows"),
    )


def order_review_tenths(reviews: DataFrame) -> DataFrame:
    """Per order: the mean review score in tenths, rounded half to even.

    Kept as an integer so that the per-person mean of these rounded means
    can be computed exactly as well.
    """
    return reviews.groupBy("order_id").agg(
        mean_tenths_half_even(F.sum("review_score"), F.count("review_score")).alias("review_tenths")
    )


def order_review_scores(reviews: DataFrame) -> DataFrame:
    """Per order: mean review score rounded half to even to one decimal
    (5, 4, 4, 4 give 4.2)."""
    return order_review_tenths(reviews).select(
        "order_id", (F.col("review_tenths").cast("double") / 10.0).alias("review_score")
    )


def purchase_anchor(orders: DataFrame) -> DataFrame:
    """One row: the latest purchase of the whole orders table."""
    return orders.agg(F.max("order_purchase_timestamp").alias("_anchor"))


def order_recency(orders: DataFrame) -> DataFrame:
    """Per order: whole days from its purchase to the latest purchase overall.

    The anchor is a scalar subquery: one partial max per task, evaluated
    once and shipped to every task as a constant.
    """
    anchor = purchase_anchor(orders).scalar()
    return orders.select(
        "order_id",
        "customer_id",
        "order_purchase_timestamp",
        whole_days(F.col("order_purchase_timestamp"), anchor).alias("recency"),
    )


def order_spend(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: payments when present, otherwise the item total.

    A zero payment stays zero; an order with neither keeps a NULL spend.
    Items and payments of ids the orders table lacks are ignored.
    """
    pay = order_payment_totals(payments).select("order_id", "payment_value")
    itm = order_item_totals(items).select("order_id", "total_amount")
    return (
        orders.select("order_id")
        .join(pay, "order_id", "left")
        .join(itm, "order_id", "left")
        .select(
            "order_id",
            "payment_value",
            "total_amount",
            F.coalesce("payment_value", "total_amount").cast(MONEY_SUM).alias("monetary"),
        )
    )


def order_facts(t: ShopTables) -> DataFrame:
    """One row per order with recency, spend and review tenths (no person yet)."""
    return facts_from_parts(
        t.orders,
        order_payment_totals(t.payments).select("order_id", "payment_value"),
        order_item_totals(t.items).select("order_id", "total_amount"),
        order_review_tenths(t.reviews),
    )


def facts_from_parts(
    orders: DataFrame, payment_totals: DataFrame, item_totals: DataFrame, review_tenths: DataFrame
) -> DataFrame:
    """Join the order-grain reductions to the orders: payments when present,
    else the item total, and the review tenths."""
    return (
        order_recency(orders)
        .join(payment_totals.select("order_id", "payment_value"), "order_id", "left")
        .join(item_totals.select("order_id", "total_amount"), "order_id", "left")
        .join(review_tenths.select("order_id", "review_tenths"), "order_id", "left")
        .select(
            "order_id",
            "customer_id",
            "order_purchase_timestamp",
            "recency",
            F.coalesce("payment_value", "total_amount").cast(MONEY_SUM).alias("monetary"),
            "review_tenths",
        )
    )


def order_person_rows(t: ShopTables, customer_join: str = "left") -> DataFrame:
    """One row per order with its person and location, plus ``review_tenths``.

    Orders whose ``customer_id`` has no record keep NULL person and location
    columns (``customer_join="left"``); ``"inner"`` drops them instead.
    """
    return person_rows(order_facts(t), t.customers, customer_join)


def person_rows(facts: DataFrame, customers: DataFrame, customer_join: str = "left") -> DataFrame:
    """Attach the customer record (person and location) to order facts."""
    cust = customers.select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    )
    return (
        facts.join(cust, "customer_id", customer_join)
        .select(
            "order_id",
            "customer_unique_id",
            "recency",
            "monetary",
            (F.col("review_tenths").cast("double") / 10.0).alias("review_score"),
            "review_tenths",
            "order_purchase_timestamp",
            "customer_zip_code_prefix",
            "customer_city",
            "customer_state",
        )
    )


WIDE_COLUMNS = [
    "order_id",
    "customer_unique_id",
    "recency",
    "monetary",
    "review_score",
    "order_purchase_timestamp",
    "customer_zip_code_prefix",
    "customer_city",
    "customer_state",
]


def order_wide_rows(t: ShopTables) -> DataFrame:
    """One wide row per order: person, location, recency, spend, review score."""
    return order_person_rows(t).select(*WIDE_COLUMNS)


# DuckDB statements over views named like the tables; each states what the
# operator above returns, for tests.
ORDER_LINE_AMOUNTS_SQL = """
SELECT order_id, order_item_id, product_id, CAST(price + freight_value AS DECIMAL(19,2)) AS amount
FROM order_items
"""

ORDER_ITEM_TOTALS_SQL = """
SELECT order_id, CAST(max(order_item_id) AS INTEGER) AS number_of_items,
       CAST(sum(price + freight_value) AS DECIMAL(38,2)) AS total_amount
FROM order_items GROUP BY order_id
"""

ORDER_PAYMENT_TOTALS_SQL = """
SELECT order_id, CAST(sum(payment_value) AS DECIMAL(38,2)) AS payment_value,
       CAST(count(*) AS BIGINT) AS n_payment_rows
FROM order_payments GROUP BY order_id
"""

# Half-to-even rounding of 10 * s / n in integers: q = floor((20s + n) / 2n),
# stepped back by one on an exact tie that landed on an odd number.
ORDER_REVIEW_SCORES_SQL = """
WITH g AS (
  SELECT order_id, CAST(sum(review_score) AS BIGINT) AS s, CAST(count(review_score) AS BIGINT) AS n
  FROM order_reviews GROUP BY order_id
), q AS (
  SELECT order_id, n, s,
         CASE WHEN n = 0 THEN NULL ELSE (20 * s + n) // (2 * n) END AS t,
         CASE WHEN n = 0 THEN NULL ELSE (20 * s + n) % (2 * n) END AS r
  FROM g
)
SELECT order_id,
       CAST(CASE WHEN t IS NULL THEN NULL
                 WHEN r = 0 AND t % 2 = 1 THEN t - 1 ELSE t END AS DOUBLE) / 10.0 AS review_score
FROM q
"""

ORDER_RECENCY_SQL = """
SELECT order_id, customer_id, order_purchase_timestamp,
       CAST(date_sub('day', order_purchase_timestamp,
                     (SELECT max(order_purchase_timestamp) FROM shop_orders)) AS BIGINT) AS recency
FROM shop_orders
"""

ORDER_SPEND_SQL = """
WITH p AS (SELECT order_id, sum(payment_value) AS pv FROM order_payments GROUP BY order_id),
     i AS (SELECT order_id, sum(price + freight_value) AS ta FROM order_items GROUP BY order_id)
SELECT o.order_id,
       CAST(p.pv AS DECIMAL(38,2)) AS payment_value,
       CAST(i.ta AS DECIMAL(38,2)) AS total_amount,
       CAST(coalesce(p.pv, i.ta) AS DECIMAL(38,2)) AS monetary
FROM shop_orders o LEFT JOIN p USING (order_id) LEFT JOIN i USING (order_id)
"""

ORDER_WIDE_ROWS_SQL = (
    """
WITH rs AS ("""
    + ORDER_REVIEW_SCORES_SQL
    + """), rc AS ("""
    + ORDER_RECENCY_SQL
    + """), sp AS ("""
    + ORDER_SPEND_SQL
    + """)
SELECT rc.order_id, c.customer_unique_id, rc.recency, sp.monetary, rs.review_score,
       rc.order_purchase_timestamp, c.customer_zip_code_prefix, c.customer_city, c.customer_state
FROM rc JOIN sp USING (order_id)
LEFT JOIN rs USING (order_id)
LEFT JOIN shop_customers c ON c.customer_id = rc.customer_id
"""
)
