"""Source audits: keys, coverage across tables, and payment reconciliation.

Set differences and intersections of order ids are semi- and anti-joins on
the distinct ids of each side; the coverage audit reduces all three tables
in one ``groupBy(order_id)`` over a union of partially aggregated sides
instead of two full outer joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import ShopTables
from .lookups import item_order_ids, payment_order_ids
from .orders import order_item_totals, order_payment_totals

# The identifier columns whose key property is checked, per table.
KEY_COLUMNS = [
    ("shop_orders", "order_id"),
    ("shop_orders", "customer_id"),
    ("shop_customers", "customer_id"),
    ("shop_customers", "customer_unique_id"),
    ("order_items", "order_id"),
    ("order_items", "product_id"),
    ("order_payments", "order_id"),
    ("order_reviews", "order_id"),
    ("order_reviews", "review_id"),
]


def _per_table(t: ShopTables, spec: list[tuple[str, str]], build) -> DataFrame:
    tables = t.as_dict()
    parts = []
    for table in dict.fromkeys(name for name, _ in spec):
        cols = [c for name, c in spec if name == table]
        parts.append(build(table, tables[table], cols))
    return reduce(DataFrame.unionByName, parts)


def key_check(t: ShopTables, spec: list[tuple[str, str]] = KEY_COLUMNS) -> DataFrame:
    """Whether each listed column is a key: as many distinct non-NULL values
    as rows, so one NULL or one repeat makes it false."""

    def build(table, df, cols):
        aggs = [F.count(F.lit(1)).alias("n_rows")] + [F.count_distinct(c).alias(c) for c in cols]
        wide = df.agg(*aggs)
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        return wide.selectExpr(
            f"'{table}' AS table_name", "n_rows", f"stack({len(cols)}, {stack}) AS (column_name, n_distinct)"
        ).select(
            "table_name",
            "column_name",
            "n_rows",
            F.col("n_distinct").cast("bigint").alias("n_distinct"),
            (F.col("n_distinct") == F.col("n_rows")).alias("is_key"),
        )

    return _per_table(t, spec, build)


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders that have no item rows, with their status."""
    return orders.join(item_order_ids(items), "order_id", "left_anti").select("order_id", "order_status")


def orders_without_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders that have no payment rows, with their status."""
    return orders.join(payment_order_ids(payments), "order_id", "left_anti").select("order_id", "order_status")


def itemised_orders_without_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders with item rows but no payment rows: these use the item-total fallback."""
    return item_order_ids(items).join(payment_order_ids(payments), "order_id", "left_anti")


def paid_and_itemised_orders(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders present in both the item and the payment tables."""
    return item_order_ids(items).join(payment_order_ids(payments), "order_id", "left_semi")


def zero_paid_orders_with_items(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Zero-paid orders that nonetheless have item rows, with their item total."""
    zero = order_payment_totals(payments).filter(F.col("payment_value") == 0).select("order_id")
    return zero.join(order_item_totals(items), "order_id").select("order_id", "total_amount")


def missing_items_by_status(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per status: its orders, how many have item rows, and the sorted list
    of the ids of those that have none."""
    flagged = orders.filter(F.col("order_status").isNotNull()).join(
        item_order_ids(items).withColumn("_has", F.lit(True)), "order_id", "left"
    )
    missing = F.col("_has").isNull()
    return flagged.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("nb_order_in_order_table"),
        F.sort_array(F.collect_list(F.when(missing, F.col("order_id")))).alias("order_not_in_items_table"),
        F.count_if(~missing).alias("nb_in_table_item"),
        F.count_if(missing).alias("nb_not_in_table_item"),
    )


def missing_item_orders_by_status(orders: DataFrame, items: DataFrame) -> DataFrame:
    """The same finding in long form, one row per (status, missing order),
    for exports too large to hold a status's ids in one cell."""
    return orders.filter(F.col("order_status").isNotNull()).join(
        item_order_ids(items), "order_id", "left_anti"
    ).select("order_status", "order_id")


def coverage_audit(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Which orders appear in which of the three tables, and whether
    zero-paid orders have items: one row per combination that occurs."""
    zero = F.lit(None).cast("decimal(38,2)")
    o = orders.select("order_id").distinct().select(
        "order_id", F.lit(1).alias("o"), F.lit(0).alias("i"), F.lit(0).alias("p"), zero.alias("pay")
    )
    i = item_order_ids(items).select(
        "order_id", F.lit(0).alias("o"), F.lit(1).alias("i"), F.lit(0).alias("p"), zero.alias("pay")
    )
    p = order_payment_totals(payments).select(
        "order_id", F.lit(0).alias("o"), F.lit(0).alias("i"), F.lit(1).alias("p"), F.col("payment_value").alias("pay")
    )
    per_id = (
        o.unionByName(i)
        .unionByName(p)
        .groupBy("order_id")
        .agg(F.max("o").alias("o"), F.max("i").alias("i"), F.max("p").alias("p"), F.sum("pay").alias("pay"))
    )
    return (
        per_id.select(
            (F.col("o") == 1).alias("in_orders"),
            (F.col("i") == 1).alias("in_items"),
            (F.col("p") == 1).alias("in_payments"),
            F.when(F.col("p") == 1, F.col("pay") == 0).alias("zero_paid"),
        )
        .groupBy("in_orders", "in_items", "in_payments", "zero_paid")
        .agg(F.count(F.lit(1)).alias("n_orders"))
    )


def payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Each order's item total against its payment total, both rounded half
    to even to a whole unit before comparing."""
    itm = order_item_totals(items).select("order_id", F.col("total_amount").alias("items_amount"))
    pay = order_payment_totals(payments).select("order_id", F.col("payment_value").alias("payment_amount"))
    return itm.join(pay, "order_id", "inner").select(
        "order_id",
        "items_amount",
        "payment_amount",
        (F.bround("items_amount", 0) == F.bround("payment_amount", 0)).alias("matches"),
    )


def reconciliation_summary(reconciliation: DataFrame) -> DataFrame:
    """Matches among compared orders, with exact grand totals of both sides."""
    return reconciliation.agg(
        F.count(F.lit(1)).alias("n_compared"),
        F.count_if("matches").alias("n_matching"),
        F.sum("items_amount").cast("decimal(38,2)").alias("items_total"),
        F.sum("payment_amount").cast("decimal(38,2)").alias("payments_total"),
    ).select(
        "n_compared",
        "n_matching",
        "items_total",
        "payments_total",
        (F.try_divide(F.col("n_matching").cast("double"), F.col("n_compared").cast("double")) * 100).alias(
            "match_pct"
        ),
    )


def source_checks(t: ShopTables) -> DataFrame:
    """``check`` and ``value`` over the whole tables.  Every table is reduced to
    one row per order first, and all checks are counted in one pass over those."""
    customers = t.customers.select("customer_id", F.lit(True).alias("has_customer")).distinct()
    orders = t.orders.join(customers, "customer_id", "left").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("has_customer").isNull()).alias("strangers"),
        F.count_if(F.col("order_purchase_timestamp").isNull()).alias("timeless"),
    )
    reviews = t.reviews.select("order_id", F.lit(True).alias("reviewed")).distinct()
    each = (
        orders.join(order_item_totals(t.items).select("order_id", "total_amount"), "order_id", "full")
        .join(order_payment_totals(t.payments).select("order_id", "payment_value"), "order_id", "full")
        .join(reviews, "order_id", "left")
    )
    own, items, paid = (F.col(c).isNotNull() for c in ("n", "total_amount", "payment_value"))
    named = own & F.col("order_id").isNotNull()
    same = F.bround("total_amount", 0) == F.bround("payment_value", 0)
    checks = {
        "n_orders": F.sum("n"),
        "orders_without_items": F.count_if(named & ~items),
        "orders_without_payments": F.count_if(named & ~paid),
        "orders_without_reviews": F.count_if(named & F.col("reviewed").isNull()),
        "itemised_without_payments": F.count_if(items & ~paid),
        "zero_paid_orders": F.count_if(F.col("payment_value") == 0),
        "orders_without_customer": F.sum("strangers"),
        "missing_purchase_times": F.sum("timeless"),
        "compared_orders": F.count_if(items & paid),
        "matching_orders": F.count_if(same),
        "order_id_is_key": F.when(F.count_if(own & (F.col("order_id").isNull() | (F.col("n") > 1))) == 0, 1).otherwise(0),
    }
    counted = each.agg(*(F.coalesce(v, F.lit(0)).cast("bigint").alias(k) for k, v in checks.items()))
    return counted.unpivot([], list(checks), "check", "value")



def orders_without_purchase_time(orders: DataFrame) -> DataFrame:
    """Orders with no purchase time (the feature job needs every one)."""
    return orders.filter(F.col("order_purchase_timestamp").isNull()).select("order_id", "order_status")


KEY_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT {c}) AS BIGINT) AS n_distinct, count(DISTINCT {c}) = count(*) AS is_key FROM {t}"""
    for t, c in KEY_COLUMNS
)

ORDERS_WITHOUT_ITEMS_SQL = """
SELECT order_id, order_status FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM order_items)
"""

ORDERS_WITHOUT_PAYMENTS_SQL = """
SELECT order_id, order_status FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM order_payments)
"""

ITEMISED_ORDERS_WITHOUT_PAYMENTS_SQL = """
SELECT DISTINCT order_id FROM order_items WHERE order_id NOT IN (SELECT order_id FROM order_payments)
"""

PAID_AND_ITEMISED_ORDERS_SQL = """
SELECT DISTINCT order_id FROM order_items WHERE order_id IN (SELECT order_id FROM order_payments)
"""

ZERO_PAID_ORDERS_WITH_ITEMS_SQL = """
SELECT order_id, CAST(sum(price + freight_value) AS DECIMAL(38,2)) AS total_amount FROM order_items
WHERE order_id IN (SELECT order_id FROM order_payments GROUP BY order_id HAVING sum(payment_value) = 0)
GROUP BY order_id
"""

MISSING_ITEMS_BY_STATUS_SQL = """
WITH f AS (
  SELECT o.order_id, o.order_status, i.order_id IS NULL AS missing
  FROM shop_orders o LEFT JOIN (SELECT DISTINCT order_id FROM order_items) i USING (order_id)
  WHERE o.order_status IS NOT NULL
)
SELECT order_status, CAST(count(*) AS BIGINT) AS nb_order_in_order_table,
       coalesce(list_sort(list(order_id) FILTER (WHERE missing)), []) AS order_not_in_items_table,
       CAST(count(*) FILTER (WHERE NOT missing) AS BIGINT) AS nb_in_table_item,
       CAST(count(*) FILTER (WHERE missing) AS BIGINT) AS nb_not_in_table_item
FROM f GROUP BY order_status
"""

COVERAGE_AUDIT_SQL = """
WITH ids AS (
  SELECT order_id FROM shop_orders UNION SELECT order_id FROM order_items UNION SELECT order_id FROM order_payments
), p AS (SELECT order_id, sum(payment_value) AS pv FROM order_payments GROUP BY order_id)
SELECT ids.order_id IN (SELECT order_id FROM shop_orders) AS in_orders,
       ids.order_id IN (SELECT order_id FROM order_items) AS in_items,
       p.order_id IS NOT NULL AS in_payments,
       CASE WHEN p.order_id IS NULL THEN NULL ELSE p.pv = 0 END AS zero_paid,
       CAST(count(*) AS BIGINT) AS n_orders
FROM ids LEFT JOIN p USING (order_id)
GROUP BY ALL
"""

PAYMENT_RECONCILIATION_SQL = """
WITH i AS (SELECT order_id, CAST(sum(price + freight_value) AS DECIMAL(38,2)) AS a FROM order_items GROUP BY order_id),
     p AS (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(38,2)) AS b FROM order_payments GROUP BY order_id)
SELECT order_id, a AS items_amount, b AS payment_amount, round_even(a, 0) = round_even(b, 0) AS matches
FROM i JOIN p USING (order_id)
"""

RECONCILIATION_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_compared, CAST(count(*) FILTER (WHERE matches) AS BIGINT) AS n_matching,
       CAST(sum(items_amount) AS DECIMAL(38,2)) AS items_total,
       CAST(sum(payment_amount) AS DECIMAL(38,2)) AS payments_total,
       100.0 * count(*) FILTER (WHERE matches) / nullif(count(*), 0) AS match_pct
FROM ({PAYMENT_RECONCILIATION_SQL})
"""
