"""Basket features: the true size of each order and its spend per item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import line_amount


def basket_features(items: DataFrame) -> DataFrame:
    """Per order: the number of item rows (a true count, repeats included),
    the exact item total, and the spend per item."""
    return (
        items.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("n_items"), F.sum(line_amount()).cast("decimal(38,2)").alias("items_amount"))
        .withColumn(
            "spend_per_item", F.try_divide(F.col("items_amount").cast("double"), F.col("n_items").cast("double"))
        )
    )


BASKET_FEATURES_SQL = """
SELECT order_id, CAST(count(*) AS BIGINT) AS n_items,
       CAST(sum(price + freight_value) AS DECIMAL(38,2)) AS items_amount,
       CAST(sum(price + freight_value) AS DOUBLE) / count(*) AS spend_per_item
FROM order_items GROUP BY order_id
"""
