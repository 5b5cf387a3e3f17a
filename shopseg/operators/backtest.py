"""Do customer scores foretell business? Past months are scored and compared with what followed."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import ts_literal
from ..sources import ShopTables, cut_lineage
from .insights import SCORES, better_is_more, value_scores
from .rfms import monthly_rfms_snapshots


def _month_starts(first: datetime, last: datetime) -> list[datetime]:
    """Month starts after ``first``, up to ``last``."""
    months, at = [], datetime(first.year + first.month // 12, first.month % 12 + 1, 1)
    while at <= last:
        months.append(at)
        at = datetime(at.year + at.month // 12, at.month % 12 + 1, 1)
    return months


def score_backtest(t: ShopTables, spend: DataFrame, days: int = 90) -> DataFrame:
    """For each past month, feature and score: customers, how many bought again within ``days``, and for how much.

    ``spend`` has ``order_id`` and ``monetary``. Only months whose ``days`` are over by
    the latest purchase count. Customers without a score form a row of their own.
    """
    first, last = t.orders.agg(F.min("order_purchase_timestamp"), F.max("order_purchase_timestamp")).first()
    months = _month_starts(first, last - timedelta(days=days)) if first else []
    schema = "month_start timestamp_ntz, feature string, score int, n_customers long, n_returned long, return_rate double, spend decimal(38,2)"
    if not months:
        return t.orders.sparkSession.createDataFrame([], schema)
    snapshots = monthly_rfms_snapshots(t, months[0], months[-1], unknown=False)
    at = F.col("order_purchase_timestamp")
    begun = F.filter(F.array(*map(ts_literal, months)), lambda m: (m < at) & (at <= m + F.expr(f"INTERVAL {int(days)} DAYS")))
    persons = t.customers.select("customer_id", "customer_unique_id")
    later = (
        t.orders.select("order_id", "customer_id", F.explode(begun).alias("month_start"))
        .join(persons, "customer_id")
        .join(spend.select("order_id", "monetary"), "order_id", "left")
        .groupBy("month_start", "customer_unique_id")
        .agg(F.sum(F.coalesce(F.col("monetary").cast("decimal(38,2)"), F.lit(0))).alias("spent"))
    )
    # Customers are counted by value before they are scored, so only values are ranked and joined.
    features = [f for f, _, _ in SCORES]
    rows = snapshots.select(F.col("snapshot_month").alias("month_start"), "customer_unique_id", *better_is_more())
    rows = rows.join(later, ["month_start", "customer_unique_id"], "left").drop("customer_unique_id")
    counts = rows.unpivot(["month_start", "spent"], features, "feature", "value").groupBy("month_start", "feature", "value")
    counts = cut_lineage(counts.agg(F.count(F.lit(1)).alias("n"), F.count("spent").alias("returned"), F.sum("spent").alias("spent")))
    named = F.when(F.col("feature") == "review_score", "satisfaction").otherwise(F.col("feature"))
    return value_scores(counts, ["month_start", "feature"]).groupBy("month_start", named.alias("feature"), "score").agg(
        F.sum("n").alias("n_customers"),
        F.sum("returned").alias("n_returned"),
        (F.sum("returned") / F.sum("n")).alias("return_rate"),
        F.coalesce(F.sum("spent"), F.lit(0)).cast("decimal(38,2)").alias("spend"),
    )
