"""Ready-to-run reports over a folder of the five tables.

Each function takes a session and the folder holding the tables and returns
the report as a lazy DataFrame, with the default parameters a data team
would use; the operators they wrap take DataFrames and parameters directly.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..operators import audit, backtest, baskets, histograms, insights, lookups, orders, profile, rfms
from ..sources import checkpoint_dir, read_tables, write_table

log = logging.getLogger(__name__)


def order_line_amounts(spark: SparkSession, path: str) -> DataFrame:
    return orders.order_line_amounts(read_tables(spark, path).items)


def order_item_totals(spark: SparkSession, path: str) -> DataFrame:
    return orders.order_item_totals(read_tables(spark, path).items)


def order_payment_totals(spark: SparkSession, path: str) -> DataFrame:
    return orders.order_payment_totals(read_tables(spark, path).payments)


def order_review_scores(spark: SparkSession, path: str) -> DataFrame:
    return orders.order_review_scores(read_tables(spark, path).reviews)


def order_recency(spark: SparkSession, path: str) -> DataFrame:
    return orders.order_recency(read_tables(spark, path).orders)


def order_spend(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return orders.order_spend(t.orders, t.items, t.payments)


def order_wide_rows(spark: SparkSession, path: str) -> DataFrame:
    return orders.order_wide_rows(read_tables(spark, path))


def basket_features(spark: SparkSession, path: str) -> DataFrame:
    return baskets.basket_features(read_tables(spark, path).items)


def rfms_table(spark: SparkSession, path: str) -> DataFrame:
    return rfms.rfms_table(read_tables(spark, path))


def rfm_without_reviews(spark: SparkSession, path: str) -> DataFrame:
    return rfms.rfm_without_reviews(read_tables(spark, path))


def active_reviewers(spark: SparkSession, path: str) -> DataFrame:
    return rfms.active_reviewers(rfms_table(spark, path))


def silent_customers(spark: SparkSession, path: str) -> DataFrame:
    return rfms.silent_customers(rfms_table(spark, path))


def reviewer_share(spark: SparkSession, path: str) -> DataFrame:
    return rfms.reviewer_share(rfms_table(spark, path))


def baseline_cutoff(spark: SparkSession, path: str, split_date: str = "2017-12", month_end: bool = False) -> DataFrame:
    return rfms.baseline_cutoff(active_reviewers(spark, path), split_date, month_end)


def clustering_input(spark: SparkSession, path: str, split_date: str = "2017-12", month_end: bool = False) -> DataFrame:
    """The rows that the segmentation model takes; those it can't take are counted in the log."""
    cutoff = baseline_cutoff(spark, path, split_date, month_end)
    log.info("left out of the baseline: %s", rfms.clustering_input_report(cutoff).first().asDict())
    return rfms.clustering_input(cutoff)


def rfms_as_of(spark: SparkSession, path: str, as_of: str = "2018-01-01 00:00:00") -> DataFrame:
    return rfms.rfms_as_of(read_tables(spark, path), as_of)


def monthly_rfms_snapshots(spark: SparkSession, path: str, out_path: str | None = None) -> DataFrame:
    """Write the history as one table partitioned by snapshot month, so that a month is read
    without the others, and return it from there."""
    out_path = out_path or f"{checkpoint_dir(spark).rstrip('/')}/monthly-rfms-{uuid.uuid4().hex}"
    snapshots = rfms.monthly_rfms_snapshots(read_tables(spark, path))
    write_table(snapshots, out_path, partition_by=["snapshot_month"])
    return spark.read.schema(snapshots.schema).parquet(out_path).select(snapshots.columns)


def column_histograms(spark: SparkSession, path: str, bins: int = 20) -> DataFrame:
    return histograms.column_histograms(read_tables(spark, path), bins)


def order_status_counts(spark: SparkSession, path: str) -> DataFrame:
    return lookups.order_status_counts(read_tables(spark, path).orders)


def review_score_counts(spark: SparkSession, path: str) -> DataFrame:
    return lookups.review_score_counts(read_tables(spark, path).reviews)


def order_statuses(spark: SparkSession, path: str) -> DataFrame:
    return lookups.order_statuses(read_tables(spark, path).orders)


def orders_by_status(spark: SparkSession, path: str, status: str = "unavailable") -> DataFrame:
    return lookups.orders_by_status(read_tables(spark, path).orders, status)


def orders_by_id_list(spark: SparkSession, path: str, ids: list[str] | None = None) -> DataFrame:
    """Orders whose ids are in ``ids``.  Without a list, those that appear in the
    review table: a long list with repeats and ids the orders table lacks."""
    t = read_tables(spark, path)
    return lookups.orders_by_id_list(t.orders, t.reviews.select("order_id") if ids is None else ids)


def orders_missing_dates(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return lookups.orders_missing_dates(t.orders, t.payments)


def orders_preview(spark: SparkSession, path: str, n: int = 5) -> DataFrame:
    return lookups.orders_preview(read_tables(spark, path).orders, n)


def orders_ranked_by_payment(spark: SparkSession, path: str) -> DataFrame:
    return lookups.orders_ranked_by_payment(read_tables(spark, path).payments)


def top_orders_by_amount(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    return lookups.top_orders_by_amount(read_tables(spark, path).items, k)


def smallest_payment_totals(spark: SparkSession, path: str, k: int = 8) -> DataFrame:
    return lookups.smallest_payment_totals(read_tables(spark, path).payments, k)


def orders_with_n_payments(spark: SparkSession, path: str, n: int = 4) -> DataFrame:
    return lookups.orders_with_n_payments(read_tables(spark, path).payments, n)


def zero_paid_orders(spark: SparkSession, path: str) -> DataFrame:
    return lookups.zero_paid_orders(read_tables(spark, path).payments)


def split_payment_drilldown(spark: SparkSession, path: str, n: int = 29) -> DataFrame:
    return lookups.split_payment_drilldown(read_tables(spark, path).payments, n)


def key_check(spark: SparkSession, path: str) -> DataFrame:
    return audit.key_check(read_tables(spark, path))


def orders_without_items(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return audit.orders_without_items(t.orders, t.items)


def orders_without_payments(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return audit.orders_without_payments(t.orders, t.payments)


def itemised_orders_without_payments(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return audit.itemised_orders_without_payments(t.items, t.payments)


def paid_and_itemised_orders(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return audit.paid_and_itemised_orders(t.items, t.payments)


def zero_paid_orders_with_items(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return audit.zero_paid_orders_with_items(t.items, t.payments)


def missing_items_by_status(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return audit.missing_items_by_status(t.orders, t.items)


def coverage_audit(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return audit.coverage_audit(t.orders, t.items, t.payments)


def payment_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return audit.payment_reconciliation(t.items, t.payments)


def reconciliation_summary(spark: SparkSession, path: str) -> DataFrame:
    return audit.reconciliation_summary(payment_reconciliation(spark, path))


def distinct_ratios(spark: SparkSession, path: str) -> DataFrame:
    return profile.distinct_ratios(read_tables(spark, path))


def completeness_counts(spark: SparkSession, path: str) -> DataFrame:
    return profile.completeness_counts(read_tables(spark, path))


def column_profile(spark: SparkSession, path: str) -> DataFrame:
    return profile.column_profile(read_tables(spark, path))


def column_top_values(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    return profile.column_top_values(read_tables(spark, path), k)


def status_lognormal_fit(spark: SparkSession, path: str) -> DataFrame:
    return profile.status_lognormal_fit(read_tables(spark, path).orders)


def rfms_feature_correlation(spark: SparkSession, path: str, split_date: str = "2017-12") -> DataFrame:
    return profile.feature_correlation(clustering_input(spark, path, split_date), rfms.FEATURES)


def cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return insights.cohort_retention(t.orders, t.customers, order_spend(spark, path))


def score_backtest_job(spark: SparkSession, path: str, days: int = 90) -> DataFrame:
    return backtest.score_backtest(read_tables(spark, path), order_spend(spark, path), days)


def delivery_satisfaction(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return insights.delivery_satisfaction(t.orders, t.reviews)


def rfms_scores(spark: SparkSession, path: str) -> DataFrame:
    return insights.rfms_scores(rfms_table(spark, path))
