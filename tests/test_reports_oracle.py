"""Each report equals a DuckDB statement of what it returns, on the clean
and on the dirty copy of the tables."""

import pytest

from conftest import assert_same_rows, data_dir, duck
from shopseg.operators import audit, baskets, lookups, orders, profile, rfms
from shopseg.plans import reports

CASES = [
    (reports.order_line_amounts, orders.ORDER_LINE_AMOUNTS_SQL),
    (reports.order_item_totals, orders.ORDER_ITEM_TOTALS_SQL),
    (reports.order_payment_totals, orders.ORDER_PAYMENT_TOTALS_SQL),
    (reports.order_review_scores, orders.ORDER_REVIEW_SCORES_SQL),
    (reports.order_recency, orders.ORDER_RECENCY_SQL),
    (reports.order_spend, orders.ORDER_SPEND_SQL),
    (reports.order_wide_rows, orders.ORDER_WIDE_ROWS_SQL),
    (reports.basket_features, baskets.BASKET_FEATURES_SQL),
    (reports.rfms_table, rfms.RFMS_TABLE_SQL),
    (reports.active_reviewers, rfms.ACTIVE_REVIEWERS_SQL),
    (reports.silent_customers, rfms.SILENT_CUSTOMERS_SQL),
    (reports.reviewer_share, rfms.REVIEWER_SHARE_SQL),
    (reports.baseline_cutoff, rfms.BASELINE_CUTOFF_SQL),
    (reports.clustering_input, rfms.CLUSTERING_INPUT_SQL),
    (reports.rfm_without_reviews, rfms.RFM_WITHOUT_REVIEWS_SQL),
    (reports.rfms_as_of, rfms.RFMS_AS_OF_2018_SQL),
    (reports.order_status_counts, lookups.ORDER_STATUS_COUNTS_SQL),
    (reports.review_score_counts, lookups.REVIEW_SCORE_COUNTS_SQL),
    (reports.order_statuses, lookups.ORDER_STATUSES_SQL),
    (reports.orders_by_status, lookups.ORDERS_BY_STATUS_SQL),
    (reports.orders_by_id_list, lookups.ORDERS_BY_REVIEWED_IDS_SQL),
    (reports.orders_missing_dates, lookups.ORDERS_MISSING_DATES_SQL),
    (reports.orders_preview, lookups.ORDERS_PREVIEW_SQL),
    (reports.orders_ranked_by_payment, lookups.ORDERS_RANKED_BY_PAYMENT_SQL),
    (reports.top_orders_by_amount, lookups.TOP_ORDERS_BY_AMOUNT_SQL),
    (reports.smallest_payment_totals, lookups.SMALLEST_PAYMENT_TOTALS_SQL),
    (reports.orders_with_n_payments, lookups.ORDERS_WITH_4_PAYMENTS_SQL),
    (reports.zero_paid_orders, lookups.ZERO_PAID_ORDERS_SQL),
    (reports.split_payment_drilldown, lookups.SPLIT_PAYMENT_DRILLDOWN_SQL),
    (reports.key_check, audit.KEY_CHECK_SQL),
    (reports.orders_without_items, audit.ORDERS_WITHOUT_ITEMS_SQL),
    (reports.orders_without_payments, audit.ORDERS_WITHOUT_PAYMENTS_SQL),
    (reports.itemised_orders_without_payments, audit.ITEMISED_ORDERS_WITHOUT_PAYMENTS_SQL),
    (reports.paid_and_itemised_orders, audit.PAID_AND_ITEMISED_ORDERS_SQL),
    (reports.zero_paid_orders_with_items, audit.ZERO_PAID_ORDERS_WITH_ITEMS_SQL),
    (reports.missing_items_by_status, audit.MISSING_ITEMS_BY_STATUS_SQL),
    (reports.coverage_audit, audit.COVERAGE_AUDIT_SQL),
    (reports.payment_reconciliation, audit.PAYMENT_RECONCILIATION_SQL),
    (reports.reconciliation_summary, audit.RECONCILIATION_SUMMARY_SQL),
    (reports.distinct_ratios, profile.DISTINCT_RATIOS_SQL),
    (reports.completeness_counts, profile.COMPLETENESS_COUNTS_SQL),
    (reports.column_profile, profile.COLUMN_PROFILE_SQL),
    (reports.column_top_values, profile.COLUMN_TOP_VALUES_SQL),
    (reports.status_lognormal_fit, profile.STATUS_LOGNORMAL_FIT_SQL),
    (reports.rfms_feature_correlation, profile.RFMS_FEATURE_CORRELATION_SQL),
    (reports.monthly_rfms_snapshots, rfms.MONTHLY_RFMS_SNAPSHOTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_oracle(spark, scale, build, sql):
    df = build(spark, data_dir(scale))
    assert_same_rows(df, duck(scale), sql)
