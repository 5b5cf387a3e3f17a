"""Histograms, cleaning, the score backtest and what queries write. Inputs that tests build are made up."""

from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duck
from shopseg.operators import histograms, insights, rfms
from shopseg.plans import cleaning_job, reports, segmentation
from shopseg.sources import SCHEMAS, read_tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_histograms(spark, scale):
    assert_same_rows(reports.column_histograms(spark, data_dir(scale)), duck(scale), histograms.COLUMN_HISTOGRAMS_SQL)


def test_cleaning_repairs_and_is_done_after_once(spark, tmp_path):
    source = data_dir("odd")
    given = read_tables(spark, source)
    extra = [(f"made-up-{k}", "p", zip_, city, "SP") for k, (zip_, city) in enumerate([("123", " São  PAULO "), ("12a", "  "), ("12345", "sao paulo"), ("7", None)])]
    for name, table in given.as_dict().items():
        more = spark.createDataFrame(extra, SCHEMAS[name]) if name == "shop_customers" else table.limit(0)
        table.unionByName(more).write.parquet(f"{tmp_path}/in/{name}.parquet")
    first = {r["table_name"]: r for r in cleaning_job.source_cleaning_job(spark, f"{tmp_path}/in", f"{tmp_path}/once").collect()}
    again = cleaning_job.source_cleaning_job(spark, f"{tmp_path}/once/tables", f"{tmp_path}/twice").collect()
    for row in again:
        assert (row["n_rows"], row["n_copies"], row["n_quarantined"], row["n_repaired"]) == (first[row["table_name"]]["n_written"], 0, 0, 0)
    cleaned = read_tables(spark, f"{tmp_path}/once/tables")
    got = {r[0]: (r[2], r[3]) for r in cleaned.customers.filter("customer_id like 'made-up%'").collect()}
    assert list(map(got.get, sorted(got))) == [("00123", "sao paulo"), ("12a", None), ("12345", "sao paulo"), ("00007", None)]
    strays = spark.read.schema(SCHEMAS["order_items"]).parquet(f"{tmp_path}/once/quarantine/table_name=order_items")
    assert strays.count() == given.items.distinct().join(given.orders, "order_id", "left_anti").count() == first["order_items"]["n_quarantined"]


def test_backtest_equals_scoring_one_month(spark):
    path = data_dir("sf0.001")
    t = read_tables(spark, path)
    rows = reports.score_backtest_job(spark, path).collect()
    months = sorted({r["month_start"] for r in rows})
    month = months[len(months) // 2]
    scores = insights.rfms_scores(rfms.rfms_as_of(t, month)).collect()
    window = t.orders.filter(F.col("order_purchase_timestamp") > month).filter(F.col("order_purchase_timestamp") <= month + timedelta(days=90))
    spent = defaultdict(int)
    for r in window.join(t.customers, "customer_id").join(reports.order_spend(spark, path), "order_id", "left").select("customer_unique_id", "monetary").collect():
        spent[r[0]] += r[1] or 0
    want = defaultdict(lambda: [0, 0, 0])
    for row in scores:
        for _, name, _ in insights.SCORES:
            cell = want[name.removesuffix("_score"), row[name]]
            cell[0] += 1
            cell[1] += row["customer_unique_id"] in spent
            cell[2] += spent.get(row["customer_unique_id"], 0)
    assert {(r["feature"], r["score"]): [r["n_customers"], r["n_returned"], r["spend"]] for r in rows if r["month_start"] == month} == want
    latest = t.orders.agg(F.max("order_purchase_timestamp")).first()[0]
    assert months[-1] + timedelta(days=90) <= latest and isinstance(months[0], datetime)


def test_results_are_written_by_split_date(spark, tmp_path):
    path, out = data_dir("sf0.001"), str(tmp_path)
    labels = segmentation.dbscan_segments(spark, path, out_dir=out)
    assert spark.read.parquet(f"{out}/clusters_labels_until_2017-12").count() == labels.count() > 0
    scaled = segmentation.robust_scaling(spark, path, out_dir=out)
    kept = {r["feature"]: r for r in spark.read.json(f"{out}/robust_scaling_until_2017-12").collect()}
    base = segmentation.baseline(spark, path).orderBy("customer_unique_id").first()
    row = scaled.orderBy("customer_unique_id").first()
    for feature, fitted in kept.items():
        assert row[feature] == pytest.approx((float(base[feature]) - fitted["median"]) / fitted["spread"])
    snapshots = reports.monthly_rfms_snapshots(spark, path, f"{out}/months")
    assert spark.read.parquet(f"{out}/months").count() == snapshots.count()
