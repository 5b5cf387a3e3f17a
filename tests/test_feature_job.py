"""The feature job writes three tables that read back unchanged and
partition the RFMS rows; a rerun replaces them whole."""

import tempfile

from conftest import assert_same_rows, data_dir, duck
from shopseg.operators.rfms import ACTIVE_REVIEWERS_SQL, RFMS_TABLE_SQL, SILENT_CUSTOMERS_SQL
from shopseg.plans.feature_job import run_feature_job
from shopseg.sources import read_tables


def test_feature_job_round_trip_and_rerun(spark):
    out = tempfile.mkdtemp(prefix="feature-job-test-")
    tables = read_tables(spark, data_dir("odd"))
    first = run_feature_job(spark, tables, out)
    again = run_feature_job(spark, tables, out)
    assert first.counts == again.counts
    assert again.counts["active"] + again.counts["silent"] == again.counts["rfms"]
    con = duck("odd")
    assert_same_rows(again.rfms, con, RFMS_TABLE_SQL)
    assert_same_rows(again.active, con, ACTIVE_REVIEWERS_SQL)
    assert_same_rows(again.silent, con, SILENT_CUSTOMERS_SQL)
    zips = [f for f in again.rfms.schema.fields if f.name == "customer_zip_code_prefix"]
    assert zips[0].dataType.typeName() == "string"


def test_feature_job_reads_by_name_and_rejects_missing_columns(spark):
    import pytest
    from pyspark.sql import functions as F

    from shopseg.sources import MissingColumnError, conform

    orders = read_tables(spark, data_dir("sf0.001")).orders
    shuffled = orders.select(*reversed(orders.columns)).withColumn("extra", F.lit(1))
    assert conform(shuffled, "shop_orders").columns == orders.columns
    with pytest.raises(MissingColumnError):
        conform(orders.drop("order_status"), "shop_orders")
