"""Cases in which rounding, coinciding points, periods of unequal length or free text decide the result.

All rows are made up for the tests."""

import math
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from shopseg.operators import audit
from shopseg.plans import import_job
from shopseg.sources import SCHEMAS, MissingColumnError, ShopTables, read_csv_table

WHEN = datetime(2018, 1, 31, 9, 15)


def tables(spark, **rows):
    return ShopTables(*[spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in SCHEMAS])


def test_half_units_round_to_even(spark):
    item = lambda o, price: (o, 1, "p", "s", WHEN, Decimal(price), Decimal("0.00"))
    pay = lambda o, value: (o, 1, "boleto", 1, Decimal(value))
    order = lambda o: (o, f"c{o}", "delivered", WHEN, None, None, None, WHEN)
    t = tables(
        spark,
        shop_orders=[order("a"), order("b")],
        order_items=[item("a", "10.50"), item("b", "11.50")],
        order_payments=[pay("a", "11.00"), pay("b", "12.00")],
    )
    checks = {r["check"]: r["value"] for r in audit.source_checks(t).collect()}
    assert (checks["compared_orders"], checks["matching_orders"]) == (2, 1)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_exports_are_read_without_loss(spark, tmp_path, line_end):
    lines = [
        "order_id,review_comment_message,review_comment_title,review_id,review_score,review_answer_timestamp,review_creation_date",
        'o1,"two\nlines, ""quoted"" \\","",r1,5,2018-01-31 09:15:00,2018-01-31 00:00:00',
        'o2,"  windows\r\nline ",,r2,1,2018-01-31 09:15:00.25,2018-01-31 00:00:00',
    ]
    (tmp_path / "r.csv").write_bytes("".join(line + line_end for line in lines).encode())
    got = [tuple(r)[:5] for r in read_csv_table(spark, str(tmp_path / "r.csv"), "order_reviews", line_end).collect()]
    assert got == [("r1", "o1", 5, "", 'two\nlines, "quoted" \\'), ("r2", "o2", 1, None, "  windows\r\nline ")]


@pytest.mark.parametrize("value", ["12.345", "twelve", "1e30"])
def test_values_that_do_not_fit_are_errors(spark, tmp_path, value):
    (tmp_path / "p.csv").write_text(f"order_id,payment_sequential,payment_type,payment_installments,payment_value\no,1,boleto,1,{value}\n")
    with pytest.raises(PySparkException, match="payment_value"):
        read_csv_table(spark, str(tmp_path / "p.csv"), "order_payments").collect()


def test_missing_columns_and_exports_are_errors(spark, tmp_path):
    (tmp_path / "p.csv").write_text("order_id,payment_type\no,boleto\n")
    with pytest.raises(MissingColumnError, match="payment_value"):
        read_csv_table(spark, str(tmp_path / "p.csv"), "order_payments")
    with pytest.raises(ValueError, match="order_items"):
        import_job.import_exports(spark, {"shop_orders": ""}, str(tmp_path))
