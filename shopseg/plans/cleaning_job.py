"""The cleaning job: the five raw tables without copies, strays and spelling noise.

Each table is written anew with its columns and types. Items, payments and reviews of
unknown orders go to a quarantine table instead, where they can be looked into.
Cleaning the cleaned tables again changes nothing.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources import ShopTables, checkpoint_dir, read_tables, write_table

ORDER_ROWS = ("order_items", "order_payments", "order_reviews")


@F.pandas_udf(T.StringType())
def _plain_letters(names):
    """Lower case without accents or other combining marks, white space at the ends, or runs of it."""
    import unicodedata

    known: dict[str | None, str | None] = {None: None}

    def plain(name: str) -> str | None:
        for _ in range(2):  # lower case can bring new marks, and marks can hide capitals
            name = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.combining(c))
        return " ".join(name.split()) or None

    for name in names.dropna().unique():
        known[name] = plain(name)
    return names.map(known)


def repaired_customers(customers: DataFrame) -> DataFrame:
    """Zip codes of one to four digits get their leading zeros back, and cities one spelling."""
    code = F.col("customer_zip_code_prefix")
    padded = F.when(code.rlike("^[0-9]{1,4}$"), F.lpad(code, 5, "0")).otherwise(code)
    return customers.withColumns({"customer_zip_code_prefix": padded, "customer_city": _plain_letters("customer_city")})


def _changed(columns: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in columns])


def clean_tables(spark: SparkSession, t: ShopTables, out_dir: str) -> DataFrame:
    """Write the cleaned tables to ``out_dir/tables`` and strays to ``out_dir/quarantine``; returns the counts
    ``table_name, n_rows, n_copies, n_quarantined, n_repaired, n_written``."""
    known = t.orders.select("order_id").distinct()
    report = []
    for name, table in t.as_dict().items():
        single = table.distinct()
        quarantined = repaired = 0
        if name in ORDER_ROWS:
            strays = write_table(single.join(known, "order_id", "left_anti").select(table.columns), f"{out_dir}/quarantine/table_name={name}")
            quarantined = spark.read.schema(table.schema).parquet(strays).count()
            single = single.join(known, "order_id", "left_semi").select(table.columns)
        if name == "shop_customers":
            new = repaired_customers(single.withColumn("old", F.struct(*table.columns)))
            both = new.select("old", F.struct(*table.columns).alias("new"))
            repaired = both.filter(_changed(table.columns)).count()
            single = both.select("new.*")
        written = spark.read.schema(table.schema).parquet(write_table(single, f"{out_dir}/tables/{name}.parquet")).count()
        n = table.count()
        report.append((name, n, n - quarantined - written, quarantined, repaired, written))
    return spark.createDataFrame(report, "table_name string, n_rows long, n_copies long, n_quarantined long, n_repaired long, n_written long")


def source_cleaning_job(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Clean the tables under ``path``; without ``out_dir`` into a new folder under the checkpoint folder."""
    out_dir = out_dir or f"{checkpoint_dir(spark).rstrip('/')}/cleaned-{uuid.uuid4().hex}"
    return clean_tables(spark, read_tables(spark, path), out_dir.rstrip("/"))
