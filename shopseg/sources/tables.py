"""The five marketplace tables: declared schemas and readers.

Inputs are selected by column name and cast to the declared type, so extra
columns are ignored and a missing required column fails fast.  Reading by
name lets Catalyst prune unused columns right at the Parquet scan.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)

SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": T.StructType(
        [
            T.StructField("order_id", T.StringType()),
            T.StructField("customer_id", T.StringType()),
            T.StructField("order_status", T.StringType()),
            T.StructField("order_purchase_timestamp", TS),
            T.StructField("order_approved_at", TS),
            T.StructField("order_delivered_carrier_date", TS),
            T.StructField("order_delivered_customer_date", TS),
            T.StructField("order_estimated_delivery_date", TS),
        ]
    ),
    "shop_customers": T.StructType(
        [
            T.StructField("customer_id", T.StringType()),
            T.StructField("customer_unique_id", T.StringType()),
            T.StructField("customer_zip_code_prefix", T.StringType()),
            T.StructField("customer_city", T.StringType()),
            T.StructField("customer_state", T.StringType()),
        ]
    ),
    "order_items": T.StructType(
        [
            T.StructField("order_id", T.StringType()),
            T.StructField("order_item_id", T.IntegerType()),
            T.StructField("product_id", T.StringType()),
            T.StructField("seller_id", T.StringType()),
            T.StructField("shipping_limit_date", TS),
            T.StructField("price", MONEY),
            T.StructField("freight_value", MONEY),
        ]
    ),
    "order_payments": T.StructType(
        [
            T.StructField("order_id", T.StringType()),
            T.StructField("payment_sequential", T.IntegerType()),
            T.StructField("payment_type", T.StringType()),
            T.StructField("payment_installments", T.IntegerType()),
            T.StructField("payment_value", MONEY),
        ]
    ),
    "order_reviews": T.StructType(
        [
            T.StructField("review_id", T.StringType()),
            T.StructField("order_id", T.StringType()),
            T.StructField("review_score", T.IntegerType()),
            T.StructField("review_comment_title", T.StringType()),
            T.StructField("review_comment_message", T.StringType()),
            T.StructField("review_creation_date", TS),
            T.StructField("review_answer_timestamp", TS),
        ]
    ),
}

TABLE_NAMES = tuple(SCHEMAS)


class MissingColumnError(ValueError):
    """A required input column is absent."""


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` by name, cast to their types."""
    schema = SCHEMAS[table]
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{table} lacks required column(s): {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if df.schema[f.name].dataType != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one table stored as ``{path}/{table}.parquet``."""
    return conform(spark.read.parquet(f"{path.rstrip('/')}/{table}.parquet"), table)


def _strict(column: Column, type_: T.DataType, name: str) -> Column:
    """The text read as ``type_``; text that doesn't fit is an error that shows it."""
    if isinstance(type_, T.StringType):
        return column
    value = column.try_cast(type_)
    fits = value.isNotNull()
    if isinstance(type_, T.DecimalType):  # a cast would round further digits away
        fits = fits & (value == column.try_cast(T.DecimalType(38, 18)))
    message = F.concat(F.lit(f"{name} can't be read as {type_.simpleString()}: "), column)
    return F.when(column.isNull() | fits, value).otherwise(F.raise_error(message).cast(type_))


def read_csv_table(spark: SparkSession, file_path: str, table: str, line_end: str = "\n") -> DataFrame:
    """Read one headed CSV export by column name, without loss.

    Quoted texts may hold line breaks, quotes, backslashes and outer blanks. A quoted
    empty text stays empty, and an empty field is null. A missing column, a row
    of another width and a value that doesn't fit its type are errors. Exports
    whose lines end in a carriage return and a line feed need both as ``line_end``.
    """
    # No text equals this mark, so only fields without quotes become null.
    mark = uuid.uuid4().hex
    raw = spark.read.csv(
        file_path, header=True, multiLine=True, quote='"', escape='"', lineSep=line_end, nullValue=mark, emptyValue="", mode="FAILFAST", maxCharsPerColumn=-1
    )
    missing = [f.name for f in SCHEMAS[table].fields if f.name not in raw.columns]
    if missing:
        raise MissingColumnError(f"{table} lacks required column(s): {', '.join(missing)}")
    return raw.select(*[_strict(F.col(f.name), f.dataType, f"{table}.{f.name}").alias(f.name) for f in SCHEMAS[table].fields])


@dataclass(frozen=True)
class ShopTables:
    """The five raw tables of one marketplace export."""

    orders: DataFrame
    customers: DataFrame
    items: DataFrame
    payments: DataFrame
    reviews: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "shop_orders": self.orders,
            "shop_customers": self.customers,
            "order_items": self.items,
            "order_payments": self.payments,
            "order_reviews": self.reviews,
        }

    def with_orders(self, orders: DataFrame) -> "ShopTables":
        return ShopTables(orders, self.customers, self.items, self.payments, self.reviews)


def read_tables(spark: SparkSession, path: str) -> ShopTables:
    """Read the five tables from Parquet files under ``path``."""
    return ShopTables(
        orders=read_table(spark, path, "shop_orders"),
        customers=read_table(spark, path, "shop_customers"),
        items=read_table(spark, path, "order_items"),
        payments=read_table(spark, path, "order_payments"),
        reviews=read_table(spark, path, "order_reviews"),
    )


def read_csv_tables(spark: SparkSession, files: dict[str, str]) -> ShopTables:
    """Read the five tables from CSV files, given as ``{table_name: path}``."""
    t = {name: read_csv_table(spark, files[name], name) for name in TABLE_NAMES}
    return ShopTables(
        t["shop_orders"], t["shop_customers"], t["order_items"], t["order_payments"], t["order_reviews"]
    )
