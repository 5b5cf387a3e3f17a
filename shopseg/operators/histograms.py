"""Histograms of numeric columns, decided on exact values.

Values are read as whole hundredths, so that a value on an edge between two bins
never falls to the wrong side by a rounding error.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import ShopTables
from .profile import NUMERIC_COLUMNS


def column_histograms(t: ShopTables, bins: int = 20, spec=NUMERIC_COLUMNS) -> DataFrame:
    """``table_name, column_name, bin, lower, upper, n``: each column's range in ``bins`` equal parts.

    A value on an edge counts in the upper bin, the largest value in the last one.
    Empty bins have a row. A column with one distinct value has one bin, and one
    without values none. Columns hold whole numbers or money.
    """
    tables = t.as_dict()
    by_table: dict[str, list[str]] = {}
    for table, column in spec:
        by_table.setdefault(table, []).append(column)
    counted = reduce(
        DataFrame.unionByName,
        [
            tables[table]
            .select(*[(F.col(c).cast("decimal(20,2)") * 100).cast("bigint").alias(c) for c in columns])
            .unpivot([], columns, "column_name", "x")
            .filter("x is not null")
            .groupBy(F.lit(table).alias("table_name"), "column_name", "x")
            .agg(F.count(F.lit(1)).alias("n"))
            for table, columns in by_table.items()
        ],
    )
    # One row for each column.
    ends = counted.groupBy("table_name", "column_name").agg(F.min("x").alias("a"), F.max("x").alias("b"))
    place = F.when(F.col("x") == F.col("b"), F.when(F.col("a") == F.col("b"), 1).otherwise(bins))
    place = place.otherwise(1 + F.expr(f"(cast(x - a as decimal(20,0)) * {bins}) div (b - a)")).cast("int")
    filled = counted.join(F.broadcast(ends), ["table_name", "column_name"]).groupBy("table_name", "column_name", place.alias("bin")).agg(F.sum("n").alias("n"))
    every = ends.withColumn("bin", F.explode(F.sequence(F.lit(1), F.when(F.col("a") == F.col("b"), 1).otherwise(bins))))
    edge = lambda k: (F.col("a") + (F.col("b") - F.col("a")) * k / bins) / 100
    upper = F.when(F.col("a") == F.col("b"), F.col("b") / 100).otherwise(edge(F.col("bin")))
    return every.join(filled, ["table_name", "column_name", "bin"], "left").select(
        "table_name", "column_name", "bin", edge(F.col("bin") - 1).alias("lower"), upper.alias("upper"), F.coalesce("n", F.lit(0)).alias("n")
    )


# The same bins in DuckDB, with 20 of them.
COLUMN_HISTOGRAMS_SQL = (
    "WITH v AS ("
    + " UNION ALL ".join(f"SELECT '{table}' AS t, '{column}' AS c, CAST({column} * 100 AS HUGEINT) AS x FROM {table} WHERE {column} IS NOT NULL" for table, column in NUMERIC_COLUMNS)
    + """),
e AS (SELECT t, c, min(x) AS a, max(x) AS b FROM v GROUP BY t, c),
k AS (SELECT t, c, a, b, unnest(range(1, CASE WHEN a = b THEN 2 ELSE 21 END)) AS bin FROM e),
n AS (SELECT t, c, CASE WHEN a = b THEN 1 WHEN x = b THEN 20 ELSE 1 + 20 * (x - a) // (b - a) END AS bin, count(*) AS n FROM v JOIN e USING (t, c) GROUP BY ALL)
SELECT t AS table_name, c AS column_name, CAST(bin AS INTEGER) AS bin, (a + (b - a) * (bin - 1) / 20) / 100 AS lower,
       CASE WHEN a = b THEN b / 100 ELSE (a + (b - a) * bin / 20) / 100 END AS upper, coalesce(n.n, 0) AS n
FROM k LEFT JOIN n USING (t, c, bin)"""
)
