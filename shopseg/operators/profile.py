"""Table profiles: cardinalities, completeness, numeric summaries, top values,
feature correlation and a log-normal fit of status counts.

Each table is profiled in one aggregation pass; the wide one-row result is
turned into one row per column with ``stack``.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources import SCHEMAS, ShopTables
from .lookups import order_status_counts
from .rfms import CLUSTERING_INPUT_SQL, FEATURES

DISTINCT_COLUMNS = [
    ("shop_customers", "customer_id"),
    ("shop_customers", "customer_unique_id"),
    ("shop_customers", "customer_zip_code_prefix"),
    ("shop_customers", "customer_city"),
    ("shop_customers", "customer_state"),
    ("shop_orders", "order_id"),
    ("shop_orders", "customer_id"),
    ("order_items", "order_id"),
    ("order_items", "product_id"),
    ("order_items", "seller_id"),
]

NUMERIC_COLUMNS = [
    ("order_items", "order_item_id"),
    ("order_items", "price"),
    ("order_items", "freight_value"),
    ("order_payments", "payment_sequential"),
    ("order_payments", "payment_installments"),
    ("order_payments", "payment_value"),
    ("order_reviews", "review_score"),
]

CATEGORICAL_COLUMNS = [
    ("shop_orders", "order_status"),
    ("shop_customers", "customer_zip_code_prefix"),
    ("shop_customers", "customer_city"),
    ("shop_customers", "customer_state"),
    ("order_payments", "payment_type"),
]


def _group_spec(spec):
    out: dict[str, list[str]] = {}
    for table, col in spec:
        out.setdefault(table, []).append(col)
    return out


def _stack(wide: DataFrame, table: str, cols: list[str], fields: list[str], keep: list[str]) -> DataFrame:
    """Turn ``{col}__{field}`` columns of a one-row frame into rows per column."""
    parts = ", ".join(f"'{c}', " + ", ".join(f"`{c}__{f}`" for f in fields) for c in cols)
    names = ", ".join(["column_name", *fields])
    return wide.selectExpr(
        f"'{table}' AS table_name", *keep, f"stack({len(cols)}, {parts}) AS ({names})"
    )


def distinct_ratios(t: ShopTables, spec=DISTINCT_COLUMNS) -> DataFrame:
    """Distinct non-NULL values of each listed column and their percentage of rows."""
    tables = t.as_dict()
    parts = []
    for table, cols in _group_spec(spec).items():
        wide = tables[table].agg(
            F.count(F.lit(1)).alias("n_rows"), *[F.count_distinct(c).alias(f"{c}__n_distinct") for c in cols]
        )
        parts.append(_stack(wide, table, cols, ["n_distinct"], ["n_rows"]))
    return reduce(DataFrame.unionByName, parts).select(
        "table_name",
        "column_name",
        "n_rows",
        F.col("n_distinct").cast("bigint").alias("n_distinct"),
        (F.try_divide(F.col("n_distinct").cast("double"), F.col("n_rows").cast("double")) * 100).alias(
            "distinct_pct"
        ),
    )


def completeness_counts(t: ShopTables) -> DataFrame:
    """Row, NULL and filled counts of every stored column of the five tables."""
    parts = []
    for table, df in t.as_dict().items():
        cols = [f.name for f in SCHEMAS[table].fields]
        wide = df.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count_if(F.col(c).isNull()).alias(f"{c}__n_null") for c in cols])
        parts.append(_stack(wide, table, cols, ["n_null"], ["n_rows"]))
    return reduce(DataFrame.unionByName, parts).select(
        "table_name",
        "column_name",
        "n_rows",
        F.col("n_null").cast("bigint").alias("n_null"),
        (F.col("n_rows") - F.col("n_null")).alias("n_filled"),
    )


def column_profile(t: ShopTables, spec=NUMERIC_COLUMNS, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Nulls, cardinality, range, mean and quartiles of each numeric column.

    Quartiles interpolate linearly at ``p * (m - 1)`` among the m sorted
    non-NULL values (Spark's exact ``percentile``).  ``approximate`` swaps in
    ``percentile_approx`` for columns with very many distinct values.
    """
    tables = t.as_dict()
    parts = []
    fields = ["n_null", "n_distinct", "min_value", "q1", "median", "q3", "max_value", "mean_value"]
    for table, cols in _group_spec(spec).items():
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        for c in cols:
            x = F.col(c).cast("double")
            if approximate:
                q = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)
            else:
                q = F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
            aggs += [
                F.count_if(F.col(c).isNull()).cast("bigint").alias(f"{c}__n_null"),
                F.count_distinct(c).cast("bigint").alias(f"{c}__n_distinct"),
                F.min(x).alias(f"{c}__min_value"),
                q.alias(f"{c}__q"),
                F.max(x).alias(f"{c}__max_value"),
                F.avg(F.col(c)).cast("double").alias(f"{c}__mean_value"),
            ]
        wide = tables[table].agg(*aggs)
        for c in cols:
            wide = wide.withColumn(f"{c}__q1", F.col(f"{c}__q")[0]).withColumn(
                f"{c}__median", F.col(f"{c}__q")[1]
            ).withColumn(f"{c}__q3", F.col(f"{c}__q")[2])
        parts.append(_stack(wide, table, cols, fields, ["n_rows"]))
    return reduce(DataFrame.unionByName, parts).select(
        "table_name",
        "column_name",
        "n_rows",
        "n_null",
        "n_distinct",
        *[F.col(f).cast("double").alias(f) for f in ["min_value", "q1", "median", "q3", "max_value", "mean_value"]],
    )


def column_top_values(t: ShopTables, k: int = 10, spec=CATEGORICAL_COLUMNS) -> DataFrame:
    """The ``k`` most frequent non-NULL values of each categorical column.

    The ``row_number() <= k`` filter lets Spark keep only a per-partition
    top-k before the window's shuffle.
    """
    tables = t.as_dict()
    counted = reduce(
        DataFrame.unionByName,
        [
            tables[table]
            .filter(F.col(c).isNotNull())
            .groupBy(F.col(c).alias("value"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), "value", "n_rows")
            for table, c in spec
        ],
    )
    w = Window.partitionBy("table_name", "column_name").orderBy(F.desc("n_rows"), F.asc("value"))
    return (
        counted.withColumn("value_rank", F.row_number().over(w).cast("int"))
        .filter(F.col("value_rank") <= k)
        .select("table_name", "column_name", "value_rank", "value", "n_rows")
    )


def status_lognormal_fit(orders: DataFrame) -> DataFrame:
    """Maximum-likelihood log-normal fit, location fixed at 0, of the
    per-status order counts: shape = population std of ln(count),
    scale = exp(mean of ln(count))."""
    counts = order_status_counts(orders)
    lx = F.ln(F.col("n_orders").cast("double"))
    return counts.agg(
        F.count(F.lit(1)).alias("n_groups"),
        F.stddev_pop(lx).alias("shape"),
        F.exp(F.avg(lx)).alias("scale"),
    )


def feature_correlation(df: DataFrame, features: list[str]) -> DataFrame:
    """Pearson correlation of every unordered pair of ``features`` in one pass;
    NULL when either feature is constant."""
    pairs = list(combinations(features, 2))
    aggs = [F.count(F.lit(1)).alias("n")] + [
        F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{a}__{b}") for a, b in pairs
    ]
    wide = df.agg(*aggs)
    parts = ", ".join(f"'{a}', '{b}', `{a}__{b}`" for a, b in pairs)
    out = wide.selectExpr("n", f"stack({len(pairs)}, {parts}) AS (feature_a, feature_b, correlation)")
    return out.select(
        "feature_a",
        "feature_b",
        "n",
        F.when(F.isnan("correlation"), None).otherwise(F.col("correlation")).alias("correlation"),
    )


DISTINCT_RATIOS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT {c}) AS BIGINT) AS n_distinct, 100.0 * count(DISTINCT {c}) / count(*) AS distinct_pct
       FROM {t}"""
    for t, c in DISTINCT_COLUMNS
)

COMPLETENESS_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{f.name}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) - count({f.name}) AS BIGINT) AS n_null, CAST(count({f.name}) AS BIGINT) AS n_filled FROM {t}"""
    for t, schema in SCHEMAS.items()
    for f in schema.fields
)

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) - count({c}) AS BIGINT) AS n_null, CAST(count(DISTINCT {c}) AS BIGINT) AS n_distinct,
       CAST(min({c}) AS DOUBLE) AS min_value,
       quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q1, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q3, CAST(max({c}) AS DOUBLE) AS max_value,
       CAST(avg({c}) AS DOUBLE) AS mean_value FROM {t}"""
    for t, c in NUMERIC_COLUMNS
)

COLUMN_TOP_VALUES_SQL = """
SELECT table_name, column_name, CAST(value_rank AS INTEGER) AS value_rank, value, n_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY n_rows DESC, value) AS value_rank
  FROM (""" + " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, CAST(count(*) AS BIGINT) AS n_rows
        FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}"""
    for t, c in CATEGORICAL_COLUMNS
) + """)
) WHERE value_rank <= 10
"""

STATUS_LOGNORMAL_FIT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_groups, stddev_pop(ln(n)) AS shape, exp(avg(ln(n))) AS scale
FROM (SELECT count(*) AS n FROM shop_orders WHERE order_status IS NOT NULL GROUP BY order_status)
"""

RFMS_FEATURE_CORRELATION_SQL_TEMPLATE = """
SELECT '{a}' AS feature_a, '{b}' AS feature_b, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN stddev_pop({a}) = 0 OR stddev_pop({b}) = 0 THEN NULL ELSE corr({a}, {b}) END AS correlation
FROM baseline
"""


def feature_correlation_sql(baseline_sql: str, features: list[str]) -> str:
    """DuckDB statement of ``feature_correlation`` over a baseline query."""
    body = " UNION ALL ".join(
        RFMS_FEATURE_CORRELATION_SQL_TEMPLATE.format(a=a, b=b) for a, b in combinations(features, 2)
    )
    return f"WITH baseline AS ({baseline_sql}) {body}"

RFMS_FEATURE_CORRELATION_SQL = feature_correlation_sql(CLUSTERING_INPUT_SQL, FEATURES)
