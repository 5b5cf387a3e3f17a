"""Per-person RFMS features and the tables cut from them.

The person is ``customer_unique_id``; every order of every status counts
once.  Aggregation is one ``groupBy`` with partial (map-side) aggregation,
so a person with hundreds of orders, or the NULL-id group, never moves more
than one partial buffer per task across the shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import mean_tenths_half_up, parse_split_month, safe_ratio, ts_literal, whole_days
from ..sources import ShopTables
from .orders import order_item_totals, order_payment_totals, order_person_rows, order_review_tenths

RFMS_COLUMNS = [
    "customer_unique_id",
    "recency",
    "frequency",
    "monetary",
    "review_score",
    "order_purchase_timestamp",
    "customer_zip_code_prefix",
    "customer_city",
    "customer_state",
]
FEATURES = ["recency", "frequency", "monetary", "review_score"]
BASELINE_COLUMNS = ["customer_unique_id", *FEATURES]


def _location_modes() -> list:
    # Most frequent non-NULL value, each column on its own; a tie goes to
    # the smallest value (Spark strings compare by code points).
    return [
        F.mode("customer_zip_code_prefix", True).alias("customer_zip_code_prefix"),
        F.mode("customer_city", True).alias("customer_city"),
        F.mode("customer_state", True).alias("customer_state"),
    ]


def aggregate_rfms(rows: DataFrame, keys: list[str] | None = None, with_reviews: bool = True) -> DataFrame:
    """Reduce order-person rows to one RFMS row per person (and ``keys``)."""
    keys = list(keys or [])
    aggs = [
        F.min("recency").cast("bigint").alias("recency"),
        F.count("customer_unique_id").alias("frequency"),
        F.sum("monetary").cast("double").alias("monetary"),
    ]
    if with_reviews:
        aggs += [F.sum("review_tenths").alias("_t"), F.count("review_tenths").alias("_n")]
    aggs += [F.max("order_purchase_timestamp").alias("order_purchase_timestamp"), *_location_modes()]
    out = rows.groupBy(*keys, "customer_unique_id").agg(*aggs)
    cols = [*keys, "customer_unique_id", "recency", "frequency", "monetary"]
    if with_reviews:
        out = out.withColumn(
            "review_score", (mean_tenths_half_up(F.col("_t"), F.col("_n")).cast("double") / 10.0)
        )
        cols.append("review_score")
    cols += ["order_purchase_timestamp", "customer_zip_code_prefix", "customer_city", "customer_state"]
    return out.select(*cols)


def rfms_table(t: ShopTables) -> DataFrame:
    """Per person: recency, frequency, monetary, satisfaction, last purchase
    and usual location over all their orders, plus one NULL-id row for
    orders whose customer record is absent."""
    return aggregate_rfms(order_person_rows(t, "left"))


def rfm_without_reviews(t: ShopTables) -> DataFrame:
    """RFMS without satisfaction, over orders that have a customer record.

    Recency still counts from the latest purchase of the whole orders table.
    """
    return aggregate_rfms(order_person_rows(t, "inner"), with_reviews=False)


def active_reviewers(rfms: DataFrame) -> DataFrame:
    """Persons with a satisfaction score."""
    return rfms.filter(F.col("review_score").isNotNull())


def silent_customers(rfms: DataFrame) -> DataFrame:
    """Persons who never reviewed an order."""
    return rfms.filter(F.col("review_score").isNull())


def split_by_review_status(rfms: DataFrame) -> tuple[DataFrame, DataFrame]:
    return active_reviewers(rfms), silent_customers(rfms)


def cutoff_instant(split_date: str, month_end: bool = False) -> datetime:
    return parse_split_month(split_date, month_end)


def baseline_cutoff(active: DataFrame, split_date: str = "2017-12", month_end: bool = False) -> DataFrame:
    """Active reviewers whose last purchase is at or before the split month.

    Features are not recomputed: recency still counts from the latest
    purchase overall and later orders of a kept person still count.
    """
    cutoff = ts_literal(cutoff_instant(split_date, month_end))
    return active.filter(F.col("order_purchase_timestamp") <= cutoff).select(*BASELINE_COLUMNS)


def clustering_input(baseline: DataFrame) -> DataFrame:
    """Cutoff rows with a person id and a known monetary value."""
    return baseline.filter(F.col("customer_unique_id").isNotNull() & F.col("monetary").isNotNull())


def clustering_input_report(baseline: DataFrame) -> DataFrame:
    """One row: how many cutoff rows the model cannot take, and why."""
    return baseline.agg(
        F.count(F.lit(1)).alias("n_cutoff_rows"),
        F.count_if(F.col("customer_unique_id").isNull()).alias("n_null_id"),
        F.count_if(F.col("monetary").isNull()).alias("n_null_monetary"),
        F.count_if(F.col("customer_unique_id").isNull() | F.col("monetary").isNull()).alias("n_left_out"),
    )


def rfms_as_of(t: ShopTables, as_of: datetime | str) -> DataFrame:
    """Point-in-time RFMS: only orders placed at or before ``as_of`` count,
    and recency counts from the latest of them."""
    kept = t.orders.filter(F.col("order_purchase_timestamp") <= ts_literal(as_of))
    return rfms_table(t.with_orders(kept))


def reviewer_share(rfms: DataFrame) -> DataFrame:
    """Percent of persons who are active reviewers and who are silent."""
    n = F.count(F.lit(1))
    act = F.count_if(F.col("review_score").isNotNull())
    return rfms.agg(n.alias("n_customers"), act.alias("n_active")).select(
        "n_customers",
        "n_active",
        (F.col("n_customers") - F.col("n_active")).alias("n_silent"),
        (safe_ratio(F.col("n_active"), F.col("n_customers")) * 100).alias("pct_active"),
        (safe_ratio(F.col("n_customers") - F.col("n_active"), F.col("n_customers")) * 100).alias("pct_silent"),
    )


def _first_month_start_after(ts: F.Column) -> F.Column:
    """The first month start strictly after ``ts``."""
    return F.add_months(F.trunc(ts.cast("date"), "month"), 1).cast("timestamp_ntz")


def _at_month_start(ts: str) -> F.Column:
    return F.trunc(F.col(ts).cast("date"), "month").cast("timestamp_ntz") == F.col(ts)


def _first_month_start_at_or_after(ts: F.Column) -> F.Column:
    m = F.trunc(ts.cast("date"), "month").cast("timestamp_ntz")
    return F.when(m == ts, m).otherwise(_first_month_start_after(ts))


def monthly_rfms_snapshots(
    t: ShopTables, first_month: datetime | str | None = None, last_month: datetime | str | None = None, unknown: bool = True
) -> DataFrame:
    """A history of point-in-time RFMS tables, one per month start.

    Orders are first brought together by person.  Only then is each exploded
    into the snapshots that include it (its own month start onwards), so the
    shuffle moves an order once, not once for every month.  Orders without a
    person are merged per month before they move, and left out unless
    ``unknown`` is set.  The per-snapshot recency anchors form a table of one row per month, broadcast safely.
    """
    o = t.orders
    first_m = (
        ts_literal(first_month)
        if first_month is not None
        else o.agg(_first_month_start_after(F.min("order_purchase_timestamp"))).scalar()
    )
    last_m = (
        ts_literal(last_month)
        if last_month is not None
        else o.agg(_first_month_start_after(F.max("order_purchase_timestamp"))).scalar()
    )
    start = F.greatest(_first_month_start_at_or_after(F.col("order_purchase_timestamp")), F.col("first_m"))

    def in_snapshots(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("first_m", first_m).withColumn("last_m", last_m).withColumn("_start", start)
        months = F.sequence("_start", "last_m", F.expr("INTERVAL 1 MONTH")).cast("array<timestamp_ntz>")
        return rows.filter("_start <= last_m").withColumn("snapshot_month", F.explode(months))

    latest = o.groupBy(F.trunc(F.col("order_purchase_timestamp").cast("date"), "month"), _at_month_start("order_purchase_timestamp"))
    latest = latest.agg(F.max("order_purchase_timestamp").alias("order_purchase_timestamp"))
    anchors = in_snapshots(latest).groupBy("snapshot_month").agg(F.max("order_purchase_timestamp").alias("_anchor"))

    def snapshots(rows: DataFrame) -> DataFrame:
        with_recency = in_snapshots(rows).join(F.broadcast(anchors), "snapshot_month").withColumn(
            "recency", whole_days("order_purchase_timestamp", "_anchor")
        )
        return aggregate_rfms(with_recency, keys=["snapshot_month"])

    rows = order_person_rows(t, "left")
    persons = rows.filter("customer_unique_id is not null").repartition("customer_unique_id")
    if not unknown:
        return snapshots(persons)
    return snapshots(persons).unionByName(snapshots(rows.filter("customer_unique_id is null")))


def rfms_feature_parts(t: ShopTables) -> dict[str, DataFrame]:
    """The order-grain reductions that feed RFMS, for inspection."""
    return {
        "item_totals": order_item_totals(t.items),
        "payment_totals": order_payment_totals(t.payments),
        "review_tenths": order_review_tenths(t.reviews),
    }


# DuckDB statement of the per-person table, for tests.  Order scores are
# half-to-even tenths; the person's mean of them rounds half away from zero.
RFMS_TABLE_SQL = """
WITH anchor AS (SELECT max(order_purchase_timestamp) AS a FROM shop_orders),
p AS (SELECT order_id, sum(payment_value) AS pv FROM order_payments GROUP BY order_id),
i AS (SELECT order_id, sum(price + freight_value) AS ta FROM order_items GROUP BY order_id),
g AS (SELECT order_id, CAST(sum(review_score) AS BIGINT) AS s, CAST(count(review_score) AS BIGINT) AS n
      FROM order_reviews GROUP BY order_id),
r AS (SELECT order_id,
             CASE WHEN n = 0 THEN NULL
                  WHEN (20 * s + n) % (2 * n) = 0 AND ((20 * s + n) // (2 * n)) % 2 = 1
                       THEN (20 * s + n) // (2 * n) - 1
                  ELSE (20 * s + n) // (2 * n) END AS tenths
      FROM g),
o AS (
  SELECT c.customer_unique_id, so.order_id,
         CAST(date_sub('day', so.order_purchase_timestamp, anchor.a) AS BIGINT) AS recency,
         coalesce(p.pv, i.ta) AS monetary, r.tenths, so.order_purchase_timestamp,
         c.customer_zip_code_prefix AS zip, c.customer_city AS city, c.customer_state AS state
  FROM shop_orders so CROSS JOIN anchor
  LEFT JOIN p ON p.order_id = so.order_id
  LEFT JOIN i ON i.order_id = so.order_id
  LEFT JOIN r ON r.order_id = so.order_id
  LEFT JOIN shop_customers c ON c.customer_id = so.customer_id
),
base AS (
  SELECT customer_unique_id, min(recency) AS recency, CAST(count(customer_unique_id) AS BIGINT) AS frequency,
         CAST(sum(monetary) AS DOUBLE) AS monetary,
         CAST(sum(tenths) AS BIGINT) AS st, CAST(count(tenths) AS BIGINT) AS nt,
         max(order_purchase_timestamp) AS order_purchase_timestamp
  FROM o GROUP BY customer_unique_id
),
zm AS (SELECT customer_unique_id, zip AS v, count(*) AS c FROM o WHERE zip IS NOT NULL GROUP BY ALL),
cm AS (SELECT customer_unique_id, city AS v, count(*) AS c FROM o WHERE city IS NOT NULL GROUP BY ALL),
sm AS (SELECT customer_unique_id, state AS v, count(*) AS c FROM o WHERE state IS NOT NULL GROUP BY ALL),
zb AS (SELECT customer_unique_id, arg_min(v, (-c, v)) AS v FROM zm GROUP BY ALL),
cb AS (SELECT customer_unique_id, arg_min(v, (-c, v)) AS v FROM cm GROUP BY ALL),
sb AS (SELECT customer_unique_id, arg_min(v, (-c, v)) AS v FROM sm GROUP BY ALL)
SELECT b.customer_unique_id, b.recency, b.frequency, b.monetary,
       CASE WHEN nt = 0 THEN NULL ELSE CAST((2 * st + nt) // (2 * nt) AS DOUBLE) / 10.0 END AS review_score,
       b.order_purchase_timestamp,
       zb.v AS customer_zip_code_prefix, cb.v AS customer_city, sb.v AS customer_state
FROM base b
LEFT JOIN zb ON zb.customer_unique_id IS NOT DISTINCT FROM b.customer_unique_id
LEFT JOIN cb ON cb.customer_unique_id IS NOT DISTINCT FROM b.customer_unique_id
LEFT JOIN sb ON sb.customer_unique_id IS NOT DISTINCT FROM b.customer_unique_id
"""

ACTIVE_REVIEWERS_SQL = f"SELECT * FROM ({RFMS_TABLE_SQL}) WHERE review_score IS NOT NULL"
SILENT_CUSTOMERS_SQL = f"SELECT * FROM ({RFMS_TABLE_SQL}) WHERE review_score IS NULL"

REVIEWER_SHARE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_customers,
       CAST(count(review_score) AS BIGINT) AS n_active,
       CAST(count(*) - count(review_score) AS BIGINT) AS n_silent,
       100.0 * count(review_score) / count(*) AS pct_active,
       100.0 * (count(*) - count(review_score)) / count(*) AS pct_silent
FROM ({RFMS_TABLE_SQL})
"""

BASELINE_CUTOFF_SQL = f"""
SELECT customer_unique_id, recency, frequency, monetary, review_score
FROM ({ACTIVE_REVIEWERS_SQL})
WHERE order_purchase_timestamp <= TIMESTAMP '2017-12-01 00:00:00'
"""

CLUSTERING_INPUT_SQL = f"""
SELECT * FROM ({BASELINE_CUTOFF_SQL}) WHERE customer_unique_id IS NOT NULL AND monetary IS NOT NULL
"""

RFM_WITHOUT_REVIEWS_SQL = """
WITH anchor AS (SELECT max(order_purchase_timestamp) AS a FROM shop_orders),
p AS (SELECT order_id, sum(payment_value) AS pv FROM order_payments GROUP BY order_id),
i AS (SELECT order_id, sum(price + freight_value) AS ta FROM order_items GROUP BY order_id),
o AS (
  SELECT c.customer_unique_id, so.order_id,
         CAST(date_sub('day', so.order_purchase_timestamp, anchor.a) AS BIGINT) AS recency,
         coalesce(p.pv, i.ta) AS monetary, so.order_purchase_timestamp,
         c.customer_zip_code_prefix AS zip, c.customer_city AS city, c.customer_state AS state
  FROM shop_orders so CROSS JOIN anchor
  LEFT JOIN p ON p.order_id = so.order_id
  LEFT JOIN i ON i.order_id = so.order_id
  JOIN shop_customers c ON c.customer_id = so.customer_id
),
base AS (
  SELECT customer_unique_id, min(recency) AS recency, CAST(count(customer_unique_id) AS BIGINT) AS frequency,
         CAST(sum(monetary) AS DOUBLE) AS monetary, max(order_purchase_timestamp) AS order_purchase_timestamp
  FROM o GROUP BY customer_unique_id
),
zb AS (SELECT customer_unique_id, arg_min(v, (-c, v)) AS v FROM
       (SELECT customer_unique_id, zip AS v, count(*) AS c FROM o WHERE zip IS NOT NULL GROUP BY ALL) GROUP BY ALL),
cb AS (SELECT customer_unique_id, arg_min(v, (-c, v)) AS v FROM
       (SELECT customer_unique_id, city AS v, count(*) AS c FROM o WHERE city IS NOT NULL GROUP BY ALL) GROUP BY ALL),
sb AS (SELECT customer_unique_id, arg_min(v, (-c, v)) AS v FROM
       (SELECT customer_unique_id, state AS v, count(*) AS c FROM o WHERE state IS NOT NULL GROUP BY ALL) GROUP BY ALL)
SELECT b.customer_unique_id, b.recency, b.frequency, b.monetary, b.order_purchase_timestamp,
       zb.v AS customer_zip_code_prefix, cb.v AS customer_city, sb.v AS customer_state
FROM base b
LEFT JOIN zb USING (customer_unique_id) LEFT JOIN cb USING (customer_unique_id) LEFT JOIN sb USING (customer_unique_id)
"""

RFMS_AS_OF_2018_SQL = RFMS_TABLE_SQL.replace(
    "FROM shop_orders",
    "FROM (SELECT * FROM shop_orders WHERE order_purchase_timestamp <= TIMESTAMP '2018-01-01 00:00:00')",
)

# Every snapshot month m is a point-in-time table over the orders placed by m.
MONTHLY_RFMS_SNAPSHOTS_SQL = """
WITH bounds AS (
  SELECT CAST(date_trunc('month', min(order_purchase_timestamp)) + INTERVAL 1 MONTH AS TIMESTAMP) AS lo,
         CAST(date_trunc('month', max(order_purchase_timestamp)) + INTERVAL 1 MONTH AS TIMESTAMP) AS hi
  FROM shop_orders
),
months AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS TIMESTAMP) AS m FROM bounds),
p AS (SELECT order_id, sum(payment_value) AS pv FROM order_payments GROUP BY order_id),
i AS (SELECT order_id, sum(price + freight_value) AS ta FROM order_items GROUP BY order_id),
g AS (SELECT order_id, CAST(sum(review_score) AS BIGINT) AS s, CAST(count(review_score) AS BIGINT) AS n
      FROM order_reviews GROUP BY order_id),
r AS (SELECT order_id,
             CASE WHEN n = 0 THEN NULL
                  WHEN (20 * s + n) % (2 * n) = 0 AND ((20 * s + n) // (2 * n)) % 2 = 1
                       THEN (20 * s + n) // (2 * n) - 1
                  ELSE (20 * s + n) // (2 * n) END AS tenths
      FROM g),
so AS (SELECT months.m, shop_orders.* FROM months JOIN shop_orders ON order_purchase_timestamp <= months.m),
anchor AS (SELECT m, max(order_purchase_timestamp) AS a FROM so GROUP BY m),
o AS (
  SELECT so.m, c.customer_unique_id,
         CAST(date_sub('day', so.order_purchase_timestamp, anchor.a) AS BIGINT) AS recency,
         coalesce(p.pv, i.ta) AS monetary, r.tenths, so.order_purchase_timestamp,
         c.customer_zip_code_prefix AS zip, c.customer_city AS city, c.customer_state AS state
  FROM so JOIN anchor USING (m)
  LEFT JOIN p ON p.order_id = so.order_id
  LEFT JOIN i ON i.order_id = so.order_id
  LEFT JOIN r ON r.order_id = so.order_id
  LEFT JOIN shop_customers c ON c.customer_id = so.customer_id
),
base AS (
  SELECT m, customer_unique_id, min(recency) AS recency, CAST(count(customer_unique_id) AS BIGINT) AS frequency,
         CAST(sum(monetary) AS DOUBLE) AS monetary,
         CAST(sum(tenths) AS BIGINT) AS st, CAST(count(tenths) AS BIGINT) AS nt,
         max(order_purchase_timestamp) AS order_purchase_timestamp
  FROM o GROUP BY m, customer_unique_id
),
zb AS (SELECT m, customer_unique_id, arg_min(v, (-c, v)) AS v FROM
       (SELECT m, customer_unique_id, zip AS v, count(*) AS c FROM o WHERE zip IS NOT NULL GROUP BY ALL) GROUP BY ALL),
cb AS (SELECT m, customer_unique_id, arg_min(v, (-c, v)) AS v FROM
       (SELECT m, customer_unique_id, city AS v, count(*) AS c FROM o WHERE city IS NOT NULL GROUP BY ALL) GROUP BY ALL),
sb AS (SELECT m, customer_unique_id, arg_min(v, (-c, v)) AS v FROM
       (SELECT m, customer_unique_id, state AS v, count(*) AS c FROM o WHERE state IS NOT NULL GROUP BY ALL) GROUP BY ALL)
SELECT b.m AS snapshot_month, b.customer_unique_id, b.recency, b.frequency, b.monetary,
       CASE WHEN nt = 0 THEN NULL ELSE CAST((2 * st + nt) // (2 * nt) AS DOUBLE) / 10.0 END AS review_score,
       b.order_purchase_timestamp,
       zb.v AS customer_zip_code_prefix, cb.v AS customer_city, sb.v AS customer_state
FROM base b
LEFT JOIN zb ON zb.m = b.m AND zb.customer_unique_id IS NOT DISTINCT FROM b.customer_unique_id
LEFT JOIN cb ON cb.m = b.m AND cb.customer_unique_id IS NOT DISTINCT FROM b.customer_unique_id
LEFT JOIN sb ON sb.m = b.m AND sb.customer_unique_id IS NOT DISTINCT FROM b.customer_unique_id
"""
