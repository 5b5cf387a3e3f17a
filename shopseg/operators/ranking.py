"""Distributed global ranking.

``row_number()`` over a window without ``partitionBy`` moves every row into
one task.  ``global_rank`` keeps the work spread out instead: a range sort
spreads the rows over many partitions in order, each row gets its position
inside its partition, and a table of one row per partition (its size is the
partition count, not the data) turns those into global positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources import cut_lineage


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: 1, 2, 3 ... in the total order ``order`` (no ties, no gaps).

    ``order`` must be a total order (end it with a key column).  The sorted
    rows are checkpointed once so that the per-partition counts and the
    positions are taken from the same materialised partitions.
    """
    sorted_df = df.orderBy(*order)
    tagged = sorted_df.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    tagged = cut_lineage(tagged)
    # monotonically_increasing_id puts the partition id in the upper 31 bits
    # and the position within the partition in the lower 33.
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.coalesce(F.col("_off"), F.lit(0)) + local + 1).cast("bigint")
    )
    return out.drop("_pid", "_mid", "_off")
