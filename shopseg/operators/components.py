"""Connected components of an edge table, as iterated DataFrame joins.

Every node starts with the smallest id among itself and its neighbours;
each round propagates the smallest label across edges and then jumps
labels to their label's label (pointer jumping), which roughly halves
path lengths per round.  Each round's labels are written so that lineage
stays short and a lost executor recomputes one round, not the whole loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import stored


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id of its component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` (either
    direction is enough).  Returns ``(node, component)``.
    """
    both = (
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )
    both = stored(both)
    labels = nodes.select("node").distinct().join(
        both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("_m")), "node", "left"
    ).select("node", F.least(F.col("node"), F.coalesce(F.col("_m"), F.col("node"))).alias("label"))
    labels = stored(labels)
    changed = 1
    while changed:
        # Propagate: a node takes the smallest label among its neighbours.
        pulled = (
            both.join(labels.withColumnRenamed("node", "dst").withColumnRenamed("label", "_l"), "dst")
            .groupBy(F.col("src").alias("node"))
            .agg(F.min("_l").alias("_p"))
        )
        step = labels.join(pulled, "node", "left").select(
            "node", F.least("label", F.coalesce("_p", "label")).alias("label")
        )
        # Jump: a node takes its label's label.
        parent = step.select(F.col("node").alias("label"), F.col("label").alias("_g"))
        jumped = step.join(parent, "label", "left").select(
            "node", F.least("label", F.coalesce("_g", "label")).alias("label")
        )
        jumped = stored(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), "node").filter(
            F.col("label") != F.col("_old")
        ).limit(1).count()
        labels = jumped
    return labels.select("node", F.col("label").alias("component"))
