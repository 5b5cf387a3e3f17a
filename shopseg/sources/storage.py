"""Sinks, read-back and lineage cuts.

Tables are written with Spark's overwrite mode: the committer stages task
output and publishes it only on job commit, and a rerun replaces the whole
directory, so a stopped run never leaves a half table behind a finished one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Replace the Parquet table at ``path`` with the rows of ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_json_row(df: DataFrame, path: str) -> str:
    """Replace the JSON record(s) at ``path``; used for small typed metric rows."""
    df.coalesce(1).write.mode("overwrite").json(path, ignoreNullFields=False)
    return path


def read_back(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """Read a written table; with ``like``, check that names and types survived."""
    out = spark.read.parquet(path)
    if like is not None:
        want = [(f.name, f.dataType) for f in like.schema.fields]
        got = [(f.name, f.dataType) for f in out.schema.fields]
        if sorted(want, key=lambda x: x[0]) != sorted(got, key=lambda x: x[0]):
            raise ValueError(f"table at {path} changed schema: {got} != {want}")
        out = out.select(*like.columns)
    return out


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster it must be configured (``spark.checkpoint.dir``) and point at
    storage every executor sees.  Only a local session without one gets a
    fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        conf_dir = tempfile.mkdtemp(prefix="shopseg-ckpt-")
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir() or conf_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder, so that lost executors
    recompute from there instead of replaying a long loop of plans."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new table in the checkpoint folder and read it from there.

    For loops: a checkpoint keeps the planner's size estimate, and joins multiply
    estimates, which grow to thousands of digits within a few rounds and stall
    planning.  A written table has its true size.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
