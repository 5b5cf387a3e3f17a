"""The feature job: five raw tables in, three RFMS tables out.

Reads the tables by column name with their declared types, builds the
per-person RFMS table once, writes it, derives the active reviewers and
silent customers from the written table (so the three always agree), reads
everything back to check that names and types survived, and reports the
row counts.  Every table is replaced whole, so a rerun after a stop leaves
complete outputs and nothing of the stopped run.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..operators import rfms
from ..sources import ShopTables, checkpoint_dir, read_back, read_tables, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureJobResult:
    rfms: DataFrame
    active: DataFrame
    silent: DataFrame
    paths: dict[str, str]
    counts: dict[str, int]


def run_feature_job(spark: SparkSession, tables: ShopTables, out_dir: str) -> FeatureJobResult:
    out = out_dir.rstrip("/")
    paths = {
        "rfms": f"{out}/rfms_data",
        "active": f"{out}/rfms_active_reviewers",
        "silent": f"{out}/rfms_silent_customers",
    }
    built = rfms.rfms_table(tables)
    write_table(built, paths["rfms"])
    written = read_back(spark, paths["rfms"], like=built)
    active, silent = rfms.split_by_review_status(written)
    write_table(active, paths["active"])
    write_table(silent, paths["silent"])
    back = {
        "rfms": written,
        "active": read_back(spark, paths["active"], like=built),
        "silent": read_back(spark, paths["silent"], like=built),
    }
    counts = {name: df.count() for name, df in back.items()}
    if counts["active"] + counts["silent"] != counts["rfms"]:
        raise RuntimeError(f"active and silent do not partition rfms: {counts}")
    log.info("rfms feature job wrote %s", counts)
    return FeatureJobResult(back["rfms"], back["active"], back["silent"], paths, counts)


def rfms_feature_job(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Run the feature job on the tables under ``path``; returns the written
    RFMS rows.  Without ``out_dir`` the tables go to a fresh folder under the
    session's checkpoint location."""
    if out_dir is None:
        out_dir = f"{checkpoint_dir(spark).rstrip('/')}/rfms-feature-job-{uuid.uuid4().hex}"
    return run_feature_job(spark, read_tables(spark, path), out_dir).rfms
