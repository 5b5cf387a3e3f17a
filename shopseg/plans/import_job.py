"""The import job: five CSV exports in, five typed tables out.

Exports are read by column name and strictly, so what arrives in the tables is
what the export says: free text to the character, zip codes with their leading
zeros, money to the cent. Anything that doesn't fit stops the job.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ..sources import TABLE_NAMES, ShopTables, read_csv_table, read_tables, write_table


def import_exports(spark: SparkSession, exports: dict[str, str], out_dir: str) -> ShopTables:
    """Write the exports, given as ``{table_name: path}``, as tables that every other job can read."""
    missing = [name for name in TABLE_NAMES if name not in exports]
    if missing:
        raise ValueError(f"no export given for {', '.join(missing)}")
    for name in TABLE_NAMES:
        write_table(read_csv_table(spark, exports[name], name), f"{out_dir.rstrip('/')}/{name}.parquet")
    return read_tables(spark, out_dir)
