"""Readers for the marketplace tables and sinks for derived tables."""

from .storage import checkpoint_dir, cut_lineage, read_back, stored, write_json_row, write_table
from .tables import (
    SCHEMAS,
    TABLE_NAMES,
    MissingColumnError,
    ShopTables,
    conform,
    read_csv_table,
    read_csv_tables,
    read_table,
    read_tables,
)

__all__ = [
    "SCHEMAS",
    "TABLE_NAMES",
    "MissingColumnError",
    "ShopTables",
    "checkpoint_dir",
    "conform",
    "cut_lineage",
    "read_back",
    "read_csv_table",
    "read_csv_tables",
    "read_table",
    "read_tables",
    "stored",
    "write_json_row",
    "write_table",
]
