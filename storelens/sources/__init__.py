"""Readers and writers of the shop tables."""

from storelens.sources.tables import (
    FOREIGN_KEYS,
    REQUIRED_COLUMNS,
    TABLES,
    ShopTables,
    load_tables,
    read_table,
    unique_by_key,
    write_table,
)

__all__ = [
    "FOREIGN_KEYS",
    "REQUIRED_COLUMNS",
    "TABLES",
    "ShopTables",
    "load_tables",
    "read_table",
    "unique_by_key",
    "write_table",
]
