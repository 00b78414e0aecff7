"""Readers and writers for the credit tables."""

from riskloom.sources.tables import read_table, table_path, with_file_order

__all__ = ["read_table", "table_path", "with_file_order"]
