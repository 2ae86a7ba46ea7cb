"""Batch and streaming sources."""

from tributary.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
