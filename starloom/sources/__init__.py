"""Readers that enforce a declared schema at every boundary."""

from starloom.sources.tables import SchemaMismatch, read_table, table_path

__all__ = ["SchemaMismatch", "read_table", "table_path"]
