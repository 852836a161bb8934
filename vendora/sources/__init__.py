"""Reading exports and writing the bronze and silver layers."""

from vendora.sources.tables import RAW_TABLES, read_table, read_tables

__all__ = ["RAW_TABLES", "read_table", "read_tables"]
