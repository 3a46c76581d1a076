"""Readers for the warehouse's inputs: named Parquet tables, change records and the raw log."""

from tidemark.sources.tables import read_positions, read_raw, read_records, read_table

__all__ = ["read_table", "read_raw", "read_records", "read_positions"]
