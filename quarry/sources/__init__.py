"""Readers and writers: raw tables with declared schemas, file scans, table sinks."""

from quarry.sources.tables import SCHEMAS, read_table
from quarry.sources.sinks import save_table, save_files

__all__ = ["SCHEMAS", "read_table", "save_table", "save_files"]
