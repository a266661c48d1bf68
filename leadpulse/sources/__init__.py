"""Scans of landed tables and pages, and the sinks that write results."""

from leadpulse.sources.tables import Tables, read_table, table_path

__all__ = ["Tables", "read_table", "table_path"]
