"""Typed scans of the stored tables and the append/replace writers."""

from shelfscan.sources.tables import TableStore, read_table

__all__ = ["TableStore", "read_table"]
