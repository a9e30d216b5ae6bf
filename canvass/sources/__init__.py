"""Reading the input tables and keeping stored and published tables."""

from canvass.sources.tables import OutreachTables, read_table, stream_table

__all__ = ["OutreachTables", "read_table", "stream_table"]
