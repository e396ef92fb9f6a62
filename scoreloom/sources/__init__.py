"""Table sources and sinks."""

from scoreloom.sources.tables import load_table, read_csv, read_with_schema
from scoreloom.sources.sinks import append_table, create_if_absent, replace_table

__all__ = ["load_table", "read_csv", "read_with_schema", "append_table", "create_if_absent", "replace_table"]
