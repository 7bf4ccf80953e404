"""Sources and sinks: feed tables, ordered line files, text and Parquet output."""

from eddy.sources.sinks import tuple_text, write_ordered_text, write_table, write_text
from eddy.sources.tables import (
    FEED_SCHEMAS,
    ID_COLUMN,
    read_feed_stream,
    read_lines,
    read_lines_stream,
    read_numbered_lines,
    read_table,
    read_table_stream,
    sized_state,
    small_tasks,
    table_path,
)

__all__ = [
    "FEED_SCHEMAS",
    "ID_COLUMN",
    "read_feed_stream",
    "read_lines",
    "read_lines_stream",
    "read_numbered_lines",
    "read_table",
    "read_table_stream",
    "sized_state",
    "small_tasks",
    "table_path",
    "tuple_text",
    "write_ordered_text",
    "write_table",
    "write_text",
]
