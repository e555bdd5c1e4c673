"""Reading and writing: line tables, text folders, whole files, packed containers and codecs."""

from linemill.sources.tables import LINE_COLUMNS, line_table, table
from linemill.sources.text import parse_positional, read_lines, scan_delimited, scan_lines, scan_with_file_name
from linemill.sources.sinks import (
    sink_bucketed,
    sink_compressed,
    sink_delimited,
    sink_routed,
    text_line,
)

__all__ = [
    "LINE_COLUMNS",
    "line_table",
    "table",
    "parse_positional",
    "read_lines",
    "scan_delimited",
    "scan_lines",
    "scan_with_file_name",
    "sink_bucketed",
    "sink_compressed",
    "sink_delimited",
    "sink_routed",
    "text_line",
]
