"""Readers for the extract: catalog tables, Parquet folders and raw delimited files."""

from bomflow.sources.delimited import (
    lines_from_files,
    parse_extract_lines,
    quarantined_lines,
    scan_csv,
)
from bomflow.sources.tables import read_parquet_table, require_columns, scan_table

__all__ = [
    "lines_from_files",
    "parse_extract_lines",
    "quarantined_lines",
    "read_parquet_table",
    "require_columns",
    "scan_csv",
    "scan_table",
]
