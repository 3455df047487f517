"""Typed scans of the pipeline's inputs and zones."""

from hierloom.sources.tables import (
    read_csv_lines,
    read_fact_lines,
    read_location_nodes,
    read_requests,
    read_snapshot,
    read_table,
    table_path,
)

__all__ = [
    "read_csv_lines",
    "read_fact_lines",
    "read_location_nodes",
    "read_requests",
    "read_snapshot",
    "read_table",
    "table_path",
]
