"""Readers and writers for the seven event inputs and the three reports."""

from fieldtally.sources.tables import (
    INPUT_TABLES,
    REQUIRED_COLUMNS,
    Inputs,
    check_required_columns,
    load_inputs,
    read_table,
    schema_report,
    with_row_order,
)
from fieldtally.sources.sinks import write_report_csv, write_year_partition

__all__ = [
    "INPUT_TABLES",
    "REQUIRED_COLUMNS",
    "Inputs",
    "check_required_columns",
    "load_inputs",
    "read_table",
    "schema_report",
    "with_row_order",
    "write_report_csv",
    "write_year_partition",
]
