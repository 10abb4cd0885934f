"""Readers and writers: Parquet tables, positional CSV files, the console."""

from aerolytics.sources.csv import (
    console_sink,
    csv_scan,
    csv_sink,
    format_cells,
    load_flight_tables,
)
from aerolytics.sources.tables import FlightTables, read_table, read_tables

__all__ = [
    "FlightTables",
    "console_sink",
    "csv_scan",
    "csv_sink",
    "format_cells",
    "load_flight_tables",
    "read_table",
    "read_tables",
]
