"""The batch job: load the inputs, prepare the flights once, compute the five
reports with one shared direction, show or write them, then append the audit
row.

Run it with ``spark-submit --py-files aerolytics.zip aerolytics/plans/runner.py
AIRLINES AIRPORTS FLIGHTS`` (CSV paths) or ``... --parquet DATA_DIR``, or locally
with ``python -m aerolytics.plans.runner``; see ``--help``.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from aerolytics.plans.audit import audit_log_append
from aerolytics.plans.export import export_reports_csv, report_console_preview
from aerolytics.plans.flights import prepare_flights
from aerolytics.plans.reports import all_reports
from aerolytics.sources.csv import load_flight_tables
from aerolytics.sources.tables import FlightTables, read_tables

# The columns of the prepared flights that the five reports and the audit read.
REPORT_COLUMNS = [
    "AIRPORT_NAME_ORIGIN",
    "AIRPORT_NAME_DESTINATION",
    "AIRLINE_NAME",
    "FLIGHT_NUMBER",
    "DAY_OF_WEEK",
    "ARRIVAL_DELAY",
    "DEPARTURE_DELAY",
    "AIR_SYSTEM_DELAY",
    "SECURITY_DELAY",
    "AIRLINE_DELAY",
    "LATE_AIRCRAFT_DELAY",
    "WEATHER_DELAY",
    "DATE",
]


def run_analysis(
    spark: SparkSession,
    tables: FlightTables,
    direction: str = "desc",
    output_root: str | None = None,
    mode: str = "overwrite",
    audit_dir: str | None = None,
    preview_rows: int = 20,
    clock: dt.datetime | None = None,
) -> dict[str, DataFrame]:
    """Compute and emit the five reports; return them.

    The prepared flights are persisted with only the columns the reports
    read, so the fact is scanned and joined once per run instead of once per
    report.  Reports go to the console, or to CSV folders under
    ``output_root``.  The audit row is appended last, so a failed run leaves
    none.
    """
    prepared = prepare_flights(tables.flights, tables.airports, tables.airlines).select(*REPORT_COLUMNS)
    prepared = prepared.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reports = all_reports(prepared, direction)
        if output_root:
            export_reports_csv(spark, reports, output_root, mode=mode).collect()
        else:
            report_console_preview(spark, reports, n=preview_rows)
        if audit_dir:
            audit_log_append(spark, prepared, audit_dir, clock)
        return reports
    finally:
        prepared.unpersist()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Airline punctuality reports")
    parser.add_argument("paths", nargs="*", help="airlines, airports and flights CSV paths")
    parser.add_argument("--parquet", help="folder with airlines/airports/flights .parquet tables")
    parser.add_argument("--direction", default="desc", choices=["asc", "desc"])
    parser.add_argument("--output", help="write reports as CSV folders under this root")
    parser.add_argument("--mode", default="overwrite", choices=["overwrite", "append", "ignore", "error"])
    parser.add_argument("--audit", help="audit log CSV folder")
    parser.add_argument("--sep", default=",")
    parser.add_argument("--no-header", action="store_true")
    args = parser.parse_args(argv)

    from aerolytics.session import build_session

    spark = build_session("aerolytics-reports")
    if args.parquet:
        tables = read_tables(spark, args.parquet)
    elif len(args.paths) == 3:
        tables = load_flight_tables(spark, *args.paths, sep=args.sep, header=not args.no_header)
    else:
        parser.error("give three CSV paths or --parquet DATA_DIR")
    run_analysis(spark, tables, args.direction, args.output, args.mode, args.audit)


if __name__ == "__main__":
    import os
    import sys

    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
    main()
