"""The whole batch run from CSV files: reports written, audit row appended."""

import datetime as dt
import os

from aerolytics.plans.audit import read_audit_log
from aerolytics.plans.runner import run_analysis
from aerolytics.schemas import FLIGHT_COLUMN_NAMES
from aerolytics.sources.csv import load_flight_tables
from tests.fixtures import HANDWORKED, full_row


def _write_inputs(root):
    os.makedirs(root, exist_ok=True)
    # Made-up airlines and airports; the airports file carries the five location columns the reader drops.
    with open(os.path.join(root, "airlines.csv"), "w") as fh:
        fh.write("IATA_CODE,AIRLINE\nAA,Alpha\nBB,Beta\nCC,Gamma\n")
    with open(os.path.join(root, "airports.csv"), "w") as fh:
        fh.write("IATA_CODE,AIRPORT,CITY,STATE,COUNTRY,LATITUDE,LONGITUDE\n")
        fh.write("NOR,North,N,NS,US,1.0,2.0\nSOU,South,S,SS,US,3.0,4.0\nEAS,East,E,ES,US,5.0,6.0\n")
    with open(os.path.join(root, "flights.csv"), "w") as fh:
        fh.write(",".join(FLIGHT_COLUMN_NAMES) + "\n")
        for values, _ in HANDWORKED:
            fh.write(",".join("" if v is None else str(v) for v in full_row(values)) + "\n")
    return [os.path.join(root, n) for n in ("airlines.csv", "airports.csv", "flights.csv")]


def test_run_writes_reports_and_audit(spark, scratch):
    tables = load_flight_tables(spark, *_write_inputs(os.path.join(scratch, "in")))
    out, audit_dir = os.path.join(scratch, "reports"), os.path.join(scratch, "audit")
    clock = dt.datetime(2024, 5, 6, 7, 8, 9)
    reports = run_analysis(spark, tables, output_root=out, audit_dir=audit_dir, clock=clock)
    assert sorted(os.listdir(out)) == sorted(reports)
    top = spark.read.option("header", True).csv(os.path.join(out, "top_airports_by_flights")).collect()
    assert sorted((int(r.TOP_N), r.AIRPORT_NAME_ORIGIN, int(r.COUNT)) for r in top) == [
        (1, "North", 4), (2, "South", 3), (3, "East", 0)
    ]
    assert [tuple(r) for r in read_audit_log(spark, audit_dir).collect()] == [
        ("2024-05-06 07:08:09", "2015-01-05 - 2015-01-10")
    ]


def test_run_prints_reports_without_output_root(spark, scratch, capsys):
    tables = load_flight_tables(spark, *_write_inputs(os.path.join(scratch, "in")))
    run_analysis(spark, tables, direction="asc", preview_rows=3)
    printed = capsys.readouterr().out
    for name in ("top_airports_by_flights", "top_airlines_on_time", "top_routes_by_origin",
                 "weekday_arrival_delay", "delay_reason_breakdown"):
        assert name in printed
