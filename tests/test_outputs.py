"""Audit log, CSV export under each save mode, console preview."""

import datetime as dt
import os

import pytest

from aerolytics.plans import audit, export, reports
from aerolytics.plans.flights import prepare_flights
from aerolytics.sources.csv import csv_scan
from aerolytics.schemas import AIRLINES_SCHEMA
from tests.fixtures import handworked_tables


@pytest.fixture(scope="module")
def prepared(spark):
    f, a, l = handworked_tables(spark)
    return prepare_flights(f, a, l).cache()


def test_audit_log_appends_one_row_per_run(spark, prepared, scratch):
    folder = os.path.join(scratch, "audit")
    clock = dt.datetime(2024, 1, 2, 3, 4, 5)
    audit.audit_log_append(spark, prepared, folder, clock)
    log = audit.audit_log_append(spark, prepared, folder, clock).collect()
    assert [tuple(r) for r in log] == [("2024-01-02 03:04:05", "2015-01-05 - 2015-01-10")] * 2


def test_audit_log_untouched_when_row_fails(spark, prepared, scratch):
    from pyspark.sql import functions as F

    folder = os.path.join(scratch, "audit")
    audit.audit_log_append(spark, prepared, folder, dt.datetime(2024, 1, 1))
    broken = prepared.withColumn("DATE", F.raise_error(F.lit("boom")).cast("date"))
    with pytest.raises(Exception):
        audit.audit_log_append(spark, broken, folder, dt.datetime(2024, 1, 2))
    assert audit.read_audit_log(spark, folder).count() == 1


def test_export_modes(spark, prepared, scratch):
    root = os.path.join(scratch, "out")
    reps = reports.all_reports(prepared)
    first = {r.report: r.rows for r in export.export_reports_csv(spark, reps, root).collect()}
    assert first == {k: v.count() for k, v in reps.items()}
    appended = {r.report: r.rows for r in export.export_reports_csv(spark, reps, root, mode="append").collect()}
    assert appended == {k: 2 * v for k, v in first.items()}
    ignored = {r.report: r.rows for r in export.export_reports_csv(spark, reps, root, mode="ignore").collect()}
    assert ignored == appended
    with pytest.raises(Exception):
        export.export_reports_csv(spark, reps, root, mode="error")
    again = {r.report: r.rows for r in export.export_reports_csv(spark, reps, root, mode="overwrite").collect()}
    assert again == first


def test_console_preview(spark, prepared, capsys):
    reps = reports.all_reports(prepared)
    out = export.report_console_preview(spark, reps, n=2)
    printed = capsys.readouterr().out
    names = list(reps)
    assert printed.index(names[0]) < printed.index(names[-1])
    rows = [tuple(r) for r in out.collect()]
    assert ("top_airports_by_flights", 1, "1|North|4|Top origin airpor...") in rows
    assert max(r[1] for r in rows) == 2


def test_headerless_semicolon_csv(spark, scratch):
    path = os.path.join(scratch, "air.csv")
    # Two made-up airline rows, the first with an extra field that the schema drops.
    with open(path, "w") as fh:
        fh.write("AA;Alpha;ignored\nBB;Beta\n")
    rows = [tuple(r) for r in csv_scan(spark, path, AIRLINES_SCHEMA, sep=";", header=False).collect()]
    assert rows == [("AA", "Alpha"), ("BB", "Beta")]
