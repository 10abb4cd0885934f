"""Every job runs on empty tables (the same schemas, no rows)."""

import inspect
import os

import pyarrow.parquet as pq
import pytest

from aerolytics import jobs

TABLES = ["flights", "airports", "airlines", "flight_events", "flight_files", "rotation_flights"]


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory):
    target = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        table = pq.read_table(os.path.join(small_dir, f"{name}.parquet"))
        pq.write_table(table.slice(0, 0), os.path.join(target, f"{name}.parquet"))
    return str(target)


JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    df = getattr(jobs, name)(spark, empty_dir)
    rows = df.count()
    one_row = {
        "flight_date_range", "audit_record", "audit_log_append", "flights_overview", "cause_minutes_total",
        "cause_flight_counts", "schedule_date_range", "arrival_delay_regression", "delay_risk_classifier",
        "cancellation_risk_classifier",
    }
    if name in one_row:
        assert rows == 1
    elif name == "flights_column_profile":  # an empty table has columns too
        assert rows == 31 and {r.rows for r in df.collect()} == {0}
    elif name == "export_reports_csv":
        assert {r.rows for r in df.collect()} == {0}
    elif name == "load_flight_tables" or name == "dimension_key_check":
        assert rows >= 0
    else:
        assert rows == 0
