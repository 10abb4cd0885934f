"""Physical-plan properties and invariants of the reports."""

import pytest

from aerolytics import jobs
from aerolytics.plans import reports, rotations
from aerolytics.plans.common import distinct_flights
from aerolytics.plans.flights import prepare_flights
from aerolytics.schemas import FLIGHT_COLUMN_NAMES, FLIGHTS_SCHEMA
from aerolytics.sources.tables import read_tables


def _plan(df) -> str:
    """The final physical plan after adaptive execution ran the query."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def prepared(spark, small_dir):
    t = read_tables(spark, small_dir)
    return prepare_flights(t.flights, t.airports, t.airlines)


def test_enrichment_broadcasts_dimensions(prepared):
    plan = _plan(reports.top_airports_by_flights(prepared))
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan


def test_delay_breakdown_scans_flights_once(prepared):
    plan = _plan(reports.delay_reason_breakdown(prepared))
    assert plan.count("flights.parquet") == 1


def test_scan_reads_only_needed_columns(prepared):
    df = reports.weekday_arrival_delay(prepared)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "flights.parquet" in line][0]
    assert "DEPARTURE_DELAY" not in scan and "TAIL_NUMBER" not in scan
    assert "PushedFilters: [IsNotNull(CANCELLED), EqualTo(CANCELLED,0)" in scan


def test_late_chains_read_flights_once_and_shuffle_legs_once(spark, small_dir):
    old = {name: spark.conf.get(name) for name in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = jobs.late_aircraft_chains(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
    assert plan.count("flights.parquet") == 1
    shuffles = [line for line in plan.splitlines() if "- Exchange" in line]
    # distinct flights; legs, their hours by day and by hour; the same for late legs; runs and days
    assert len(shuffles) <= 9


def test_distinct_flights_keep_the_column_order_in_the_shuffle(spark, small_dir):
    flights = read_tables(spark, small_dir).flights
    distinct = distinct_flights(flights.union(flights))
    keys = distinct._jdf.queryExecution().optimizedPlan().groupingExpressions().mkString(" ")
    assert [key.split("#")[0] for key in keys.split()] == distinct.columns == FLIGHT_COLUMN_NAMES
    assert distinct.count() == len(set(map(tuple, flights.collect())))


def test_connections_leave_out_arrivals_without_any(spark):
    # made-up flights of one day: (carrier, from, to, departure, arrival); the first is there twice, the fourth returns to its airport
    legs = [("AA", "NOR", "SOU", "800", 900), ("AA", "NOR", "SOU", "800", 900), ("AA", "SOU", "EAS", "945", 1100), ("AA", "SOU", "SOU", "1200", 1045),
            ("AA", "EAS", "NOR", "1144", 1300), ("BB", "EAS", "NOR", "1200", 1300), (None, "NOR", "EAS", "1400", 1500), ("AA", "EAS", None, None, None)]
    day = dict.fromkeys(FLIGHT_COLUMN_NAMES) | {"YEAR": 2018, "MONTH": 3, "DAY": 1, "CANCELLED": 0}
    names = ["AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "SCHEDULED_DEPARTURE", "SCHEDULED_ARRIVAL"]
    flights = spark.createDataFrame([tuple((day | dict(zip(names, leg))).values()) for leg in legs], FLIGHTS_SCHEMA)
    found = rotations.hub_connection_windows(flights)
    assert [(r.airport, r.airline, r.connections) for r in found.collect()] == [("SOU", "AA", 2)]


@pytest.mark.parametrize("name", sorted(reports.REPORTS))
def test_reports_ignore_ansi_mode_and_partitions(spark, small_dir, name):
    job = getattr(jobs, name)
    base = [tuple(r) for r in job(spark, small_dir).collect()]
    old_ansi = spark.conf.get("spark.sql.ansi.enabled")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for ansi, parts in (("false", "3"), ("true", "17")):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            assert [tuple(r) for r in job(spark, small_dir).collect()] == base
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old_ansi)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)


def test_ranks_have_no_gaps(prepared):
    rows = reports.top_routes_by_origin(prepared).collect()
    by_origin = {}
    for r in rows:
        by_origin.setdefault(r.AIRPORT_NAME_ORIGIN, []).append(r.TOP_N)
    assert all(ranks == list(range(1, len(ranks) + 1)) for ranks in by_origin.values())
    shares = [r.PERCENT_OF_TOTAL for r in reports.delay_reason_breakdown(prepared).collect()]
    assert sum(shares) == pytest.approx(100.0)
