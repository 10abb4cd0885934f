"""The five reports on a hand-worked example with one row per edge case."""

import datetime as dt

import pytest

from aerolytics.plans import audit, reports
from aerolytics.plans.flights import prepare_flights
from tests.fixtures import handworked_tables


@pytest.fixture(scope="module")
def prepared(spark):
    flights, airports, airlines = handworked_tables(spark)
    return prepare_flights(flights, airports, airlines).cache()


def rows(df, drop=("DESCRIPTION",)):
    return [tuple(r[c] for c in df.columns if c not in drop) for r in df.collect()]


def test_prepared_keeps_operated_matched_flights(prepared):
    assert prepared.count() == 8
    assert prepared.where("DATE IS NULL").count() == 1
    assert prepared.columns[-4:] == ["AIRPORT_NAME_ORIGIN", "AIRPORT_NAME_DESTINATION", "AIRLINE_NAME", "DATE"]
    assert "ORIGIN_AIRPORT" not in prepared.columns and "AIRLINE" in prepared.columns


def test_top_airports(prepared):
    assert rows(reports.top_airports_by_flights(prepared)) == [(1, "North", 4), (2, "South", 3), (3, "East", 0)]


def test_top_airlines_on_time(prepared):
    assert rows(reports.top_airlines_on_time(prepared)) == [(1, "Alpha", 2), (2, "Beta", 1), (3, "Gamma", 0)]


def test_top_routes_by_origin(prepared):
    assert rows(reports.top_routes_by_origin(prepared)) == [
        (1, "East", "North", "Gamma", 0),
        (1, "North", "South", "Alpha", 2),
        (2, "North", "East", "Gamma", 1),
        (1, "South", "North", "Beta", 1),
    ]


def test_weekday_arrival_delay(prepared):
    assert rows(reports.weekday_arrival_delay(prepared)) == [(2, 50.0), (3, 20.0), (1, -2.0), (5, -4.0), (6, None)]


def test_delay_reason_breakdown(prepared):
    got = rows(reports.delay_reason_breakdown(prepared))
    assert got == [("AIRLINE_DELAY", 2, 50.0), ("AIR_SYSTEM_DELAY", 1, 10.0), ("LATE_AIRCRAFT_DELAY", 1, 40.0)]
    assert sum(r[2] for r in got) == pytest.approx(100.0)


def test_ascending_direction(prepared):
    assert rows(reports.top_airports_by_flights(prepared, "asc")) == [(1, "East", 0), (2, "South", 3), (3, "North", 4)]
    assert rows(reports.weekday_arrival_delay(prepared, "asc"))[0] == (6, None)


def test_invalid_direction_raises(prepared):
    with pytest.raises(ValueError):
        reports.top_airports_by_flights(prepared, "down")


def test_audit_record_and_date_range(prepared):
    rng = audit.flight_date_range(prepared).collect()[0]
    assert (rng.first_date, rng.last_date) == (dt.date(2015, 1, 5), dt.date(2015, 1, 10))
    rec = audit.audit_record(prepared, dt.datetime(2024, 3, 1, 8, 5, 9)).collect()[0]
    assert rec.processed == "2024-03-01 08:05:09"
    assert rec.collected == "2015-01-05 - 2015-01-10"


def test_empty_input(spark, prepared):
    empty = prepared.limit(0)
    for name, build in reports.REPORTS.items():
        assert build(empty).count() == 0, name
    assert audit.audit_record(empty).collect()[0].collected is None


def test_repeated_dimension_key_multiplies(spark):
    flights, airports, airlines = handworked_tables(spark)
    doubled = airlines.union(airlines.where("IATA_CODE_AIRLINES = 'AA'"))
    base = prepare_flights(flights, airports, airlines).count()
    # Two prepared flights are Alpha's; each now matches two airline rows.
    assert prepare_flights(flights, airports, doubled).count() == base + 2
