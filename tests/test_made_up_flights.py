"""Repairs, profiles, comparisons and travel over flights made up for the tests:
few codes and clocks, so that ties, repeated rows and conflicts abound."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from aerolytics import jobs
from aerolytics.plans import hotspots, metrics, profile, repair, rotations, travel
from aerolytics.schemas import FLIGHT_COLUMNS, FLIGHTS_SCHEMA
from aerolytics.streaming import feed
from tests.fixtures import full_row
from tests.sqlcheck import assert_same
from tests.test_streaming import SCHEMA as EVENTS_SCHEMA

CASES = {
    "late_arrival_hotspots": hotspots.LATE_ARRIVAL_HOTSPOTS_SQL,
    "restore_airport_codes": repair.RESTORE_AIRPORT_CODES_SQL,
    "earliest_arrivals_from_hub": travel.EARLIEST_ARRIVALS_FROM_HUB_SQL,
    "rebooking_after_cancellation": travel.REBOOKING_AFTER_CANCELLATION_SQL,
    "flights_column_profile": profile.FLIGHTS_COLUMN_PROFILE_SQL,
    "conflicting_flight_records": profile.CONFLICTING_FLIGHT_RECORDS_SQL,
    "monthly_code_drift": profile.MONTHLY_CODE_DRIFT_SQL,
    "airline_delay_vs_route_peers": metrics.AIRLINE_DELAY_VS_ROUTE_PEERS_SQL,
    "origin_delay_propagation": rotations.ORIGIN_DELAY_PROPAGATION_SQL,
    "ground_buffer_savings": rotations.GROUND_BUFFER_SAVINGS_SQL,
    "stream_notice_to_departure": feed.STREAM_NOTICE_TO_DEPARTURE_SQL,
}

AIRPORTS = ["NOR", "SOU", "EAS", "WES", "nor", " NOR", "101", "102", "0103", "10 4", "é", "", None]


def made_up_flights(rnd, count):
    pick = {
        "YEAR": [2018, 2018, 2018, 2017, None], "MONTH": [1, 2, 3, 5, 12, 13], "DAY": [1, 2, 30], "DAY_OF_WEEK": [1, 2, None],
        "AIRLINE": ["AA", "AA", "BB", "aa", None], "FLIGHT_NUMBER": [1, 2, -3, None], "TAIL_NUMBER": ["N1", "N2", "", None],
        "ORIGIN_AIRPORT": AIRPORTS, "DESTINATION_AIRPORT": AIRPORTS, "CANCELLED": [0, 0, 0, 1, None], "DIVERTED": [0, 1],
        "SCHEDULED_DEPARTURE": ["0600", "630", " 0715", "0900", "1200", "2400", "2401", "9", "x", None],
        "SCHEDULED_ARRIVAL": [700, 645, 800, 815, 1100, 1500, 2400, 2430, 5, None],
        "DEPARTURE_DELAY": ["5", "-3", "30.9", "1e2", "abc", "", None], "ARRIVAL_DELAY": [-9, 0, 4, 50, None], "CANCELLATION_REASON": ["A", "a", None],
    }
    rows = [tuple(rnd.choice(pick[c]) if c in pick else None for c, _ in FLIGHT_COLUMNS) for _ in range(count)]
    rows += [tuple(rnd.choice(pick[c]) if c in pick and rnd.random() < 0.1 else v for (c, _), v in zip(FLIGHT_COLUMNS, r)) for r in rows[: count // 3]]
    return rows + rows[: count // 10] * 2


def made_up_events(rnd, flights, count):
    start = dt.datetime(2018, 1, 1)
    rows = []
    for i in range(count):
        f = dict(zip([c for c, _ in FLIGHT_COLUMNS], rnd.choice(flights)))
        try:
            date = dt.date(f["YEAR"], f["MONTH"], f["DAY"])
        except (TypeError, ValueError):
            continue
        if f["AIRLINE"] is None or f["FLIGHT_NUMBER"] is None:
            continue
        at = start + dt.timedelta(seconds=rnd.randrange(20_000))
        received = at + dt.timedelta(seconds=rnd.choice([-90, 0, 59, 60, 4000]))
        rows.append((
            rnd.randrange(i // 2, i + 1), rnd.choice(["DELAY_NOTICE", "DEPARTED", "ARRIVED"]), f["AIRLINE"], f["FLIGHT_NUMBER"], date,
            rnd.choice(["NOR", "SOU", "EAS"]), rnd.choice(["NOR", "SOU"]), f["TAIL_NUMBER"], rnd.choice([at, at, None]), received,
            rnd.choice([5, 70, None]), None, None, None,
        ))
    seen = set()
    return [r for r in rows if (r[0], r[9]) not in seen and not seen.add((r[0], r[9]))]


@pytest.fixture(scope="module", params=[1, 2, 0])
def folder(request, spark, tmp_path_factory):
    """Two sets of made-up tables, and one of empty tables."""
    rnd, target = random.Random(request.param), str(tmp_path_factory.mktemp("flights"))
    flights = made_up_flights(rnd, 900) if request.param else []
    events = made_up_events(rnd, flights, 900) if request.param else []
    for name, rows, schema in (("flights", flights, FLIGHTS_SCHEMA), ("rotation_flights", flights, FLIGHTS_SCHEMA), ("flight_events", events, EVENTS_SCHEMA)):
        spark.createDataFrame(rows, schema).coalesce(3).write.parquet(os.path.join(target, f"{name}.parquet"))
    return target


@pytest.mark.parametrize("name", sorted(set(CASES) - {"stream_notice_to_departure"}))
def test_job_matches_sql(spark, folder, name):
    assert_same(getattr(jobs, name)(spark, folder), folder, CASES[name])


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_on_tables(spark, small_dir, name):
    assert_same(getattr(jobs, name)(spark, small_dir), small_dir, CASES[name])


def legs(spark, *rows):
    """Flights of one made-up day: origin, destination, departure and arrival clock."""
    made = [dict(YEAR=2018, MONTH=1, DAY=1, AIRLINE="AA", FLIGHT_NUMBER=i, CANCELLED=0, ORIGIN_AIRPORT=a, DESTINATION_AIRPORT=b) for i, (a, b, *_) in enumerate(rows)]
    columns = [c for c, _ in FLIGHT_COLUMNS]
    values = [tuple({**m, "SCHEDULED_DEPARTURE": dep, "SCHEDULED_ARRIVAL": arr}.get(c) for c in columns) for m, (_, _, dep, arr) in zip(made, rows)]
    return spark.createDataFrame(values, FLIGHTS_SCHEMA)


@pytest.mark.parametrize("rows", [900, 0])
def test_punctual_alternatives_match_sql(spark, tmp_path, rows):
    # made-up airports: two on either side of the date line, one with two positions, some without a valid one
    places = [("NOR", 10.0, 179.5), ("SOU", 9.0, -179.5), ("EAS", 10.5, 178.5), ("EAS", 9.5, 179.9), ("WES", 11.9, 179.0), ("nor", 91.0, 0.0), ("101", None, 1.0), (None, 10.0, 179.0)]
    columns = "IATA_CODE_AIRPORTS string, LATITUDE double, LONGITUDE double"
    tables = {
        "flights": spark.createDataFrame(made_up_flights(random.Random(3), rows), FLIGHTS_SCHEMA),
        "airports": spark.createDataFrame(places, columns),
    }
    for name, table in tables.items():
        table.coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = travel.punctual_alternative_airports(tables["flights"], tables["airports"], min_flights=2)
    assert bool(rows) == (found.count() > 0)
    assert_same(found, str(tmp_path), travel.PUNCTUAL_ALTERNATIVE_AIRPORTS_SQL.replace("count(*) >= 30", "count(*) >= 2"))


def test_savings_carry_on_through_the_day(spark):
    # made-up day: each leg leaves 20 minutes late because the one before landed so
    day = legs(spark, *[(a, b, f"{8 + i:02}00", 830 + 100 * i) for i, (a, b) in enumerate(("AB", "BC", "CD", "DE"))])
    day = day.withColumns({"TAIL_NUMBER": F.lit("N1"), "DEPARTURE_DELAY": F.lit("20"), "ARRIVAL_DELAY": F.lit(20)})
    found = {r.buffer: (r.delay_minutes, r.saved_minutes) for r in rotations.ground_buffer_savings(day).collect()}
    assert found == {5: (80, 5 + 10 + 15), 10: (80, 10 + 20 + 20), 15: (80, 15 + 20 + 20), 30: (80, 60)}


def test_changes_that_are_too_short_are_missed(spark):
    flights = legs(spark, ("A", "B", "0800", 900), ("A", "B", "0700", 1000), ("B", "C", "0944", 1030), ("B", "C", "0945", 1100), ("A", "C", "0600", 1200), ("C", "A", "1145", 1300), ("C", "D", "2300", 100))
    found = {r.airport: (r.arrival_minute, r.direct_minute) for r in travel.earliest_arrivals_from_hub(flights).collect()}
    assert found == {"B": (540, 540), "C": (660, 720)}


def test_ids_with_a_tie_keep_their_number(spark, scratch):
    rows = [full_row((2018, 1, 1, 1, "AA", n, a, b, None, None, 0, *[None] * 5)) for n, a, b in [(1, "7", "8"), (2, "7", "8"), (2, "7", "8"), (3, "8", "7")]]
    tail = [c for c, _ in FLIGHT_COLUMNS].index("TAIL_NUMBER")
    flights = spark.createDataFrame([(*r[:tail], "N1", *r[tail + 1 :]) for r in rows], FLIGHTS_SCHEMA)
    message = lambda i, n, a, b: (i, "DEPARTED", "AA", n, dt.date(2018, 1, 1), a, b, "N1", None, dt.datetime(2018, 1, 1, i), None, None, None, None)
    events = spark.createDataFrame([message(1, 1, "X", "Y"), message(2, 2, "X", "Z"), message(3, 2, "X", "Z")], EVENTS_SCHEMA)
    found = repair.restore_airport_codes(spark, flights, events, f"{scratch}/flights", f"{scratch}/ids")
    assert sorted((r.ORIGIN_AIRPORT, r.DESTINATION_AIRPORT) for r in found.collect()) == [("8", "X"), ("X", "8"), ("X", "8"), ("X", "8")]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/ids").collect()] == [("7", "X")]


def test_notices_and_departures_match_in_any_order(spark, scratch):
    # made-up messages in three deliveries: the departure comes first, then a notice, then an earlier departure
    at = lambda minute: dt.datetime(2018, 5, 1, 8, minute)
    message = lambda i, kind, time, received, delay: (i, kind, "AA", 1, dt.date(2018, 5, 1), "NOR", "SOU", "N1", time, received, delay, None, None, None)
    source, base, seen = os.path.join(scratch, "feed"), os.path.join(scratch, "out"), []
    for i, row in enumerate([message(1, "DEPARTED", at(30), at(31), 20), message(2, "DELAY_NOTICE", None, at(40), 15), message(3, "DEPARTED", at(20), at(50), None)]):
        spark.createDataFrame([row], EVENTS_SCHEMA).coalesce(1).write.parquet(os.path.join(source, f"part{i}"))
        feed.run_feed(spark, os.path.join(source, "*", "*.parquet"), base, jobs=("notices",))
        seen.append([(r.departed_at, r.actual_delay, r.warning_minutes) for r in feed.read_notices(spark, f"{base}/notices").collect()])
    assert seen == [[], [(at(30), 20, -10)], [(at(20), None, -20)]]


def test_status_history_shows_each_moment(spark, folder):
    events = [e.asDict() for e in spark.read.parquet(f"{folder}/flight_events.parquet").collect()]
    found = {}
    for row in jobs.flight_status_history(spark, folder).collect():
        found.setdefault(tuple(row)[:4], []).append(tuple(row)[4:])
    first, flights = {}, {}
    for e in sorted(events, key=lambda e: e["received_at"]):
        if first.setdefault(e["event_id"], e) is e and e["event_time"]:
            flights.setdefault((e["airline"], e["flight_number"], e["flight_date"], e["origin"]), []).append(e)
    expected = {}
    for flight, messages in flights.items():
        periods = []
        for moment in sorted({e["received_at"] for e in messages}):
            seen = [e for e in messages if e["received_at"] <= moment]
            status = max(seen, key=lambda e: (e["event_time"], e["received_at"], e["event_id"]))["event_type"]
            if not periods or periods[-1][0] != status:
                periods.append((status, moment))
        expected[flight] = [(s, at, until) for (s, at), (_, until) in zip(periods, periods[1:] + [(None, None)])]
    assert {k: sorted(v, key=lambda p: p[1]) for k, v in found.items()} == expected
