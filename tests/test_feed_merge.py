"""The feed applied to the flights table as an upsert by flight."""

import datetime as dt
import os

from aerolytics.plans.feedcheck import merge_events_into_flights
from aerolytics.schemas import FLIGHT_COLUMN_NAMES, FLIGHTS_SCHEMA
from tests.test_streaming import SCHEMA

T = dt.datetime


def _flight(**values):
    row = dict.fromkeys(FLIGHT_COLUMN_NAMES)
    row.update(YEAR=2018, MONTH=5, DAY=1, DAY_OF_WEEK=2, CANCELLED=0, DIVERTED=0)
    row.update(values)
    return tuple(row[c] for c in FLIGHT_COLUMN_NAMES)


def test_merge_updates_and_inserts(spark, scratch):
    # Made-up flights and feed messages for one day.
    flights = spark.createDataFrame(
        [
            _flight(AIRLINE="AA", FLIGHT_NUMBER=10, ORIGIN_AIRPORT="NOR", DESTINATION_AIRPORT="SOU", DEPARTURE_DELAY="0", ARRIVAL_DELAY=0),
            _flight(AIRLINE="AA", FLIGHT_NUMBER=11, ORIGIN_AIRPORT="NOR", DESTINATION_AIRPORT="EAS", DEPARTURE_DELAY="3", ARRIVAL_DELAY=1),
            _flight(AIRLINE="AA", FLIGHT_NUMBER=12, ORIGIN_AIRPORT="NOR", DESTINATION_AIRPORT="EAS", DAY=31, MONTH=2),
        ],
        FLIGHTS_SCHEMA,
    )
    d = dt.date(2018, 5, 1)
    events = spark.createDataFrame(
        [
            (1, "DEPARTED", "AA", 10, d, "NOR", "SOU", "N1", T(2018, 5, 1, 8), T(2018, 5, 1, 8), 25, None, None, None),
            (2, "ARRIVED", "AA", 10, d, "NOR", "SOU", "N1", T(2018, 5, 1, 10), T(2018, 5, 1, 10), 30, None, None, None),
            (3, "ARRIVED", "AA", 10, d, "NOR", "SOU", "N1", T(2018, 5, 1, 9), T(2018, 5, 1, 11), 99, None, None, None),
            (4, "CANCELLED", "AA", 11, d, "NOR", "EAS", None, T(2018, 5, 1, 7), T(2018, 5, 1, 7), None, None, None, None),
            (5, "DIVERTED", "BB", 77, d, "SOU", "NOR", "N7", T(2018, 5, 1, 9), T(2018, 5, 1, 9), None, None, None, None),
            (5, "DIVERTED", "BB", 77, d, "SOU", "NOR", "N7", T(2018, 5, 1, 9), T(2018, 5, 1, 9, 30), None, None, None, None),
        ],
        SCHEMA,
    )
    out = merge_events_into_flights(spark, events, flights, os.path.join(scratch, "merged"))
    rows = {(r.AIRLINE, r.FLIGHT_NUMBER): r for r in out.collect()}
    assert out.count() == 4
    assert rows[("AA", 10)].DEPARTURE_DELAY == "25" and rows[("AA", 10)].ARRIVAL_DELAY == 30
    assert rows[("AA", 11)].CANCELLED == 1 and rows[("AA", 11)].ARRIVAL_DELAY == 1
    assert rows[("AA", 12)].DEPARTURE_DELAY is None and rows[("AA", 12)].DAY == 31
    inserted = rows[("BB", 77)]
    assert (inserted.YEAR, inserted.MONTH, inserted.DAY, inserted.DAY_OF_WEEK) == (2018, 5, 1, 2)
    assert (inserted.ORIGIN_AIRPORT, inserted.DESTINATION_AIRPORT, inserted.DIVERTED, inserted.CANCELLED) == ("SOU", "NOR", 1, 0)
