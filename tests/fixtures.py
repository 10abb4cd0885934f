"""Small hand-built flight tables with one row per edge case."""

from __future__ import annotations

from aerolytics.schemas import AIRLINES_SCHEMA, AIRPORTS_SCHEMA, FLIGHT_COLUMN_NAMES, FLIGHTS_SCHEMA

USED = [
    "YEAR", "MONTH", "DAY", "DAY_OF_WEEK", "AIRLINE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT",
    "DEPARTURE_DELAY", "ARRIVAL_DELAY", "CANCELLED", "AIR_SYSTEM_DELAY", "SECURITY_DELAY", "AIRLINE_DELAY",
    "LATE_AIRCRAFT_DELAY", "WEATHER_DELAY",
]

# Flights made up for the tests: (values of USED columns, what the row exercises).
HANDWORKED = [
    ((2015, 1, 5, 1, "AA", 1, "NOR", "SOU", "-3", -5, 0, None, None, None, None, None), "early"),
    ((2015, 1, 5, 1, "AA", 1, "NOR", "SOU", "0", 0, 0, None, None, None, None, None), "zero is on time; repeat counts"),
    ((2015, 1, 6, 2, "BB", 2, "NOR", "EAS", "30", 40, 0, 10, 0, 30, 0, 0), "two causes"),
    ((2015, 1, 6, 2, "BB", 3, "SOU", "NOR", "50", 60, 0, 0, 0, 20, 40, 0), "two causes"),
    ((2015, 1, 7, 3, "CC", 4, "NOR", "EAS", "-1", 20, 0, 0, 0, 0, 0, 20), "left on time: cause ignored"),
    ((2015, 1, 1, 4, "AA", 5, "NOR", "SOU", None, None, 1, None, None, None, None, None), "cancelled"),
    ((2015, 12, 31, 4, "AA", 6, "XXX", "SOU", "-2", -2, 0, None, None, None, None, None), "unknown origin"),
    ((2015, 1, 8, 4, "ZZ", 7, "NOR", "SOU", "-2", -2, 0, None, None, None, None, None), "unknown airline"),
    ((2015, 1, 8, 4, "AA", 8, "NOR", "XXX", "-2", -2, 0, None, None, None, None, None), "unknown destination"),
    ((2015, 1, 9, 5, "CC", None, "EAS", "NOR", "-2", -4, 0, None, None, None, None, None), "no flight number"),
    ((2015, 1, 10, 6, "BB", 9, "SOU", "EAS", "abc", None, 0, None, None, None, None, None), "junk delay"),
    ((2015, 2, 30, 1, "BB", 10, "SOU", "NOR", "0.9", -1, 0, None, None, None, None, None), "impossible date"),
    ((2015, 1, 11, 7, "AA", 11, "NOR", "SOU", "-1", -1, None, None, None, None, None, None), "NULL cancelled flag"),
]


def full_row(values):
    named = dict(zip(USED, values))
    return tuple(named.get(c) for c in FLIGHT_COLUMN_NAMES)


def handworked_tables(spark):
    """The made-up flights with three made-up airlines and airports."""
    flights = spark.createDataFrame([full_row(v) for v, _ in HANDWORKED], FLIGHTS_SCHEMA)
    airlines = spark.createDataFrame([("AA", "Alpha"), ("BB", "Beta"), ("CC", "Gamma")], AIRLINES_SCHEMA)
    airports = spark.createDataFrame([("NOR", "North"), ("SOU", "South"), ("EAS", "East")], AIRPORTS_SCHEMA)
    return flights, airports, airlines
