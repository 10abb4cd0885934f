"""Preparation of the flights fact: the table every report reads.

Cancelled flights are dropped, the origin and destination airports and the
airline are looked up by exact code (inner joins: an unknown code drops the
flight, a repeated dimension key multiplies it), and the flight date is
built from its parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolytics.functions import date_from_parts
from aerolytics.schemas import PREPARED_COLUMNS


def operated_flights(flights: DataFrame) -> DataFrame:
    """Flights with ``CANCELLED = 0``; a NULL flag drops the row, diverted
    flights stay."""
    return flights.where(F.col("CANCELLED") == 0)


def enrich_flights(flights: DataFrame, airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """Attach origin, destination and airline names by exact code.

    The dimensions are small and do not grow with the fact.  Spark decides the join from their size: under
    ``spark.sql.autoBroadcastJoinThreshold`` (and again at run time under
    adaptive execution) they are broadcast and the fact is never shuffled
    for these joins; a dimension over the threshold is joined by shuffle.
    Each airport role gets its own renamed copy of the dimension, which
    keeps the plan free of ambiguous self-join columns.
    """
    origin = airports.select(
        F.col("IATA_CODE_AIRPORTS").alias("_origin_code"), F.col("AIRPORT_NAME").alias("AIRPORT_NAME_ORIGIN")
    )
    destination = airports.select(
        F.col("IATA_CODE_AIRPORTS").alias("_destination_code"),
        F.col("AIRPORT_NAME").alias("AIRPORT_NAME_DESTINATION"),
    )
    carrier = airlines.select(F.col("IATA_CODE_AIRLINES").alias("_airline_code"), "AIRLINE_NAME")
    joined = (
        flights.join(origin, F.col("ORIGIN_AIRPORT") == F.col("_origin_code"), "inner")
        .join(destination, F.col("DESTINATION_AIRPORT") == F.col("_destination_code"), "inner")
        .join(carrier, F.col("AIRLINE") == F.col("_airline_code"), "inner")
    )
    return joined.drop("_origin_code", "_destination_code", "_airline_code", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT")


def prepare_flights(flights: DataFrame, airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """Operated flights with airport and airline names and the flight ``DATE``.

    ``DEPARTURE_DELAY`` stays text; reports parse it where they need it.
    """
    enriched = enrich_flights(operated_flights(flights), airports, airlines)
    dated = enriched.withColumn("DATE", date_from_parts("YEAR", "MONTH", "DAY"))
    return dated.select(*PREPARED_COLUMNS)
