"""Repairs of known faults in delivered flights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolytics.plans.common import flight_date
from aerolytics.plans.sql import FLIGHT_DATE_SQL
from aerolytics.schemas import FLIGHT_COLUMN_NAMES, FLIGHTS_SCHEMA
from aerolytics.sources.tables import publish_table

AIRPORT_COLUMNS = ("ORIGIN_AIRPORT", "DESTINATION_AIRPORT")


def _is_id(airport: str | Column) -> Column:
    """Whether an airport code is a number, as some deliveries have it."""
    return (F.col(airport) if isinstance(airport, str) else airport).rlike(r"^[0-9]+\z")


def airport_id_votes(flights: DataFrame, events: DataFrame) -> DataFrame:
    """``id``, ``code`` and ``votes``: for how many flights the status feed names
    the airport ``code`` where the flights table has ``id``.

    A flight is known by carrier, number, aircraft and date.  Repeated rows and
    messages add no votes.
    """
    flight = ["airline", "flight_number", "tail_number", "flight_date"]
    ends = F.explode(F.array(*(F.struct(F.lit(i).alias("end"), F.col(c).alias("id")) for i, c in enumerate(AIRPORT_COLUMNS))))
    coded = flights.where(_is_id("ORIGIN_AIRPORT") | _is_id("DESTINATION_AIRPORT")).select(
        F.col("AIRLINE").alias("airline"),
        F.col("FLIGHT_NUMBER").alias("flight_number"),
        F.col("TAIL_NUMBER").alias("tail_number"),
        flight_date().alias("flight_date"),
        ends.alias("at"),
    )
    coded = coded.select(*flight, "at.end", "at.id").where(_is_id("id")).distinct()
    named = events.select(*flight, "origin", "destination").distinct()
    code = F.when(F.col("end") == 0, F.col("origin")).otherwise(F.col("destination")).alias("code")
    pairs = coded.join(named, flight).select("id", code, *flight).where(F.col("code").isNotNull()).distinct()
    return pairs.groupBy("id", "code").agg(F.count(F.lit(1)).alias("votes"))


def airport_id_meanings(flights: DataFrame, events: DataFrame) -> DataFrame:
    """``id`` and ``code`` of each numeric airport id whose meaning is known: the
    code with the most votes.  An id with a tie for the most has none."""
    ranked = Window.partitionBy("id").orderBy(F.desc("votes"))
    votes = airport_id_votes(flights, events).withColumn("place", F.rank().over(ranked)).where(F.col("place") == 1)
    best = votes.groupBy("id").agg(F.min("code").alias("code"), F.count(F.lit(1)).alias("codes"))
    return best.where(F.col("codes") == 1).select("id", "code")


def restore_airport_codes(spark: SparkSession, flights: DataFrame, events: DataFrame, flights_path: str, mapping_path: str) -> DataFrame:
    """Replace numeric airport ids in flights by the airports they stand for.

    What an id means is learnt from the status feed and written to
    ``mapping_path``; all flights, with the known ids replaced, are written to
    ``flights_path`` and returned.  The mapping has one row for each airport at
    most, so Spark broadcasts it and the flights are not shuffled.
    """
    publish_table(airport_id_meanings(flights, events), mapping_path)
    mapping = spark.read.parquet(mapping_path)
    repaired = flights.select(*FLIGHT_COLUMN_NAMES)
    for column in AIRPORT_COLUMNS:
        meaning = mapping.select(F.col("id").alias("known id"), F.col("code").alias("known code"))
        repaired = repaired.join(meaning, F.col(column) == F.col("known id"), "left")
        repaired = repaired.withColumn(column, F.coalesce("known code", column)).select(*FLIGHT_COLUMN_NAMES)
    publish_table(repaired, flights_path)
    return spark.read.schema(FLIGHTS_SCHEMA).parquet(flights_path)


_MEANINGS_SQL = f"""
k AS (
  SELECT DISTINCT f.id, CASE WHEN f.at = 0 THEN e.origin ELSE e.destination END AS code, e.airline, e.flight_number, e.tail_number, e.flight_date
  FROM (SELECT AIRLINE, FLIGHT_NUMBER, TAIL_NUMBER, {FLIGHT_DATE_SQL} AS fd, 0 AS at, ORIGIN_AIRPORT AS id FROM flights
        UNION ALL
        SELECT AIRLINE, FLIGHT_NUMBER, TAIL_NUMBER, {FLIGHT_DATE_SQL}, 1, DESTINATION_AIRPORT FROM flights) f
  JOIN flight_events e ON e.airline = f.AIRLINE AND e.flight_number = f.FLIGHT_NUMBER AND e.tail_number = f.TAIL_NUMBER AND e.flight_date = f.fd
  WHERE regexp_full_match(f.id, '[0-9]+')),
v AS (SELECT id, code, count(*) AS votes FROM k GROUP BY 1, 2),
m AS (SELECT id, min(code) AS code FROM v WHERE votes = (SELECT max(votes) FROM v w WHERE w.id = v.id) GROUP BY 1 HAVING count(*) = 1)
"""

RESTORE_AIRPORT_CODES_SQL = f"""
WITH {_MEANINGS_SQL}
SELECT f.* REPLACE (coalesce(o.code, f.ORIGIN_AIRPORT) AS ORIGIN_AIRPORT, coalesce(d.code, f.DESTINATION_AIRPORT) AS DESTINATION_AIRPORT)
FROM flights f LEFT JOIN m o ON o.id = f.ORIGIN_AIRPORT LEFT JOIN m d ON d.id = f.DESTINATION_AIRPORT
"""
