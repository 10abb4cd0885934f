"""Batch jobs that bring the status feed and the flights table together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolytics.functions import iso_weekday
from aerolytics.plans.common import flight_date, operated
from aerolytics.plans.sql import FLIGHT_DATE_SQL
from aerolytics.schemas import FLIGHT_COLUMN_NAMES, FLIGHTS_SCHEMA

FEED_KEY = ["airline", "flight_number", "flight_date", "origin"]


def earliest_copies(events: DataFrame) -> DataFrame:
    """Each event_id once: the copy received first (an aggregate that
    combines copies map-side; see ``streaming.feed.first_copies``)."""
    from aerolytics.streaming.feed import first_copies

    return first_copies(events)


def _flight_keys(flights: DataFrame) -> DataFrame:
    """Flights with the feed's flight key beside them, as ``_k_<key>``."""
    return flights.select(
        F.col("AIRLINE").alias("_k_airline"),
        F.col("FLIGHT_NUMBER").alias("_k_flight_number"),
        flight_date().alias("_k_flight_date"),
        F.col("ORIGIN_AIRPORT").alias("_k_origin"),
        *FLIGHT_COLUMN_NAMES,
    )


def event_feed_reconciliation(events: DataFrame, flights: DataFrame) -> DataFrame:
    """Per carrier, how many ARRIVED events match a flights row with the
    same arrival delay ('match'), match only with another delay ('differs')
    or find no flight ('missing')."""
    arrived = earliest_copies(events.where(F.col("event_type") == "ARRIVED")).select(
        "event_id", *FEED_KEY, "delay_minutes"
    )
    candidates = (
        _flight_keys(operated(flights))
        .where(F.col("_k_flight_date").isNotNull())
        .select(
            *[F.col(f"_k_{c}").alias(c) for c in FEED_KEY],
            F.col("ARRIVAL_DELAY").alias("_cand_delay"),
            F.lit(True).alias("_cand"),
        )
        .dropDuplicates()
    )
    joined = arrived.join(candidates, FEED_KEY, "left")
    per_event = joined.groupBy("event_id", "airline").agg(
        F.max(F.coalesce("_cand", F.lit(False))).alias("found"),
        F.max(F.coalesce(F.col("_cand_delay") == F.col("delay_minutes"), F.lit(False))).alias("same"),
    )
    status = F.when(~F.col("found"), "missing").when(F.col("same"), "match").otherwise("differs")
    return per_event.groupBy("airline", status.alias("status")).agg(F.count(F.lit(1)).alias("events"))


EVENT_FEED_RECONCILIATION_SQL = f"""
WITH e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS k
                          FROM flight_events WHERE event_type = 'ARRIVED') WHERE k = 1),
f AS (SELECT AIRLINE, FLIGHT_NUMBER, {FLIGHT_DATE_SQL} AS fd, ORIGIN_AIRPORT, ARRIVAL_DELAY FROM flights WHERE CANCELLED = 0),
s AS (SELECT e.event_id, e.airline,
             CASE WHEN NOT EXISTS (SELECT 1 FROM f WHERE f.AIRLINE = e.airline AND f.FLIGHT_NUMBER = e.flight_number
                                     AND f.fd = e.flight_date AND f.ORIGIN_AIRPORT = e.origin) THEN 'missing'
                  WHEN EXISTS (SELECT 1 FROM f WHERE f.AIRLINE = e.airline AND f.FLIGHT_NUMBER = e.flight_number
                                 AND f.fd = e.flight_date AND f.ORIGIN_AIRPORT = e.origin
                                 AND f.ARRIVAL_DELAY = e.delay_minutes) THEN 'match'
                  ELSE 'differs' END AS status
      FROM e)
SELECT airline, status, count(*) AS events FROM s GROUP BY 1, 2
"""


def feed_updates(events: DataFrame) -> DataFrame:
    """Per flight, what the feed says happened: the latest departure and
    arrival delays (by event time, then arrival of the message), whether it
    was cancelled or diverted, and its destination and aircraft."""
    e = earliest_copies(events.where(F.col("event_type").isin("DEPARTED", "ARRIVED", "CANCELLED", "DIVERTED")))
    order = F.struct(F.col("event_time").isNotNull(), "event_time", "received_at", "event_id")

    def latest(kind: str, value: str):
        return F.max_by(F.when(F.col("event_type") == kind, F.col(value)), F.when(F.col("event_type") == kind, order))

    return e.groupBy(*FEED_KEY).agg(
        latest("DEPARTED", "delay_minutes").alias("dep_delay"),
        latest("ARRIVED", "delay_minutes").alias("arr_delay"),
        F.max((F.col("event_type") == "CANCELLED").cast("int")).alias("cancelled"),
        F.max((F.col("event_type") == "DIVERTED").cast("int")).alias("diverted"),
        F.max_by("destination", order).alias("destination"),
        F.max_by("tail_number", F.when(F.col("tail_number").isNotNull(), order)).alias("tail_number"),
    )


def merge_events_into_flights(
    spark: SparkSession, events: DataFrame, flights: DataFrame, path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Upsert the feed into the flights table by flight (carrier, number,
    date, origin) and write the result to ``path``.

    Matching rows take the feed's departure delay, arrival delay and
    cancelled/diverted flags where the feed has them; flights the table lacks
    are inserted with what the feed knows.  One shuffle join on the flight
    key; no table row is lost or duplicated.  ``mode`` is the save mode for
    ``path``.
    """
    updates = feed_updates(events)
    keyed = _flight_keys(flights)
    upd = updates.select(*[F.col(c).alias(f"_u_{c}") for c in updates.columns])
    cond = [keyed[f"_k_{c}"] == upd[f"_u_{c}"] for c in FEED_KEY]
    joined = keyed.join(upd, cond, "left")
    hit = F.col("_u_airline").isNotNull()
    merged_existing = joined.select(
        *[
            (
                F.when(hit & F.col("_u_dep_delay").isNotNull(), F.col("_u_dep_delay").cast("string")).otherwise(F.col(c))
                if c == "DEPARTURE_DELAY"
                else F.when(hit & F.col("_u_arr_delay").isNotNull(), F.col("_u_arr_delay")).otherwise(F.col(c))
                if c == "ARRIVAL_DELAY"
                else F.when(hit & (F.col("_u_cancelled") == 1), F.lit(1)).otherwise(F.col(c))
                if c == "CANCELLED"
                else F.when(hit & (F.col("_u_diverted") == 1), F.lit(1)).otherwise(F.col(c))
                if c == "DIVERTED"
                else F.col(c)
            ).alias(c)
            for c in FLIGHT_COLUMN_NAMES
        ]
    )
    known = (
        keyed.where(F.col("_k_flight_date").isNotNull())
        .select(*[F.col(f"_k_{c}").alias(c) for c in FEED_KEY])
        .dropDuplicates()
    )
    new = updates.join(known, FEED_KEY, "left_anti")
    inserted = new.select(
        F.year("flight_date").alias("YEAR"),
        F.month("flight_date").alias("MONTH"),
        F.dayofmonth("flight_date").alias("DAY"),
        iso_weekday("flight_date").alias("DAY_OF_WEEK"),
        F.col("airline").alias("AIRLINE"),
        F.col("flight_number").alias("FLIGHT_NUMBER"),
        F.col("tail_number").alias("TAIL_NUMBER"),
        F.col("origin").alias("ORIGIN_AIRPORT"),
        F.col("destination").alias("DESTINATION_AIRPORT"),
        F.col("dep_delay").cast("string").alias("DEPARTURE_DELAY"),
        F.col("arr_delay").alias("ARRIVAL_DELAY"),
        F.col("diverted").alias("DIVERTED"),
        F.col("cancelled").alias("CANCELLED"),
    )
    for field in FLIGHTS_SCHEMA.fields:
        if field.name not in inserted.columns:
            inserted = inserted.withColumn(field.name, F.lit(None).cast(field.dataType))
    result = merged_existing.unionByName(inserted.select(*FLIGHT_COLUMN_NAMES))
    result.write.mode(mode).parquet(path)
    return spark.read.schema(FLIGHTS_SCHEMA).parquet(path)


def flight_status_history(events: DataFrame) -> DataFrame:
    """Each flight's status as it was known at each moment: one row per unbroken
    period with the same status, from the message that brought it.

    At any moment the status is that of the latest event, by event time, among the
    messages received so far.  A message that arrives late and is not the latest
    changes nothing.  The ordered pass runs over one flight's messages at a time,
    after copies of a message have collapsed.
    """
    flight = ["airline", "flight_number", "flight_date", "origin"]
    columns = [*flight, "event_id", "event_type", "event_time", "received_at"]
    first = events.select(*columns).groupBy("event_id").agg(F.min_by(F.struct(*columns), "received_at").alias("first"))
    known = first.select("first.*").where(F.col("event_time").isNotNull())
    latest = F.max(F.struct("event_time", "received_at", "event_id", "event_type"))
    moments = known.groupBy(*flight, "received_at").agg(latest.alias("latest"))
    order = Window.partitionBy(*flight).orderBy("received_at")
    moments = moments.withColumn("status", F.max("latest").over(order.rowsBetween(Window.unboundedPreceding, 0))["event_type"])
    changed = moments.withColumn("before", F.lag("status").over(order)).where(~F.col("status").eqNullSafe(F.col("before")))
    return changed.select(*flight, "status", F.col("received_at").alias("known_from"), F.lead("received_at").over(order).alias("known_until"))
