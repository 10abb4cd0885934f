"""What the timetable means for travellers: how far they get, and how long they wait."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolytics.functions import clock_minutes
from aerolytics.plans.common import dep_clock, flight_date, operated
from aerolytics.plans.sql import DEP_CLOCK_SQL, FLIGHT_DATE_SQL
from aerolytics.session import stored


def busiest_origin(flights: DataFrame) -> DataFrame:
    """One row with the ``airport`` that most operated flights leave from (the
    smallest code of equals)."""
    rows = operated(flights).where(F.col("ORIGIN_AIRPORT").isNotNull() & F.col("DESTINATION_AIRPORT").isNotNull())
    counts = rows.groupBy(F.col("ORIGIN_AIRPORT").alias("airport")).agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("airport")).limit(1).select("airport")


def earliest_arrivals(flights: DataFrame, source: DataFrame, min_change: int = 45) -> DataFrame:
    """Per date, the earliest scheduled arrival at each airport for travellers who
    start at ``source`` (one row, ``airport``) that day and change planes with at
    least ``min_change`` minutes between arrival and departure.

    All dates are searched at once.  Each round adds one leg to the itineraries
    that arrived earlier than known before, so the rounds are as many as the
    longest useful itinerary has legs.  Only distinct legs and the best arrival
    per airport and date are kept.
    """
    legs = operated(flights).select(
        flight_date().alias("date"),
        F.col("ORIGIN_AIRPORT").alias("origin"),
        F.col("DESTINATION_AIRPORT").alias("airport"),
        dep_clock().alias("departs"),
        clock_minutes("SCHEDULED_ARRIVAL", allow_24_with_minutes=False).alias("arrives"),
    )
    legs = stored(legs.where(F.col("date").isNotNull() & F.col("origin").isNotNull() & (F.col("arrives") >= F.col("departs"))).distinct(), "legs")
    hub = stored(source.select(F.col("airport").alias("hub")), "hub")
    onward = legs.join(hub, legs["airport"] == hub["hub"], "left_anti").where(F.col("airport").isNotNull())
    earliest = F.min("arrives").alias("arrival_minute")
    direct = onward.join(hub, F.col("origin") == F.col("hub"), "left_semi").groupBy("date", "airport").agg(earliest)
    best = stored(direct.withColumn("direct_minute", F.col("arrival_minute")).withColumn("better", F.lit(True)), "arrivals")
    while True:
        changed = best.where("better").select("date", F.col("airport").alias("origin"), F.col("arrival_minute").alias("landed"))
        reached = onward.join(changed, ["date", "origin"]).where(F.col("departs") >= F.col("landed") + min_change)
        reached = reached.groupBy("date", "airport").agg(F.min("arrives").alias("reached"))
        both = best.join(reached, ["date", "airport"], "full")
        better = F.coalesce(F.col("reached") < F.col("arrival_minute"), F.col("reached").isNotNull())
        arrival = F.least("arrival_minute", "reached").alias("arrival_minute")
        best = stored(both.select("date", "airport", arrival, "direct_minute", better.alias("better")), "arrivals")
        if best.where("better").isEmpty():
            return best.drop("better")


def earliest_arrivals_from_hub(flights: DataFrame, min_change: int = 45) -> DataFrame:
    """The earliest arrivals for travellers who start at the busiest airport."""
    return earliest_arrivals(flights, busiest_origin(flights), min_change)


def rebooking_after_cancellation(flights: DataFrame) -> DataFrame:
    """For each cancelled flight, the carrier's next operated departure on the same
    route, however much later, and the minutes until then.

    Departures of a route are first reduced to distinct minutes.  So the ordered
    pass over a route grows with the length of its timetable, not with its rows,
    and no cancelled flight is paired with more than one departure.
    """
    scheduled = F.timestamp_add("MINUTE", dep_clock(), flight_date().cast("timestamp_ntz"))
    route = ["airline", "origin", "destination"]
    rows = flights.select(
        F.col("AIRLINE").alias("airline"),
        F.col("FLIGHT_NUMBER").alias("flight_number"),
        F.col("ORIGIN_AIRPORT").alias("origin"),
        F.col("DESTINATION_AIRPORT").alias("destination"),
        scheduled.alias("scheduled_at"),
        "CANCELLED",
    ).dropna(subset=[*route, "scheduled_at"])
    minutes = rows.groupBy(*route, "scheduled_at").agg(
        F.max(F.when(F.col("CANCELLED") == 0, F.col("scheduled_at"))).alias("departs"),
        F.collect_set(F.when(F.col("CANCELLED") == 1, F.struct("flight_number"))).alias("cancelled"),
    )
    later = Window.partitionBy(*route).orderBy(F.desc("scheduled_at")).rowsBetween(Window.unboundedPreceding, -1)
    following = minutes.withColumn("next_at", F.min("departs").over(later))
    wait: Column = F.timestamp_diff("MINUTE", F.col("scheduled_at"), F.col("next_at"))
    cancelled = following.select(*route, "scheduled_at", "next_at", F.inline("cancelled"))
    return cancelled.select("airline", "flight_number", "origin", "destination", "scheduled_at", "next_at", wait.alias("wait_minutes"))


REBOOKING_AFTER_CANCELLATION_SQL = f"""
WITH r AS (
  SELECT AIRLINE AS airline, FLIGHT_NUMBER AS flight_number, ORIGIN_AIRPORT AS origin, DESTINATION_AIRPORT AS destination,
         CAST({FLIGHT_DATE_SQL} AS TIMESTAMP) + to_minutes({DEP_CLOCK_SQL}) AS scheduled_at, CANCELLED FROM flights),
c AS (SELECT DISTINCT airline, flight_number, origin, destination, scheduled_at FROM r
      WHERE CANCELLED = 1 AND scheduled_at IS NOT NULL AND airline IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL),
n AS (SELECT *, (SELECT min(o.scheduled_at) FROM r o WHERE o.CANCELLED = 0 AND o.airline = c.airline AND o.origin = c.origin
                 AND o.destination = c.destination AND o.scheduled_at > c.scheduled_at) AS next_at FROM c)
SELECT *, date_diff('minute', scheduled_at, next_at) AS wait_minutes FROM n
"""

EARLIEST_ARRIVALS_FROM_HUB_SQL = f"""
WITH RECURSIVE hub AS (
  SELECT ORIGIN_AIRPORT AS hub FROM flights WHERE CANCELLED = 0 AND ORIGIN_AIRPORT IS NOT NULL AND DESTINATION_AIRPORT IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
l AS (
  SELECT DISTINCT {FLIGHT_DATE_SQL} AS date, ORIGIN_AIRPORT AS origin, DESTINATION_AIRPORT AS airport, {DEP_CLOCK_SQL} AS departs,
         CASE WHEN SCHEDULED_ARRIVAL >= 0 AND SCHEDULED_ARRIVAL % 100 <= 59 AND (SCHEDULED_ARRIVAL // 100 < 24 OR SCHEDULED_ARRIVAL = 2400)
              THEN SCHEDULED_ARRIVAL // 100 * 60 + SCHEDULED_ARRIVAL % 100 END AS arrives
  FROM flights WHERE CANCELLED = 0),
legs AS (SELECT * FROM l WHERE date IS NOT NULL AND origin IS NOT NULL AND airport IS NOT NULL AND arrives >= departs),
reached AS (
  SELECT date, airport, arrives, true AS direct FROM legs, hub WHERE origin = hub
  UNION
  SELECT legs.date, legs.airport, legs.arrives, false FROM reached JOIN legs
    ON legs.date = reached.date AND legs.origin = reached.airport AND legs.departs >= reached.arrives + 45)
SELECT date, airport, min(arrives) AS arrival_minute, min(arrives) FILTER (WHERE direct) AS direct_minute
FROM reached, hub WHERE airport <> hub GROUP BY 1, 2
"""


EARTH_RADIUS_MILES = 3959


def near_airports(airports: DataFrame, max_miles: float) -> DataFrame:
    """Pairs of different airport codes at most ``max_miles`` apart, with ``miles``
    along a great circle; the shortest where a code has several positions.

    Positions meet in bands of latitude as high as that distance, so each is
    compared with its own band and the two beside it only.
    """
    lat, lon = F.col("LATITUDE"), F.col("LONGITUDE")
    places = airports.where(F.col("IATA_CODE_AIRPORTS").isNotNull() & lat.between(-90, 90) & lon.between(-180, 180))
    places = places.select(F.col("IATA_CODE_AIRPORTS").alias("code"), F.radians(lat).alias("lat"), F.radians(lon).alias("lon")).distinct()
    # a little higher than needed, so that rounding can't part two airports at the limit
    band = F.floor(F.col("lat") / min(math.pi, max_miles / EARTH_RADIUS_MILES * 1.000001 + 1e-9))
    one = places.select(F.col("code").alias("origin"), F.col("lat").alias("lat1"), F.col("lon").alias("lon1"), band.alias("band"))
    other = places.select(F.col("code").alias("alternative"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), F.explode(F.sequence(band - 1, band + 1)).alias("band"))
    half = F.pow(F.sin((F.col("lat2") - F.col("lat1")) / 2), 2) + F.cos("lat1") * F.cos("lat2") * F.pow(F.sin((F.col("lon2") - F.col("lon1")) / 2), 2)
    pairs = one.join(other, "band").where("origin != alternative").withColumn("miles", 2 * EARTH_RADIUS_MILES * F.asin(F.least(F.lit(1.0), F.sqrt(half))))
    return pairs.where(F.col("miles") <= max_miles).groupBy("origin", "alternative").agg(F.min("miles").alias("miles"))


def punctual_alternative_airports(flights: DataFrame, airports: DataFrame, max_miles: float = 150, min_flights: int = 30) -> DataFrame:
    """For each route, other airports near its origin from which a larger share of
    flights to the same destination arrives on time.

    Routes with fewer than ``min_flights`` arrivals are left out.  Flights are
    counted per route once; shares are compared as fractions, without rounding.
    """
    on_route = F.col("ORIGIN_AIRPORT").isNotNull() & F.col("DESTINATION_AIRPORT").isNotNull()
    arrived = operated(flights).where(F.col("ARRIVAL_DELAY").isNotNull() & on_route)
    routes = arrived.groupBy(F.col("ORIGIN_AIRPORT").alias("origin"), F.col("DESTINATION_AIRPORT").alias("destination")).agg(
        F.count(F.lit(1)).alias("arrivals"), F.count_if(F.col("ARRIVAL_DELAY") <= 0).alias("on_time")
    )
    routes = stored(routes.where(F.col("arrivals") >= min_flights), "route-punctuality")
    others = routes.select(F.col("origin").alias("alternative"), "destination", F.col("arrivals").alias("other_arrivals"), F.col("on_time").alias("other_on_time"))
    met = routes.join(stored(near_airports(airports, max_miles), "near-airports"), "origin").where("alternative != destination")
    better = met.join(others, ["alternative", "destination"]).where(F.col("other_on_time") * F.col("arrivals") > F.col("on_time") * F.col("other_arrivals"))
    rate, alternative_rate = F.col("on_time") / F.col("arrivals"), F.col("other_on_time") / F.col("other_arrivals")
    return better.select("origin", "destination", "alternative", "miles", rate.alias("rate"), alternative_rate.alias("alternative_rate"))


PUNCTUAL_ALTERNATIVE_AIRPORTS_SQL = """
WITH r AS (
  SELECT ORIGIN_AIRPORT AS origin, DESTINATION_AIRPORT AS destination, count(*) AS n, count(*) FILTER (WHERE ARRIVAL_DELAY <= 0) AS k
  FROM flights
  WHERE CANCELLED = 0 AND ARRIVAL_DELAY IS NOT NULL AND ORIGIN_AIRPORT IS NOT NULL AND DESTINATION_AIRPORT IS NOT NULL
  GROUP BY 1, 2 HAVING count(*) >= 30),
p AS (SELECT IATA_CODE_AIRPORTS AS code, radians(LATITUDE) AS lat, radians(LONGITUDE) AS lon FROM airports
      WHERE LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180),
d AS (SELECT a.code AS origin, b.code AS alternative,
             min(3959 * acos(greatest(-1, least(1, sin(a.lat) * sin(b.lat) + cos(a.lat) * cos(b.lat) * cos(a.lon - b.lon))))) AS miles
      FROM p a JOIN p b ON a.code <> b.code GROUP BY 1, 2)
SELECT r.origin, r.destination, d.alternative, d.miles, r.k / r.n AS rate, o.k / o.n AS alternative_rate
FROM r JOIN d ON d.origin = r.origin AND d.miles <= 150
JOIN r o ON o.origin = d.alternative AND o.destination = r.destination
WHERE d.alternative <> r.destination AND o.k * r.n > r.k * o.n
"""
