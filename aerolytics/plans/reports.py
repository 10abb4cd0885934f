"""The five punctuality reports.

Each takes the prepared flights (see ``plans.flights.prepare_flights``), a
direction ('desc' by default, or 'asc') and a caller-chosen label for the
``DESCRIPTION`` column.  "Count" is the number of rows with a non-NULL
``FLIGHT_NUMBER``.  Every report is one scan of the prepared flights with a
partial aggregate before its only shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolytics.functions import lenient_int
from aerolytics.operators import order_key, top_n, top_n_per_group, validate_direction
from aerolytics.plans.sql import DEP_DELAY_SQL, PREPARED_FLIGHTS_SQL
from aerolytics.schemas import DELAY_CAUSES

# Default DESCRIPTION labels of the five reports.
TOP_AIRPORTS_LABEL = "Top origin airports by operated flights"
TOP_AIRLINES_LABEL = "Top airlines by flights arriving on time"
TOP_ROUTES_LABEL = "Top destination and airline pairs per origin by on-time departures"
WEEKDAY_DELAY_LABEL = "Mean arrival delay by reported day of week"
DELAY_REASONS_LABEL = "Delay causes of late departures: occurrences and share of minutes"


def _labelled(df: DataFrame, label: str) -> DataFrame:
    return df.withColumn("DESCRIPTION", F.lit(label).cast("string"))


def top_airports_by_flights(
    prepared: DataFrame, direction: str = "desc", n: int = 10, description: str = TOP_AIRPORTS_LABEL
) -> DataFrame:
    """The ``n`` origin airports with the most operated departures.

    Groups by origin airport name, so codes that share a name merge.
    Arrivals are not counted.  Ties go to the name, ascending, NULL first.
    """
    counts = prepared.groupBy("AIRPORT_NAME_ORIGIN").agg(F.count("FLIGHT_NUMBER").alias("COUNT"))
    ranked = top_n(counts, "COUNT", "TOP_N", direction, n, tie_columns=["AIRPORT_NAME_ORIGIN"])
    return _labelled(ranked, description)


def top_airlines_on_time(
    prepared: DataFrame, direction: str = "desc", n: int = 10, description: str = TOP_AIRLINES_LABEL
) -> DataFrame:
    """The ``n`` airlines with the most flights arriving on time or early
    (``ARRIVAL_DELAY <= 0``; NULL is not on time).  A count, not a rate."""
    on_time = prepared.where(F.col("ARRIVAL_DELAY") <= 0)
    counts = on_time.groupBy("AIRLINE_NAME").agg(F.count("FLIGHT_NUMBER").alias("COUNT"))
    ranked = top_n(counts, "COUNT", "TOP_N", direction, n, tie_columns=["AIRLINE_NAME"])
    return _labelled(ranked, description)


def top_routes_by_origin(
    prepared: DataFrame, direction: str = "desc", n: int = 10, description: str = TOP_ROUTES_LABEL
) -> DataFrame:
    """Per origin, the ``n`` (destination, airline) pairs with the most flights
    that left on time (parsed departure delay <= 0).

    Ranked by count, then destination name, both in ``direction``, then
    airline name ascending.  The window runs over the aggregated pairs, so
    even the busiest hub only ranks its own few hundred pairs.
    """
    validate_direction(direction)
    left_on_time = prepared.where(lenient_int("DEPARTURE_DELAY") <= 0)
    keys = ["AIRPORT_NAME_ORIGIN", "AIRPORT_NAME_DESTINATION", "AIRLINE_NAME"]
    counts = left_on_time.groupBy(*keys).agg(F.count("FLIGHT_NUMBER").alias("COUNT"))
    order = [
        order_key("COUNT", direction),
        order_key("AIRPORT_NAME_DESTINATION", direction),
        F.col("AIRLINE_NAME").asc_nulls_first(),
    ]
    ranked = top_n_per_group(counts, ["AIRPORT_NAME_ORIGIN"], order, n, "TOP_N")
    ranked = ranked.withColumn("TOP_N", F.col("TOP_N").cast("bigint"))
    out = ranked.select("TOP_N", *keys, "COUNT")
    return _labelled(out, description).orderBy(F.col("AIRPORT_NAME_ORIGIN").asc_nulls_first(), "TOP_N")


def weekday_arrival_delay(
    prepared: DataFrame, direction: str = "desc", description: str = WEEKDAY_DELAY_LABEL
) -> DataFrame:
    """Mean arrival delay per reported ``DAY_OF_WEEK`` (NULL is its own group).

    Early arrivals lower the mean and NULL delays are skipped.  The mean
    keeps the source's column name ``COUNT``.
    """
    means = prepared.groupBy("DAY_OF_WEEK").agg(F.avg("ARRIVAL_DELAY").alias("COUNT"))
    ordered = means.orderBy(order_key("COUNT", direction), F.col("DAY_OF_WEEK").asc_nulls_first())
    return _labelled(ordered, description)


def delay_reason_breakdown(
    prepared: DataFrame, direction: str = "desc", description: str = DELAY_REASONS_LABEL
) -> DataFrame:
    """Among flights that left late, per delay cause: how many flights carry
    it and its share of the minutes of all five causes.

    All ten measures come from one aggregate over one scan; the five-way
    reshape then runs on that single row.  Causes that never occur get no
    row; zero, negative and NULL minutes are ignored.
    """
    validate_direction(direction)
    late = prepared.where(lenient_int("DEPARTURE_DELAY") > 0)
    measures = []
    for cause in DELAY_CAUSES:
        value = F.col(cause)
        measures.append(F.sum(F.when(value > 0, value)).alias(f"{cause}__minutes"))
        measures.append(F.count_if(value > 0).alias(f"{cause}__flights"))
    totals = late.agg(*measures)
    grand_total = sum(F.coalesce(F.col(f"{c}__minutes"), F.lit(0)) for c in DELAY_CAUSES)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("DELAY_REASON"),
                F.col(f"{c}__flights").alias("COUNT_FLIGHTS"),
                F.col(f"{c}__minutes").alias("minutes"),
            )
            for c in DELAY_CAUSES
        ]
    )
    long = totals.select(F.inline(rows), grand_total.alias("total_minutes"))
    shares = long.where(F.col("COUNT_FLIGHTS") > 0).select(
        "DELAY_REASON",
        F.col("COUNT_FLIGHTS").cast("bigint").alias("COUNT_FLIGHTS"),
        (F.try_divide(F.col("minutes").cast("double"), F.col("total_minutes").cast("double")) * F.lit(100.0)).alias(
            "PERCENT_OF_TOTAL"
        ),
    )
    ordered = shares.orderBy(order_key("COUNT_FLIGHTS", direction), F.col("DELAY_REASON").asc())
    return _labelled(ordered, description)


REPORTS = {
    "top_airports_by_flights": top_airports_by_flights,
    "top_airlines_on_time": top_airlines_on_time,
    "top_routes_by_origin": top_routes_by_origin,
    "weekday_arrival_delay": weekday_arrival_delay,
    "delay_reason_breakdown": delay_reason_breakdown,
}


def all_reports(prepared: DataFrame, direction: str = "desc") -> dict[str, DataFrame]:
    """The five reports, in order, over one prepared table."""
    return {name: build(prepared, direction) for name, build in REPORTS.items()}


# Plain SQL stating the reports in the default direction.
TOP_AIRPORTS_BY_FLIGHTS_SQL = f"""
WITH prepared AS ({PREPARED_FLIGHTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY count(FLIGHT_NUMBER) DESC, AIRPORT_NAME_ORIGIN ASC NULLS FIRST) AS BIGINT) AS TOP_N,
       AIRPORT_NAME_ORIGIN, count(FLIGHT_NUMBER) AS COUNT, '{TOP_AIRPORTS_LABEL}' AS DESCRIPTION
FROM prepared GROUP BY AIRPORT_NAME_ORIGIN ORDER BY TOP_N LIMIT 10
"""

TOP_AIRLINES_ON_TIME_SQL = f"""
WITH prepared AS ({PREPARED_FLIGHTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY count(FLIGHT_NUMBER) DESC, AIRLINE_NAME ASC NULLS FIRST) AS BIGINT) AS TOP_N,
       AIRLINE_NAME, count(FLIGHT_NUMBER) AS COUNT, '{TOP_AIRLINES_LABEL}' AS DESCRIPTION
FROM prepared WHERE ARRIVAL_DELAY <= 0 GROUP BY AIRLINE_NAME ORDER BY TOP_N LIMIT 10
"""

TOP_ROUTES_BY_ORIGIN_SQL = f"""
WITH prepared AS ({PREPARED_FLIGHTS_SQL}),
counted AS (
  SELECT AIRPORT_NAME_ORIGIN, AIRPORT_NAME_DESTINATION, AIRLINE_NAME, count(FLIGHT_NUMBER) AS COUNT
  FROM prepared WHERE {DEP_DELAY_SQL} <= 0
  GROUP BY AIRPORT_NAME_ORIGIN, AIRPORT_NAME_DESTINATION, AIRLINE_NAME),
ranked AS (
  SELECT CAST(row_number() OVER (PARTITION BY AIRPORT_NAME_ORIGIN
           ORDER BY COUNT DESC, AIRPORT_NAME_DESTINATION DESC NULLS LAST, AIRLINE_NAME ASC NULLS FIRST) AS BIGINT) AS TOP_N,
         * FROM counted)
SELECT TOP_N, AIRPORT_NAME_ORIGIN, AIRPORT_NAME_DESTINATION, AIRLINE_NAME, COUNT, '{TOP_ROUTES_LABEL}' AS DESCRIPTION
FROM ranked WHERE TOP_N <= 10 ORDER BY AIRPORT_NAME_ORIGIN ASC NULLS FIRST, TOP_N
"""

WEEKDAY_ARRIVAL_DELAY_SQL = f"""
WITH prepared AS ({PREPARED_FLIGHTS_SQL})
SELECT DAY_OF_WEEK, avg(ARRIVAL_DELAY) AS COUNT, '{WEEKDAY_DELAY_LABEL}' AS DESCRIPTION
FROM prepared GROUP BY DAY_OF_WEEK ORDER BY COUNT DESC NULLS LAST, DAY_OF_WEEK ASC NULLS FIRST
"""

DELAY_REASON_BREAKDOWN_SQL = f"""
WITH prepared AS ({PREPARED_FLIGHTS_SQL}),
late AS (SELECT * FROM prepared WHERE {DEP_DELAY_SQL} > 0),
causes AS (
  SELECT 'AIR_SYSTEM_DELAY' AS DELAY_REASON, AIR_SYSTEM_DELAY AS v FROM late
  UNION ALL SELECT 'SECURITY_DELAY', SECURITY_DELAY FROM late
  UNION ALL SELECT 'AIRLINE_DELAY', AIRLINE_DELAY FROM late
  UNION ALL SELECT 'LATE_AIRCRAFT_DELAY', LATE_AIRCRAFT_DELAY FROM late
  UNION ALL SELECT 'WEATHER_DELAY', WEATHER_DELAY FROM late)
SELECT DELAY_REASON, count(*) AS COUNT_FLIGHTS,
       CAST(sum(v) AS DOUBLE) / CAST(sum(sum(v)) OVER () AS DOUBLE) * 100 AS PERCENT_OF_TOTAL,
       '{DELAY_REASONS_LABEL}' AS DESCRIPTION
FROM causes WHERE v > 0 GROUP BY DELAY_REASON ORDER BY COUNT_FLIGHTS DESC, DELAY_REASON
"""
