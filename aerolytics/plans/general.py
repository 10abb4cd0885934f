"""The general table operators applied to the flight tables.

Each function shows one operator doing a useful piece of flight work on the
whole input: a late-arrival filter, a route projection, a cause unpivot, a
carrier share, and so on.  They double as executable documentation of the
operators and are checked against equivalent plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolytics import operators as ops
from aerolytics.functions import date_from_parts, lenient_int
from aerolytics.plans.flights import enrich_flights, operated_flights
from aerolytics.plans.sql import DEP_DELAY_SQL, FLIGHT_DATE_SQL
from aerolytics.schemas import DELAY_CAUSES

FLIGHT_ID = ["YEAR", "MONTH", "DAY", "AIRLINE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT"]


def late_arrivals(flights: DataFrame, minutes: int = 15) -> DataFrame:
    """Flights arriving ``minutes`` or more late (filter_rows)."""
    return ops.filter_rows(flights, F.col("ARRIVAL_DELAY") >= minutes)


LATE_ARRIVALS_SQL = "SELECT * FROM flights WHERE ARRIVAL_DELAY >= 15"


def flight_legs(flights: DataFrame) -> DataFrame:
    """Carrier, flight number, aircraft and airports of every leg (select_columns)."""
    return ops.select_columns(flights, ["AIRLINE", "FLIGHT_NUMBER", "TAIL_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT"])


FLIGHT_LEGS_SQL = "SELECT AIRLINE, FLIGHT_NUMBER, TAIL_NUMBER, ORIGIN_AIRPORT, DESTINATION_AIRPORT FROM flights"


def route_schedule_view(flights: DataFrame) -> DataFrame:
    """Route label, schedule padding and parsed departure delay per leg
    (select_expressions)."""
    return ops.select_expressions(
        flights,
        [
            F.col("AIRLINE"),
            F.col("FLIGHT_NUMBER"),
            F.concat_ws("-", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT").alias("ROUTE"),
            F.try_subtract("SCHEDULED_TIME", "ELAPSED_TIME").alias("PADDING"),
            lenient_int("DEPARTURE_DELAY").alias("DEP_DELAY"),
        ],
    )


ROUTE_SCHEDULE_VIEW_SQL = f"""
SELECT AIRLINE, FLIGHT_NUMBER, concat_ws('-', ORIGIN_AIRPORT, DESTINATION_AIRPORT) AS ROUTE,
       SCHEDULED_TIME - ELAPSED_TIME AS PADDING, {DEP_DELAY_SQL} AS DEP_DELAY
FROM flights
"""


def labelled_airlines(airlines: DataFrame, label: str = "carrier registry") -> DataFrame:
    """Airlines with a constant SOURCE column (with_constant)."""
    return ops.with_constant(airlines, "SOURCE", label)


LABELLED_AIRLINES_SQL = "SELECT *, 'carrier registry' AS SOURCE FROM airlines"


def flights_with_departure_minutes(flights: DataFrame) -> DataFrame:
    """Flights with DEP_DELAY_MINUTES parsed from the text delay (with_expression)."""
    return ops.with_expression(flights, "DEP_DELAY_MINUTES", lenient_int("DEPARTURE_DELAY"))


FLIGHTS_WITH_DEPARTURE_MINUTES_SQL = f"SELECT *, {DEP_DELAY_SQL} AS DEP_DELAY_MINUTES FROM flights"


def airports_by_code(airports: DataFrame) -> DataFrame:
    """Airports with the code column renamed to AIRPORT_CODE (rename_column)."""
    return ops.rename_column(airports, "IATA_CODE_AIRPORTS", "AIRPORT_CODE")


AIRPORTS_BY_CODE_SQL = "SELECT * RENAME (IATA_CODE_AIRPORTS AS AIRPORT_CODE) FROM airports"


def airports_without_country(airports: DataFrame) -> DataFrame:
    """Airports without the COUNTRY column (drop_column)."""
    return ops.drop_column(airports, "COUNTRY")


AIRPORTS_WITHOUT_COUNTRY_SQL = "SELECT * EXCLUDE (COUNTRY) FROM airports"


def weather_delay_melted(flights: DataFrame) -> DataFrame:
    """Each leg's weather delay as an attribute/value pair (melt_column)."""
    legs = flights.select(*FLIGHT_ID, "WEATHER_DELAY")
    return ops.melt_column(legs, "DELAY_REASON", "VALUE", "WEATHER_DELAY")


WEATHER_DELAY_MELTED_SQL = (
    "SELECT YEAR, MONTH, DAY, AIRLINE, FLIGHT_NUMBER, ORIGIN_AIRPORT, WEATHER_DELAY, "
    "'WEATHER_DELAY' AS DELAY_REASON, WEATHER_DELAY AS VALUE FROM flights"
)


def delay_causes_long(flights: DataFrame) -> DataFrame:
    """One row per leg and delay cause with positive minutes (unpivot_positive)."""
    return ops.unpivot_positive(flights, DELAY_CAUSES, "DELAY_REASON", "VALUE", ids=FLIGHT_ID)


DELAY_CAUSES_LONG_SQL = (
    "SELECT YEAR, MONTH, DAY, AIRLINE, FLIGHT_NUMBER, ORIGIN_AIRPORT, DELAY_REASON, VALUE FROM flights "
    "UNPIVOT (VALUE FOR DELAY_REASON IN (" + ", ".join(DELAY_CAUSES) + ")) WHERE VALUE > 0"
)

OPERATED_FLIGHTS_SQL = "SELECT * FROM flights WHERE CANCELLED = 0"


def airline_directory(airlines: DataFrame, flights: DataFrame) -> DataFrame:
    """Every airline row with its operated flights (NULL if none), a left
    join of the dimension to per-code counts (join_tables)."""
    counts = operated_flights(flights).groupBy("AIRLINE").agg(F.count(F.lit(1)).alias("FLIGHTS"))
    joined = ops.join_tables(airlines, counts, F.col("IATA_CODE_AIRLINES") == F.col("AIRLINE"), "left")
    return joined.select("IATA_CODE_AIRLINES", "AIRLINE_NAME", "FLIGHTS")


AIRLINE_DIRECTORY_SQL = """
SELECT a.IATA_CODE_AIRLINES, a.AIRLINE_NAME, c.FLIGHTS FROM airlines a
LEFT JOIN (SELECT AIRLINE, count(*) AS FLIGHTS FROM flights WHERE CANCELLED = 0 GROUP BY 1) c ON a.IATA_CODE_AIRLINES = c.AIRLINE
"""


def all_flights_enriched(flights: DataFrame, airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """All flights, cancelled ones included, with their three names (enrich_flights)."""
    return enrich_flights(flights, airports, airlines)


ALL_FLIGHTS_ENRICHED_SQL = """
SELECT f.* EXCLUDE (ORIGIN_AIRPORT, DESTINATION_AIRPORT), o.AIRPORT_NAME AS AIRPORT_NAME_ORIGIN,
       d.AIRPORT_NAME AS AIRPORT_NAME_DESTINATION, a.AIRLINE_NAME
FROM flights f
JOIN airports o ON o.IATA_CODE_AIRPORTS = f.ORIGIN_AIRPORT
JOIN airports d ON d.IATA_CODE_AIRPORTS = f.DESTINATION_AIRPORT
JOIN airlines a ON a.IATA_CODE_AIRLINES = f.AIRLINE
"""


def flights_per_airline(flights: DataFrame) -> DataFrame:
    """Rows per carrier code (group_by_key)."""
    return ops.group_by_key(flights, "AIRLINE", F.count(F.lit(1)).alias("FLIGHTS"))


FLIGHTS_PER_AIRLINE_SQL = "SELECT AIRLINE, count(*) AS FLIGHTS FROM flights GROUP BY 1"


def on_time_percent_by_airline_month(flights: DataFrame) -> DataFrame:
    """On-time arrival percentage per carrier and month, one expression over
    two aggregates (group_by_keys)."""
    pct = F.try_divide(F.count_if(F.col("ARRIVAL_DELAY") <= 0), F.count("ARRIVAL_DELAY")) * 100
    return ops.group_by_keys(operated_flights(flights), ["AIRLINE", "MONTH"], pct.alias("ON_TIME_PERCENT"))


ON_TIME_PERCENT_BY_AIRLINE_MONTH_SQL = """
SELECT AIRLINE, MONTH,
       CAST(count(*) FILTER (WHERE ARRIVAL_DELAY <= 0) AS DOUBLE) / count(ARRIVAL_DELAY) * 100 AS ON_TIME_PERCENT
FROM flights WHERE CANCELLED = 0 GROUP BY 1, 2
"""


def flights_overview(flights: DataFrame) -> DataFrame:
    """Whole-table totals in one row (global_aggregate)."""
    return ops.global_aggregate(
        flights,
        [
            F.count(F.lit(1)).alias("ROWS"),
            F.count_if(F.col("CANCELLED") == 0).alias("OPERATED"),
            F.sum("DISTANCE").cast("bigint").alias("DISTANCE"),
            F.min("ARRIVAL_DELAY").alias("MIN_ARRIVAL_DELAY"),
            F.max("ARRIVAL_DELAY").alias("MAX_ARRIVAL_DELAY"),
        ],
    )


FLIGHTS_OVERVIEW_SQL = """
SELECT count(*) AS ROWS, count(*) FILTER (WHERE CANCELLED = 0) AS OPERATED, CAST(sum(DISTANCE) AS BIGINT) AS DISTANCE,
       min(ARRIVAL_DELAY) AS MIN_ARRIVAL_DELAY, max(ARRIVAL_DELAY) AS MAX_ARRIVAL_DELAY
FROM flights
"""


def cause_minutes_total(flights: DataFrame) -> DataFrame:
    """Positive minutes per delay cause over operated flights (sum_positive)."""
    return operated_flights(flights).agg(*[ops.sum_positive(c).cast("bigint").alias(c) for c in DELAY_CAUSES])


CAUSE_MINUTES_TOTAL_SQL = (
    "SELECT "
    + ", ".join(f"CAST(sum(CASE WHEN {c} > 0 THEN {c} ELSE 0 END) AS BIGINT) AS {c}" for c in DELAY_CAUSES)
    + " FROM flights WHERE CANCELLED = 0"
)


def cause_flight_counts(flights: DataFrame) -> DataFrame:
    """Operated flights with positive minutes per delay cause (count_positive)."""
    return operated_flights(flights).agg(*[ops.count_positive(c).alias(c) for c in DELAY_CAUSES])


CAUSE_FLIGHT_COUNTS_SQL = (
    "SELECT " + ", ".join(f"count(*) FILTER (WHERE {c} > 0) AS {c}" for c in DELAY_CAUSES) + " FROM flights WHERE CANCELLED = 0"
)


def schedule_date_range(flights: DataFrame) -> DataFrame:
    """First and last valid flight date over all rows (date_range)."""
    return ops.date_range(flights.select(date_from_parts("YEAR", "MONTH", "DAY").alias("DATE")), "DATE")


SCHEDULE_DATE_RANGE_SQL = f"SELECT min({FLIGHT_DATE_SQL}) AS first_date, max({FLIGHT_DATE_SQL}) AS last_date FROM flights"


def top_destinations_per_origin(flights: DataFrame, n: int = 3) -> DataFrame:
    """Per origin code, the ``n`` destinations with the most operated
    flights, ties by destination (top_n_per_group)."""
    counts = operated_flights(flights).groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT").agg(
        F.count(F.lit(1)).alias("FLIGHTS")
    )
    ranked = ops.top_n_per_group(
        counts, ["ORIGIN_AIRPORT"], [F.col("FLIGHTS").desc(), F.col("DESTINATION_AIRPORT").asc_nulls_first()], n, "RANK"
    )
    return ranked.select("ORIGIN_AIRPORT", F.col("RANK").cast("int").alias("RANK"), "DESTINATION_AIRPORT", "FLIGHTS")


TOP_DESTINATIONS_PER_ORIGIN_SQL = """
SELECT ORIGIN_AIRPORT, CAST(RANK AS INTEGER) AS RANK, DESTINATION_AIRPORT, FLIGHTS FROM (
  SELECT *, row_number() OVER (PARTITION BY ORIGIN_AIRPORT ORDER BY FLIGHTS DESC, DESTINATION_AIRPORT ASC NULLS FIRST) AS RANK
  FROM (SELECT ORIGIN_AIRPORT, DESTINATION_AIRPORT, count(*) AS FLIGHTS FROM flights WHERE CANCELLED = 0 GROUP BY 1, 2))
WHERE RANK <= 3
"""


def airline_share_of_flights(flights: DataFrame) -> DataFrame:
    """Each carrier code's percentage of all operated flights (share_of_total)."""
    counts = operated_flights(flights).groupBy("AIRLINE").agg(F.count(F.lit(1)).alias("FLIGHTS"))
    return ops.share_of_total(counts, "FLIGHTS", "PERCENT", percent=True)


AIRLINE_SHARE_OF_FLIGHTS_SQL = """
SELECT AIRLINE, FLIGHTS, CAST(FLIGHTS AS DOUBLE) / sum(FLIGHTS) OVER () * 100 AS PERCENT
FROM (SELECT AIRLINE, count(*) AS FLIGHTS FROM flights WHERE CANCELLED = 0 GROUP BY 1)
"""


def airports_by_name(airports: DataFrame, direction: str = "desc") -> DataFrame:
    """Airports sorted by name (sort_by_column)."""
    return ops.sort_by_column(airports.select("IATA_CODE_AIRPORTS", "AIRPORT_NAME"), "AIRPORT_NAME", direction)


AIRPORTS_BY_NAME_SQL = "SELECT IATA_CODE_AIRPORTS, AIRPORT_NAME FROM airports ORDER BY AIRPORT_NAME DESC NULLS LAST"


def airlines_sorted(airlines: DataFrame, direction: str = "asc") -> DataFrame:
    """Airlines sorted by name, then code (sort_by_columns)."""
    return ops.sort_by_columns(airlines, ["AIRLINE_NAME", "IATA_CODE_AIRLINES"], direction)


AIRLINES_SORTED_SQL = "SELECT * FROM airlines ORDER BY AIRLINE_NAME ASC NULLS FIRST, IATA_CODE_AIRLINES ASC NULLS FIRST"


def longest_routes(flights: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` routes with the longest reported distance (top_n)."""
    routes = flights.where(F.col("DISTANCE").isNotNull()).groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT").agg(
        F.max("DISTANCE").alias("DISTANCE")
    )
    return ops.top_n(routes, "DISTANCE", "TOP_N", "desc", n, tie_columns=["ORIGIN_AIRPORT", "DESTINATION_AIRPORT"])


LONGEST_ROUTES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY DISTANCE DESC, ORIGIN_AIRPORT ASC NULLS FIRST, DESTINATION_AIRPORT ASC NULLS FIRST) AS BIGINT) AS TOP_N,
       ORIGIN_AIRPORT, DESTINATION_AIRPORT, DISTANCE
FROM (SELECT ORIGIN_AIRPORT, DESTINATION_AIRPORT, max(DISTANCE) AS DISTANCE FROM flights WHERE DISTANCE IS NOT NULL GROUP BY 1, 2)
ORDER BY TOP_N LIMIT 10
"""


def dimension_codes(airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """Airport and airline codes and names stacked in one table (union_all)."""
    return ops.union_all(
        [
            airports.select(F.col("IATA_CODE_AIRPORTS").alias("CODE"), F.col("AIRPORT_NAME").alias("NAME"), F.lit("airport").alias("KIND")),
            airlines.select(F.col("IATA_CODE_AIRLINES").alias("CODE"), F.col("AIRLINE_NAME").alias("NAME"), F.lit("airline").alias("KIND")),
        ]
    )


DIMENSION_CODES_SQL = """
SELECT IATA_CODE_AIRPORTS AS CODE, AIRPORT_NAME AS NAME, 'airport' AS KIND FROM airports
UNION ALL SELECT IATA_CODE_AIRLINES, AIRLINE_NAME, 'airline' FROM airlines
"""


def flight_dates(flights: DataFrame) -> DataFrame:
    """Date parts and the date they form (date_from_parts)."""
    return flights.select("YEAR", "MONTH", "DAY", date_from_parts("YEAR", "MONTH", "DAY").alias("DATE"))


FLIGHT_DATES_SQL = f"SELECT YEAR, MONTH, DAY, {FLIGHT_DATE_SQL} AS DATE FROM flights"


# Plain SQL stating the CSV round trip of the airports (an empty name reads back as NULL).
AIRPORTS_CSV_ROUND_TRIP_SQL = "SELECT IATA_CODE_AIRPORTS, NULLIF(AIRPORT_NAME, '') AS AIRPORT_NAME FROM airports"

# Plain SQL stating the printed airline rows: cells cut to 20 characters, NULL shown as 'NULL'.
AIRLINES_CONSOLE_SQL = """
SELECT 'airlines' AS report, CAST(row_number() OVER (ORDER BY AIRLINE_NAME ASC NULLS FIRST, IATA_CODE_AIRLINES ASC NULLS FIRST) AS INTEGER) AS row_no,
       concat_ws('|',
         CASE WHEN length(coalesce(IATA_CODE_AIRLINES, 'NULL')) > 20 THEN substr(coalesce(IATA_CODE_AIRLINES, 'NULL'), 1, 17) || '...'
              ELSE coalesce(IATA_CODE_AIRLINES, 'NULL') END,
         CASE WHEN length(coalesce(AIRLINE_NAME, 'NULL')) > 20 THEN substr(coalesce(AIRLINE_NAME, 'NULL'), 1, 17) || '...'
              ELSE coalesce(AIRLINE_NAME, 'NULL') END) AS cells
FROM airlines ORDER BY row_no LIMIT 20
"""

# Plain SQL stating the row counts that loading the three CSV inputs yields.
FLIGHT_TABLE_ROWS_SQL = """
SELECT 'airlines' AS "table", count(*) AS rows FROM airlines
UNION ALL SELECT 'airports', count(*) FROM airports
UNION ALL SELECT 'flights', count(*) FROM flights
"""
