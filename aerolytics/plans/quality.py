"""Data-quality checks of the flights fact and its dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolytics.functions import iso_weekday
from aerolytics.plans.common import flight_date, operated
from aerolytics.plans.sql import FLIGHT_DATE_SQL, PREPARED_FLIGHTS_SQL


def unmatched_flight_codes(flights: DataFrame, airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """Carrier and airport codes of operated flights that match no dimension
    row, with the number of flights carrying each.

    One scan: every flight is reshaped into (role, code) pairs, which are
    anti-joined with the dimension codes of the matching role.
    """
    pairs = operated(flights).select(
        F.inline(
            F.array(
                F.struct(F.lit("airline").alias("role"), F.col("AIRLINE").alias("code")),
                F.struct(F.lit("origin").alias("role"), F.col("ORIGIN_AIRPORT").alias("code")),
                F.struct(F.lit("destination").alias("role"), F.col("DESTINATION_AIRPORT").alias("code")),
            )
        )
    ).where(F.col("code").isNotNull())
    airport_codes = airports.select(F.col("IATA_CODE_AIRPORTS").alias("code")).where(F.col("code").isNotNull())
    known = (
        airlines.select(F.lit("airline").alias("role"), F.col("IATA_CODE_AIRLINES").alias("code"))
        .where(F.col("code").isNotNull())
        .unionByName(airport_codes.select(F.lit("origin").alias("role"), "code"))
        .unionByName(airport_codes.select(F.lit("destination").alias("role"), "code"))
        .distinct()
    )
    missing = pairs.join(known, ["role", "code"], "left_anti")
    return missing.groupBy("role", "code").agg(F.count(F.lit(1)).alias("flights"))


UNMATCHED_FLIGHT_CODES_SQL = """
WITH f AS (SELECT * FROM flights WHERE CANCELLED = 0)
SELECT 'airline' AS role, AIRLINE AS code, count(*) AS flights FROM f
WHERE AIRLINE IS NOT NULL AND AIRLINE NOT IN (SELECT IATA_CODE_AIRLINES FROM airlines WHERE IATA_CODE_AIRLINES IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'origin', ORIGIN_AIRPORT, count(*) FROM f
WHERE ORIGIN_AIRPORT IS NOT NULL AND ORIGIN_AIRPORT NOT IN (SELECT IATA_CODE_AIRPORTS FROM airports WHERE IATA_CODE_AIRPORTS IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'destination', DESTINATION_AIRPORT, count(*) FROM f
WHERE DESTINATION_AIRPORT IS NOT NULL
  AND DESTINATION_AIRPORT NOT IN (SELECT IATA_CODE_AIRPORTS FROM airports WHERE IATA_CODE_AIRPORTS IS NOT NULL)
GROUP BY 2
"""


def _key_issues(dim: DataFrame, table: str, code: str, name: str) -> DataFrame:
    rows = dim.where(F.col(code).isNotNull())
    repeated = rows.groupBy(F.col(code).alias("value")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col(name)).alias("distinct_names")
    ).where(F.col("rows") >= 2)
    shared = rows.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(
        F.count_distinct(F.col(code)).alias("rows")
    ).where(F.col("rows") >= 2).withColumn("distinct_names", F.lit(1).cast("bigint"))
    return repeated.select(
        F.lit(table).alias("table"), F.lit("repeated_code").alias("issue"), "value", "rows", "distinct_names"
    ).unionByName(
        shared.select(F.lit(table).alias("table"), F.lit("shared_name").alias("issue"), "value", "rows", "distinct_names")
    )


def dimension_key_check(airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """Codes that occur more than once and names shared by several codes, in
    both dimensions."""
    return _key_issues(airports, "airports", "IATA_CODE_AIRPORTS", "AIRPORT_NAME").unionByName(
        _key_issues(airlines, "airlines", "IATA_CODE_AIRLINES", "AIRLINE_NAME")
    )


DIMENSION_KEY_CHECK_SQL = """
SELECT 'airports' AS "table", 'repeated_code' AS issue, IATA_CODE_AIRPORTS AS value, count(*) AS rows,
       count(DISTINCT AIRPORT_NAME) AS distinct_names
FROM airports WHERE IATA_CODE_AIRPORTS IS NOT NULL GROUP BY 3 HAVING count(*) >= 2
UNION ALL
SELECT 'airports', 'shared_name', AIRPORT_NAME, count(DISTINCT IATA_CODE_AIRPORTS), 1
FROM airports WHERE IATA_CODE_AIRPORTS IS NOT NULL AND AIRPORT_NAME IS NOT NULL GROUP BY 3
HAVING count(DISTINCT IATA_CODE_AIRPORTS) >= 2
UNION ALL
SELECT 'airlines', 'repeated_code', IATA_CODE_AIRLINES, count(*), count(DISTINCT AIRLINE_NAME)
FROM airlines WHERE IATA_CODE_AIRLINES IS NOT NULL GROUP BY 3 HAVING count(*) >= 2
UNION ALL
SELECT 'airlines', 'shared_name', AIRLINE_NAME, count(DISTINCT IATA_CODE_AIRLINES), 1
FROM airlines WHERE IATA_CODE_AIRLINES IS NOT NULL AND AIRLINE_NAME IS NOT NULL GROUP BY 3
HAVING count(DISTINCT IATA_CODE_AIRLINES) >= 2
"""


def airline_flight_coverage(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Every airline code from either side with its dimension rows and its
    operated flights: a full outer match of the two code sets."""
    dim = airlines.where(F.col("IATA_CODE_AIRLINES").isNotNull()).groupBy(
        F.col("IATA_CODE_AIRLINES").alias("code")
    ).agg(F.count(F.lit(1)).alias("names"))
    fact = operated(flights).where(F.col("AIRLINE").isNotNull()).groupBy(F.col("AIRLINE").alias("code")).agg(
        F.count(F.lit(1)).alias("flights")
    )
    both = dim.join(fact, "code", "full_outer")
    return both.select(
        "code",
        F.col("names").isNotNull().alias("in_dimension"),
        F.coalesce("names", F.lit(0)).cast("bigint").alias("names"),
        F.coalesce("flights", F.lit(0)).cast("bigint").alias("flights"),
    )


AIRLINE_FLIGHT_COVERAGE_SQL = """
WITH d AS (SELECT IATA_CODE_AIRLINES AS code, count(*) AS names FROM airlines WHERE IATA_CODE_AIRLINES IS NOT NULL GROUP BY 1),
f AS (SELECT AIRLINE AS code, count(*) AS flights FROM flights WHERE CANCELLED = 0 AND AIRLINE IS NOT NULL GROUP BY 1)
SELECT coalesce(d.code, f.code) AS code, d.code IS NOT NULL AS in_dimension,
       CAST(coalesce(d.names, 0) AS BIGINT) AS names, CAST(coalesce(f.flights, 0) AS BIGINT) AS flights
FROM d FULL OUTER JOIN f ON d.code = f.code
"""


def invalid_flight_dates(flights: DataFrame) -> DataFrame:
    """Rows with missing or impossible date parts, or a reported weekday that
    disagrees with the date; the first problem that applies counts."""
    date = flight_date()
    problem = (
        F.when(F.col("YEAR").isNull() | F.col("MONTH").isNull() | F.col("DAY").isNull(), "missing_part")
        .when(date.isNull(), "impossible_date")
        .when(F.col("DAY_OF_WEEK").isNull(), "missing_weekday")
        .when(F.col("DAY_OF_WEEK") != iso_weekday(date), "weekday_mismatch")
    )
    return (
        flights.select(problem.alias("problem"))
        .where(F.col("problem").isNotNull())
        .groupBy("problem")
        .agg(F.count(F.lit(1)).alias("flights"))
    )


INVALID_FLIGHT_DATES_SQL = f"""
WITH p AS (
  SELECT CASE WHEN YEAR IS NULL OR MONTH IS NULL OR DAY IS NULL THEN 'missing_part'
              WHEN {FLIGHT_DATE_SQL} IS NULL THEN 'impossible_date'
              WHEN DAY_OF_WEEK IS NULL THEN 'missing_weekday'
              WHEN DAY_OF_WEEK <> isodow({FLIGHT_DATE_SQL}) THEN 'weekday_mismatch' END AS problem
  FROM flights)
SELECT problem, count(*) AS flights FROM p WHERE problem IS NOT NULL GROUP BY 1
"""


def route_distance_conflicts(flights: DataFrame) -> DataFrame:
    """Directed routes whose flights report more than one distance."""
    rows = flights.where(
        F.col("ORIGIN_AIRPORT").isNotNull() & F.col("DESTINATION_AIRPORT").isNotNull() & F.col("DISTANCE").isNotNull()
    )
    agg = rows.groupBy(F.col("ORIGIN_AIRPORT").alias("origin"), F.col("DESTINATION_AIRPORT").alias("destination")).agg(
        F.count_distinct("DISTANCE").alias("distances"),
        F.min("DISTANCE").alias("min_distance"),
        F.max("DISTANCE").alias("max_distance"),
        F.count(F.lit(1)).alias("flights"),
    )
    return agg.where(F.col("distances") >= 2)


ROUTE_DISTANCE_CONFLICTS_SQL = """
SELECT ORIGIN_AIRPORT AS origin, DESTINATION_AIRPORT AS destination, count(DISTINCT DISTANCE) AS distances,
       min(DISTANCE) AS min_distance, max(DISTANCE) AS max_distance, count(*) AS flights
FROM flights WHERE ORIGIN_AIRPORT IS NOT NULL AND DESTINATION_AIRPORT IS NOT NULL AND DISTANCE IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT DISTANCE) >= 2
"""


def scheduled_vs_reported_weekday(prepared: DataFrame) -> DataFrame:
    """Mean arrival delay per weekday of the true date, beside the mean over
    rows whose reported weekday is that day.

    One scan: each dated row contributes once under its true weekday and
    once under its reported one, and a single aggregate splits the two.
    """
    dated = prepared.where(F.col("DATE").isNotNull())
    tagged = dated.select(
        F.inline(
            F.array(
                F.struct(iso_weekday("DATE").alias("weekday"), F.lit(True).alias("by_date"), F.col("ARRIVAL_DELAY").alias("d")),
                F.struct(F.col("DAY_OF_WEEK").alias("weekday"), F.lit(False).alias("by_date"), F.col("ARRIVAL_DELAY").alias("d")),
            )
        )
    ).where(F.col("weekday").isNotNull())
    agg = tagged.groupBy("weekday").agg(
        F.count_if(F.col("by_date")).alias("_dated"),
        F.avg(F.when(F.col("by_date"), F.col("d"))).alias("mean_by_date"),
        F.avg(F.when(~F.col("by_date"), F.col("d"))).alias("mean_by_reported"),
    )
    return agg.where(F.col("_dated") > 0).select(F.col("weekday").cast("int"), "mean_by_date", "mean_by_reported")


SCHEDULED_VS_REPORTED_WEEKDAY_SQL = f"""
WITH p AS ({PREPARED_FLIGHTS_SQL}),
d AS (SELECT * FROM p WHERE "DATE" IS NOT NULL),
t AS (SELECT CAST(isodow("DATE") AS INTEGER) AS weekday, avg(ARRIVAL_DELAY) AS mean_by_date FROM d GROUP BY 1),
r AS (SELECT DAY_OF_WEEK AS weekday, avg(ARRIVAL_DELAY) AS mean_by_reported FROM d GROUP BY 1)
SELECT t.weekday, t.mean_by_date, r.mean_by_reported FROM t LEFT JOIN r ON r.weekday = t.weekday
"""
