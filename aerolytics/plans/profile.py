"""What a load of flights looks like: its columns, its conflicts and its drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolytics.plans.common import flight_month
from aerolytics.plans.sql import FLIGHT_DATE_SQL
from aerolytics.schemas import FLIGHT_COLUMN_NAMES, FLIGHT_COLUMNS


def flights_column_profile(flights: DataFrame) -> DataFrame:
    """One row per column: rows, nulls, exact number of distinct values, smallest
    and largest value, and the most frequent one with its rows.

    One scan: each row is turned into a value per column, and equal values are
    counted in the map tasks.  So what is shuffled grows with the distinct values,
    and each column's figures are sums over these counts.  Numbers are ordered as
    numbers, text by code point.
    """
    number, text = F.lit(None).cast("int"), F.lit(None).cast("string")
    values = [
        F.struct(F.lit(i).alias("place"), (F.col(c) if kind == "int" else number).alias("number"), (text if kind == "int" else F.col(c)).alias("text"))
        for i, (c, kind) in enumerate(FLIGHT_COLUMNS)
    ]
    counts = flights.select(F.inline(F.array(*values))).groupBy("place", "number", "text").agg(F.count(F.lit(1)).alias("n"))
    value = F.when(F.col("number").isNotNull() | F.col("text").isNotNull(), F.struct("number", "text"))
    ranked = F.when(value.isNotNull(), F.struct((-F.col("n")).alias("rank"), "number", "text"))
    found = counts.groupBy("place").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(value.isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count(value).alias("distinct_values"),
        F.min(value).alias("least"),
        F.max(value).alias("most"),
        F.min(ranked).alias("top"),
    )

    def shown(value: str) -> Column:
        return F.coalesce(F.col(f"{value}.number").cast("string"), F.col(f"{value}.text"))

    names = F.posexplode(F.array(*map(F.lit, FLIGHT_COLUMN_NAMES))).alias("place", "column")
    columns = flights.sparkSession.range(1).select(names)  # an empty table has columns too
    rows = [F.coalesce(c, F.lit(0)).cast("long") for c in ("rows", "nulls", "distinct_values")]
    return columns.join(found, "place", "left").select(
        "column",
        *(r.alias(c) for r, c in zip(rows, ("rows", "nulls", "distinct_values"))),
        shown("least").alias("min_value"),
        shown("most").alias("max_value"),
        shown("top").alias("top_value"),
        F.coalesce(-F.col("top.rank"), F.lit(0)).cast("long").alias("top_rows"),
    )


FLIGHTS_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""(SELECT '{c}' AS "column", (SELECT count(*) FROM flights) AS rows, (SELECT count(*) FROM flights WHERE {c} IS NULL) AS nulls,
    (SELECT count(DISTINCT {c}) FROM flights) AS distinct_values, (SELECT CAST(min({c}) AS VARCHAR) FROM flights) AS min_value,
    (SELECT CAST(max({c}) AS VARCHAR) FROM flights) AS max_value, max(v) AS top_value, coalesce(max(n), 0) AS top_rows
    FROM (SELECT CAST({c} AS VARCHAR) AS v, count(*) AS n FROM flights WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY n DESC, {c} LIMIT 1))"""
    for c in FLIGHT_COLUMN_NAMES
)


FLIGHT_KEY = ["YEAR", "MONTH", "DAY", "AIRLINE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "SCHEDULED_DEPARTURE"]


def conflicting_flight_records(flights: DataFrame) -> DataFrame:
    """Flights with two or more different records, and the columns in which they
    differ.  Exact copies alone are no conflict; a null differs from any value.

    Copies are collapsed first, in the map tasks where they can be; after that a
    flight has one row per version.
    """
    versions = flights.dropna(subset=FLIGHT_KEY).groupBy(*FLIGHT_COLUMN_NAMES).agg(F.count(F.lit(1)).alias("copies"))
    others = [c for c in FLIGHT_COLUMN_NAMES if c not in FLIGHT_KEY]
    differs = [F.when((F.min(c) != F.max(c)) | F.count(c).between(1, F.count(F.lit(1)) - 1), F.lit(c)) for c in others]
    found = versions.groupBy(*FLIGHT_KEY).agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"), F.array_compact(F.array(*differs)).alias("differing")
    )
    return found.where(F.col("versions") > 1)


CONFLICTING_FLIGHT_RECORDS_SQL = f"""
WITH v AS (SELECT *, count(*) AS copies FROM flights GROUP BY ALL)
SELECT {', '.join(FLIGHT_KEY)}, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS versions,
       list_filter([{', '.join(f"CASE WHEN count(DISTINCT {c}) + CAST(count({c}) < count(*) AS INTEGER) > 1 THEN '{c}' END" for c in FLIGHT_COLUMN_NAMES if c not in FLIGHT_KEY)}],
                   lambda c: c IS NOT NULL) AS differing
FROM v WHERE {' AND '.join(f'{c} IS NOT NULL' for c in FLIGHT_KEY)}
GROUP BY {', '.join(FLIGHT_KEY)} HAVING count(*) > 1
"""


CODE_COLUMNS = ("AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "DAY_OF_WEEK", "DIVERTED", "CANCELLED", "CANCELLATION_REASON")


def monthly_code_drift(flights: DataFrame, columns: tuple[str, ...] = CODE_COLUMNS) -> DataFrame:
    """How far the values of each column are from those of the month before.

    ``distance`` is half the sum of the changes in the values' shares: 0 for equal
    shares, 1 when no value is common.  ``new_share`` is the share of rows whose
    value is new.  A null is a value.  Months without a month before are left out.

    Flights are counted once per month and value.  Each count then stands for its
    own month and, as what came before, for the next one, so no months are joined.
    """
    values = F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns))
    counts = flights.select(flight_month().alias("month"), F.inline(values)).where(F.col("month").isNotNull())
    counts = counts.groupBy("column", "month", "value").agg(F.count(F.lit(1)).alias("n"))
    now = F.struct("month", F.col("n").alias("now"), F.lit(0).cast("long").alias("before"))
    following = F.struct(F.add_months("month", 1).alias("month"), F.lit(0).cast("long").alias("now"), F.col("n").alias("before"))
    pairs = counts.select("column", "value", F.inline(F.array(now, following)))
    pairs = pairs.groupBy("column", "month", "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    totals = pairs.groupBy("column", "month").agg(F.sum("now").alias("flights"), F.sum("before").alias("flights_before"))
    shares = pairs.join(totals.where("flights > 0 AND flights_before > 0"), ["column", "month"])
    change = F.abs(F.col("now") / F.col("flights") - F.col("before") / F.col("flights_before"))
    return shares.groupBy("column", "month", "flights").agg(
        (F.sum(change) / 2).alias("distance"),
        (F.sum(F.when(F.col("before") == 0, F.col("now")).otherwise(0)) / F.col("flights")).alias("new_share"),
    )


MONTHLY_CODE_DRIFT_SQL = f"""
WITH f AS (SELECT *, date_trunc('month', {FLIGHT_DATE_SQL}) AS m FROM flights WHERE {FLIGHT_DATE_SQL} IS NOT NULL),
t AS (SELECT m, count(*) AS flights FROM f GROUP BY 1),
c AS ({' UNION ALL '.join(f"SELECT '{c}' AS col, m, CAST({c} AS VARCHAR) AS value, count(*) AS n FROM f GROUP BY ALL" for c in CODE_COLUMNS)}),
p AS (SELECT t.m, t.flights, b.flights AS before FROM t JOIN t b ON b.m = t.m - INTERVAL 1 MONTH),
v AS (SELECT DISTINCT p.*, col, value FROM p JOIN c ON c.m = p.m OR c.m = p.m - INTERVAL 1 MONTH)
SELECT v.col AS "column", CAST(v.m AS DATE) AS month, flights,
       sum(abs(coalesce(a.n, 0) / flights - coalesce(b.n, 0) / before)) / 2 AS distance,
       coalesce(sum(a.n) FILTER (WHERE b.n IS NULL), 0) / flights AS new_share
FROM v LEFT JOIN c a ON a.col = v.col AND a.m = v.m AND a.value IS NOT DISTINCT FROM v.value
       LEFT JOIN c b ON b.col = v.col AND b.m = v.m - INTERVAL 1 MONTH AND b.value IS NOT DISTINCT FROM v.value
GROUP BY v.col, v.m, flights
"""
