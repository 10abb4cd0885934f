"""Stored flights tables: deduplicated, conformed, partitioned by month, and
appended to by insert-only merges.  Every writer is safe to rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolytics.functions import lenient_int
from aerolytics.plans.common import distinct_flights, flight_date
from aerolytics.schemas import FLIGHT_COLUMN_NAMES, FLIGHTS_SCHEMA
from aerolytics.session import stored
from aerolytics.sources.tables import path_exists, publish_table


def deduplicate_flights(spark: SparkSession, flights: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """One row per distinct flights row (NULL equal to NULL) with ``copies``,
    its number of occurrences, written to ``path`` and read back.

    A grouping on all 31 columns: map tasks collapse their local copies
    first, so even a row repeated a billion times costs one row per task in
    the shuffle.  ``mode`` is the save mode for ``path`` (by default an
    existing table is left alone and the job fails).
    """
    dedup = flights.groupBy(*FLIGHT_COLUMN_NAMES).agg(F.count(F.lit(1)).alias("copies"))
    dedup.write.mode(mode).parquet(path)
    return spark.read.parquet(path)


def conform_flights(flights: DataFrame) -> DataFrame:
    """Typed, conformed flights: real dates, numeric delays, trimmed
    upper-case codes and boolean flags."""

    def code(c: str):
        return F.upper(F.trim(F.col(c)))

    def flag(c: str):
        return F.when(F.col(c) == 1, True).when(F.col(c) == 0, False)

    return flights.select(
        flight_date().alias("flight_date"),
        code("AIRLINE").alias("airline"),
        F.col("FLIGHT_NUMBER").alias("flight_number"),
        code("ORIGIN_AIRPORT").alias("origin"),
        code("DESTINATION_AIRPORT").alias("destination"),
        lenient_int("DEPARTURE_DELAY").alias("dep_delay"),
        F.col("ARRIVAL_DELAY").alias("arr_delay"),
        flag("CANCELLED").alias("cancelled"),
        flag("DIVERTED").alias("diverted"),
        F.col("DISTANCE").alias("distance"),
    )


def clean_flights_table(spark: SparkSession, flights: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the conformed flights table to ``path`` (save mode ``mode``)
    and read it back."""
    conform_flights(flights).write.mode(mode).parquet(path)
    return spark.read.parquet(path)


def write_flights_by_month(spark: SparkSession, flights: DataFrame, path: str) -> DataFrame:
    """Store flights partitioned by YEAR and MONTH as reported, replacing only
    the partitions present in the input; return the row count per stored
    partition.  NULL parts get their own partition; reruns give the same
    table."""
    (
        flights.select(*FLIGHT_COLUMN_NAMES)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("YEAR", "MONTH")
        .parquet(path)
    )
    table = spark.read.schema(FLIGHTS_SCHEMA).parquet(path)
    return table.groupBy("YEAR", "MONTH").agg(F.count(F.lit(1)).alias("rows"))


def possible_matches(table: DataFrame, batch: DataFrame, slots: int = 1 << 28) -> DataFrame:
    """The flights rows of ``table`` that are equal to some row of ``batch``, and
    a few others.

    The hash of each batch row marks one of ``slots`` bits.  These bitmaps, 32 MB
    at most, are broadcast, so the table is scanned and not shuffled.  A larger
    batch marks more bits and lets more other rows pass, but never loses one.
    """
    slot = F.pmod(F.xxhash64(*FLIGHT_COLUMN_NAMES), F.lit(slots))
    marks = batch.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
    marks = marks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap"))
    rows = table.withColumn("slot", slot).withColumn("bucket", F.bitmap_bucket_number("slot"))
    rows = rows.withColumn("bit", F.bitmap_bit_position("slot")).join(F.broadcast(marks), "bucket")
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.where(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1).select(*FLIGHT_COLUMN_NAMES)


def append_flight_batch(spark: SparkSession, target: str, batch: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """Insert-only merge of ``batch`` into the flights table at ``target``.

    A batch row is inserted unless an equal row (all 31 columns, NULL equal
    to NULL) is already stored or earlier in the batch.  If the table does
    not exist yet it starts as the distinct rows of ``initial`` and the batch,
    found in one pass and published together.  The append commits atomically, so
    rerunning after a stop, or applying the same batch again, inserts nothing
    twice.

    The stored table may be far larger than the batch, so its rows are first
    narrowed down to possible matches; only these are compared with the batch.
    """
    batch = batch.select(*FLIGHT_COLUMN_NAMES)
    if not path_exists(spark, target):
        start = batch if initial is None else initial.select(*FLIGHT_COLUMN_NAMES).unionByName(batch)
        publish_table(distinct_flights(start), target)
        return spark.read.schema(FLIGHTS_SCHEMA).parquet(target)
    table = spark.read.schema(FLIGHTS_SCHEMA).parquet(target)
    incoming = stored(distinct_flights(batch), "flight-batch")
    matches = possible_matches(table, incoming)
    equal = [incoming[c].eqNullSafe(matches[c]) for c in FLIGHT_COLUMN_NAMES]
    incoming.join(matches, equal, "left_anti").write.mode("append").parquet(target)
    return spark.read.schema(FLIGHTS_SCHEMA).parquet(target)


# Plain SQL stating the stored tables' contents.
DEDUPLICATE_FLIGHTS_SQL = "SELECT *, count(*) AS copies FROM flights GROUP BY ALL"

WRITE_FLIGHTS_BY_MONTH_SQL = "SELECT YEAR, MONTH, count(*) AS rows FROM flights GROUP BY 1, 2"

CLEAN_FLIGHTS_TABLE_SQL = """
SELECT CASE WHEN YEAR BETWEEN 1 AND 9999 AND MONTH BETWEEN 1 AND 12 AND DAY BETWEEN 1 AND 31
            THEN TRY_CAST(printf('%04d-%02d-%02d', YEAR, MONTH, DAY) AS DATE) END AS flight_date,
       upper(trim(AIRLINE)) AS airline, FLIGHT_NUMBER AS flight_number,
       upper(trim(ORIGIN_AIRPORT)) AS origin, upper(trim(DESTINATION_AIRPORT)) AS destination,
       CASE WHEN regexp_full_match(trim(DEPARTURE_DELAY), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trunc(TRY_CAST(trim(DEPARTURE_DELAY) AS DOUBLE)) AS INTEGER) END AS dep_delay,
       ARRIVAL_DELAY AS arr_delay,
       CASE WHEN CANCELLED = 1 THEN true WHEN CANCELLED = 0 THEN false END AS cancelled,
       CASE WHEN DIVERTED = 1 THEN true WHEN DIVERTED = 0 THEN false END AS diverted,
       DISTANCE AS distance
FROM flights
"""
