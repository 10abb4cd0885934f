"""The audit log: one row per run saying when it ran and which flight dates
the prepared data covered."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from aerolytics.operators import date_range
from aerolytics.plans.sql import PREPARED_FLIGHTS_SQL

AUDIT_SCHEMA = StructType([StructField("processed", StringType(), True), StructField("collected", StringType(), True)])
CLOCK_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"


def flight_date_range(prepared: DataFrame) -> DataFrame:
    """First and last flight date of the prepared flights (NULL dates ignored)."""
    return date_range(prepared, "DATE")


def audit_record(prepared: DataFrame, clock: dt.datetime | None = None) -> DataFrame:
    """One row: ``processed``, the run clock as text, and ``collected``,
    '<first date> - <last date>' of the prepared flights (NULL with no dates).

    Without ``clock`` the current time in the session time zone is used.
    """
    if clock is None:
        processed = F.date_format(F.current_timestamp(), CLOCK_FORMAT)
    else:
        processed = F.lit(clock.strftime("%Y-%m-%d %H:%M:%S"))
    first_last = flight_date_range(prepared)
    return first_last.select(
        processed.alias("processed"),
        F.concat(
            F.date_format("first_date", DATE_FORMAT), F.lit(" - "), F.date_format("last_date", DATE_FORMAT)
        ).alias("collected"),
    )


def read_audit_log(spark: SparkSession, audit_dir: str) -> DataFrame:
    """Every row of the audit CSV folder."""
    return spark.read.schema(AUDIT_SCHEMA).option("header", True).csv(audit_dir)


def audit_log_append(spark: SparkSession, prepared: DataFrame, audit_dir: str, clock: dt.datetime | None = None) -> DataFrame:
    """Append this run's audit row to ``audit_dir`` and return the whole log.

    The row is computed before anything is written, so a failure leaves the
    log as it was.  Earlier rows are never rewritten.
    """
    row = audit_record(prepared, clock).first()
    record = spark.createDataFrame([(row["processed"], row["collected"])], AUDIT_SCHEMA)
    record.coalesce(1).write.mode("append").option("header", True).csv(audit_dir)
    return read_audit_log(spark, audit_dir)


# Plain SQL stating the covered period.
FLIGHT_DATE_RANGE_SQL = f"""
WITH prepared AS ({PREPARED_FLIGHTS_SQL})
SELECT min("DATE") AS first_date, max("DATE") AS last_date FROM prepared
"""
