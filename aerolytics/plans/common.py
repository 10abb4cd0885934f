"""Derived flight columns used by many jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolytics.functions import date_from_parts, departure_clock_minutes, lenient_int, month_start
from aerolytics.schemas import FLIGHT_COLUMN_NAMES


def flight_date() -> Column:
    """The flight date from YEAR, MONTH, DAY; NULL when it is no real day."""
    return date_from_parts("YEAR", "MONTH", "DAY")


def flight_month() -> Column:
    return month_start(flight_date())


def dep_delay() -> Column:
    """DEPARTURE_DELAY as a trimmed decimal truncated toward zero."""
    return lenient_int("DEPARTURE_DELAY")


def dep_clock(allow_24_with_minutes: bool = False) -> Column:
    """Scheduled departure as minutes after midnight."""
    return departure_clock_minutes("SCHEDULED_DEPARTURE", allow_24_with_minutes)


def operated(flights: DataFrame) -> DataFrame:
    return flights.where(F.col("CANCELLED") == 0)


def distinct_flights(flights: DataFrame) -> DataFrame:
    """One row per distinct flights row: exact copies collapse.

    An aggregate on all 31 columns, so map tasks drop their local copies
    before the shuffle even when one row is repeated very many times.  Grouping
    keeps the columns in their order (``dropDuplicates`` mixes them), so the
    mostly empty ones stay side by side and the shuffled rows compress better.
    """
    return flights.groupBy(*FLIGHT_COLUMN_NAMES).agg(F.count(F.lit(1)).alias("copies")).drop("copies")
