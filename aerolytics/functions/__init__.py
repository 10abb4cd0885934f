"""Column expressions shared by the jobs; all are built-in Spark functions."""

from aerolytics.functions.dates import date_from_parts, iso_weekday, month_start
from aerolytics.functions.parsing import (
    clock_minutes,
    departure_clock_minutes,
    lenient_int,
    strict_int,
)

__all__ = [
    "clock_minutes",
    "date_from_parts",
    "departure_clock_minutes",
    "iso_weekday",
    "lenient_int",
    "month_start",
    "strict_int",
]
