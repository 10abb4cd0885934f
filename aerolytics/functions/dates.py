"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_from_parts(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The calendar date of three integer parts.

    NULL when a part is NULL or the parts name no real day (February 30,
    day 0, month 13, a year outside 1..9999).  Never raises, whatever the
    ANSI setting, so one bad row cannot fail a job.
    """
    y, m, d = _col(year), _col(month), _col(day)
    text = F.concat(
        F.lpad(y.cast("string"), 4, "0"),
        F.lit("-"),
        F.lpad(m.cast("string"), 2, "0"),
        F.lit("-"),
        F.lpad(d.cast("string"), 2, "0"),
    )
    in_range = y.between(1, 9999) & m.between(1, 12) & d.between(1, 31)
    return F.when(in_range, F.try_to_date(text, "yyyy-MM-dd"))


def month_start(date: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(date), "month")


def iso_weekday(date: Column | str) -> Column:
    """ISO weekday of a date: Monday 1 to Sunday 7."""
    return F.weekday(_col(date)) + F.lit(1)
