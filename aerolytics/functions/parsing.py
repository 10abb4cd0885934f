"""Parsing of the text fields that the flights source delivers.

The source stores departure delays and clocks as text.  These expressions
read them the way the reports need, with no Python in the loop: every
function returns a Catalyst expression that stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction,
# and an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# An integer as the flights schema accepts it: optional sign, then digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A clock written as 1 to 4 digits HHMM.
CLOCK_PATTERN = r"^[0-9]{1,4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(text: Column | str) -> Column:
    """Read numeric text as an int, truncating toward zero.

    The text is trimmed of blanks and must be a decimal number (an exponent
    is allowed), so ``'0.9'`` gives 0, ``'-0.4'`` gives 0 and ``'1e2'`` 100.
    Anything else (``'abc'``, ``'15 min'``, a Unicode minus) and values
    beyond the int range give NULL.
    """
    t = F.trim(_col(text))
    as_double = F.when(t.rlike(DECIMAL_PATTERN), t).try_cast("double")
    return as_double.try_cast("int")


def strict_int(text: Column | str) -> Column:
    """Read text that is an optional sign and digits as an int; NULL otherwise
    or when it does not fit in 32 bits."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t).try_cast("int")


def _hhmm(hours: Column, minutes: Column, allow_24_with_minutes: bool) -> Column:
    valid = (minutes <= 59) & (hours <= 24)
    if not allow_24_with_minutes:
        valid = valid & ((hours < 24) | (minutes == 0))
    return F.when(valid, hours * 60 + minutes)


def departure_clock_minutes(text: Column | str, allow_24_with_minutes: bool = False) -> Column:
    """Minutes after midnight of an HHMM clock written as 1 to 4 digits.

    Blanks around the text are trimmed and leading zeros are optional, so
    ``'5'`` is 00:05 and ``'930'`` 09:30.  ``'2400'`` is 1440, the midnight
    that ends the day.  NULL for other text, minutes above 59, hours above 24
    or, unless allowed, hour 24 with minutes.
    """
    t = F.trim(_col(text))
    n = F.when(t.rlike(CLOCK_PATTERN), t).cast("int")
    return _hhmm(F.floor(n / 100).cast("int"), n % 100, allow_24_with_minutes)


def clock_minutes(hhmm: Column | str, allow_24_with_minutes: bool = True) -> Column:
    """Minutes after midnight of an HHMM clock stored as a number (649 is
    06:49).  NULL for negative values, minutes above 59 or hours above 24."""
    n = _col(hhmm)
    return F.when(n >= 0, _hhmm(F.floor(n / 100).cast("int"), n % 100, allow_24_with_minutes))
