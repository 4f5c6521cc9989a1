"""Strict reading of check-in and check-out text as calendar dates.

Booking dates arrive as text.  A value counts as a date only when it is
``yyyy-m-d`` text ('-' separated, four-digit year, one- or two-digit month and
day) that names a real day.  Anything else -- slashes, an impossible day such as
``2016-02-30``, stray spaces or line breaks -- is *no date* and reads as null.
Spark's ANSI mode raises on a bad cast, so every conversion here is a ``try_``
form and never fails a job on dirty input.

Columns stay text everywhere else: ordering check-ins is done on the text as
supplied, and only gaps and years are computed from the parsed date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of date text accepted as a calendar date: yyyy-m-d with '-' separators.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# Parse pattern for that shape; single letters accept one or two digits.
DATE_FORMAT = "yyyy-M-d"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_date(c: str | Column) -> Column:
    """The DATE named by ``c``, or null when ``c`` is not date text.

    A column that is already DATE-typed passes through the same expression
    unchanged in meaning: its text form always matches the pattern.
    """
    text = _col(c).cast("string")
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, DATE_FORMAT))


def is_calendar_date(c: str | Column) -> Column:
    """True when ``c`` is date text naming a real day, false otherwise (never null)."""
    return F.coalesce(calendar_date(c).isNotNull(), F.lit(False))


def check_in_year(c: str | Column) -> Column:
    """The year of the check-in as a nullable INT; null when it is not a date."""
    return F.year(calendar_date(c)).cast("int")


def idle_days(check_in: str | Column, previous: str | Column) -> Column:
    """Calendar days from ``previous`` to ``check_in``; null unless both are dates (may be negative)."""
    return F.datediff(calendar_date(check_in), calendar_date(previous))
