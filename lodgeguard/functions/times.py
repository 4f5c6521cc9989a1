"""Strict reading of booking times, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of time text: yyyy-MM-dd HH:mm:ss, on a 24-hour clock.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def text_seconds(c: str | Column) -> Column:
    """Seconds since 1970 of ``yyyy-MM-dd HH:mm:ss`` text, read as UTC; null for any other text."""
    text = (F.col(c) if isinstance(c, str) else c).cast("string")

    def part(start: int) -> Column:
        return F.substring(text, start, 2).try_cast("int")
    days = F.unix_date(F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")).cast("bigint")
    return F.when(text.rlike(TIME_PATTERN), days * 86_400 + part(12) * 3_600 + part(15) * 60 + part(18))
