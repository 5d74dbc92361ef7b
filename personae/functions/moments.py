"""Strict parsing of date and time text, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss with two-digit fields, hour 00-23, minute and second 00-59.
MOMENT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def strict_moment(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as TIMESTAMP_NTZ, NULL when it does not parse.

    The shape is checked first; impossible calendar days such as 02-30 then
    fail inside ``try_make_timestamp_ntz``.  No time zone is involved, so
    daylight-saving gaps cannot shift a value.
    """
    parsed = F.try_make_timestamp_ntz(
        years=F.substring(text, 1, 4).cast("int"),
        months=F.substring(text, 6, 2).cast("int"),
        days=F.substring(text, 9, 2).cast("int"),
        hours=F.substring(text, 12, 2).cast("int"),
        mins=F.substring(text, 15, 2).cast("int"),
        secs=F.substring(text, 18, 2).cast("decimal(8,6)"),
    )
    return F.when(text.rlike(MOMENT_PATTERN), parsed)


def strict_moment_of(date_text: Column, time_text: Column) -> Column:
    """Date text and time text joined by one space, parsed strictly."""
    return strict_moment(F.concat(date_text, F.lit(" "), time_text))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``; negative when end is earlier."""
    return F.timestamp_diff("SECOND", start, end)
