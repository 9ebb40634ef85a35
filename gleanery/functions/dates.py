"""Column expressions for dates and TIMESTAMP_NTZ values.

`date_trunc` and `timestamp_diff` convert a TIMESTAMP_NTZ through the session time zone, which
shifts values that fall in a daylight-saving gap. Truncation uses interval arithmetic instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def calendar_day(text: Column | str) -> Column:
    """Parse the text as a date; return null unless it is exactly a valid `yyyy-MM-dd` date."""
    return F.regexp_extract(text, _ISO_DATE_PATTERN, 0).try_cast("date")


def leading_year(text: Column | str) -> Column:
    """Parse the first four characters as a year; return null unless all are ASCII digits."""
    return F.regexp_extract(text, r"\A[0-9]{4}", 0).try_cast("int")


def truncate_to_second(timestamp: Column) -> Column:
    """Drop the fractional seconds from a timestamp."""
    return timestamp - F.make_dt_interval(
        secs=F.extract(F.lit("SECOND"), timestamp) % 1
    )


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return timestamp - F.make_dt_interval(
        mins=F.minute(timestamp), secs=F.extract(F.lit("SECOND"), timestamp)
    )


def time_slot(timestamp: Column, length_in_minutes: int) -> Column:
    """Return the index of the timestamp's fixed-length bucket; adjacent buckets differ by one."""
    seconds = (timestamp - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast("long")
    return F.floor(seconds / (60 * length_in_minutes))


def minutes_interval(minutes: int) -> Column:
    """Return an interval of the given number of minutes."""
    return F.make_dt_interval(mins=F.lit(minutes))
