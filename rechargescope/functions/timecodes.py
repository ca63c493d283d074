"""Compact wall-clock time codes of the notification log.

Request ids and completion times carry times as bare digits,
``yyyyMMddHHmmssSSS``.  Spark's datetime parser does not read the 17-digit
form in one piece (the fraction cannot follow the seconds without a
separator), so the helpers split off the milliseconds first.  Every code is
read as wall-clock time and pinned to UTC with an explicit offset, which keeps
parsing strict (month 13, Feb 30 or second 60 give null) and differences exact
whatever the session time zone, since UTC has no daylight-saving gaps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_CODE_LENGTH = 17
MINUTE_CODE_LENGTH = 12
HOUR_CODE_LENGTH = 10
DAY_CODE_LENGTH = 8


def all_digits(code: Column, length: int) -> Column:
    """True when ``code`` is exactly ``length`` ASCII digits."""
    return code.rlike(rf"\A[0-9]{{{length}}}\z")


def millis_code_to_ts(code: Column) -> Column:
    """Instant of a 17-digit ``yyyyMMddHHmmssSSS`` code, read as UTC wall-clock time.

    Null unless the code is exactly 17 digits forming a real date and time.
    """
    text = F.concat(F.substring(code, 1, 14), F.lit("."), F.substring(code, 15, 3), F.lit("+0000"))
    return F.when(
        all_digits(code, MILLIS_CODE_LENGTH),
        F.try_to_timestamp(text, F.lit("yyyyMMddHHmmss.SSSZ")),
    )


def minute_code_to_ts(code: Column) -> Column:
    """Instant of a 12-digit ``yyyyMMddHHmm`` code, read as UTC wall-clock time; null unless valid."""
    return F.when(
        all_digits(code, MINUTE_CODE_LENGTH),
        F.try_to_timestamp(F.concat(code, F.lit("+0000")), F.lit("yyyyMMddHHmmZ")),
    )


def is_calendar_day(code: Column) -> Column:
    """True when ``code`` is 8 digits forming a real calendar date ``yyyyMMdd``; false for null."""
    parsed = F.try_to_timestamp(F.concat(code, F.lit("+0000")), F.lit("yyyyMMddZ"))
    return F.coalesce(all_digits(code, DAY_CODE_LENGTH) & parsed.isNotNull(), F.lit(False))


def millis_between(start: Column, end: Column) -> Column:
    """Signed milliseconds from ``start`` to ``end`` (both timestamps)."""
    return F.timestamp_diff("MILLISECOND", start, end)


def wall_clock(ts: Column) -> Column:
    """A log timestamp as an instant in the UTC session the library works in.

    The log stores broker and request times without a zone (``timestamp_ntz``);
    casting keeps the wall-clock reading when the session time zone is UTC and
    makes the column usable for watermarks.
    """
    return ts.cast("timestamp")


def minute_code_to_ntz(code: Column) -> Column:
    """Zone-free timestamp of a valid 12-digit minute code, for calendar-minute arithmetic."""
    return F.when(
        all_digits(code, MINUTE_CODE_LENGTH),
        F.try_make_timestamp_ntz(
            F.substring(code, 1, 4).cast("int"),
            F.substring(code, 5, 2).cast("int"),
            F.substring(code, 7, 2).cast("int"),
            F.substring(code, 9, 2).cast("int"),
            F.substring(code, 11, 2).cast("int"),
            F.lit(0),
        ),
    )


def ntz_minute_code(ts: Column) -> Column:
    """``yyyyMMddHHmm`` label of a zone-free timestamp (independent of the session zone)."""
    return F.date_format(ts, "yyyyMMddHHmm")
