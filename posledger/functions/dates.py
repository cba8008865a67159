"""Date and time expressions. Timestamps are store wall-clock time without zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Second 60 is refused here: making a timestamp would turn it into the next minute.
TIME_SHAPE = r"^[0-9]{2}:[0-9]{2}:[0-5][0-9]$"


def parse_timestamp(date_text: Column, time_text: Column) -> Column:
    """``yyyy-MM-dd`` and ``HH:mm:ss`` as a ``TIMESTAMP_NTZ``; NULL when not a real moment.

    The shape is checked first, then the calendar (2026-02-30 and 24:00:00 give
    NULL, and so does second 60). No session time zone is involved.
    """
    ok_shape = date_text.rlike(DATE_SHAPE) & time_text.rlike(TIME_SHAPE)
    return F.when(
        ok_shape,
        F.try_make_timestamp_ntz(
            F.substring(date_text, 1, 4).cast("int"),
            F.substring(date_text, 6, 2).cast("int"),
            F.substring(date_text, 9, 2).cast("int"),
            F.substring(time_text, 1, 2).cast("int"),
            F.substring(time_text, 4, 2).cast("int"),
            F.substring(time_text, 7, 2).cast("int"),
        ),
    )


def require_timestamp(date_text: Column, time_text: Column) -> Column:
    """As :func:`parse_timestamp`, but an impossible date or time stops the job."""
    parsed = parse_timestamp(date_text, time_text)
    return F.coalesce(
        parsed,
        F.raise_error(F.concat(F.lit("impossible transaction timestamp: "),
                               F.concat_ws(" ", date_text, time_text))).cast("timestamp_ntz"),
    )


def week_start(day: Column) -> Column:
    """The Monday on or before a date."""
    return F.trunc(day, "week")


def month_start(day: Column) -> Column:
    """The first day of a date's month."""
    return F.trunc(day, "month")
