"""Strict parsing of wall-clock purchase times.

A purchase time is good when its text has exactly the form ``yyyy-MM-dd HH:mm:ss`` (19 characters,
no zone, ASCII digits) and names a real calendar time: no 2017-02-29, no month 13, no second 60.
The result is a ``timestamp_ntz``, so the calendar day is the written date whatever the session
time zone is. Nothing here raises under ANSI mode: bad text gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WALLCLOCK_FORMAT = "yyyy-MM-dd HH:mm:ss"
_WALLCLOCK_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _part(text: Column, start: int, length: int) -> Column:
    return F.substr(text, F.lit(start), F.lit(length)).cast("int")


def parse_wallclock(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``; NULL when it is not a real time."""
    seconds = _part(text, 18, 2)
    parsed = F.try_make_timestamp_ntz(
        years=_part(text, 1, 4),
        months=_part(text, 6, 2),
        days=_part(text, 9, 2),
        hours=_part(text, 12, 2),
        mins=_part(text, 15, 2),
        secs=seconds,
    )
    return F.when(text.rlike(_WALLCLOCK_SHAPE) & (seconds < 60), parsed)


def wallclock_failure_kind(text: Column) -> Column:
    """'null', 'empty' or 'invalid' for text that does not parse; NULL for good text."""
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(text == F.lit(""), F.lit("empty"))
        .when(parse_wallclock(text).isNull(), F.lit("invalid"))
    )
