"""Event-time parsing and calendar arithmetic.

Source times arrive as text.  A readable time is, after trimming spaces,
exactly ``yyyy-MM-dd HH:mm:ss`` or the same with ``T`` between date and time,
and must name an existing calendar date and clock time.  The shape is checked
with a regular expression and the calendar check is left to Spark's strict
``try_cast`` to ``timestamp_ntz``, which returns null for 2024-02-30 or 24:00.
Everything stays a JVM expression, so parsing runs inside whole-stage codegen
and works unchanged on a streaming source.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layout of a source event time (after trimming).
TS_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(raw: str | Column) -> Column:
    """Parsed ``timestamp_ntz`` of a raw time text, null when unreadable."""
    s = F.trim(_col(raw))
    return F.when(
        s.rlike(TS_SHAPE), F.regexp_replace(s, "T", " ").try_cast("timestamp_ntz")
    )


def day_span(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (23:00 to 01:00 is 0)."""
    return F.timestamp_diff("DAY", _col(start), _col(end)).cast("int")


def weekday_no(ts: str | Column) -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    return F.weekday(_col(ts))


def week_start(ts: str | Column) -> Column:
    """Monday of the week holding ``ts`` as a date."""
    return F.trunc(F.to_date(_col(ts)), "week")


def week_label(ts: str | Column) -> Column:
    """``yyyy-MM-dd/yyyy-MM-dd`` label of the Monday-to-Sunday week."""
    start = week_start(ts)
    return F.concat_ws(
        "/",
        F.date_format(start, "yyyy-MM-dd"),
        F.date_format(F.date_add(start, 6), "yyyy-MM-dd"),
    )
