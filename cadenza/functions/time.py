"""Time expressions shared by every job.

Activity times arrive as epoch milliseconds.  They become wall-clock
``TIMESTAMP_NTZ`` values (1970-01-01 00:00:00 plus the milliseconds), so every
calendar part below is independent of the session time zone, and the fact
and the calendar derive their ``start_time`` from the same expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds (any numeric type) to a zone-free timestamp, milliseconds kept."""
    return F.timestamp_add("MILLISECOND", _col(ms).cast("bigint"), F.expr(EPOCH))


def hour_of(ts: Column | str) -> Column:
    return F.hour(_col(ts))


def day_of_month(ts: Column | str) -> Column:
    return F.dayofmonth(_col(ts))


def iso_week(ts: Column | str) -> Column:
    """ISO-8601 week number (a late-December day may be week 1)."""
    return F.weekofyear(_col(ts))


def iso_year(ts: Column | str) -> Column:
    """Week-based year of the ISO week: the calendar year of that week's Thursday."""
    d = F.to_date(_col(ts))
    return F.year(F.date_add(d, 3 - ((F.dayofweek(d) + 5) % 7)))


def weekday_sunday0(ts: Column | str) -> Column:
    """Day of week, 0 for Sunday to 6 for Saturday."""
    return F.dayofweek(_col(ts)) - 1


def weekday_name(ts: Column | str) -> Column:
    """Full English day name without padding."""
    return F.date_format(_col(ts), "EEEE")


def week_monday(ts: Column | str) -> Column:
    """Date of the Monday that starts the (Monday to Sunday) week holding ``ts``."""
    return F.date_trunc("week", _col(ts)).cast("date")


def file_date(path: Column | str) -> Column:
    """The YYYY-MM-DD date embedded in a log file name."""
    return F.to_date(F.regexp_extract(_col(path), r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def calendar_parts(ts: Column | str) -> list[Column]:
    """hour, day, week, month, year, weekday of a timestamp, as int columns named so."""
    t = _col(ts)
    return [
        hour_of(t).alias("hour"),
        day_of_month(t).alias("day"),
        iso_week(t).alias("week"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
        weekday_sunday0(t).alias("weekday"),
    ]
