"""Date parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings of a transaction day in the export.
ISO_DAY = r"^\d{4}-\d{2}-\d{2}( 00:00:00)?$"
DMY_DAY = r"^\d{2}/\d{2}/\d{4}\z"


def parse_export_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` (optionally `` 00:00:00``) or ``dd/MM/yyyy``; NULL if not a real date."""
    year_first = F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2))
    return F.when(text.rlike(ISO_DAY), F.substring(text, 1, 10)).when(text.rlike(DMY_DAY), year_first).try_cast("date")


def date_to_id(d: Column) -> Column:
    """``yyyyMMdd`` integer key of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def id_to_date(date_id: Column) -> Column:
    """Date of a ``yyyyMMdd`` integer key, by arithmetic (no string parsing)."""
    return F.make_date(
        (date_id / 10000).cast("int"), ((date_id / 100).cast("int") % 100), date_id % 100
    )


def id_year(date_id: Column) -> Column:
    return (date_id / 10000).cast("int")


def id_month(date_id: Column) -> Column:
    return ((date_id / 100).cast("int") % 100).cast("int")


def is_weekend(d: Column) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return F.dayofweek(d).isin(1, 7).cast("int")


def month_name(d: Column) -> Column:
    """Three-letter English month name, such as ``Jan``."""
    return F.date_format(d, "MMM")


def day_name(d: Column) -> Column:
    """Three-letter English day name, such as ``Mon``."""
    return F.date_format(d, "EEE")


# Clock times as exported: 24-hour ``HH:mm:ss`` or 12-hour ``h:mm AM``/``h:mm PM``.
CLOCK_24H = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
CLOCK_12H = r"^(1[0-2]|0?[1-9]):[0-5][0-9] ([AP]M)$"


def hour_of_day(text: Column) -> Column:
    """Hour 0-23 of a cleaned clock time in either exported spelling; NULL otherwise.

    In the 12-hour spelling 12 AM is hour 0 and 12 PM is hour 12.
    """
    t = F.upper(text)
    hour12 = F.regexp_extract(t, CLOCK_12H, 1).cast("int") % 12 + F.when(
        F.regexp_extract(t, CLOCK_12H, 2) == "PM", 12
    ).otherwise(0)
    return (
        F.when(t.rlike(CLOCK_24H), F.substring(t, 1, 2).cast("int"))
        .when(t.rlike(CLOCK_12H), hour12)
        .cast("int")
    )


def second_of_day(text: Column) -> Column:
    """Seconds since midnight of a cleaned clock time in either exported spelling; NULL otherwise."""
    minutes = F.regexp_extract(text, r":([0-9]{2})", 1).cast("int")
    seconds = F.when(text.rlike(CLOCK_24H), F.substring(text, 7, 2).cast("int")).otherwise(0)
    return hour_of_day(text) * 3600 + minutes * 60 + seconds
