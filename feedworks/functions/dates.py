"""Hour stamps written as 'HH-dd-MM-yyyy' text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_TEXT = r"^[0-9]+-[0-9]+-[0-9]+-[0-9]+$"


def parse_hour(text: Column) -> Column:
    """'HH-dd-MM-yyyy' read as four integers, as a TIMESTAMP_NTZ hour; null if not a real hour.

    Parts are read as integers, so '3-1-2-2016' is 2016-02-01 03:00 while '24-01-02-2016' and
    '03-31-04-2016' are no hour at all. No time zone is involved at any point.
    """
    parts = F.split(text, "-")
    ok = F.coalesce(F.regexp_like(text, F.lit(_HOUR_TEXT)), F.lit(False))

    def part(i: int) -> Column:
        return F.get(parts, i).try_cast("int")

    stamp = F.try_make_timestamp_ntz(part(3), part(2), part(1), part(0), F.lit(0), F.lit(0))
    return F.when(ok & part(0).between(0, 23), stamp)


def hour_text(hour: Column) -> Column:
    """'yyyy-MM-dd HH:mm' for a TIMESTAMP_NTZ hour stamp.

    The text cast of a TIMESTAMP_NTZ involves no time zone, so an hour that a daylight-saving
    change skips in the session's zone still prints as itself.
    """
    return F.substring(hour.cast("string"), 1, 16)


def month_text(hour: Column) -> Column:
    """'yyyy-MM' of a TIMESTAMP_NTZ hour stamp."""
    return F.substring(hour.cast("string"), 1, 7)


def compact_day_text(yyyymmdd: Column) -> Column:
    """'yyyyMMdd' text as 'yyyy-MM-dd'."""
    return F.concat_ws("-", F.substring(yyyymmdd, 1, 4), F.substring(yyyymmdd, 5, 2),
                       F.substring(yyyymmdd, 7, 2))
