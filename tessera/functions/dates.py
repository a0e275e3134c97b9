"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_dmy(col: str | Column) -> Column:
    """``D.M.YYYY`` or ``DD.MM.YYYY`` text to a date; anything else gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(c, "d.M.yyyy")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds with microsecond precision, as a double."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(e.cast("timestamp")) - F.unix_micros(s.cast("timestamp"))) / F.lit(1e6)


def trunc_ntz(unit: str, col: str | Column) -> Column:
    """``date_trunc`` that keeps a zone-less timestamp zone-less."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_trunc(unit, c).cast("timestamp_ntz")


def weekday(col: str | Column) -> Column:
    """Monday = 0 ... Sunday = 6."""
    c = F.col(col) if isinstance(col, str) else col
    return F.weekday(c)


def season(month_col: Column) -> Column:
    """December-February 1, March-May 2, June-August 3, September-November 4."""
    return (F.floor((month_col % 12) / 3) + 1).cast("int")


def hhmm_minutes(col: str | Column) -> Column:
    """Minutes after midnight of an ``HHMM`` number."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / 100) * 60 + (c % 100)
