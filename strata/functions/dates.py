"""Date expressions: calendar-boundary differences and integer date parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_lit(value) -> Column:
    """A DATE literal from a ``datetime.date`` or ISO string."""
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def timestamp_ntz_lit(value) -> Column:
    """A TIMESTAMP_NTZ literal, free of the session time zone."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat() + " 00:00:00"
    return F.lit(value).cast("timestamp_ntz")


def month_boundaries(start, end) -> Column:
    """Number of month boundaries crossed from ``start`` to ``end``: 31 January to 1 February is 1."""
    start, end = _col(start), _col(end)
    return ((F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))).cast("int")


def year_boundaries(start, end) -> Column:
    """Number of year boundaries crossed from ``start`` to ``end``: 31 December to 1 January is 1."""
    return (F.year(_col(end)) - F.year(_col(start))).cast("int")


def parse_yyyymmdd(c) -> Column:
    """An integer written yyyyMMdd as a DATE.

    Zero, negatives, values without exactly eight digits, impossible calendar days and NULL give NULL.
    """
    c = _col(c)
    text = c.cast("string")
    return F.when((c > 0) & (F.length(text) == 8), F.try_to_date(text, "yyyyMMdd"))
