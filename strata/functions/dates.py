"""Calendar helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(c), "month")


def hours_between_truncated(start: Column | str, end: Column | str) -> Column:
    """Hours from ``start`` to ``end`` after truncating both to the hour.

    Counts hour boundaries crossed, so 00:59 to 01:01 is one hour.
    """
    s = F.date_trunc("hour", _col(start))
    e = F.date_trunc("hour", _col(end))
    return F.timestamp_diff("HOUR", s, e)


def clock(moment: dt.datetime) -> Column:
    """A wall-clock time without zone as a literal.

    It is made from the time's text: a literal made from the datetime itself would
    shift with the time zone of the machine that plans the query.
    """
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
