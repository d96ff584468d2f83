"""Strict text-to-value parsing that yields NULL instead of failing.

Landed files carry every value as text, and bad values must survive long enough
to be quarantined, so each parser returns NULL for anything that is not exactly
the expected form. Each one is a regular-expression gate in front of a
``try_cast``, so it stays a JVM expression inside whole-stage
code generation and works with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A standard floating-point number: optional sign, digits with an optional
# point, optional exponent, or NaN / Infinity by name; surrounding spaces allowed.
DOUBLE_PATTERN = r"^ *[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity) *$"
# A plain decimal amount: optional minus sign, digits, optional point and up to two digits.
MONEY_PATTERN = r"^-?\d+(\.\d{0,2})?$"
# Only decimal digits.
DIGITS_PATTERN = r"^\d+$"
# A calendar date written yyyy-MM-dd.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
# A timestamp written yyyy-MM-dd HH:mm:ss.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL, empty, or only spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def parse_double_strict(c: Column | str) -> Column:
    """Text to double when it is a standard number, else NULL. NaN stays NaN."""
    c = _col(c)
    return F.when(c.rlike(DOUBLE_PATTERN), F.trim(c).try_cast("double"))


def parse_money(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Text to decimal when it is a plain amount that fits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(MONEY_PATTERN), c.try_cast(f"decimal({precision},{scale})"))


def parse_bigint_digits(c: Column | str) -> Column:
    """Text of only decimal digits to bigint when it fits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DIGITS_PATTERN), c.try_cast("bigint"))


def parse_date_ymd(c: Column | str) -> Column:
    """Text to date when it is a valid calendar date written yyyy-MM-dd, else NULL."""
    c = _col(c)
    # The pattern and the cast both allow a final line break, so the length counts too.
    return F.when(c.rlike(DATE_PATTERN) & (F.length(c) == 10), c.try_cast("date"))


def parse_timestamp_ymd_hms(c: Column | str) -> Column:
    """Text to a zone-less timestamp when written yyyy-MM-dd HH:mm:ss, else NULL."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))
