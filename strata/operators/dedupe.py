"""One row per key, chosen by a total order.

Spark's ``dropDuplicates`` keeps an arbitrary row, and a ``row_number()``
window sends every row of a key to one task, which stalls when one key holds a
large share of the table. Here the choice is an aggregate: ``min`` over a struct
whose leading fields are the sort keys and whose remaining fields are the whole
row. ``min`` combines on the map side, so repeated keys and exact copies shrink
before the shuffle, and the result is the same whatever the partitioning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPOCH_NTZ = dt.datetime(1970, 1, 1)


def descending(df: DataFrame, name: str) -> list[Column]:
    """Ascending sort keys that order ``name`` from greatest to least, NULLs last."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                          T.FloatType, T.DoubleType, T.DecimalType)):
        key = -c
    elif isinstance(dtype, T.DateType):
        key = -F.unix_date(c)
    elif isinstance(dtype, T.TimestampType):
        key = -F.unix_micros(c)
    elif isinstance(dtype, T.TimestampNTZType):
        key = -F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), c)
    elif isinstance(dtype, T.StringType):
        key = _reversed_text(c)
    else:
        raise TypeError(f"no descending key for {name} of type {dtype.simpleString()}")
    return [c.isNull(), key]


def _reversed_text(c: Column) -> Column:
    """A string that sorts in the reverse order of ``c``.

    Spark orders text by its UTF-8 bytes. Each byte is complemented (255 - b),
    written as two hex digits, and a terminator that sorts after every hex digit
    is appended, so a longer text sorts before its own prefix.
    """
    return F.concat(F.translate(F.hex(c), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("G"))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column] = ()) -> DataFrame:
    """Keep, per key, the row that sorts first by ``order``, then by every column.

    ``order`` holds ascending sort keys (see :func:`descending`); the final tie
    break compares all columns in table order, NULLs first, so the pick is
    deterministic. NULL keys form one group, as in ``GROUP BY``.
    """
    cols = df.columns
    packed = F.struct(
        *[k.alias(f"_o{i}") for i, k in enumerate(order)],
        *[F.col(c).alias(c) for c in cols],
    )
    picked = df.groupBy(*keys).agg(F.min(packed).alias("_pick"))
    return picked.select(*[F.col("_pick")[c].alias(c) for c in cols])


def latest_per_key(df: DataFrame, keys: Sequence[str], newest: str,
                   tie_break: Sequence[str] | None = None) -> DataFrame:
    """Keep, per key, the row with the greatest ``newest``; ties go to the smallest row.

    ``tie_break`` names the columns compared (ascending, NULLs first) before the
    full-row comparison. A NULL ``newest`` loses to any value.
    """
    ties = [F.col(c) for c in (tie_break or [])]
    return first_per_key(df, keys, [*descending(df, newest), *ties])
