"""Combining one-row results without joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def combine_one_row(frames: Sequence[DataFrame]) -> DataFrame:
    """The columns of several one-row results side by side, as one row.

    The rows are unioned (each frame's missing columns read NULL) and folded by
    an aggregate that keeps each column's only non-NULL value, so no join is
    needed. Column names must differ between frames.
    """
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame, allowMissingColumns=True)
    return union.agg(*[F.first(c, ignorenulls=True).alias(c) for c in union.columns])
