"""The two-column layout keeps all rows and lets filters on either column skip files."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from strata.operators.layout import files_read, tenths, z_order

from tests.helpers import bag


@pytest.fixture(scope="module")
def rows(spark):
    """A third of the rows share one policy, and both columns have NULLs."""
    draw = random.Random(5)
    start = dt.date(2024, 1, 1)
    data = [(draw.choice(["P0", f"P{draw.randrange(900)}", f"é{draw.randrange(900)}"]) if k % 50 else None,
             start + dt.timedelta(days=draw.randrange(700)) if k % 40 else None, k) for k in range(3000)]
    return spark.createDataFrame(data, "policy_id string, claim_date date, n int").repartition(3)


@pytest.mark.parametrize("column", ["policy_id", "claim_date"])
def test_tenths_and_files_equal_a_full_scan(lake, rows, column):
    lake.publish("claims", z_order(rows, ("policy_id", "claim_date"), 64))
    stored = lake.read("claims")
    assert bag(stored.collect()) == bag(rows.collect())
    pairs = stored.select(column, F.col("_metadata.file_path")).collect()
    values = sorted((r[0] for r in pairs if r[0] is not None), key=lambda v: v.encode() if isinstance(v, str) else v)
    order = values.index
    files = {}
    for value, path in pairs:
        files.setdefault(path, []).extend([value] if value is not None else [])
    assert 60 <= len(files) <= 64
    found = files_read(stored, column, tenths(lake, stored, column)).collect()
    n = len(values)
    for k, r in enumerate(sorted(found, key=lambda r: r.tenth), 1):
        low, high = values[math.floor((k - 1) * n / 10)], values[math.floor(k * n / 10) - 1]
        matched = [v for v in values if order(low) <= order(v) <= order(high)]
        overlap = [f for f in files.values() if f and min(map(order, f)) <= order(high) and max(map(order, f)) >= order(low)]
        assert (r.column_name, r.tenth, r.low, r.high) == (column, k, str(low), str(high))
        assert (r.matched_rows, r.files_total, r.files_read) == (len(matched), len(files), len(overlap))
        assert len(overlap) / len(files) <= len(matched) / 3000 + 0.4


def test_small_and_empty_tables(lake, rows):
    for few in (rows.where("n < 3"), rows.limit(0)):
        lake.publish("few", z_order(few, ("policy_id", "claim_date"), 64))
        assert bag(lake.read("few").collect()) == bag(few.collect())
        assert len(tenths(lake, lake.read("few"), "policy_id").collect()) <= 2
