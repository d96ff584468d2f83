"""Column helpers: strict parsing, money and calendar arithmetic."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from strata.functions import (
    cents_to_dollars,
    hours_between_truncated,
    month_start,
    parse_bigint_digits,
    parse_date_ymd,
    parse_double_strict,
    parse_money,
    parse_timestamp_ymd_hms,
    ratio_rounded,
    to_usd,
)
from strata.functions.money import rounded_mean, rounded_sum


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first().r


def test_strict_parsers(spark):
    assert one(spark, parse_double_strict("v"), " 1.5e2 ") == 150.0
    assert one(spark, parse_double_strict("v"), "-Infinity") == float("-inf")
    for bad in ("1d", "0x10", "1,0", "$1", "", "inf", None):
        assert one(spark, parse_double_strict("v"), bad) is None
    assert one(spark, parse_money("v"), "-12.5") == Decimal("-12.50")
    for bad in ("12.345", "1e3", " 1.00", "+1.00", "12345678901.00"):
        assert one(spark, parse_money("v"), bad) is None
    assert one(spark, parse_bigint_digits("v"), "007") == 7
    assert one(spark, parse_bigint_digits("v"), "9223372036854775808") is None
    assert one(spark, parse_date_ymd("v"), "2024-02-29") == dt.date(2024, 2, 29)
    for bad in ("2023-02-29", "2024-2-29", "2024/02/29", "12024-01-01"):
        assert one(spark, parse_date_ymd("v"), bad) is None
    for bad in (" 2024-02-29", "2024-02-29 ", "2024-02-29\n", "2024-02-29\r", "2024-02-00"):
        assert one(spark, parse_date_ymd("v"), bad) is None
    assert one(spark, parse_timestamp_ymd_hms("v"), "2024-01-01 23:59:59") == dt.datetime(2024, 1, 1, 23, 59, 59)
    assert one(spark, parse_timestamp_ymd_hms("v"), "2024-01-01T23:59:59") is None


def test_usd_rates_and_rounding(spark):
    df = spark.createDataFrame([(100.0, "BRL"), (100.0, "EUR"), (100.0, "GBP"), (None, "BRL")],
                               "a double, c string")
    plain = [r.u for r in df.select(to_usd("a", "c").alias("u")).collect()]
    assert plain[1] == 100.0 * 1.08 and plain[2] == 100.0 and plain[3] is None
    rounded = [r.u for r in df.select(to_usd("a", "c", round_to=2).alias("u")).collect()]
    assert rounded[:3] == [17.7, 108.0, 100.0]


def test_exact_ratios_and_means(spark):
    df = spark.createDataFrame([(Decimal("395.00"), Decimal("800.00")), (Decimal("1"), Decimal("0"))],
                               "n decimal(12,2), d decimal(12,2)")
    got = [r.r for r in df.select(ratio_rounded("n", "d").alias("r")).collect()]
    assert got == [0.49, None]
    halves = spark.createDataFrame([(43.39,), (43.40,)], "x double")
    row = halves.agg(rounded_mean("x").alias("m"), rounded_sum("x").alias("s")).first()
    assert (row.m, row.s) == (43.4, 86.79)
    assert one(spark, cents_to_dollars("v"), 12345, "v bigint") == Decimal("123.45")


def test_calendar(spark):
    assert one(spark, month_start("v"), dt.date(2024, 3, 31), "v date") == dt.date(2024, 3, 1)
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 0, 59), dt.datetime(2026, 1, 1, 1, 1))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(hours_between_truncated("a", "b")).first()[0] == 1
    assert df.select(F.lit(1)).count() == 1
