"""Column expressions: strict parsing, money, rounding and calendar helpers."""

from strata.functions.parsing import (
    is_blank,
    parse_bigint_digits,
    parse_date_ymd,
    parse_double_strict,
    parse_money,
    parse_timestamp_ymd_hms,
)
from strata.functions.money import (
    cents_to_dollars,
    exact_mean,
    ratio_rounded,
    to_usd,
)
from strata.functions.dates import hours_between_truncated, month_start

__all__ = [
    "cents_to_dollars",
    "exact_mean",
    "hours_between_truncated",
    "is_blank",
    "month_start",
    "parse_bigint_digits",
    "parse_date_ymd",
    "parse_double_strict",
    "parse_money",
    "parse_timestamp_ymd_hms",
    "ratio_rounded",
    "to_usd",
]
