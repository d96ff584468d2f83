"""Money arithmetic: currency conversion, exact ratios and means."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed conversion rates to US dollars: (operation, factor). BRL is divided by
# 5.65 and EUR multiplied by 1.08; any other currency keeps its amount.
USD_RATES: Mapping[str, tuple[str, float]] = {
    "BRL": ("divide", 5.65),
    "EUR": ("multiply", 1.08),
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_usd(
    amount: Column | str,
    currency: Column | str,
    rates: Mapping[str, tuple[str, float]] = USD_RATES,
    round_to: int | None = None,
) -> Column:
    """Convert an amount to dollars with fixed rates.

    Currency codes match exactly (``brl`` is not ``BRL``). With ``round_to``,
    only the converted branches are rounded, half away from zero on the double's
    shortest decimal form, which is what Spark's ``round`` does on doubles.
    """
    amount, currency = _col(amount), _col(currency)
    expr = None
    for code, (op, factor) in rates.items():
        converted = amount / F.lit(factor) if op == "divide" else amount * F.lit(factor)
        if round_to is not None:
            converted = F.round(converted, round_to)
        cond = currency == F.lit(code)
        expr = F.when(cond, converted) if expr is None else expr.when(cond, converted)
    return amount if expr is None else expr.otherwise(amount)


def ratio_rounded(numerator: Column | str, denominator: Column | str, scale: int = 2,
                  times: int = 1) -> Column:
    """``numerator / denominator * times`` on decimals, rounded half up, as double.

    Decimal division keeps at least fifteen fractional digits here, so rounding
    the quotient to ``scale`` places gives the exactly rounded ratio. A zero or
    NULL denominator gives NULL.
    """
    n, d = _col(numerator), _col(denominator)
    q = F.try_divide(n, F.nullif(d, F.lit(0)))
    if times != 1:
        q = q * F.lit(times)
    return F.round(q, scale).cast("double")


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-NULL values: exact decimal quotient, then double."""
    c = _col(c)
    return F.try_divide(F.sum(c), F.count(c)).cast("double")


def decimal_sum(c: Column | str, scale: int = 10) -> Column:
    """Exact sum of doubles taken at their shortest decimal form, as a decimal."""
    return F.sum(_col(c).cast(f"decimal(28,{scale})"))


def rounded_sum(c: Column | str, places: int = 2) -> Column:
    """Sum rounded half away from zero, computed exactly in decimals; a double."""
    return F.round(decimal_sum(c), places).cast("double")


def rounded_mean(c: Column | str, places: int = 2) -> Column:
    """Mean of the non-NULL values rounded half away from zero, computed exactly; a double.

    A double sum can land just below a half (43.394999... for 43.395), so the
    mean is taken on decimals before rounding.
    """
    return F.round(F.try_divide(decimal_sum(c), F.count(_col(c))), places).cast("double")


def cents_to_dollars(c: Column | str, scale: int = 2) -> Column:
    """Cents, also fractions of them, to dollars rounded half away from zero, as a decimal."""
    return F.round(_col(c).cast("decimal(30,4)") / F.lit(100), scale)
