"""Exact decimal arithmetic for percentages, ratios and money.

Shares and growth rates are reported to two places, rounded half away from
zero, from the exact rational value. Dividing decimals first and rounding
twice can move a value that sits near a half point, so these helpers compute
the rounded hundredths with integer division:

    hundredths = sign(n) * ((2 * 100 * 100 * |n| + d) div (2 * d))   for d > 0

Inputs are whole numbers (counts, or money in cents). Intermediate values use
``decimal(38,0)``, so they do not overflow at any realistic table size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "decimal(38,0)"


def _whole(c: Column) -> Column:
    return c.cast(WHOLE)


def rounded_ratio(num: Column, den: Column, scale_factor: int, places: int, out_type: str) -> Column:
    """round(num * scale_factor / den, places), half away from zero, exactly.

    ``num`` and ``den`` must be whole numbers. NULL when ``den`` is NULL or 0.
    """
    n = _whole(num)
    d = F.when(_whole(den) != 0, _whole(den))  # NULL for a zero denominator
    unit = 10**places
    twice = F.lit(2 * scale_factor * unit).cast(WHOLE)
    top = (twice * F.abs(n) + F.abs(d)).cast(WHOLE)
    bottom = (F.lit(2).cast(WHOLE) * F.abs(d)).cast(WHOLE)
    # exact floor division: top - (top mod bottom) is a multiple of bottom
    mag = ((top - F.pmod(top, bottom)) / bottom).cast(WHOLE)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    value = (F.when(n == 0, F.lit(0).cast(WHOLE)).otherwise(mag * sign)).cast(WHOLE) / F.lit(unit)
    return F.when(d.isNotNull(), value).cast(out_type)


def exact_pct(num: Column, den: Column, out_type: str = "decimal(5,2)") -> Column:
    """num * 100 / den rounded half away from zero to 2 places."""
    return rounded_ratio(num, den, 100, 2, out_type)


def cents(amount: Column) -> Column:
    """A money decimal with two places as whole cents."""
    return (amount * 100).cast(WHOLE)


def money_pct(num_amount: Column, den_amount: Column, out_type: str = "decimal(20,2)") -> Column:
    """Share of two money amounts (two places each) as a percentage to 2 places."""
    return exact_pct(cents(num_amount), cents(den_amount), out_type)


def pct_sql(num: str, den: str, out_type: str = "DECIMAL(5,2)") -> str:
    """DuckDB form of ``exact_pct`` for whole-number operands (NULL when den is 0)."""
    return (
        f"(CASE WHEN ({den}) <> 0 THEN CAST(CAST(sign({num}) * sign({den}) * "
        f"((20000 * abs(CAST({num} AS HUGEINT)) + abs(CAST({den} AS HUGEINT))) // (2 * abs(CAST({den} AS HUGEINT)))) "
        f"AS DECIMAL(38,0)) * 0.01 AS {out_type}) END)"
    )


def ratio_sql(num: str, den: str, scale_factor: int, places: int, out_type: str) -> str:
    """DuckDB form of ``rounded_ratio`` for whole-number operands (NULL when den is 0)."""
    unit = 10**places
    step = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    return (
        f"(CASE WHEN ({den}) <> 0 THEN CAST(CAST(sign({n}) * sign({d}) * "
        f"((2 * {scale_factor * unit} * abs({n}) + abs({d})) // (2 * abs({d}))) AS DECIMAL(38,0)) * {step} "
        f"AS {out_type}) END)"
    )
