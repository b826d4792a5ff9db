"""Exact decimal arithmetic for money, means and ratios.

Rounding is always half away from zero, applied once to the exact value, so
results never depend on how rows were split across partitions.  Ratios and
means are computed as integer quotients of hundredths, which is exact;
dividing decimals directly would first round the quotient to a bounded
scale and could then round a second time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integral working type: wide enough for sums of cents over any realistic table.
WIDE_INT = "decimal(30,0)"
MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a: Column, b: Column) -> Column:
    """Floor of a / b for a >= 0 and b > 0, both integral, as an exact decimal(30,0)."""
    a = a.cast(WIDE_INT)
    b = b.cast(WIDE_INT)
    return ((a - a % b) / b).cast(WIDE_INT)


def rounded_quotient(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero to an integer; null unless den > 0.

    Inputs are integral values (integers or scale-0 decimals).
    """
    n = num.cast(WIDE_INT)
    d = den.cast(WIDE_INT)
    q = int_div(F.abs(n) * 2 + d, d * 2)
    return F.when(d > 0, F.when(n < 0, -q).otherwise(q))


# Integers up to this bound are exact in a double, so quotients below it can be
# taken in double arithmetic without error.
EXACT_DOUBLE_BOUND = 2 ** 53


def rounded_quotient_small(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero, for bigint inputs with 2|num| + den < 2**53.

    The per-row fast form of ``rounded_quotient``: the dividend is first made an
    exact multiple of the divisor, so the double division is exact.  Null unless
    den > 0.
    """
    n = num.cast("long")
    d = den.cast("long")
    a = F.abs(n) * 2 + d
    b = d * 2
    q = ((a - a % b) / b).cast("long")
    return F.when(d > 0, F.when(n < 0, -q).otherwise(q))


def cents(c: Column | str) -> Column:
    """A decimal (at most two places) or integer amount as its number of hundredths, a bigint.

    The multiplier is a 3-digit decimal so the product stays within 18 digits,
    where Spark keeps decimals in a long rather than a BigDecimal; sums of
    these bigints then run on the fast integer path.
    """
    return (_col(c) * F.lit(100).cast("decimal(3,0)")).cast("long")


def from_hundredths(h: Column, dtype: str = MONEY) -> Column:
    """Integral hundredths back to a decimal with two places."""
    return (h.cast(WIDE_INT) / 100).cast(dtype)


def ratio_2dp(num: Column | str, den: Column | str, scale: int = 1) -> Column:
    """scale * num / den rounded half away from zero to 2 places, as decimal(18,2).

    num and den are decimals with at most two places; null unless den > 0.
    """
    n = cents(num).cast(WIDE_INT) * (100 * scale)
    d = cents(den)
    return from_hundredths(rounded_quotient(n, d), MONEY_TOTAL)


def exact_mean_2dp(total: Column, count: Column) -> Column:
    """Mean from an exact sum (at most two places) and a count, rounded half away
    from zero to two places, as decimal(10,2); null when the count is 0."""
    return from_hundredths(rounded_quotient((total * 100).cast(WIDE_INT), count), MONEY)


def mean_2dp(c: Column | str) -> Column:
    """Aggregate: exact mean of the non-null values of a decimal (at most two
    places) or integer column, rounded half away from zero to two places;
    null when none."""
    h = cents(c)
    return from_hundredths(rounded_quotient(F.sum(h), F.count(h)), MONEY)


def total_2dp(c: Column | str) -> Column:
    """Aggregate: exact sum of a money column as decimal(18,2), skipping nulls.

    Summed as bigint hundredths (the fast integer path), then scaled back.
    """
    return from_hundredths(F.sum(cents(c)), MONEY_TOTAL)


def hundredths_of_double(c: Column | str) -> Column:
    """A double that holds a value rounded to 2 places, as exact hundredths."""
    return F.rint(_col(c) * 100).cast("long")


def mean_of_2dp_doubles(c: Column | str) -> Column:
    """Aggregate: exact mean of doubles that each hold a 2-place value."""
    h = hundredths_of_double(c)
    return from_hundredths(rounded_quotient(F.sum(h), F.count(h)), MONEY)
