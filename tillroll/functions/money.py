"""Money sums, guarded ratios and half-away-from-zero rounding.

Source money is DECIMAL(7,2).  Sums and ratios are computed on decimals,
so rounding is exact: Spark rounds decimals half away from zero.  Values
are turned into doubles only at the edge of a table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(9,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(c: str | Column) -> Column:
    """Exact sum of a money column (DECIMAL in, DECIMAL out)."""
    return F.sum(col(c))


def as_money(c: str | Column) -> Column:
    """A double holding cents back to an exact decimal."""
    return col(c).cast(CENTS)


def rounded(c: str | Column, digits: int = 2) -> Column:
    """Round half away from zero; decimals round exactly."""
    return F.round(col(c), digits)


def to_double(c: str | Column) -> Column:
    return col(c).cast("double")


def money(c: str | Column, digits: int = 2) -> Column:
    """Rounded money as a double, for published tables."""
    return to_double(rounded(c, digits))


def approx_distinct(c: str | Column, lg_k: int = 14) -> Column:
    """Estimated distinct count from a mergeable HLL sketch.

    Below a few thousand values the sketch keeps exact coupons, so small
    groups come out exact; above that the relative error is about
    ``1.04 / sqrt(2 ** lg_k)`` (0.8% at the default).  Sketches merge
    map-side, so a group never gathers its values in one task.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col(c), lg_k))


def ratio(num: str | Column, den: str | Column, scale: int = 1,
          digits: int | None = 2) -> Column:
    """``num / den * scale``; NULL when the divisor is zero or NULL.

    Both are exact (decimals or whole numbers).  Rounding is half away from
    zero and done once: a decimal quotient is itself cut to few places, so
    the last digit comes from a whole-number division instead.
    """
    n, d = col(num), col(den)
    if digits is None:
        return to_double(F.try_divide(n if scale == 1 else n * F.lit(scale), d))
    size = F.abs(d)
    units = F.call_function("div", F.abs(n) * F.lit(2 * scale * 10**digits) + size, size * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -units).otherwise(units)
    return F.when(d != 0, to_double(signed) / F.lit(float(10**digits)))
