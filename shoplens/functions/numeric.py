"""Exact money and ratio arithmetic.

Money is held as DECIMAL(18,2) and summed exactly. Ratios are computed from
exact sums in decimal arithmetic and rounded half-up once, at the end, so a
result does not depend on how rows were partitioned or summed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
DISCOUNT = DecimalType(5, 4)
# Exact intermediate type for sums and counts that feed a ratio.
_WIDE = DecimalType(28, 4)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """Round half-up to cents and type as DECIMAL(18,2)."""
    return F.round(_col(c), 2).cast(MONEY)


def round_out(c: str | Column, places: int = 2) -> Column:
    """Round an exact value half-up and publish it as a double."""
    return F.round(_col(c), places).cast("double")


def money_out(c: str | Column) -> Column:
    """Round money half-up to cents and publish it as a double."""
    return round_out(c, 2)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """Exact decimal quotient; null when the divisor is zero or null."""
    return F.try_divide(_col(num).cast(_WIDE), _col(den).cast(_WIDE))


def pct(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """100 x num / den rounded half-up, as a double; null on a zero divisor."""
    return round_out(safe_ratio(_col(num).cast(_WIDE) * 100, den), places)


def fraction(num: str | Column, den: str | Column) -> Column:
    """Unrounded num / den as a double; null on a zero divisor."""
    d = _col(den).cast("double")
    return F.when(d != 0, _col(num).cast("double") / d)


def exact_mean(c: str | Column) -> Column:
    """Mean of the non-null values as an exact decimal (an aggregate)."""
    x = _col(c)
    return safe_ratio(F.sum(x.cast(_WIDE)), F.count(x))
