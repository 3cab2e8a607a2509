"""Money and ratio helpers.

Money is summed as ``decimal(18,4)`` so totals never depend on summation
order, and converted to double only for output and ratios.  Rounding of money
is half-to-even on the decimal (``bround``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """A money column widened to ``decimal(18,4)``."""
    return _col(c).cast(MONEY)


def to_double(c: str | Column) -> Column:
    return _col(c).cast("double")


def round_half_even(c: str | Column, places: int) -> Column:
    """Half-to-even rounding; exact when applied to a decimal."""
    return F.bround(_col(c), places)


def safe_pct(num: str | Column, den: str | Column, otherwise: float | None = 0.0) -> Column:
    """``num / den * 100`` as double; ``otherwise`` when ``den <= 0`` or null."""
    n = to_double(num)
    d = to_double(den)
    res = F.when(d > 0, n / d * 100.0)
    return res if otherwise is None else res.otherwise(F.lit(otherwise))
