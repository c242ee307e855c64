"""Money and percentage expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_money(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Round a double to cents as DECIMAL(precision, scale).

    Spark converts the double through its shortest decimal text and rounds half
    up, so 1.005 gives 1.01. A value too large for the type raises under ANSI
    mode rather than turning NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(f"decimal({precision},{scale})")


def round_half_up(c: Column, digits: int) -> Column:
    """Round half up (away from zero) to ``digits`` decimals, as a double.

    The value goes through a wide decimal first, so a double such as 12.25
    rounds on its decimal text rather than on its binary expansion.
    """
    return F.round(c.cast("decimal(38,12)"), digits).cast("double")


def pct_change(new: Column, old: Column, digits: int | None = 1) -> Column:
    """(new - old) / old * 100, NULL when old is NULL or 0.

    Decimal inputs are divided exactly before rounding half up.
    """
    ratio = F.when(old != F.lit(0), (new - old) / old * F.lit(100))
    if digits is None:
        return ratio.cast("double")
    return F.round(ratio, digits).cast("double")
