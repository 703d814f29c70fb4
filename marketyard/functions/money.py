"""Money and other fixed-point values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """A double with NaN turned into null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def to_money(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Cast a double to ``decimal(precision, scale)``, rounding half up on its shortest text form.

    So 1.005 becomes 1.01. NaN, null and values that overflow the type give null; ``money_overflows`` tells
    the last from the others.
    """
    return nan_to_null(c).try_cast(f"decimal({precision},{scale})")


def money_overflows(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Whether a value is present but too large for ``decimal(precision, scale)``; never null."""
    return nan_to_null(c).isNotNull() & to_money(c, precision, scale).isNull()
