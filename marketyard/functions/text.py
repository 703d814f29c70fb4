"""Text cleaning: digit extraction, percentages and missing-value markers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markers that exports use for a missing value, compared after trimming and ignoring case.
MISSING_TOKENS = ("NA", "N/A", "NaN", "NaT", "NULL", "None")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_only(c: Column | str) -> Column:
    """Keep only the ASCII digits 0-9 of the text, in order; null stays null.

    ``'13 business days'`` gives ``'13'``, ``'N/A'`` gives ``''``. Signs and points are removed
    too, so ``'-1 pcs'`` gives ``'1'``. Full-width digits are not ASCII and are removed.
    """
    return F.regexp_replace(_col(c).cast("string"), "[^0-9]", "")


def int_from_digits(c: Column | str) -> Column:
    """The integer formed by the ASCII digits of the text.

    Null when no digit is left, when the input is null, or when the value does not fit an int.
    """
    return digits_only(c).try_cast("int")


def parse_percent(c: Column | str) -> Column:
    """Percentage points from discount text such as ``'10%'``, ``'5pct'`` or ``'2.5 percent'``.

    Keeps only ASCII digits and points and reads the rest as a number, so ``'-5%'`` is 5 and
    ``'1.2.3'`` or ``'free'`` is null. The value is in points: ``'10%'`` is 10.0, not 0.1.
    """
    kept = F.regexp_replace(_col(c).cast("string"), "[^0-9.]", "")
    # A lone point or several points are not numbers; requiring a digit avoids reading '.' as 0.
    return F.when(kept.rlike("^[0-9]*\\.?[0-9]*$") & kept.rlike("[0-9]"), kept.try_cast("double"))


def is_missing_token(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """True when the text, trimmed and upper-cased, equals one of ``tokens``."""
    return F.upper(F.trim(_col(c))).isin([t.upper() for t in tokens])


def null_if_missing(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Null for null, empty text or a missing-value token; the text unchanged otherwise."""
    col = _col(c)
    return F.when((col == "") | is_missing_token(col, tokens), F.lit(None).cast("string")).otherwise(col)


def card_digits(c: Column | str) -> Column:
    """A card number reduced to its ASCII digits; null when none is left."""
    d = digits_only(c)
    return F.when(d != "", d)
