"""Boolean flags from export text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that reads as true, after trimming and ignoring case; every other value is false.
TRUE_WORDS = ("true", "t", "yes", "y", "1")


def flag_strict(c: Column | str) -> Column:
    """True when the trimmed, case-folded text is one of ``TRUE_WORDS``; false otherwise, null included."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.lower(F.trim(col.cast("string"))).isin(list(TRUE_WORDS)), F.lit(False))


def flag_truthy(c: Column | str) -> Column:
    """Plain truthiness of text: any text of length one or more is true; empty text and null are false."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.length(col.cast("string")) > 0, F.lit(False))
