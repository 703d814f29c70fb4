"""Column expressions for cleaning raw export values.

All of them are built from ``pyspark.sql.functions`` so that they run inside whole-stage code
generation on the JVM; none evaluates Python per row.
"""

from marketyard.functions.text import (
    MISSING_TOKENS,
    card_digits,
    digits_only,
    int_from_digits,
    is_missing_token,
    null_if_missing,
    parse_percent,
)
from marketyard.functions.timestamps import add_days, parse_timestamp
from marketyard.functions.flags import flag_strict, flag_truthy
from marketyard.functions.money import money_overflows, nan_to_null, to_money

__all__ = [
    "MISSING_TOKENS",
    "add_days",
    "card_digits",
    "digits_only",
    "flag_strict",
    "flag_truthy",
    "int_from_digits",
    "is_missing_token",
    "money_overflows",
    "nan_to_null",
    "null_if_missing",
    "parse_percent",
    "parse_timestamp",
    "to_money",
]
