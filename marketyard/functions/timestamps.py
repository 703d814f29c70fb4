"""Lenient timestamp parsing over a fixed list of layouts, without time zones.

Each row is parsed on its own: the layout of one value never decides how another is read. A value
is matched against anchored patterns, once each, and then cast, so impossible dates such as
2021-02-30 give null instead of rolling over or failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts: yyyy-MM-dd HH:mm:ss, yyyy-MM-ddTHH:mm:ss, yyyy-MM-dd, MM/dd/yyyy.
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"
_US = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def parse_timestamp(c: Column | str) -> Column:
    """Parse text into ``timestamp_ntz``; null when the trimmed text matches no accepted layout.

    Dates without a time are read at midnight.
    """
    text = F.trim((F.col(c) if isinstance(c, str) else c).cast("string"))
    # The patterns allow a line end after the value, which the cast does not.
    iso = F.when(F.length(text) < 19, F.left(text, F.lit(10))).otherwise(F.left(text, F.lit(19)))
    year_first = F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 1, 2), F.substring(text, 4, 2))
    return (
        F.when(text.rlike(_ISO), iso.try_cast("timestamp_ntz"))
        .when(text.rlike(_US), year_first.try_cast("timestamp_ntz"))
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


def add_days(ts: Column | str, days: Column | str) -> Column:
    """``ts`` plus a whole number of days; null when either is null or the result is out of range."""
    t = F.col(ts) if isinstance(ts, str) else ts
    d = F.col(days) if isinstance(days, str) else days
    # Timestamps end at year 9999, about 3.65 million days after year 1; larger counts cannot fit.
    return F.when(d.between(-3_700_000, 3_700_000), F.timestamp_add("DAY", d, t))
