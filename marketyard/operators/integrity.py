"""Key and reference checks, reported as DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class KeyViolationError(ValueError):
    """A batch holds a null or repeated key; nothing was written."""


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Keys that are null or held by more than one row, with their row count."""
    counts = df.groupBy(F.col(f"`{key}`").alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("key_value").isNull() | (F.col("rows") > 1))


def check_primary_key(df: DataFrame, key: str, table: str = "table") -> None:
    """Raise :class:`KeyViolationError` when ``key`` is null or repeated in ``df``."""
    bad = key_violations(df, key).limit(5).collect()
    if bad:
        sample = ", ".join(f"{r['key_value']!r} x{r['rows']}" for r in bad)
        raise KeyViolationError(f"{table}: key {key} is null or repeated ({sample})")


def flag_orphans(
    df: DataFrame,
    references: Sequence[tuple[str, DataFrame, str]],
    reason: str = "reason",
    faults: Sequence[tuple[Column, str]] = (),
) -> DataFrame:
    """Add ``reason``: the labels of a row's dangling references joined by ``','``, null if all resolve.

    ``references`` lists ``(column, parent_keys, label)``; ``parent_keys`` has one column of valid
    values. A non-null value absent from its parent dangles; null references pass. Each check is a
    left join to the distinct parent keys (planned as a broadcast when the parent is small enough at
    run time, else a shuffle join). ``faults`` lists further conditions that reject a row, with their labels.
    """
    flagged = df
    flags = []
    for i, (column, parent, label) in enumerate(references):
        marker = f"__known_{i}"
        keys = parent.select(F.col(parent.columns[0]).alias(f"__ref_{i}")).where(F.col(f"__ref_{i}").isNotNull()).distinct()
        keys = keys.withColumn(marker, F.lit(True))
        flagged = flagged.join(keys, flagged[column] == keys[f"__ref_{i}"], "left").drop(f"__ref_{i}")
        flags.append((F.col(column).isNotNull() & F.col(marker).isNull(), label, marker))
    reasons = F.concat_ws(",", *[F.when(cond, F.lit(label)) for cond, label in [f[:2] for f in flags] + list(faults)])
    return flagged.withColumn(reason, F.when(reasons != "", reasons)).drop(*[m for _, _, m in flags])


def split_flagged(flagged: DataFrame, reason: str = "reason") -> tuple[DataFrame, DataFrame]:
    """The rows of :func:`flag_orphans` without a reason, and those with one, which keep it."""
    return flagged.where(F.col(reason).isNull()).drop(reason), flagged.where(F.col(reason).isNotNull())


def split_orphans(
    df: DataFrame,
    references: Sequence[tuple[str, DataFrame, str]],
    reason: str = "reason",
    faults: Sequence[tuple[Column, str]] = (),
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose references resolve and those that dangle, by :func:`flag_orphans`."""
    return split_flagged(flag_orphans(df, references, reason, faults), reason)
