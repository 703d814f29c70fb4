"""Shaping tables to a declared schema."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Names a blank header becomes in common readers and writers: Spark, pandas, and pandas' index.
_INDEX_NAMES = re.compile(r"|_c\d+|Unnamed: ?\d+(_level_\d+)?|__index_level_\d+__")


def drop_index_columns(df: DataFrame) -> DataFrame:
    """Drop columns that are exported row indexes: blank headers and pandas index columns."""
    keep = [c for c in df.columns if not _INDEX_NAMES.fullmatch(c)]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    required: Iterable[str] = (),
    keep: Iterable[str] = (),
) -> DataFrame:
    """Project onto ``schema``'s columns, in its order and types.

    Extra columns are dropped, a missing column in ``required`` fails, and a missing optional
    column is null of the declared type. Columns named in ``keep`` (such as the source columns)
    stay in front.
    """
    required = set(required)
    missing = [f.name for f in schema.fields if f.name in required and f.name not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    cols = [F.col(f"`{c}`") for c in keep if c in df.columns]
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def rename_drop_columns(df: DataFrame, renames: dict[str, str] | None = None, drop: Iterable[str] = ()) -> DataFrame:
    """Rename columns by ``renames`` (absent names are ignored) and drop the columns in ``drop``.

    Where old and new name are both there, as when only some files of a family use the old one, the old column
    fills the new one's nulls; columns of different types meet as text.
    """
    out = df
    for old, new in (renames or {}).items():
        if old not in out.columns or old == new:
            continue
        if new not in out.columns:
            out = out.withColumnRenamed(old, new)
            continue
        a, b = F.col(f"`{new}`"), F.col(f"`{old}`")
        if out.schema[new].dataType != out.schema[old].dataType:
            a, b = a.cast("string"), b.cast("string")
        out = out.withColumn(new, F.coalesce(a, b)).drop(old)
    gone = [c for c in drop if c in out.columns]
    return out.drop(*gone) if gone else out


def default_missing_column(df: DataFrame, name: str, value) -> DataFrame:
    """Add ``name`` as a constant when the whole column is absent; existing null cells stay null."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(value))
