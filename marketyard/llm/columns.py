"""Column handling shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col(name: str) -> Column:
    """A column by its exact name, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def packed(docs: DataFrame, without: str | None = None, **named: Column) -> DataFrame:
    """``named`` columns, and the other input columns in ``row``, so that no name of the input can clash.

    ``without`` names an input column that ``named`` already carries.
    """
    rest = [col(c).alias(c) for c in docs.columns if c != without]
    return docs.select(*[c.alias(k) for k, c in named.items()], F.struct(F.lit(0).alias("0"), *rest).alias("row"))


def unpacked(df: DataFrame, columns: list[str], **named: Column) -> DataFrame:
    """The input columns in their order, out of ``row`` or from ``named``, then the other ``named`` ones."""
    new = {k.lower(): c.alias(k) for k, c in named.items()}
    first = [new.pop(c.lower()) if c.lower() in new else F.col("row").getField(c).alias(c) for c in columns]
    return df.select(*first, *new.values())
