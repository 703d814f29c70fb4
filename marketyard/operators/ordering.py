"""Source order and dense positions.

Spark rows have no order, but export rows do: the position of a row in its file decides which
duplicate wins and how the two line-item feeds pair. Every raw row therefore carries
``source_file`` and ``source_row``, and *source order* is ascending ``(source_file, source_row)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketyard.session import checkpoint_dir

SOURCE_ORDER = ("source_file", "source_row")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = SOURCE_ORDER) -> DataFrame:
    """One row per key: the last row in ``order``, with every other column taken from that row.

    Written as a ``max`` over a struct led by the order columns, so it is a plain aggregate: the
    partial aggregate collapses a hot key to one row per input partition before the shuffle.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    lead = [c for c in order]
    rest = [c for c in payload if c not in lead]
    packed = F.struct(*[F.col(f"`{c}`").alias(c) for c in lead + rest])
    agg = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(F.max(packed).alias("__latest"))
    return agg.select(*[F.col(f"`{k}`") for k in keys], *[F.col("__latest").getField(c).alias(c) for c in payload])


def number_within(df: DataFrame, group: Sequence[str], order: Sequence[str] = SOURCE_ORDER, name: str = "k") -> DataFrame:
    """Number the rows of each group 1, 2, ... in ``order``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def dense_index(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "row_index",
    start: int | Column = 0,
) -> DataFrame:
    """Add ``name`` = the row's position in a total order, ``start``, ``start + 1``, ... with no gaps.

    A window without partitions would pull every row into one task. Instead the rows are range
    partitioned on ``order`` and sorted within partitions; a reliable checkpoint fixes that layout
    (range bounds come from sampling, and a recomputed plan must not move rows). Per-partition
    counts, one small row per partition, give each partition its offset; the offsets are broadcast,
    bounded by the number of partitions. ``order`` must be a total order for the result to be
    deterministic.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    laid_out = (
        df.repartitionByRange(*cols)
        .sortWithinPartitions(*cols)
        .withColumn("__di_part", F.spark_partition_id())
        .withColumn("__di_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = laid_out.groupBy("__di_part").agg(F.count(F.lit(1)).alias("__di_n"), F.min("__di_pos").alias("__di_first"))
    before = Window.orderBy("__di_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__di_part", "__di_first", F.coalesce(F.sum("__di_n").over(before), F.lit(0)).alias("__di_offset"))
    base = start if isinstance(start, Column) else F.lit(start)
    return (
        laid_out.join(F.broadcast(offsets), "__di_part")
        .withColumn(name, (base + F.col("__di_offset") + F.col("__di_pos") - F.col("__di_first")).cast("bigint"))
        .drop("__di_part", "__di_pos", "__di_first", "__di_offset")
    )
