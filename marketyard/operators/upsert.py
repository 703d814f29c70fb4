"""Type 1 upserts on tables without MERGE support."""

from __future__ import annotations

from pyspark.sql import DataFrame


def upsert(target: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """Rows of ``target`` whose key is absent from ``batch``, plus every row of ``batch``.

    ``batch`` must hold one row per key (see ``latest_per_key``); its rows replace every non-key
    column of the target row, even with null. One anti join by key, so the cost is one shuffle of
    both sides rather than a lookup per row.
    """
    if target is None:
        return batch
    kept = target.join(batch.select(key).distinct(), key, "left_anti")
    return kept.unionByName(batch.select(*target.columns))
