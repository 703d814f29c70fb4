"""Streams write what arrives, not the whole table again."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql.types import StructType

from marketyard.operators.integrity import KeyViolationError
from marketyard.warehouse import Warehouse


def land(folder, files, schema):
    """Made-up export files, arriving one after the other."""
    types = {f.name: "string" if f.dataType.typeName() == "string" else "int64" for f in StructType.fromDDL(schema)}
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(files):
        path = os.path.join(folder, f"f{i}.parquet")
        pd.DataFrame([(*r, f"f{i}", k) for k, r in enumerate(rows)], columns=list(types)).astype(types).to_parquet(path, index=False)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))
    return folder, StructType.fromDDL(schema)


def written_rows(spark, wh, table):
    return [wh.spark.read.parquet(f"{wh.path(table)}/{s.name}").count() for s in wh.live_segments(table)]


def test_an_upsert_with_a_repeated_key_changes_nothing(spark, tmp_dir):
    wh = Warehouse(spark, tmp_dir)
    wh.upsert("t", spark.createDataFrame([("a", 1)], "k string, v int"), "k", "one")
    with pytest.raises(KeyViolationError):
        wh.upsert("t", spark.createDataFrame([("a", 2), ("a", 3)], "k string, v int"), "k", "two")
    assert [tuple(r) for r in wh.read("t").collect()] == [("a", 1)]
