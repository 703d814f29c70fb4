"""A folder of Parquet tables with all-or-nothing loads.

Each table is a folder of *segments*. A segment is one Spark write into its own sub-folder, named
``<seq>-<kind>-<load id>``; it counts only once a ``_COMMITTED`` marker is written after the data
and its checks, so a load cut off midway, or one whose checks fail, leaves the table as it was. A ``base`` segment holds the whole
table (written by loads and overwrites); ``delta`` segments add rows (appends), and ``upsert`` segments hold new rows of some keys.
The table is the latest committed base plus the committed segments after it; with upserts among them, each key has the row of its last
segment, so a small upsert never rewrites the table. Because the load id is part of the
committed segment's name, a restarted build can tell which loads finished without a separate log.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketyard import fs
from marketyard.operators.integrity import check_primary_key
from marketyard.operators.ordering import latest_per_key

COMMIT_MARKER = "_COMMITTED"
_SEGMENT = re.compile(r"^(\d{8})-(base|delta|upsert)-(.+)$")


@dataclass(frozen=True)
class Segment:
    seq: int
    kind: str
    load_id: str
    name: str


class Warehouse:
    """Tables under ``root``, one folder each; the caller passes the root (shared storage on a cluster)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.last_rows = 0

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _segments(self, table: str) -> tuple[list[Segment], int]:
        committed, top = [], 0
        for name in fs.list_dirs(self.spark, self.path(table)):
            m = _SEGMENT.match(name)
            if not m:
                continue
            seq = int(m.group(1))
            top = max(top, seq)
            if fs.exists(self.spark, f"{self.path(table)}/{name}/{COMMIT_MARKER}"):
                committed.append(Segment(seq, m.group(2), m.group(3), name))
        return sorted(committed, key=lambda s: s.seq), top

    def live_segments(self, table: str) -> list[Segment]:
        segs, _ = self._segments(table)
        bases = [i for i, s in enumerate(segs) if s.kind == "base"]
        return segs[bases[-1]:] if bases else segs

    def exists(self, table: str) -> bool:
        return bool(self.live_segments(table))

    def _parquet(self, table: str, segs: list[Segment], schema: StructType | str | None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*[f"{self.path(table)}/{s.name}" for s in segs])

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """The table's current rows; without ``schema``, a job reads it from the stored files."""
        segs = self.live_segments(table)
        if not segs:
            raise FileNotFoundError(f"table {table} does not exist under {self.root}")
        rows = self._parquet(table, segs, schema)
        upserts = [s for s in segs if s.kind == "upsert"]
        if not upserts:
            return rows
        key = fs.read_text(self.spark, f"{self.path(table)}/{upserts[-1].name}/{COMMIT_MARKER}")
        segment = F.regexp_extract("_metadata.file_path", r".*/(\d{8})-(?:base|delta|upsert)-", 1).cast("int")
        return latest_per_key(rows.withColumn("__segment", segment), [key], ["__segment"]).select(*rows.columns)

    def read_load(self, table: str, load_id: str, schema: StructType | str | None = None) -> DataFrame:
        """The rows that one committed load wrote."""
        segs, _ = self._segments(table)
        return self._parquet(table, [s for s in segs if s.load_id == load_id], schema)

    def completed_loads(self, table: str) -> set[str]:
        segs, _ = self._segments(table)
        return {s.load_id for s in segs}

    def write_pending(self, table: str, df: DataFrame, kind: str, load_id: str, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` as a new segment that is not yet part of the table, in sub-folders by ``partition_by``; return its path.

        The number of rows written is observed during the write and kept in :attr:`last_rows`.
        """
        _, top = self._segments(table)
        path = f"{self.path(table)}/{top + 1:08d}-{kind}-{load_id}"
        seen = Observation(f"rows_{table}_{top + 1}")
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        self.last_rows = int(seen.get["rows"])
        return path

    def commit(self, path: str, key: str = "") -> None:
        """Make a pending segment part of its table; ``key`` names the column by which an upsert replaces rows."""
        fs.write_text(self.spark, f"{path}/{COMMIT_MARKER}", key)

    def create_if_absent(self, table: str, schema: StructType) -> None:
        """Create an empty table with the declared types."""
        if not self.exists(table):
            self.commit(self.write_pending(table, self.spark.createDataFrame([], schema), "base", "create"))

    def replace(self, table: str, df: DataFrame, load_id: str) -> None:
        """Commit ``df`` as the whole table."""
        self.commit(self.write_pending(table, df, "base", load_id))

    def append(self, table: str, df: DataFrame, load_id: str) -> None:
        """Commit ``df`` as rows added to the table."""
        self.commit(self.write_pending(table, df, "delta", load_id))

    def upsert(self, table: str, df: DataFrame, key: str, load_id: str) -> None:
        """Commit ``df`` as the new rows of its keys, if each key is there once and not null; only ``df`` is written."""
        path = self.write_pending(table, df, "upsert", load_id)
        check_primary_key(self.spark.read.parquet(path), key, table)
        self.commit(path, key)
