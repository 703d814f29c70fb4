"""Digests of sets of ids that may be too large for one machine's memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Longer lists of ids travel in pieces of about this many characters.
PIECE = 1 << 20


def digest_ids(rows: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """Per distinct ``keys`` (long columns), the SHA-256 of its ids in ascending order, joined by commas, as ``sha256``.

    Ids are sorted over all partitions. Only a set that is large, or crosses the border of a partition, is put together
    from pieces afterwards, one piece at a time.
    """
    names = [*keys, "part", "piece", "text", "sha256"]
    schema = pa.schema([(k, pa.int64()) for k in keys] + [("part", pa.int32()), ("piece", pa.int32()), ("text", pa.string()), ("sha256", pa.string())])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, outer = TaskContext.get().partitionId(), True
        current, texts, size, piece = None, [], 0, 0

        def piece_row(whole: bool) -> tuple:
            text = ",".join(texts)
            return (*current, part, piece, None, hashlib.sha256(text.encode()).hexdigest()) if whole else (*current, part, piece, text, None)

        for batch in batches:
            out = []
            if not batch.num_rows:
                continue
            table = np.column_stack([batch.column(k).to_numpy() for k in keys])
            cuts = np.concatenate([[0], np.flatnonzero((table[1:] != table[:-1]).any(axis=1)) + 1, [len(table)]]).tolist()
            ids = batch.column(id_col).to_pylist()
            for low, high in zip(cuts, cuts[1:]):
                key = tuple(table[low].tolist())
                if key != current:
                    if current is not None:
                        out.append(piece_row(whole=not outer and piece == 0))
                        outer = False
                    current, texts, size, piece = key, [], 0, 0
                for at in range(low, high, PIECE // 20):
                    if size > PIECE:
                        out.append(piece_row(whole=False))
                        texts, size, piece = [], 0, piece + 1
                    texts.append(",".join(map(str, ids[at : min(high, at + PIECE // 20)])))
                    size += len(texts[-1])
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(piece_row(whole=False), schema)], schema=schema)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows_of() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(batch.column(c).to_pylist() for c in names))

        found = []
        for key, pieces in groupby(rows_of(), lambda r: r[: len(keys)]):
            total, done = hashlib.sha256(), None
            for i, (*_, text, digest) in enumerate(pieces):
                done = digest
                if text is not None:
                    total.update((("," if i else "") + text).encode())
            found.append((*key, done or total.hexdigest()))
            if len(found) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], [*keys, "sha256"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], [*keys, "sha256"])

    longs = ", ".join(f"{k} long" for k in keys)
    laid = rows.select(*[F.col(k).cast("long").alias(k) for k in keys], id_col).repartitionByRange(*keys, id_col).sortWithinPartitions(*keys, id_col)
    pieces = laid.mapInArrow(runs, f"{longs}, part int, piece int, text string, sha256 string")
    together = pieces.repartition(*keys).sortWithinPartitions(*keys, "part", "piece")
    return together.mapInArrow(joined, f"{longs}, sha256 string")
