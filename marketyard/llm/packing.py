"""Packs tokenized documents into training sequences of a fixed length.

Best-fit with several capacities: a sequence holds a limited number of tokens, of documents and of attention
cost (the sum of squared document lengths). Each sequence is filled in turn. Among the documents that fit
every residual capacity, the next is the one with the largest weighted dot product of its demand with the
residual capacities, or the one that leaves the smallest weighted residual norm. Documents of
one length are alike, so a choice looks at lengths and not at documents.

Pieces are dealt at random into groups of about ``GROUP_PIECES``, which are packed independently; only the
last sequences of a group can stay short, so the loss does not grow with the corpus.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketyard.llm.bpe import word_table
from marketyard.llm.columns import col
from marketyard.llm.words import find_words, text_slices
from marketyard.session import checkpoint_dir

GROUP_PIECES = 20_000
#: Texts are tokenized in slices of about this many bytes; looking words up takes some twenty times their memory.
READ_BYTES = 1 << 20


def _cutter(definition, length: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tokenize whole texts and cut those longer than a sequence into pieces."""
        table = word_table(definition.value, "ids")
        for batch in batches:
            ids = batch.column("id").to_pylist()
            for low, texts in text_slices(batch.column("text"), READ_BYTES):
                words = find_words(texts)
                size, tokens = table.look_up(words)
                bounds = np.concatenate([[0], np.cumsum(size)])[words.first].tolist()
                tokens = tokens.astype("<u4")
                rows = []
                for doc, a, b in zip(ids[low:], bounds, bounds[1:]):
                    whole = np.append(tokens[a:b], np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(whole), length)):
                        part = whole[start : start + length]
                        rows.append((doc, piece, start, len(part), zlib.crc32(part)))
                columns = zip(*rows)
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return cut


def best_fit(lengths: np.ndarray, capacity: tuple[float, float, float], weights: tuple[float, float, float], rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Place items by token length; returns the bin and the offset of each.

    ``capacity`` and ``weights`` are for tokens, documents and attention cost. ``rule`` is ``norm`` or
    ``dot``. An item that no empty bin could hold gets a bin of its own.
    """
    order = np.argsort(lengths, kind="stable")
    sizes, first, left = np.unique(lengths[order], return_index=True, return_counts=True)
    demand = np.stack([sizes, np.ones(len(sizes)), sizes.astype(float) ** 2]) / np.array(capacity)[:, None]
    weight = np.array(weights)[:, None]
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    placed, bin_, offset, free = 0, 0, 0, np.ones((3, 1))
    while placed < len(lengths):
        fits = (left > 0) & (demand <= free + 1e-12).all(axis=0)
        if not offset and not fits.any():
            fits = left > 0
        if fits.any():
            at = np.flatnonzero(fits)
            score = weight * free * demand[:, at] if rule == "dot" else -weight * (free - demand[:, at]) ** 2
            best = at[len(at) - 1 - int(np.argmax(score.sum(axis=0)[::-1]))]
            left[best] -= 1
            item = order[first[best] + left[best]]
            bins[item], offsets[item] = bin_, offset
            offset += int(sizes[best])
            free = free - demand[:, [best]]
            placed += 1
        if not fits.any() or offset >= capacity[0]:
            bin_, offset, free = bin_ + 1, 0, np.ones((3, 1))
    return bins, offsets


def _packer(capacity: tuple[float, float, float], weights: tuple[float, float, float], rule: str):
    def pack(group: pa.Table) -> pa.Table:
        bins, offsets = best_fit(group["length"].to_numpy(), capacity, weights, rule)
        number = pa.array(bins + (group["group"][0].as_py() << 32), pa.int64())
        return group.drop_columns(["group"]).append_column("sequence_id", number).append_column("offset", pa.array(offsets))

    return pack


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    length: int = 4096,
    end_id: int = 1,
    max_documents: int | None = None,
    max_attention: float | None = None,
    weights: tuple[float, float, float] = (1.0, 1.0, 1.0),
    rule: str = "norm",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack every document, followed by ``end_id``, into sequences of at most ``length`` tokens.

    ``tokenizer`` is the path of a word-end vocabulary of the tokenizers library. Only documents longer than a
    sequence are cut, into pieces of ``length`` tokens; the last may be shorter. By default ``max_documents``
    and ``max_attention`` are what a sequence could hold anyway. A piece that breaks them alone has a
    sequence of its own.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32`` (of the token ids as little-endian 32-bit numbers), ``sequence_id`` and ``offset``
    (its place there). Other input columns are left out. A null text is empty, so its one piece is the
    end token; rows that repeat are packed as often as they occur.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    definition = spark.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    rows = docs.select(col(id_col).cast("long").alias("id"), F.coalesce(col(text_col), F.lit("")).alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = rows.mapInArrow(_cutter(definition, length, end_id), schema).checkpoint()
    groups = max(1, math.ceil(pieces.count() / GROUP_PIECES))
    capacity = (float(length), float(max_documents or length), float(max_attention or length**2))
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))).repartition(groups, "group")
    return dealt.groupBy("group").applyInArrow(_packer(capacity, weights, rule), schema + ", sequence_id long, offset long")
