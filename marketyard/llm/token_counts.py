"""Exact token counts at every prefix of every text.

With them, "how many tokens are the first n characters" and "where to cut for a budget" are lookups, and
no text is encoded again.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketyard.llm.bpe import word_table
from marketyard.llm.columns import col, packed, unpacked
from marketyard.llm.words import find_words, ranges, text_slices


def prefix_counts(steps: bytes) -> np.ndarray:
    """Tokens of a text's first 0, 1, 2, ... code points, from its ``prefix_steps``."""
    return np.concatenate([[0], np.cumsum(np.frombuffer(steps, "<i2"), dtype=np.int64)])


def longest_prefix(steps: bytes, budget: int) -> int:
    """Code points of the longest prefix with at most ``budget`` tokens."""
    return int(np.flatnonzero(prefix_counts(steps) <= budget)[-1])


def _counter(definition):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(definition.value, "prefix_counts")
        for batch in batches:
            for low, texts in text_slices(batch.column("text")):
                words = find_words(texts)
                size, counts = table.look_up(words)
                last = np.cumsum(size)
                total = np.zeros(len(words.start) + 1, np.int64)
                np.cumsum(counts[last - 1], out=total[1:])
                # A character is a byte that does not continue another; count it where its word has it.
                begins = (words.data & 0xC0) != 0x80
                place = np.cumsum(begins) - 1
                steps = np.zeros(int(begins.sum()), np.int64)
                at = ranges(place[words.start], size)
                steps[at] = np.diff(counts, prepend=0)
                steps[place[words.start]] = counts[last - size]
                lengths = np.array([len(x) for x in texts.to_pylist()], np.int64)
                bounds = np.concatenate([[0], np.cumsum(lengths)])
                data = steps.astype("<i2").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("row").slice(low, len(texts)),
                        pa.array(np.diff(total[words.first]), pa.int64()),
                        pa.array([data[2 * a : 2 * b] for a, b in zip(bounds, bounds[1:])], pa.binary()),
                    ],
                    ["row", "n_tokens", "prefix_steps"],
                )

    return count


def count_tokens(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """Count the tokens of every prefix of every text, without special tokens around it.

    ``tokenizer`` is the path of a JSON file of the tokenizers library, a byte-pair vocabulary with word ends.
    Returns the input rows with ``n_tokens``, those of the whole text, and ``prefix_steps``: by how much
    each code point changes the count, as 16-bit numbers, which ``prefix_counts`` and ``longest_prefix`` read.
    They replace input columns of those names. A null text counts as empty.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    rows = packed(docs, None, text=F.coalesce(col(text_col), F.lit("")))
    schema = rows.select("row", F.lit(0).cast("long").alias("n_tokens"), F.lit(b"").alias("prefix_steps")).schema
    counted = rows.mapInArrow(_counter(definition), schema)
    return unpacked(counted, docs.columns, n_tokens=F.col("n_tokens"), prefix_steps=F.col("prefix_steps"))
