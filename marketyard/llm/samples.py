"""Draws training samples in which equal texts count once and rare labels are not lost."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketyard.session import written


def even_shares(counts: list[int], most: int) -> list[int]:
    """How many to take of each kind: all of small ones, equal numbers of the others, ``most`` in total."""
    taken, left = [0] * len(counts), most
    for done, i in enumerate(sorted(range(len(counts)), key=counts.__getitem__)):
        taken[i] = min(counts[i], left // (len(counts) - done))
        left -= taken[i]
    return taken


def draw_by_label(rows: DataFrame, most: int, label: Column, seed: int = 0, labels: DataFrame | None = None) -> tuple[list[str], list, dict]:
    """Draw at most ``most`` distinct texts at random, as evenly over the labels as their numbers allow.

    ``rows`` has ``text`` and ``label``; the aggregate ``label`` decides between the labels of equal texts. Instead, ``labels``
    may have the ``label`` of each ``id``, and ``rows`` the ``text``; they meet by hashes of the texts, which are never shuffled whole. Returns the
    texts, their labels, and how many distinct texts each label has. Of more labels than ``most``, the rarest get none.
    """
    key = F.xxhash64(F.lit(seed), "text").alias("key")
    marked = rows.select(key, "label") if labels is None else rows.select("id", key).join(labels, "id").select("key", "label")
    keyed = written(marked.groupBy("key").agg(label.alias("label")), "labelled-texts")
    counts = {r["label"]: r["n"] for r in keyed.groupBy("label").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "label").limit(most).collect()}
    if not counts:
        return [], [], {}
    shares = dict(zip(counts, even_shares(list(counts.values()), most)))
    # Keys are spread evenly, so those below a bound are about as many as wanted; the bound leaves room for chance.
    bounds = [(x, min(2**63 - 1, int(2**64 * min(1.0, (n + 6 * math.sqrt(n) + 10) / counts[x])) - 2**63)) for x, n in shares.items()]
    spark, kind = rows.sparkSession, keyed.schema["label"].dataType.simpleString()
    low = keyed.join(F.broadcast(spark.createDataFrame(bounds, f"label {kind}, bound long")), "label").where("key <= bound")
    chosen = {}
    for r in sorted(low.select("key", "label").collect()):
        if shares[r["label"]]:
            shares[r["label"]] -= 1
            chosen[r["key"]] = r["label"]
    keys = F.broadcast(spark.createDataFrame([(k,) for k in chosen], "key long"))
    found = rows.select(key, "text").join(keys, "key").dropDuplicates(["key"]).toArrow().sort_by("key")
    return found["text"].to_pylist(), [chosen[k] for k in found["key"].to_pylist()], counts
