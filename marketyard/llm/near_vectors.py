"""Groups embedding vectors whose cosine reaches a threshold, comparing all of them in tiles.

Vectors are dealt into blocks, and every pair of blocks is one task. Within it, vectors are quantised to 8 bits,
and one matrix product gives the largest cosine that each pair could have: the quantised one plus a
bound from the lengths of both rounding errors. Only pairs that could reach the threshold are computed
in double precision. Equal vectors are one class throughout. A task returns counts, and enough
links to connect what it found linked, never all linked pairs of a crowd.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketyard.llm.columns import col, packed, unpacked
from marketyard.llm.components import connected_components
from marketyard.session import checkpoint_dir

BLOCK_VECTORS, STRIP, PAIRS = 4096, 512, 1 << 17
#: More than single precision can lose in the matrix product.
SLACK = 1e-4


def possible_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Upper bounds of the cosines between unit vectors, from their 8-bit forms.

    With x = p + e and y = q + f, the product x.y is p.q + e.y + p.f, so at most p.q + |e| + |p||f|. The two
    bounds ride along as further coordinates of the product.
    """

    def quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        step = np.abs(x).max(axis=1, keepdims=True) / 127
        q = np.rint(x / step).astype(np.int8) * step
        return q, np.linalg.norm(q, axis=1, keepdims=True), np.linalg.norm(x - q, axis=1, keepdims=True)

    p, p_length, p_error = quantised(left)
    q, _, q_error = quantised(right)
    a = np.hstack([p, p_error, p_length]).astype(np.float32)
    b = np.hstack([q, np.ones_like(q_error), q_error]).astype(np.float32)
    return a @ b.T + np.float32(SLACK)


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers (i, j), ordered by i, of the pairs with a cosine of at least ``threshold``."""
    found = [np.zeros((2, 0), np.int64)]
    for low in range(0, len(left), STRIP):
        i, j = np.nonzero(possible_cosines(left[low : low + STRIP], right) >= threshold)
        i += low
        if same:
            i, j = i[j > i], j[j > i]
        for at in range(0, len(i), PAIRS):
            a, b = i[at : at + PAIRS], j[at : at + PAIRS]
            sure = np.einsum("ij,ij->i", left[a], right[b]) >= threshold
            found.append(np.stack([a[sure], b[sure]]))
    i, j = np.concatenate(found, axis=1)
    return i, j


def connecting_links(i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same rows as all pairs (i, j) do: from each i to its first j, and from that to i's others.

    The first ones come as (i, j), the others as (j, j) after them; only as many are (i, j) as there are different i.
    """
    new = np.concatenate([[True], i[1:] != i[:-1]])[: len(i)]
    first = j[new][np.cumsum(new) - 1]
    size = int(j.max(initial=0)) + 1
    head, other = np.divmod(np.unique(first * size + j), size)
    return np.concatenate([i[new], head]), np.concatenate([j[new], other])


def _tile(threshold: float):
    def compare(tile: pa.Table) -> pa.Table:
        ids, copies, block = (tile[c].to_numpy() for c in ("id", "copies", "block"))
        flat = tile["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        vectors = flat.reshape(len(ids), -1)
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        one, two = tile["one"][0].as_py(), tile["two"][0].as_py()
        left, right = np.flatnonzero(block == one), np.flatnonzero(block == two)
        i, j = linked_pairs(vectors[left], vectors[right], threshold, one == two)
        links = np.bincount(left[i], copies[right[j]], len(ids)) + np.bincount(right[j], copies[left[i]], len(ids))
        a, b = connecting_links(i, j)
        direct = len(np.unique(i))
        a, b = ids[np.concatenate([left[a[:direct]], right[a[direct:]]])], ids[right[b]]
        some = np.flatnonzero(links)
        return pa.table({
            "id": np.concatenate([ids[some], a]),
            "other": pa.array(np.concatenate([np.zeros(len(some), np.int64), b]), mask=np.arange(len(some) + len(a)) < len(some)),
            "links": np.concatenate([links[some].astype(np.int64), np.zeros(len(a), np.int64)]),
        })

    return compare


def group_near_vectors(vectors: DataFrame, threshold: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Group vectors linked, directly or through others, by a cosine of ``threshold`` or more.

    Cosines are taken in double precision, between vectors of equal length. Returns the input rows with
    ``n_links`` (other vectors linked directly), ``component_id`` (the smallest id of the group) and ``kept``
    (whether the row has that id); these replace input columns of those names. Vectors that are null, empty or
    zero, or hold null or non-finite components, link with nothing. A row without an id counts as a link of
    others but has no group: it is kept.
    """
    checkpoint_dir(vectors.sparkSession)
    vector = col(vector_col)
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = packed(vectors, None, id=col(id_col).cast("long"), vector=F.when(sound, vector))
    classes = rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).where("id IS NOT NULL").checkpoint()
    blocks = max(1, math.ceil(classes.count() / BLOCK_VECTORS))
    dealt = classes.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    facing = dealt.withColumn("facing", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    facing = facing.select("id", "copies", "vector", "block", F.least("block", "facing").alias("one"), F.greatest("block", "facing").alias("two"), F.size("vector").alias("length"))
    found = facing.groupBy("one", "two", "length").applyInArrow(_tile(threshold), "id long, other long, links long").checkpoint()
    parts = connected_components(found.where("other IS NOT NULL").select(F.col("id").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = classes.join(links, "id", "left").join(parts.withColumnRenamed("node", "id"), "id", "left")
    known = known.select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    grouped = rows.join(known, "vector", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return unpacked(
        grouped, vectors.columns, n_links=F.coalesce("links", F.lit(0)), component_id=component, kept=F.coalesce(component == F.col("id"), F.lit(True))
    )
