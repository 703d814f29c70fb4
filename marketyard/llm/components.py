"""Connected components of a graph that may not fit on one machine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketyard.session import checkpoint_dir

#: Edges that one task connects by itself.
PART_EDGES = 1_000_000


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the edges (a, b) in ascending order, and the smallest node that each can reach."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while (apart := root[a] != root[b]).any():
        one, two = root[a[apart]], root[b[apart]]
        np.minimum.at(root, np.maximum(one, two), np.minimum(one, two))
        while (further := root[root]).tolist() != root.tolist():
            root = further
    return nodes, nodes[root]


def _connect_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges by one from each node to the smallest it reaches within the partition."""
    parts = [(x.column("node").to_numpy(), x.column("to").to_numpy()) for x in batches]
    if parts:
        nodes, roots = smallest_reachable(*(np.concatenate(x) for x in zip(*parts)))
        inner = nodes != roots
        yield pa.RecordBatch.from_arrays([pa.array(nodes[inner]), pa.array(roots[inner])], ["node", "to"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the undirected edges ``(a, b)`` with the smallest node it can reach.

    Each partition of about ``PART_EDGES`` edges is first connected by itself. Then two steps alternate until
    nothing changes: each node hands its larger neighbours to the smallest node it knows, then hands its smaller
    neighbours and itself to the smallest of them. Edges never grow in number, and the rounds grow with the
    logarithm of the longest chain. Minima are plain aggregates, so a node with very many neighbours is
    combined before it is shuffled. Every round is checkpointed.

    Returns ``(node, component)`` for nodes that have an edge to another node.
    """
    checkpoint_dir(edges.sparkSession)
    links = edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).checkpoint()
    parts = max(1, math.ceil(links.count() / PART_EDGES))
    links = links.repartition(parts).mapInArrow(_connect_part, "node long, to long").checkpoint()
    state = None
    while state != (state := links.agg(F.count("*"), F.sum(F.xxhash64("node", "to") % 1_000_003), F.sum(F.col("to") % 1_000_003)).first()):
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        smallest = both.groupBy("node").agg(F.min("to").alias("least")).withColumn("least", F.least("node", "least"))
        larger = both.where("to > node").join(smallest, "node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        smallest = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(smallest, "node").where("to != least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        links = smaller.unionByName(smallest.withColumnRenamed("least", "to")).distinct().checkpoint()
    roots = links.select(F.col("to").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.withColumnRenamed("to", "component").unionByName(roots)
