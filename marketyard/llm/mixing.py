"""Mixes document sources to target weights, repeating small sources up to a limit.

Every source is dealt at random into blocks of about ``BLOCK_WORDS``. Its target is met by passes over all its
blocks, a further part of them, and a few documents of one last block. Output shards get exact
numbers of blocks of each source by a splitting tree: the blocks of a node are halved by a multivariate
hypergeometric draw, as if they were shuffled and cut in the middle. The tree handles counts, not rows,
and each part of it below the upper half is split by a task of its own. Blocks then go to shards in turn, so no
two shards share a block, and each shard shuffles its documents locally.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketyard.llm.columns import col, packed, unpacked
from marketyard.llm.words import WORD_PATTERN
from marketyard.session import checkpoint_dir

BLOCK_WORDS = 200_000
SHARD_WORDS = 4_000_000
#: Random orders tried to fill the last block of a source.
TRIES = 64


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """Share the total size among sources by weight; none gets more than ``max_repeats`` times its size.

    ``sizes`` has one row per source, with ``source`` and ``source_size``. Sources take ``weights`` in turn by code
    point, null last. What a source at its limit leaves is shared among the others by weight. Sources reach
    their limits in the order of limit by weight, so one running sum finds the share of the rest.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    listed = sizes.withColumn("rank", F.row_number().over(by_name) - 1)
    listed = listed.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int")))
    listed = listed.withColumn("most", F.col("source_size") * float(max_repeats))
    everything = Window.partitionBy(F.lit(0))
    before = everything.orderBy(F.col("most") / F.col("weight"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    used, spent = (F.coalesce(F.sum(c).over(before), F.lit(0.0)) for c in ("most", "weight"))
    share = (F.sum("source_size").over(everything) - used) / (F.sum("weight").over(everything) - spent)
    return listed.withColumn("share", share).withColumn("target", F.least("most", F.col("weight") * F.max("share").over(everything))).drop("share", "most")


def fill(sizes: np.ndarray, room: float, seed: int) -> np.ndarray:
    """Choose items whose sizes come close to ``room`` without exceeding it."""
    rng, best, most = np.random.default_rng(seed), np.zeros(0, np.int64), -1
    for attempt in range(TRIES):
        order = rng.permutation(len(sizes)) if attempt else np.argsort(-sizes, kind="stable")
        left, chosen = room, []
        for i in order.tolist():
            if 0 < sizes[i] <= left:
                chosen.append(i)
                left -= sizes[i]
        if room - left > most:
            best, most = np.array(chosen, np.int64), room - left
        if left < 1:
            break
    return best


def _part_chooser(seed: int):
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For blocks that are taken in part, the tickets of the documents to take."""
        for batch in batches:
            taken = []
            for items, room in zip(batch.column("documents").to_pylist(), batch.column("room").to_pylist()):
                items = sorted((x["ticket"], x["size"]) for x in items)
                tickets, group = np.unique([t for t, _ in items], return_inverse=True)
                sizes = np.bincount(group, [s for _, s in items], len(tickets))
                taken.append(tickets[fill(sizes, room, seed)].tolist())
            yield pa.RecordBatch.from_arrays([batch.column("rank"), batch.column("block"), pa.array(taken, pa.list_(pa.int64()))], ["rank", "block", "taken"])

    return choose


def _splitter(parts: int, seed: int):
    def split(node: pa.Table) -> pa.Table:
        """Split a node's blocks into ``parts`` nodes of equal size, by repeated halving."""
        number = node["node"][0].as_py()
        ranks = node["rank"].to_numpy()
        rng = np.random.default_rng([seed, parts, number])
        found: list[np.ndarray] = []

        def halve(counts: np.ndarray, leaves: int) -> None:
            if leaves == 1:
                found.append(counts)
                return
            left = leaves // 2
            drawn = rng.multivariate_hypergeometric(counts, int(counts.sum()) * left // leaves, method="marginals")
            halve(drawn, left)
            halve(counts - drawn, leaves - left)

        halve(node["blocks"].to_numpy(), parts)
        counts = np.concatenate(found)
        children = np.repeat(number * parts + np.arange(parts), len(ranks))
        some = counts > 0
        return pa.table({"node": children[some], "rank": np.tile(ranks, parts)[some], "blocks": counts[some]})

    return split


def plan_mix(
    docs: DataFrame, weights: tuple[float, ...], max_repeats: int = 3, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """Decide how often, and for which output shards, a mix of the same total size takes each document.

    Sizes are words. Sources take ``weights`` in turn by code point, null last, and none is repeated more than
    ``max_repeats`` times. Returns the input rows with ``size``, ``source_size``, ``target`` (words wanted of
    the source), ``taken`` (words taken of the document, repeats counted) and ``shards`` (an output shard for
    each time it is taken); these replace input columns of those names. The taken words of a source fall
    short of its target by less than its smallest document left over. A null text has size 0. Documents without
    words are taken with their block. Equal rows are taken equally often. The same input and seed give the same mix.
    """
    size = F.coalesce(F.regexp_count(col(text_col), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    ticket = F.xxhash64(F.lit(seed), col(id_col), size)
    rows = packed(docs, None, source=col(source_col), size=size, ticket=ticket)
    checkpoint_dir(docs.sparkSession)
    measured = rows.drop("row").checkpoint()
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_repeats)
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("passes", full).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    targets = targets.withColumn("n_blocks", F.greatest(F.lit(1), F.ceil(F.col("source_size") / BLOCK_WORDS)))
    targets = targets.withColumnRenamed("source", "named").checkpoint()

    def dealt(some: DataFrame) -> DataFrame:
        named = some.join(targets, F.col("source").eqNullSafe(F.col("named")))
        return named.withColumn("block", F.pmod(F.xxhash64("ticket"), F.col("n_blocks")))

    blocks = dealt(measured).groupBy("rank", "block", "passes", "rest", "n_blocks").agg(
        F.sum("size").alias("words"), F.collect_list(F.when(F.col("size") > 0, F.struct("ticket", "size"))).alias("documents")
    )
    before = Window.partitionBy("rank").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("room", F.col("rest") - F.coalesce(F.sum("words").over(before), F.lit(0)))
    partly = blocks.where("room > 0 AND words > room").select("rank", "block", "documents", "room")
    partly = partly.mapInArrow(_part_chooser(seed), "rank int, block long, taken array<long>")
    blocks = blocks.drop("documents").join(partly, ["rank", "block"], "left")
    again = (F.col("room") > 0) & ((F.col("words") <= F.col("room")) | (F.size("taken") > 0))
    blocks = blocks.withColumn("copies", F.col("passes") + F.when(again, 1).otherwise(0)).checkpoint()

    n_shards = max(1, math.ceil((targets.agg(F.sum("source_size")).first()[0] or 0) / SHARD_WORDS))
    upper = math.isqrt(n_shards - 1) + 1
    lower = math.ceil(n_shards / upper)
    quotas = blocks.groupBy("rank").agg(F.sum("copies").cast("long").alias("blocks")).where("blocks > 0").withColumn("node", F.lit(0).cast("long"))
    for parts in (upper, lower):
        quotas = quotas.groupBy("node").applyInArrow(_splitter(parts, seed), "node long, rank int, blocks long")
    turn = Window.partitionBy("rank").orderBy("node").rowsBetween(Window.unboundedPreceding, -1)
    quotas = quotas.withColumn("first", F.coalesce(F.sum("blocks").over(turn), F.lit(0)))
    places = quotas.select("rank", F.col("node").alias("shard"), F.expr("explode(sequence(first, first + blocks - 1))").alias("place"))
    in_turn = Window.partitionBy("rank").orderBy("pass", "block")
    copies = blocks.where("copies > 0").select("rank", "block", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("pass"))
    copies = copies.withColumn("place", F.row_number().over(in_turn).cast("long") - 1).join(places, ["rank", "place"])
    shards = copies.groupBy("rank", "block").agg(F.array_sort(F.collect_list(F.struct("pass", "shard"))).alias("listed"))
    decided = blocks.select("rank", "block", "taken").join(shards, ["rank", "block"], "left")

    planned = dealt(rows).join(decided, ["rank", "block"])
    listed = F.coalesce(F.col("listed.shard"), F.array().cast("array<long>"))
    left_out = F.col("taken").isNotNull() & (F.col("size") > 0) & ~F.coalesce(F.array_contains("taken", F.col("ticket")), F.lit(False))
    chosen = F.when(left_out, F.slice(listed, F.lit(1), F.col("passes").cast("int"))).otherwise(listed)
    planned = planned.withColumn("shards", chosen)
    return unpacked(
        planned, docs.columns, size=F.col("size"), source_size=F.col("source_size"), target=F.col("target"), taken=F.col("size") * F.size("shards"), shards=F.col("shards")
    )


def draw_mix(
    docs: DataFrame, weights: tuple[float, ...], max_repeats: int = 3, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """The mixed documents: each input row as often as ``plan_mix`` takes it, shuffled within its output shard."""
    rows = packed(docs, None, id=col(id_col), text=col(text_col), source=col(source_col))
    planned = plan_mix(rows, weights, max_repeats, seed, "id", "text", "source")
    drawn = planned.select("id", "row", F.posexplode("shards").alias("turn", "shard"))
    drawn = drawn.withColumn("order", F.xxhash64(F.lit(seed), "id", "turn")).repartition("shard").sortWithinPartitions("shard", "order")
    return unpacked(drawn, docs.columns)
