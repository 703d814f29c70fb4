"""Running sums along a linked list whose items lie in no order and on many machines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketyard.session import written

#: Items of the list that one task follows by itself; items whose numbers agree but for these bits are neighbours mostly.
PART_BITS = 20
#: Stretches of the list that one task puts in order at the end.
LAST_ITEMS = 1_000_000


def follow(items: np.ndarray, onward: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Follow the links among ``items`` back to where each stretch begins.

    Returns for each item the index of its stretch's first item, the sums of the weights between the two (its own
    excluded), and whether the stretch ends there.
    """
    order = np.argsort(items)
    to = order[np.minimum(np.searchsorted(items[order], onward), len(items) - 1)]
    inside = items[to] == onward
    before, sums = np.arange(len(items)), np.zeros_like(weights)
    before[to[inside]] = np.flatnonzero(inside)
    sums[to[inside]] = weights[inside]
    while (further := before[before]).tolist() != before.tolist():
        sums += sums[before]
        before = further
    return before, sums, ~inside


def _followed(names: list[str]):
    def run(part: pa.Table) -> pa.Table:
        items = part["item"].to_numpy()
        weights = np.column_stack([part[n].to_numpy() for n in names])
        first, sums, last = follow(items, part["next"].fill_null(-1).to_numpy(), weights)
        whole = sums + weights
        columns = [items, items[first], *sums.T, last, *whole.T]
        named = ["item", "head", *names, "last", *(f"{n}_all" for n in names)]
        return pa.table([pa.array(c) for c in columns] + [part["next"]], [*named, "next"])

    return run


def rank_list(links: DataFrame, names: list[str]) -> DataFrame:
    """For every item of one linked list, the sums of the columns ``names`` over all items before it.

    ``links`` has long columns ``item`` (not negative), ``next`` (null at the end of the list), and ``names``. First,
    tasks follow the links within blocks of item numbers, which leaves one item per stretch. While these are too many for one task,
    about a quarter of them at a time is merged into the item before: a coin decides which items stay, and the others
    are merged if the one before stays. Merged items get their sums back in reverse order. All work together grows in
    proportion to the list.
    """
    sums = ", ".join(f"{n} long" for n in names)
    schema = f"item long, head long, {sums}, last boolean, {', '.join(f'{n}_all long' for n in names)}, next long"

    def followed(items: DataFrame, part: Column) -> DataFrame:
        return items.groupBy(part.alias("part")).applyInArrow(_followed(names), schema)

    def plus(a: str, b: str) -> list[Column]:
        return [(F.col(f"{a}.{n}") + F.col(f"{b}.{n}")).alias(n) for n in names]

    inner = written(followed(links, F.shiftright("item", PART_BITS)), "list-blocks")
    runs = inner.where("last").select(F.col("head").alias("item"), "next", *[F.col(f"{n}_all").alias(n) for n in names])
    merged = []
    while runs.count() > LAST_ITEMS:
        stays = F.xxhash64(F.lit(len(merged)), "item") % 2 == 0
        pairs = runs.where(stays).alias("a").join(runs.where(~stays).alias("b"), F.col("a.next") == F.col("b.item"), "full")
        pairs = written(pairs.select(F.struct("a.*").alias("a"), F.struct("b.*").alias("b")), "list-pairs")
        both = F.col("a.item").isNotNull() & F.col("b.item").isNotNull()
        merged.append(pairs.where(both).select("b.item", F.col("a.item").alias("into"), *[F.col(f"a.{n}").alias(n) for n in names]))
        single = pairs.where(~both).select(*[F.coalesce(f"a.{c}", f"b.{c}").alias(c) for c in ("item", "next", *names)])
        runs = single.unionByName(pairs.where(both).select("a.item", "b.next", *plus("a", "b")))
    ranks = followed(runs, F.lit(0)).select("item", *names)
    for step in reversed(merged):
        ranks = written(ranks, "list-ranks")
        ranks = ranks.unionByName(step.alias("a").join(ranks.alias("b"), F.col("a.into") == F.col("b.item")).select("a.item", *plus("a", "b")))
    return inner.alias("a").join(ranks.alias("b"), F.col("a.head") == F.col("b.item")).select("a.item", *plus("a", "b"))
