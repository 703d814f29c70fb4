"""Finds what conversations share: a tree whose nodes are the beginnings that occur in them.

Two conversations that open with the same turns pass the same nodes, so a model needs to read those turns only once.
The tree is measured by a tour that enters and leaves every node once. Each node knows what follows its entry and its
exit; ranking that linked list gives the number of leaves, and the savings, seen before each step. Their difference
between a node's exit and entry is the total of its subtree, however deep or wide the tree is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketyard.llm.columns import col
from marketyard.llm.list_ranking import rank_list
from marketyard.session import written

#: Turn numbers, and nodes, are handled in blocks of this many, so that no group of rows is too large for a task.
BLOCK_BITS = 12


@dataclass
class Trie:
    """``nodes`` of the tree, and the node where each conversation ``ends``."""

    nodes: DataFrame
    ends: DataFrame


def _running(rows: DataFrame, names: list[str], values: list[Column], start, merge, add) -> DataFrame:
    """Add running totals of each conversation's turns, first within blocks of turns, then over the blocks."""
    inner = Window.partitionBy("conv", "block").orderBy("turn", "a", "b").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv", "block").agg(*[start(v).alias(n) for n, v in zip(names, values)])
    carried = blocks.select("conv", "block", *[merge(n).over(earlier).alias(f"{n}_0") for n in names]).where(F.col(f"{names[0]}_0").isNotNull())
    local = rows.withColumns({n: start(v).over(inner) for n, v in zip(names, values)}).join(carried, ["conv", "block"], "left")
    return local.withColumns({n: add(F.col(n), F.coalesce(f"{n}_0", F.lit(0))) for n in names}).drop(*[f"{n}_0" for n in names])


def _beginnings(turns: DataFrame) -> DataFrame:
    """One row per turn, with its depth and a 128-bit digest (x, y) of the conversation up to it, and up to the turn before."""
    placed = _running(turns, ["depth"], [F.lit(1)], F.count, F.sum, lambda a, b: a + b)
    placed = placed.withColumns({"u": F.xxhash64("depth", "a"), "v": F.xxhash64("depth", "b")})
    read = _running(placed, ["x", "y"], [F.col("u"), F.col("v")], F.bit_xor, F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    return read.select("conv", "depth", "x", "y", F.col("x").bitwiseXOR(F.col("u")).alias("up_x"), F.col("y").bitwiseXOR(F.col("v")).alias("up_y"), "size")


def _siblings(children: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For each child the next one of its parent, and for each parent its first child and their number."""
    children = children.withColumn("block", F.shiftright("id", BLOCK_BITS))
    heads = children.groupBy("parent", "block").agg(F.min("id").alias("head"), F.count("*").alias("n"))
    following = heads.select("parent", "block", F.lead("head").over(Window.partitionBy("parent").orderBy("block")).alias("next_head"))
    near = F.lead("id").over(Window.partitionBy("parent", "block").orderBy("id"))
    linked = children.withColumn("near", near).join(following, ["parent", "block"])
    firsts = heads.groupBy(F.col("parent").alias("id")).agg(F.min("head").alias("first"), F.sum("n").alias("n_children"))
    return linked.select("id", "parent", "parent_conv_id", F.coalesce("near", "next_head").alias("sibling")), firsts


def build_trie(
    turns: DataFrame, conversations: DataFrame | None = None,
    conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> Trie:
    """Build the tree of all beginnings of the conversations in ``turns``, one row per turn.

    ``conversations`` may list further ids, of conversations without turns. Ids are whole numbers; rows without one
    are ignored. Turns are ordered by number, nulls first, and equal numbers by a hash of role and text; a null role or text
    counts as empty. Repeated rows are further turns. Without conversations there are no nodes.

    ``nodes`` has one row per distinct beginning: ``conv_id``, the smallest conversation with it, and ``depth``, its turns,
    which together identify it; ``parent_conv_id``; ``n_convs``, conversations that begin so; ``n_children``;
    ``n_leaves``, the childless nodes of its subtree, itself included; ``saved``, the bytes of text that need not be read again
    thanks to shared turns in its subtree; and ``enter`` and ``leave``, its places on the tour: a subtree's nodes
    are entered between the two. ``ends`` has ``conv_id``, ``depth``, and ``node_conv_id`` for every conversation.
    """
    role, text = (F.coalesce(col(c), F.lit("")) for c in (role_col, text_col))
    turn = col(turn_col).cast("long")
    small = turns.where(col(conv_col).isNotNull()).select(
        col(conv_col).cast("long").alias("conv"), turn.alias("turn"), F.coalesce(F.shiftright(turn, BLOCK_BITS), F.lit(-(2**63))).alias("block"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"), F.octet_length(text).cast("long").alias("size"),
    )
    read = written(_beginnings(written(small, "trie-turns")), "trie-beginnings")
    members = read.select("conv")
    if conversations is not None:
        members = members.unionByName(conversations.select(col(conv_col).cast("long").alias("conv")).where("conv IS NOT NULL"))
    members = members.distinct()

    key = ["depth", "x", "y"]
    shared = read.groupBy(*key).agg(F.min("up_x").alias("up_x"), F.min("up_y").alias("up_y"), F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"), F.max("size").alias("size"))
    none = [F.lit(0).cast("long").alias(c) for c in (*key, "up_x", "up_y", "size")]
    root = members.agg(F.min("conv").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select("*", *none)
    nodes = shared.unionByName(root).repartitionByRange("conv_id", "depth").sortWithinPartitions("conv_id", "depth")
    nodes = written(nodes.withColumn("id", F.monotonically_increasing_id()), "trie-nodes")

    # Very many conversations may hang from the root, so its children are not sent to one task to look it up.
    top = nodes.where("depth = 0").select("id", "conv_id").first() or (None, None)
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("up_x"), F.col("y").alias("up_y"), F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    deeper = nodes.where("depth > 1").select("id", "depth", "up_x", "up_y").join(above.where("depth > 1"), ["depth", "up_x", "up_y"])
    first = nodes.where("depth = 1").select("id", F.lit(top[0]).cast("long").alias("parent"), F.lit(top[1]).cast("long").alias("parent_conv_id"))
    children = deeper.select("id", "parent", "parent_conv_id").unionByName(first)
    linked, firsts = _siblings(children)
    tree = nodes.drop("x", "y", "up_x", "up_y").join(linked, "id", "left").join(firsts, "id", "left")
    tree = tree.withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    tree = written(tree.withColumn("own", (F.col("n_convs") - 1) * F.col("size")), "trie-links")

    enter, leave = F.col("id") * 2, F.col("id") * 2 + 1
    steps = F.array(
        F.struct(enter.alias("item"), F.coalesce(F.col("first") * 2, leave).alias("next"), (F.col("n_children") == 0).cast("long").alias("n_leaves"), F.col("own").alias("saved")),
        F.struct(leave.alias("item"), F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1).alias("next"), F.lit(0).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved")),
    )
    tour = tree.select(F.inline(steps)).withColumn("place", F.lit(1).cast("long"))
    ranked = rank_list(tour, ["place", "n_leaves", "saved"])
    sign = F.when(F.col("item") % 2 == 1, 1).otherwise(-1)
    totals = ranked.groupBy(F.shiftright("item", 1).alias("id")).agg(
        F.sum(sign * F.col("n_leaves")).alias("n_leaves"), F.sum(sign * F.col("saved")).alias("saved"), F.min("place").alias("enter"), F.max("place").alias("leave")
    )
    measured = tree.join(totals, "id").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "enter", "leave")

    last = read.groupBy("conv").agg(F.max(F.struct(*key)).alias("end"))
    start = F.struct(*[F.lit(0).cast("long").alias(c) for c in key])
    last = members.join(last, "conv", "left").select("conv", F.coalesce("end", start).alias("end")).select("conv", "end.*")
    ends = last.join(nodes.select(*key, "conv_id"), key).select(F.col("conv").alias("conv_id"), "depth", F.col("conv_id").alias("node_conv_id"))
    return Trie(measured, ends)
