"""Groups documents whose sets of word shingles are alike, with an LSH forest.

Every document gets a MinHash signature. The forest is a number of orders of the documents, each sorted
by another part of the signature, so that similar documents stand close together in most orders. The
candidates of a document are its neighbours in each order that share a prefix of at least
``MIN_DEPTH`` values. Sorting is by range partitions, which split a crowd over tasks.

Documents with equal shingle sets are one class throughout. Candidates are confirmed on whole shingle sets:
first each class with its most frequent neighbour and with the next ones in two of the orders, which is enough
to connect a group of near copies, then all candidates that this leaves in different components. So a
group of thousands of near copies costs a few comparisons for each member.

In a crowd, documents that share a prefix can stand too far apart to be neighbours: the copies of one text may be
linked to nothing but that text. So where more documents share a prefix than neighbours reach, and they are
still in different components, all of them are compared, in tiles that are dealt over the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketyard.llm.columns import col, packed, unpacked
from marketyard.llm.components import connected_components, smallest_reachable
from marketyard.llm.words import bounded_runs, find_words, mix, shingles, text_slices, window_starts
from marketyard.session import checkpoint_dir, written

ORDERS, STEP, DEPTH, MIN_DEPTH = 32, 4, 8, 3
#: Neighbours compared on each side in each order.
REACH = 2
#: Orders whose direct neighbours are confirmed first.
LEADING = 2
#: Most texts, and about the most shingles, on each side of a tile of a crowd.
TILE_TEXTS, TILE_SHINGLES = 1024, 1 << 20
#: Shingles that a tile compares at a time, and the shares (a power of two) in which they are put in order, to save memory.
TILE_COLUMNS, TILE_SHARES = 2048, 8
#: Shingles take some forty times the memory of their text while they are made, so texts are read in small slices.
READ_BYTES = 1 << 20
#: Most ids that are sent to every task, to pick their texts.
SENT_IDS = 2_000_000
_SEEDS = mix(np.arange(1, 2 * ORDERS * STEP + 1, dtype=np.uint64)).reshape(2, -1)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and where each text's begin (and the end).

    Words are taken with A-Z in lower case. A text with fewer words than ``size`` has its whole sequence as
    one shingle; one without words has none.
    """
    words = find_words(texts, lower=True)
    hashes, docs, counts = words.hashes(), words.documents(), words.counts
    at = window_starts(words, size)
    found, of = [shingles(hashes, size)[at]], [docs[at]]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            found.append(shingles(hashes, n, seed=n)[words.first[short]])
            of.append(short)
    found, of = np.concatenate(found), np.concatenate(of)
    order = np.argsort(found)
    kind = np.uint16 if len(counts) <= 1 << 16 else np.int64
    order = order[np.argsort(of[order].astype(kind), kind="stable")]
    found, of = found[order], of[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (of[1:] != of[:-1])
    return found[new], np.concatenate([[0], np.cumsum(np.bincount(of[new], minlength=len(counts)))])


def _signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    out = np.empty((len(starts), _SEEDS.shape[1]), ">u2")
    for k, (salt, factor) in enumerate(_SEEDS.T):
        out[:, k] = mix(np.minimum.reduceat((hashes ^ salt) * (factor | np.uint64(1)), starts)) >> np.uint64(48)
    return out


def _describer(size: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, texts in text_slices(batch.column("text"), READ_BYTES):
                hashes, first = shingle_sets(texts, size)
                counts = np.diff(first)
                full = np.flatnonzero(counts)
                digests, signatures = [None] * len(texts), [None] * len(texts)
                if len(full):
                    sums = np.stack([np.add.reduceat(mix(hashes ^ np.uint64(k)), first[full]) for k in (11, 12)], axis=1)
                    made = _signatures(hashes, first[full])
                    for i, d, s in zip(full.tolist(), sums, made):
                        digests[i], signatures[i] = d.tobytes(), s.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(low, len(texts)), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())],
                    ["id", "size", "digest", "signature"],
                )

    return describe


def _neighbour_finder(percent: int):
    def pairs(block: dict[str, np.ndarray], fresh: int) -> pa.RecordBatch:
        """Candidates among sorted rows; at least one of a pair is at ``fresh`` or after."""
        a, b, leads = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, bool)]
        for far in range(1, REACH + 1):
            left = np.arange(max(0, fresh - far), len(block["id"]) - far)
            right = left + far
            size = np.sort(np.stack([block["size"][left], block["size"][right]]), axis=0)
            good = (block["order"][left] == block["order"][right]) & (100 * size[0] >= percent * size[1])
            good &= (block["label"][left, :MIN_DEPTH] == block["label"][right, :MIN_DEPTH]).all(axis=1)
            a.append(block["id"][left[good]])
            b.append(block["id"][right[good]])
            leads.append((block["order"][left[good]] < LEADING) & (far == 1))
        a, b, leads = np.concatenate(a), np.concatenate(b), np.concatenate(leads)
        none = [pa.nulls(len(a), f.type) for f in list(_FOUND)[3:]]
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(leads), *none], schema=_FOUND)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs as (a, b); also the outermost rows of the partition, which may have neighbours in the next ones."""
        last, begun = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            block = {k: batch.column(k).to_numpy(zero_copy_only=False) for k in ("order", "id", "size")}
            block["label"] = np.frombuffer(b"".join(batch.column("label").to_pylist()), ">u2").reshape(-1, DEPTH)
            outer = _rows(block, 0, max(0, REACH - begun))
            begun += batch.num_rows
            fresh = 0
            if last is not None:
                fresh = len(last["id"])
                block = {k: np.concatenate([last[k], block[k]]) for k in block}
            yield pairs(block, fresh)
            yield outer
            last = {k: v[-REACH:] for k, v in block.items()}
        if last is not None:
            yield _rows(last, 0, REACH)

    return find


_FOUND = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("leads", pa.bool_()), ("order", pa.int32()), ("label", pa.binary()), ("id", pa.int64()), ("size", pa.int64())])


def _rows(block: dict[str, np.ndarray], low: int, high: int) -> pa.RecordBatch:
    part = {k: v[low:high] for k, v in block.items()}
    n = len(part["id"])
    labels = pa.array([x.tobytes() for x in part["label"]], pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.bool_()), pa.array(part["order"], pa.int32()), labels, pa.array(part["id"], pa.int64()), pa.array(part["size"], pa.int64())],
        schema=_FOUND,
    )


def _confirmer(size: int, percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep the pairs whose shingle sets are alike enough."""
        for batch in batches:
            a, b = batch.column("text_a"), batch.column("text_b")
            lengths = [pc.binary_length(y).to_numpy() for y in (a, b)]
            for low, high in bounded_runs(np.concatenate([[0], np.cumsum(sum(lengths))]), READ_BYTES):
                sets = [shingle_sets(x.slice(low, high - low), size) for x in (a, b)]
                rows = np.concatenate([np.repeat(np.arange(high - low), np.diff(first)) for _, first in sets])
                hashes = np.concatenate([h for h, _ in sets])
                order = np.lexsort((hashes, rows))
                rows, hashes = rows[order], hashes[order]
                both = np.bincount(rows[1:][(hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])], minlength=high - low)
                either = sum(np.diff(first) for _, first in sets) - both
                yield batch.slice(low, high - low).select(["a", "b"]).filter(pa.array((100 * both >= percent * either) & (both > 0)))
            pa.default_memory_pool().release_unused()

    return confirm


def _texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts with these ids. Up to ``SENT_IDS`` ids are sent to every task, so that other texts are never shuffled."""
    ids = written(ids.distinct(), "text-ids")
    return texts.join(F.broadcast(ids) if ids.count() <= SENT_IDS else ids, "id", "left_semi")


def _crowd_tiles(members: DataFrame) -> DataFrame:
    """Deal out documents that share a prefix with more others than neighbours reach, to be compared in tiles.

    ``members`` has ``id``, ``size``, ``signature`` and ``component``. In each crowd, the largest component has tiles
    of its own, which are not compared with each other.
    """
    prefix = f"xxhash64(n, substring(signature, n * {2 * STEP} + 1, {2 * MIN_DEPTH}))"
    placed = members.select("id", "size", "component", F.explode(F.expr(f"transform(sequence(0, {ORDERS - 1}), n -> {prefix})")).alias("crowd"))
    crowds = placed.groupBy("crowd", "component").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    crowds = crowds.groupBy("crowd").agg(F.sum("n").alias("n"), F.sum("size").alias("all"), F.max(F.struct("n", "size", "component")).alias("main"))
    crowds = crowds.where((F.col("n") > REACH + 1) & (F.col("main.n") < F.col("n")))

    def tiles(n, size):
        return F.ceil(F.greatest(n / TILE_TEXTS, size / TILE_SHINGLES)).cast("int")

    crowds = crowds.select(
        "crowd", F.col("main.component").alias("main"), tiles(F.col("main.n"), F.col("main.size")).alias("inner"),
        tiles(F.col("n") - F.col("main.n"), F.col("all") - F.col("main.size")).alias("outer"),
    )
    dealt = placed.join(crowds, "crowd").withColumn("in_main", F.col("component") == F.col("main"))
    dealt = dealt.withColumn("tile", F.expr("int(if(in_main, pmod(xxhash64(id), inner), inner + pmod(xxhash64(id), outer)))"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(if(in_main, inner, 0), inner + outer - 1)")))
    return dealt.select("crowd", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", "id", "component")


def _shared_shingles(sets: list[tuple[np.ndarray, np.ndarray]], starts: np.ndarray, share: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts of one share of a tile's shingles, and the shingles as ascending small numbers; those that only one text has are left out."""
    found, of = [], []
    for (hashes, first), start in zip(sets, starts):
        at = np.flatnonzero(hashes >> np.uint64(32) & np.uint64(TILE_SHARES - 1) == share)
        found.append(hashes[at])
        of.append((start + np.searchsorted(first, at, "right") - 1).astype(np.int32))
    hashes, of = np.concatenate(found), np.concatenate(of)
    order = np.argsort(hashes)
    of, hashes = of[order], hashes[order]
    edge = np.ones(len(hashes) + 1, bool)
    edge[1:-1] = hashes[1:] != hashes[:-1]
    shared = ~(edge[1:] & edge[:-1])
    return of[shared], np.cumsum(edge[:-1][shared], dtype=np.int32) - 1


def _tile_comparer(size: int, percent: int):
    def compare(tile: pa.Table) -> pa.Table:
        """Links between the components of a tile."""
        sets = [shingle_sets(texts, size) for _, texts in text_slices(tile["text"], READ_BYTES)]
        counts = np.concatenate([np.diff(first) for _, first in sets])
        starts = np.cumsum([0, *[len(first) - 1 for _, first in sets]])
        component, place = tile["component"].to_numpy(), tile["tile"].to_numpy()
        left, right = np.flatnonzero(place == tile["low"][0].as_py()), np.flatnonzero(place == tile["high"][0].as_py())
        both = np.zeros((len(left), len(right)), np.float32)
        for share in range(TILE_SHARES):
            of, code = _shared_shingles(sets, starts, share)
            for low in range(0, int(code[-1]) + 1 if len(code) else 0, TILE_COLUMNS):
                some = slice(*np.searchsorted(code, [low, low + TILE_COLUMNS]))
                holds = np.zeros((len(counts), min(TILE_COLUMNS, int(code[-1]) + 1 - low)), np.float32)
                holds[of[some], code[some] - low] = 1
                both += holds[left] @ holds[right].T
        either = counts[left][:, None] + counts[right] - both
        a, b = np.nonzero((100 * both >= percent * either) & (both > 0) & (component[left][:, None] != component[right]))
        nodes, roots = smallest_reachable(component[left[a]], component[right[b]])
        return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})

    return compare


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents linked, directly or through others, by a Jaccard similarity of ``percent`` or more.

    Returns the input rows with ``n_shingles`` (distinct shingles of the text), ``component_id`` (the
    smallest id of the group) and ``kept`` (whether the row has that id); these replace input columns of the same
    names. Texts without words, null ones included, have no shingles and a group of their own. Rows that
    repeat an id count as one document, with the most shingles of its texts and the smallest of their
    groups. A row without an id is in no group: it is kept, and its other two columns are null.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = docs.select(col(id_col).cast("long").alias("id"), F.coalesce(col(text_col), F.lit("")).alias("text")).where("id IS NOT NULL")
    described = texts.mapInArrow(_describer(shingle_words), "id long, size long, digest binary, signature binary").checkpoint()
    classes = described.where("digest IS NOT NULL").groupBy("digest").agg(F.min("id").alias("id"), F.first("size").alias("size"), F.first("signature").alias("signature"))
    twice = F.concat("signature", "signature")
    orders = classes.select("id", "size", twice.alias("twice"), F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("order"))
    orders = orders.select("order", F.expr(f"substring(twice, order * {2 * STEP} + 1, {2 * DEPTH})").alias("label"), "id", "size")
    schema = "a long, b long, leads boolean, order int, label binary, id long, size long"
    find = _neighbour_finder(percent)
    found = orders.repartitionByRange("order", "label", "id").sortWithinPartitions("order", "label", "id").mapInArrow(find, schema)
    found = found.groupBy("a", "b", "order", "label", "id", "size").agg(F.count("*").alias("orders"), F.max("leads").alias("leads")).checkpoint()
    outer = found.where("a IS NULL").select("order", "label", "id", "size").coalesce(1).sortWithinPartitions("order", "label", "id")
    across = outer.mapInArrow(find, schema).select("a", "b", F.lit(1).cast("long").alias("orders"), "leads")
    pairs = found.select("a", "b", "orders", "leads").unionByName(across).where("a != b")

    def confirmed(some: DataFrame) -> DataFrame:
        some = written(some.select("a", "b"), "candidates")
        chosen = _texts_of(texts, some.select(F.explode(F.array("a", "b")).alias("id")))
        joined = some.join(chosen.withColumnsRenamed({"id": "a", "text": "text_a"}), "a")
        joined = joined.join(chosen.withColumnsRenamed({"id": "b", "text": "text_b"}), "b").select("a", "b", "text_a", "text_b")
        return joined.mapInArrow(_confirmer(shingle_words, percent), "a long, b long").distinct().checkpoint()

    both_ways = pairs.select("a", "b", "orders", F.explode(F.array("a", "b")).alias("id"))
    closest = both_ways.groupBy("id").agg(F.max(F.struct("orders", "a", "b")).alias("best")).select("best.a", "best.b")
    closest = closest.unionByName(pairs.where("leads").select("a", "b")).distinct().checkpoint()
    links = confirmed(closest)
    parts = connected_components(links)
    apart = pairs
    for end in ("a", "b"):
        apart = apart.join(parts.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}")), end, "left")
    apart = apart.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b"))
    parts = connected_components(links.unionByName(confirmed(apart.select("a", "b").distinct().join(closest, ["a", "b"], "left_anti"))))

    members = classes.join(parts.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    tiles = written(_crowd_tiles(members), "crowd-tiles")
    tiles = tiles.join(_texts_of(texts, tiles.select("id")), "id")
    further = tiles.groupBy("crowd", "low", "high").applyInArrow(_tile_comparer(shingle_words, percent), "a long, b long").distinct().checkpoint()
    if not further.isEmpty():
        parts = connected_components(parts.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(further))

    named = classes.select("digest", F.col("id").alias("node")).join(parts, "node", "left")
    named = named.select("digest", F.coalesce("component", "node").alias("component"))
    groups = described.select("id", "size", "digest").join(named, "digest", "left")
    groups = groups.groupBy("id").agg(F.max("size").alias("size"), F.least("id", F.min("component")).alias("component"))
    rows = packed(docs, None, id=col(id_col).cast("long")).join(groups, "id", "left")
    kept = F.coalesce(F.col("component") == F.col("id"), F.lit(True))
    return unpacked(rows, docs.columns, n_shingles=F.col("size"), component_id=F.col("component"), kept=kept)
