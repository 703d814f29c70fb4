"""Removes passages that an earlier document already holds.

A passage is any run of ``window`` consecutive words. The first document (smallest id) that holds a run
keeps it; every later document loses the words it covers. Three passes find these runs without ever
shuffling one row per run:

1. Documents are dealt into chunks. Each chunk sends a sketch of its runs: which counters of one very wide
   count-min row it touches, as sorted, delta-coded numbers. The row is split into shards, and its width
   grows with the corpus, so about one counter in a hundred is shared by different runs at any size.
   Merging the sketches counts, per counter, the chunks that touch it. That never undercounts a run.
2. Chunks are told which of their counters others touch too. Only runs on those are sent, with a hash
   of their own and the smallest id in the chunk, and are grouped exactly.
3. Chunks are told which of their runs an earlier document elsewhere holds, and cut the covered words.

A run that half of all documents share is sent once by each chunk, so no key grows hot. The text is
shuffled once and read three times.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketyard.llm.columns import col, packed, unpacked
from marketyard.llm.words import Words, find_words, ranges, shingles, text_slices, window_starts

CHUNK_BYTES = 8 << 20
#: Text per shard of the counter row (about four million runs), and the counters of a shard as a power of two.
SHARD_BYTES, SHARD_BITS = 24 << 20, 28
NO_ID = np.iinfo(np.int64).max


def _planes(values: np.ndarray) -> bytes:
    """Numbers as their first bytes, then their second ones and so on: the high ones repeat and compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unplaned(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _pack_sorted(values: np.ndarray) -> bytes:
    return _planes(np.diff(values, prepend=values.dtype.type(0)))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unplaned(data, "<u4"), dtype=np.uint32)


def _counters(hashes: np.ndarray, shards: int) -> np.ndarray:
    """The shard and counter of each run as one number."""
    bits = np.uint64(SHARD_BITS)
    return (hashes % np.uint64(shards) << bits) | (hashes >> np.uint64(64 - SHARD_BITS))


def _runs(texts: pa.Array, window: int) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of some documents, the word positions where runs start, and the hashes of all words."""
    words = find_words(texts)
    return words, window_starts(words, window), words.hashes()


def _by_shard(counters: np.ndarray) -> list[tuple[int, slice]]:
    """Slices of sorted counters by shard."""
    shard = counters >> np.uint64(SHARD_BITS)
    cuts = np.flatnonzero(np.diff(shard)) + 1
    bounds = [0, *cuts.tolist(), len(shard)]
    return [(int(shard[a]), slice(a, b)) for a, b in zip(bounds, bounds[1:]) if b > a]


def _low(counters: np.ndarray) -> np.ndarray:
    return (counters & np.uint64((1 << SHARD_BITS) - 1)).astype("<u4")


def _sketcher(window: int, shards: int):
    def sketch(chunk: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.uint64)]
        for _, texts in text_slices(chunk["text"]):
            _, at, hashes = _runs(texts, window)
            found.append(np.unique(_counters(shingles(hashes, window)[at], shards)))
        touched = np.unique(np.concatenate(found))
        parts = _by_shard(touched)
        return pa.table({
            "shard": pa.array([s for s, _ in parts], pa.int64()),
            "chunk": pa.array([chunk["chunk"][0].as_py()] * len(parts), pa.int64()),
            "counters": pa.array([_pack_sorted(_low(touched[x])) for _, x in parts], pa.binary()),
        })

    return sketch


def _shared_counters(shard: pa.Table) -> pa.Table:
    """Merge the sketches of one shard; tell each chunk which of its counters another chunk touches."""
    sent = [_unpack_sorted(x.as_py()) for x in shard["counters"]]
    merged = np.sort(np.concatenate(sent))
    shared = np.unique(merged[1:][merged[1:] == merged[:-1]])
    back = [x[_isin(x, shared)] for x in sent]
    return pa.table({
        "shard": shard["shard"],
        "chunk": shard["chunk"],
        "counters": pa.array([_pack_sorted(x) for x in back], pa.binary()),
    }).filter(pa.array([len(x) > 0 for x in back], pa.bool_()))


def _isin(values: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Whether each value is among the sorted members."""
    if not len(members):
        return np.zeros(len(values), bool)
    at = np.searchsorted(members, values)
    at[at == len(members)] = 0
    return members[at] == values


def _ids(chunk: pa.Table) -> np.ndarray:
    return chunk["id"].combine_chunks().fill_null(NO_ID).to_numpy(zero_copy_only=False).astype(np.int64)


def _first_holders(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the distinct keys, the group of every row, and the smallest id of every group."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    starts = np.flatnonzero(new)
    group = np.empty(len(keys), np.int64)
    group[order] = np.cumsum(new) - 1
    return order[starts], group, np.minimum.reduceat(ids[order], starts) if len(starts) else ids[:0]


def _candidate_sender(window: int, shards: int):
    def send(chunk: pa.Table, told: pa.Table) -> pa.Table:
        none = pa.table({"shard": pa.array([], pa.int64()), "chunk": pa.array([], pa.int64()), "counters": pa.array([], pa.binary()), "keys": pa.array([], pa.binary()), "ids": pa.array([], pa.binary())})
        if not chunk.num_rows or not told.num_rows:
            return none
        shared = np.sort(np.concatenate([
            _unpack_sorted(c.as_py()).astype(np.uint64) | np.uint64(s.as_py() << SHARD_BITS) for s, c in zip(told["shard"], told["counters"])
        ]))
        ids = _ids(chunk)
        found = []
        for low, texts in text_slices(chunk["text"]):
            words, at, hashes = _runs(texts, window)
            counters = _counters(shingles(hashes, window)[at], shards)
            hit = np.flatnonzero(_isin(counters, shared))
            found.append((counters[hit], shingles(hashes, window, seed=1)[at[hit]], ids[low + words.documents()[at[hit]]]))
        counters, keys, holders = (np.concatenate(x) for x in zip(*found))
        if not len(keys):
            return none
        one, _, first = _first_holders(keys, holders)
        order = np.argsort(counters[one], kind="stable")
        counters, keys, first = counters[one][order], keys[one][order], first[order]
        parts = _by_shard(counters)
        return pa.table({
            "shard": pa.array([s for s, _ in parts], pa.int64()),
            "chunk": pa.array([chunk["chunk"][0].as_py()] * len(parts), pa.int64()),
            "counters": pa.array([_pack_sorted(_low(counters[x])) for _, x in parts], pa.binary()),
            "keys": pa.array([keys[x].tobytes() for _, x in parts], pa.binary()),
            "ids": pa.array([_planes(first[x]) for _, x in parts], pa.binary()),
        })

    return send


def _held_earlier(shard: pa.Table) -> pa.Table:
    """Group the runs of one shard exactly; tell each chunk which of its runs an earlier document elsewhere holds."""
    sizes = [len(x.as_py()) // 8 for x in shard["keys"]]
    counters = np.concatenate([_unpack_sorted(x.as_py()) for x in shard["counters"]])
    keys = np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in shard["keys"]])
    ids = np.concatenate([_unplaned(x.as_py(), "<i8") for x in shard["ids"]])
    order = np.lexsort((keys, counters))
    new = np.ones(len(keys), bool)
    new[1:] = (keys[order][1:] != keys[order][:-1]) | (counters[order][1:] != counters[order][:-1])
    first = np.empty_like(ids)
    first[order] = np.minimum.reduceat(ids[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    earlier = first < ids
    bounds = np.cumsum([0, *sizes])
    back = [keys[a:b][earlier[a:b]] for a, b in zip(bounds, bounds[1:])]
    return pa.table({"chunk": shard["chunk"], "keys": pa.array([x.tobytes() for x in back], pa.binary())}).filter(
        pa.array([len(x) > 0 for x in back], pa.bool_())
    )


def _kept_text(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of every document, joined by one space."""
    at = np.flatnonzero(keep)
    size = words.end[at] - words.start[at] + 1
    after = np.searchsorted(at, words.first[1:])
    before = np.searchsorted(at, words.first[:-1])
    size[after[after > before] - 1] -= 1
    stop = np.cumsum(size)
    data = np.concatenate([words.data, np.zeros(1, np.uint8)])[ranges(words.start[at], size)]
    spaced = np.ones(len(at), bool)
    spaced[after[after > before] - 1] = False
    data[stop[spaced] - 1] = 0x20
    offsets = np.concatenate([[0], stop])[np.concatenate([[0], after])].astype(np.int32)
    return pa.StringArray.from_buffers(len(after), pa.py_buffer(offsets), pa.py_buffer(data))


def _cutter(window: int, one_space: bool):
    def cut(chunk: pa.Table, told: pa.Table) -> pa.Table:
        n = chunk.num_rows
        seen = np.unique(np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x.as_py(), np.uint64) for x in told["keys"])]))
        ids, slices = _ids(chunk), list(text_slices(chunk["text"])) if n else []
        keys, holders = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for low, texts in slices:
            words, at, hashes = _runs(texts, window)
            keys.append(shingles(hashes, window, seed=1)[at])
            holders.append(ids[low + words.documents()[at]])
        sizes = np.cumsum([len(x) for x in keys])
        keys, holders = np.concatenate(keys), np.concatenate(holders)
        one, group, first = _first_holders(keys, holders)
        repeated = (_isin(keys[one], seen)[group] | (first[group] < holders)) if len(keys) else np.zeros(0, bool)
        counts, removed, kept = [], [], []
        for (_, texts), a, b in zip(slices, sizes, sizes[1:]):
            words = find_words(texts)
            at = window_starts(words, window)[repeated[a:b]]
            cover = np.zeros(len(words.start) + 1, np.int64)
            cover[at] += 1
            cover[at + window] -= 1
            gone = np.cumsum(cover)[:-1] > 0
            total = np.concatenate([[0], np.cumsum(gone)])[words.first]
            counts.append(words.counts)
            removed.append(np.diff(total))
            text = _kept_text(words, ~gone)
            kept.append(text if one_space else pc.if_else(pa.array(removed[-1] > 0), text, texts))
        return pa.table({
            "row": chunk["row"],
            "n_words": pa.array(np.concatenate([np.zeros(0, np.int64), *counts]), pa.int64()),
            "n_removed": pa.array(np.concatenate([np.zeros(0, np.int64), *removed]), pa.int64()),
            "text": pa.chunked_array(kept, pa.string()),
        })

    return cut


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text", one_space: bool = False
) -> DataFrame:
    """Remove every word covered by a run of ``window`` words that also starts in a document with a smaller id.

    Runs are judged on the input texts. Returns the input rows with the kept words as their text, and with
    ``n_words`` and ``n_removed``, which replace input columns of those names. Kept words are joined by one
    space; a text that loses nothing stays as it is unless ``one_space`` asks for single spaces there too.
    A null text has no words. Rows with equal ids, or repeats within a document, remove nothing from each
    other. A null id counts as larger than any other.
    """
    size = docs.agg(F.sum(F.octet_length(col(text_col)))).first()[0] or 0
    chunks, shards = (max(1, math.ceil(size / x)) for x in (CHUNK_BYTES, SHARD_BYTES))
    chunk = F.pmod(F.xxhash64(col(id_col)), F.lit(chunks))
    dealt = packed(docs, text_col, id=col(id_col).cast("long"), text=col(text_col), chunk=chunk).repartition("chunk")
    by_chunk = dealt.groupBy("chunk")
    sketches = by_chunk.applyInArrow(_sketcher(window, shards), "shard long, chunk long, counters binary")
    shared = sketches.groupBy("shard").applyInArrow(_shared_counters, "shard long, chunk long, counters binary")
    candidates = by_chunk.cogroup(shared.groupBy("chunk")).applyInArrow(
        _candidate_sender(window, shards), "shard long, chunk long, counters binary, keys binary, ids binary"
    )
    earlier = candidates.groupBy("shard").applyInArrow(_held_earlier, "chunk long, keys binary")
    zero = F.lit(0).cast("long")
    schema = dealt.select("row", zero.alias("n_words"), zero.alias("n_removed"), "text").schema
    cut = by_chunk.cogroup(earlier.groupBy("chunk")).applyInArrow(_cutter(window, one_space), schema)
    return unpacked(cut, docs.columns, **{text_col: F.col("text")}, n_words=F.col("n_words"), n_removed=F.col("n_removed"))
