"""I-Match fingerprints: hashes of a document's telling terms under many random lexicons.

Terms are words with A-Z in lower case. Only those in a band of document frequency count: frequent words say
nothing about a document, and rare ones are often typing errors. Each of ``LEXICONS`` random subsets of
the band gives one hash of the distinct terms that the document has in it. An edit changes only the hashes of
subsets that hold a changed term, so the share of equal hashes tells how alike two documents are.

A subset must hold a term or so of a document to be of use, whatever the document's length. Subsets
are therefore nested, each level half of the one before, and a fingerprint has the two levels that suit its
number of terms. Documents are compared at a level that both have.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketyard.llm.columns import col, packed, unpacked
from marketyard.llm.words import bounded_runs, find_words, mix, text_slices

LEXICONS, LEVELS = 64, 2
_SALTS = mix(np.arange(1, 2 * LEXICONS + 1, dtype=np.uint64)).reshape(2, -1)
_TERM_BITS = np.uint64(16)
#: Slices whose counts are merged before they are sent, and text per range of documents.
_MERGED, _RANGE_BYTES = 8, 32 << 20
LAST = float(np.finfo(np.float64).max)


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of every document, and the document of each, in document order."""
    words = find_words(texts, lower=True)
    terms, of = words.hashes() >> _TERM_BITS, words.documents()
    order = np.argsort(terms)
    order = order[np.argsort(of[order].astype(np.uint16 if len(texts) <= 1 << 16 else np.int64), kind="stable")]
    terms, of = terms[order], of[order]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (of[1:] != of[:-1])
    return terms[new], of[new]


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of this part of the corpus each term occurs."""
    waiting: list[np.ndarray] = []

    def merged() -> pa.RecordBatch:
        terms, counts = np.unique(np.concatenate(waiting), return_counts=True)
        waiting.clear()
        return pa.RecordBatch.from_arrays([pa.array(terms.astype(np.int64)), pa.array(counts)], ["term", "documents"])

    for batch in batches:
        for _, texts in text_slices(batch.column("text")):
            waiting.append(_distinct_terms(texts)[0])
            if len(waiting) >= _MERGED:
                yield merged()
    if waiting:
        yield merged()


def telling_terms(docs: DataFrame, text_col: str, rarest: float, commonest: float) -> np.ndarray:
    """Terms in at least ``rarest`` and at most ``commonest`` of all documents, in ascending order.

    Documents have so many distinct terms on average; divided by ``rarest`` that bounds the length of the result.
    """
    counts = docs.select(col(text_col).alias("text")).mapInArrow(_term_counts, "term long, documents long")
    counts = counts.groupBy("term").agg(F.sum("documents").alias("documents"))
    total = docs.count()
    band = counts.where(F.col("documents").between(rarest * total, commonest * total)).select("term").toArrow()
    return np.sort(band["term"].to_numpy().astype(np.uint64))


def fingerprints(texts: pa.Array, band: np.ndarray) -> list[str]:
    """The fingerprint of each text; one without terms in the band uses all its terms."""
    terms, of = _distinct_terms(texts)
    at = np.searchsorted(band, terms)
    at[at == len(band)] = 0
    telling = band[at] == terms if len(band) else np.zeros(len(terms), bool)
    telling |= np.bincount(of[telling], minlength=len(texts))[of] == 0
    terms, of = terms[telling], of[telling]
    counts = np.bincount(of, minlength=len(texts))
    level = np.ceil(np.log2(np.maximum(counts, 1))).astype(np.uint64)
    some = np.flatnonzero(counts)
    starts = (np.cumsum(counts) - counts)[some]
    hashes = np.zeros((len(texts), LEVELS, LEXICONS), ">u2")
    if len(some):
        masks = [(np.uint64(1) << (level + np.uint64(i))[of]) - np.uint64(1) for i in range(LEVELS)]
        for k, (salt, factor) in enumerate(_SALTS.T):
            drawn = mix((terms ^ salt) * (factor | np.uint64(1)))
            for i, mask in enumerate(masks):
                sums = np.add.reduceat(np.where(drawn & mask, np.uint64(0), drawn | np.uint64(1)), starts)
                hashes[some, i, k] = np.where(sums, (mix(sums) >> np.uint64(48)) | np.uint64(1), np.uint64(0))
    return [f"{n:02x}" + h.tobytes().hex() for n, h in zip(level.tolist(), hashes)]


def likeness(one: str, other: str) -> float:
    """How alike two fingerprints are, from 0 to 1: the share of equal hashes among those that either document has."""
    if one == other:
        return 1.0
    first, second = int(one[:2], 16), int(other[:2], 16)
    level = max(first, second)
    if level - min(first, second) >= LEVELS:
        return 0.0
    a, b = (np.frombuffer(bytes.fromhex(x[2:]), ">u2").reshape(LEVELS, -1)[level - n] for x, n in ((one, first), (other, second)))
    either = (a > 0) | (b > 0)
    return float((a == b)[either].mean()) if either.any() else 0.0


def fingerprint_documents(docs: DataFrame, rarest: float = 0.001, commonest: float = 0.2, text_col: str = "text") -> DataFrame:
    """Add the ``fingerprint`` of every text to the input rows, in place of a column of that name.

    A null text counts as empty. Texts without words have the fingerprint of nothing.
    """
    band = docs.sparkSession.sparkContext.broadcast(telling_terms(docs, text_col, rarest, commonest))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, texts in text_slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(low, len(texts)), pa.array(fingerprints(texts, band.value))], ["row", "fingerprint"])

    rows = packed(docs, None, text=F.coalesce(col(text_col), F.lit("")))
    schema = rows.select("row", F.lit("").alias("fingerprint")).schema
    return unpacked(rows.mapInArrow(add, schema), docs.columns, fingerprint=F.col("fingerprint"))


def _editor(band):
    def describe(ids: list, texts: list[str]) -> pa.RecordBatch:
        """Describe all but the last of consecutive documents; each is edited with the beginning of the next."""
        edited = [x[: len(x) - len(x) // 4] + y[: len(x) // 4] for x, y in zip(texts, texts[1:])]
        own, new = (fingerprints(pa.array(x, pa.string()), band.value) for x in (texts, edited))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(ids[:-1], pa.int64()),
                pa.array([len(x) for x in texts[:-1]], pa.int64()),
                pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
                pa.array(own[:-1], pa.string()),
                pa.array(new, pa.string()),
                pa.array([likeness(a, b) for a, b in zip(own, new)], pa.float64()),
                pa.array([likeness(a, b) for a, b in zip(own, own[1:])], pa.float64()),
            ],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, skip = None, None
        for batch in batches:
            ids, texts, ranges, tails = (batch.column(c).to_pylist() for c in ("id", "text", "range", "tail"))
            for low, high in bounded_runs(np.concatenate([[0], np.cumsum([len(x) for x in texts])])):
                group: list[tuple] = [last] if last else []
                for row in zip(ids[low:high], texts[low:high], ranges[low:high], tails[low:high]):
                    if row[2] == skip:
                        continue
                    group.append(row)
                    if row[3]:
                        yield describe([x[0] for x in group], [x[1] for x in group])
                        group, skip = [], row[2]
                if len(group) > 1:
                    yield describe([x[0] for x in group], [x[1] for x in group])
                last = group[-1] if group else None

    return edit


def compare_with_edits(docs: DataFrame, rarest: float = 0.001, commonest: float = 0.2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Test fingerprints on the corpus itself: how alike is each document to an edited copy, and to another document?

    The edited copy has the last quarter of the code points replaced by the beginning of the next document
    in ascending id order, or of the first after the last. Rows with equal ids follow in text order, null ids
    come last. Documents are sorted in ranges of ids; each range gets the first document of the next one.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next`` for every row; other input columns are left out. A null text counts as empty.
    """
    spark = docs.sparkSession
    band = spark.sparkContext.broadcast(telling_terms(docs, text_col, rarest, commonest))
    rows = docs.select(col(id_col).cast("long").alias("id"), F.coalesce(col(text_col), F.lit("")).alias("text"))
    # Large neighbouring ids may share a place. They are in one range then, which is sorted by the ids themselves.
    rows = rows.withColumn("place", F.coalesce(F.col("id").cast("double"), F.lit(LAST)))
    wanted = max(1, int((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / _RANGE_BYTES))
    cuts = rows.approxQuantile("place", [i / wanted for i in range(1, wanted)], 0.2 / wanted) if wanted > 1 else []
    splits = [-float("inf"), *sorted(set(cuts)), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="place", outputCol="range").transform(rows) if len(splits) > 2 else rows.withColumn("range", F.lit(0.0))
    firsts = ranged.groupBy("range").agg(F.min("place").alias("place")).orderBy("range").collect()
    before = spark.createDataFrame([(firsts[i - 1]["range"], x["place"]) for i, x in enumerate(firsts)], "before double, place double")
    tails = rows.join(F.broadcast(before), "place").select("id", "text", "place", F.col("before").alias("range"), F.lit(True).alias("tail"))
    ordered = ranged.select("id", "text", "place", "range", F.lit(False).alias("tail")).unionByName(tails)
    ordered = ordered.repartition("range").sortWithinPartitions("range", "tail", F.asc_nulls_last("id"), "text").drop("place")
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return ordered.mapInArrow(_editor(band), schema)
