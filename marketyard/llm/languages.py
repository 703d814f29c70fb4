"""Identifies the language of texts from averaged subword embeddings.

Each text is the average of small vectors, one for each of its words and runs of three or four bytes in a word,
looked up by hash. A linear softmax on the average gives the language. Both layers are trained by
stochastic gradient descent. As everything up to the softmax is linear, the finished model is one
table of logits by hash, and scoring a text is a sum over lookups.

A temperature fitted on texts held back from training makes the scores probabilities. The same texts set the
score below which a text is rejected as being in none of the languages.
"""

from __future__ import annotations

import regex
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketyard.llm.columns import col, packed, unpacked
from marketyard.llm.samples import draw_by_label
from marketyard.llm.words import column_sums, find_words, mix, text_slices

BUCKETS, WIDTH, EPOCHS, RATE = 1 << 16, 16, 12, 0.5
#: Subwords take about a hundred times the memory of their text, so texts are read in small slices.
READ_BYTES = 1 << 17
#: Share of held-back texts that may be rejected although they were read correctly.
REJECTED = 0.001
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")


@dataclass
class LanguageModel:
    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    temperature: float
    least: float


def _subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the subwords of every text, in document order, and where each text's begin (and the end)."""
    words = find_words(texts, lower=True)
    padded = np.concatenate([words.data, np.zeros(3, np.uint8)]).astype(np.uint64)
    three = padded[:-3] | padded[1:-2] << np.uint64(8) | padded[2:-1] << np.uint64(16)
    four = three | padded[3:] << np.uint64(24)
    place = np.arange(len(words.data))
    room = np.zeros(len(words.data), np.int64)
    room[words.start] = words.end - words.start
    inside = np.maximum.accumulate(np.where(room, place, 0))
    left = room[inside] - (place - inside) if len(place) else place
    begin = mix((place == inside).astype(np.uint64) + np.uint64(1))
    found = [words.hashes(), mix(three[left >= 3] ^ begin[left >= 3]), mix(four[left >= 4] ^ begin[left >= 4] ^ np.uint64(7))]
    at = [words.start, place[left >= 3], place[left >= 4]]
    found, at = np.concatenate(found), np.concatenate(at)
    bounds = words.first[:-1]
    starts = np.concatenate([words.start, [len(words.data)]])[np.concatenate([bounds, [len(words.start)]])]
    of = np.searchsorted(starts, at, "right") - 1
    order = np.argsort(of, kind="stable")
    return (found[order] % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([[0], np.cumsum(np.bincount(of, minlength=len(texts)))])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train_language_model(texts: list[str], labels: list[str], seed: int = 0) -> LanguageModel:
    """Train on texts with known languages; a fifth of them is held back for calibration."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    truth = np.array([languages.index(x) for x in labels])
    bags = []
    for _, some in text_slices(pa.array(texts, pa.string()), READ_BYTES):
        buckets, first = _subwords(some)
        bags += [tuple(x.astype(np.int32) for x in np.unique(buckets[a:b], return_counts=True)) for a, b in zip(first, first[1:])]
    usable = np.array([i for i, (x, _) in enumerate(bags) if len(x)], np.int64)
    held = rng.permutation(usable)[: len(usable) // 5]
    train = np.setdiff1d(usable, held)
    table = rng.normal(0, 0.1, (BUCKETS, WIDTH))
    top, bias = rng.normal(0, 0.1, (WIDTH, len(languages))), np.zeros(len(languages))
    for step, i in enumerate(np.concatenate([rng.permutation(train) for _ in range(EPOCHS)]).tolist()):
        rate = RATE * (1 - step / (EPOCHS * len(train)))
        at, counts = bags[i]
        share = counts / counts.sum()
        hidden = share @ table[at]
        error = _softmax(hidden @ top + bias)
        error[truth[i]] -= 1
        back = top @ error
        top -= rate * np.outer(hidden, error)
        bias -= rate * error
        # Each subword moves as if it were the whole text, or rare ones would hardly learn.
        table[at] -= rate * np.minimum(1, 100 * share)[:, None] * back
    logits = (table @ top).astype(np.float32)
    scores = np.array([counts @ logits[at] / counts.sum() + bias for at, counts in (bags[i] for i in (held if len(held) else train))])
    known = truth[held if len(held) else train]
    loss = [-np.log(_softmax(scores / t)[np.arange(len(known)), known] + 1e-12).mean() for t in _TEMPERATURES] if len(known) else [0.0]
    temperature = float(_TEMPERATURES[int(np.argmin(loss))])
    sure = _softmax(scores / temperature) if len(known) else np.ones((1, 1))
    right = sure.max(axis=1)[sure.argmax(axis=1) == known] if len(known) else np.ones(1)
    least = min(1.5 / len(languages), float(np.quantile(right, REJECTED))) if len(right) and len(languages) > 1 else 0.0
    return LanguageModel(languages, logits, bias, temperature, least)


_TEMPERATURES = np.geomspace(0.25, 8, 41)


def fit_languages(labelled: DataFrame, max_texts: int = 2000, text_col: str = "text", lang_col: str = "lang", seed: int = 0) -> LanguageModel:
    """Train on a random sample of at most ``max_texts`` labelled texts; rows without text or language are ignored.

    Equal texts count once, with the commonest of their languages. Every language gives up to an equal part of
    ``max_texts``, and more if others have fewer texts than that.
    """
    rows = labelled.select(col(text_col).alias("text"), col(lang_col).cast("string").alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    texts, labels, _ = draw_by_label(rows.withColumnRenamed("lang", "label"), max_texts, F.mode("label", True), seed)
    if not texts:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1), np.float32), np.zeros(1), 1.0, 0.0)
    return train_language_model(texts, labels, seed)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, its ``score`` (0 to 1) and ``rejected`` to the input rows, in place of columns of those names.

    Texts that are null or have no letters are ``und`` with score 0, and rejected. Others are rejected if their
    score is below the model's least, which texts in none of its languages tend to be.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for low, texts in text_slices(batch.column("text"), READ_BYTES):
                buckets, first = _subwords(texts)
                sums = column_sums(model.logits[buckets], first) / np.maximum(np.diff(first), 1)[:, None]
                chances = _softmax((sums + model.bias) / model.temperature)
                best, score = chances.argmax(axis=1), chances.max(axis=1)
                readable = np.array([bool(x and _LETTER.search(x)) for x in texts.to_pylist()], bool)
                names = np.where(readable, np.array(model.languages, object)[best], UNKNOWN)
                score = np.where(readable, score, 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(low, len(texts)), texts, pa.array(names, pa.string()), pa.array(score), pa.array(~readable | (score < model.least))],
                    ["row", "text", "lang_pred", "score", "rejected"],
                )

    rows = packed(docs, text_col, text=col(text_col))
    schema = rows.select("row", "text", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("rejected")).schema
    found = {c: F.col(c) for c in ("lang_pred", "score", "rejected")}
    return unpacked(rows.mapInArrow(identify, schema), docs.columns, **({text_col: F.col("text")} | found))
