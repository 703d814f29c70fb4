"""Scores texts for toxicity with gradient-boosted trees over a few dense features.

Features are rates of words and marks: densities of a toxic lexicon, how much of it stands near words that
address the reader, capitals, punctuation, and disguised spellings. The lexicon is learned: words, and
beginnings of words, that occur in far more toxic than other texts. Trees are trained on lexicon features from
the other half of the sample, so that they don't trust words which are telling by chance. Isotonic
regression on texts held back from the trees turns their output into probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketyard.llm.bpe import WordTable
from marketyard.llm.columns import col, packed, unpacked
from marketyard.llm.samples import draw_by_label
from marketyard.llm.words import column_sums, find_words, text_slices

#: Signed root of the likelihood ratio from which a term counts as strongly, or weakly, toxic.
STRONG, WEAK = 5.0, 3.7
STEMS = (4, 5, 6)
NEAR = 5
#: Words that address the reader, in English, French, German and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u tu te toi ton ta tes vous votre vos du dich dir dein deine euch euer ti tus usted ustedes vosotros".split())
TREES, DEPTH, BINS, RATE, LEAST_ROWS, PULL = 80, 3, 32, 0.15, 5, 1.0
_LETTERS = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"[^\W\d_][\d@$!*|.\-_]+[^\W\d_]|([^\W\d_])\1\1")


def terms_of(word: str) -> set[str]:
    """The word's letters in lower case, and its beginnings."""
    return {y for x in _LETTERS.findall(word.lower()) for y in (x, *(x[:n] + "-" for n in STEMS if len(x) >= n))}


def learn_lexicon(texts: list[str], toxic: np.ndarray) -> dict[str, int]:
    """Terms that mark toxic texts, strong ones as 2 and weak ones as 1."""
    counts: tuple[Counter, Counter] = Counter(), Counter()
    for text, _ in filter(lambda x: x[1], zip(texts, toxic)):
        counts[1].update(set().union(*map(terms_of, set(text.split()))))
    for text, _ in filter(lambda x: not x[1], zip(texts, toxic)):
        counts[0].update(counts[1].keys() & set().union(*map(terms_of, set(text.split()))))
    many, total = int(toxic.sum()), len(texts)
    found = {}
    for term, a in counts[1].items():
        b = counts[0][term]
        expected = (a + b) * many / total
        if a > expected:
            ratio = 2 * (a * np.log(a / expected) + (b * np.log(b / (a + b - expected)) if b else 0.0))
            if ratio >= WEAK**2:
                found[term] = 2 if ratio >= STRONG**2 else 1
    return found


def word_marks(lexicon: dict[str, int]):
    """What a word adds to its text's features."""

    def marks(word: str) -> list[int]:
        hit = max((lexicon.get(t, 0) for t in terms_of(word)), default=0)
        letters = [c for c in word if c.isalpha()]
        upper = sum(c.isupper() for c in letters)
        odd = sum(not c.isalnum() for c in word)
        return [hit == 2, hit >= 1, word.lower().strip(".,;:!?") in SECOND_PERSON, upper, len(letters), len(letters) > 1 and upper == len(letters), odd, word.count("!") + word.count("?"), bool(_DISGUISED.search(word))]

    return marks


def text_features(texts: pa.Array, table: WordTable) -> np.ndarray:
    """The dense features of every text."""
    words = find_words(texts)
    marks = table.look_up(words)[1].reshape(-1, 9).astype(np.float32)
    of, spoken = words.documents(), np.concatenate([[0], np.cumsum(marks[:, 2])])
    place = np.arange(len(of))
    low, high = np.maximum(place - NEAR, words.first[:-1][of]), np.minimum(place + NEAR + 1, words.first[1:][of])
    near = marks[:, 1] * (spoken[high] > spoken[low])
    sums = column_sums(np.column_stack([marks, near]), words.first)
    n = np.maximum(words.counts, 1)
    rates = sums[:, [0, 1, 2, 5, 6, 7, 8, 9]] / n[:, None]
    return np.column_stack([rates, sums[:, :2], sums[:, 3] / np.maximum(sums[:, 4], 1), np.log1p(words.counts)])


@dataclass
class Trees:
    """Boosted trees of equal depth; node ``k`` has its children at ``2k + 1`` and ``2k + 2``."""

    start: float = 0.0
    feature: list[np.ndarray] = field(default_factory=list)
    cut: list[np.ndarray] = field(default_factory=list)
    value: list[np.ndarray] = field(default_factory=list)

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > cut[node])
            total += value[node - (2**DEPTH - 1)]
        return total


def grow_trees(x: np.ndarray, y: np.ndarray) -> Trees:
    """Fit trees to labels 0 and 1 by Newton steps on the logistic loss."""
    share = np.clip(y.mean(), 0.01, 0.99)
    model = Trees(float(np.log(share / (1 - share))))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)], axis=1)
    total = np.full(len(x), model.start)
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        feature, cut = np.zeros(2**DEPTH - 1, np.int64), np.full(2**DEPTH - 1, np.inf)
        node = np.zeros(len(x), np.int64)
        for k in range(2**DEPTH - 1):
            rows = np.flatnonzero(node == k)
            best = 1e-9
            for f, e in enumerate(edges):
                g, h, n = (np.bincount(binned[rows, f], w, len(e) + 1).cumsum()[:-1] for w in (slope[rows], bend[rows], None))
                whole_g, whole_h = slope[rows].sum(), bend[rows].sum()
                gain = g**2 / (h + PULL) + (whole_g - g) ** 2 / (whole_h - h + PULL) - whole_g**2 / (whole_h + PULL)
                gain[(n < LEAST_ROWS) | (len(rows) - n < LEAST_ROWS)] = 0
                if len(gain) and gain.max() > best:
                    best, feature[k], cut[k] = gain.max(), f, e[gain.argmax()]
            node[rows] = 2 * k + 1 + (x[rows, feature[k]] > cut[k])
        leaf = node - (2**DEPTH - 1)
        g, h = (np.bincount(leaf, w, 2**DEPTH) for w in (slope, bend))
        value = RATE * g / (h + PULL)
        model.feature.append(feature)
        model.cut.append(cut)
        model.value.append(value)
        total += value[leaf]
    return model


def isotonic(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities that never fall as the score rises, as points to interpolate between.

    Each row counts by its weight.
    """
    order = np.argsort(scores, kind="stable")
    blocks: list[list[float]] = []
    for s, y, w in zip(scores[order].tolist(), labels[order].tolist(), weights[order].tolist()):
        blocks.append([s, y * w, w, 1.0])
        while len(blocks) > 1 and blocks[-2][1] / blocks[-2][2] >= blocks[-1][1] / blocks[-1][2]:
            s1, y1, n1, rows1 = blocks.pop()
            s0, y0, n0, rows0 = blocks[-1]
            blocks[-1] = [(s0 * n0 + s1 * n1) / (n0 + n1), y0 + y1, n0 + n1, rows0 + rows1]
    at, total, n, rows = np.array(blocks).T
    # Half a label of either kind keeps rare scores away from certainty.
    return at, (total / n * rows + 0.5 * np.average(labels, weights=weights)) / (rows + 0.5)


@dataclass
class ToxicityModel:
    lexicon: dict[str, int]
    trees: Trees
    at: np.ndarray
    chance: np.ndarray


def train_toxicity_model(texts: list[str], labels: np.ndarray, weights: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Train on texts labelled 0 or 1; ``weights`` says how many texts each stands for in the calibration."""
    half = np.random.default_rng(seed).permutation(len(texts)) % 2
    x = np.zeros((len(texts), 12))
    for side in (0, 1):
        mine, other = np.flatnonzero(half == side), np.flatnonzero(half != side)
        table = WordTable(word_marks(learn_lexicon([texts[i] for i in other], labels[other])))
        for low, some in text_slices(pa.array([texts[i] for i in mine], pa.string())):
            x[mine[low : low + len(some)]] = text_features(some, table)
    fold = np.random.default_rng(seed + 1).permutation(len(texts)) % 4
    held = np.zeros(len(texts))
    for k in range(4):
        if (fold == k).any() and (fold != k).any():
            held[fold == k] = grow_trees(x[fold != k], labels[fold != k]).score(x[fold == k])
    return ToxicityModel(learn_lexicon(texts, labels), grow_trees(x, labels), *isotonic(held, labels, weights))


def fit_toxicity(
    labelled: DataFrame, max_texts: int = 4000, text_col: str = "text", label_col: str = "toxic", seed: int = 0,
    labels: DataFrame | None = None, id_col: str = "doc_id",
) -> ToxicityModel:
    """Train on a random sample of at most ``max_texts`` texts labelled 0 or 1; rows without a label are ignored.

    Labels are in ``labelled``, or in a table ``labels`` of their own, which shares ``id_col`` with it. Equal texts count once, as toxic
    if any of them is. Toxic and other texts each give up to half of the sample, and more if there are fewer of the other kind; the
    calibration weights them back to their true shares.
    """
    text, label = F.coalesce(col(text_col), F.lit("")).alias("text"), col(label_col).cast("int").alias("label")
    if labels is None:
        rows = labelled.select(text, label).where("label IN (0, 1)")
    else:
        rows = labelled.select(col(id_col).alias("id"), text)
        labels = labels.select(col(id_col).alias("id"), label).where("label IN (0, 1)")
    texts, labels, counts = draw_by_label(rows, max_texts, F.max("label"), seed, labels)
    if not texts:
        return ToxicityModel({}, Trees(), np.zeros(1), np.zeros(1))
    drawn = Counter(labels)
    return train_toxicity_model(texts, np.array(labels), np.array([counts[x] / drawn[x] for x in labels]), seed)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score``, the chance from 0 to 1 that a text is toxic, to the input rows, in place of a column of that name.

    A null text counts as empty. Empty texts have the score of a text without any marks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        table = WordTable(word_marks(model.lexicon))
        for batch in batches:
            for low, texts in text_slices(batch.column("text")):
                raw = model.trees.score(text_features(texts, table))
                # A trace of the raw output keeps the order within a level of the calibration.
                level = np.interp(raw, model.at, model.chance)
                chance = np.clip(0.999 * level + 0.001 / (1 + np.exp(-raw)), 0, 1)
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(low, len(texts)), pa.array(chance)], ["row", "score"])

    rows = packed(docs, None, text=F.coalesce(col(text_col), F.lit("")))
    schema = rows.select("row", F.lit(0.0).alias("score")).schema
    return unpacked(rows.mapInArrow(score, schema), docs.columns, score=F.col("score"))
