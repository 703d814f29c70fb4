"""Scores texts for quality with a few weighted rules over statistics of the text.

A rule is a conjunction such as "few capitals and varied words". Candidates are the paths of boosted trees; a
logistic regression with a lasso penalty gives weights to a few of them and drops the rest. The weighted rules become
one Spark expression over statistics that Spark computes too, so scoring needs no Python, and people can read the model.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketyard.llm.columns import col, packed, unpacked
from marketyard.llm.samples import even_shares
from marketyard.llm.toxicity import Trees, grow_trees

#: A condition: a statistic, whether it has to exceed the limit, and the limit.
Condition = tuple[str, bool, float]

PENALTIES = np.geomspace(0.3, 0.0003, 14)
STEPS = 150
_BLANKS = r"[\x20\x09-\x0D]+"
_SYMBOLS = "#$%&*+/<=>@[\\]^_`{|}~"


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text that tell prose from junk; an empty text has 0 everywhere."""
    chars = F.length(text)
    words, lines = (F.array_remove(F.split(text, x), "") for x in (_BLANKS, "\n"))

    def share(part: Column, whole: Column) -> Column:
        return part / F.greatest(whole, F.lit(1))

    def without(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, ""))

    def variety(parts: Column) -> Column:
        # Long texts repeat more of their words, so plain shares would tell lengths apart.
        return F.log1p(F.size(F.array_distinct(parts))) / F.log1p(F.greatest(F.size(parts), F.lit(1)))

    letters = without(r"\P{L}+")
    return {
        "words": F.size(words).cast("double"),
        "word_length": share(chars, F.size(words)),
        "letters": share(letters, chars),
        "capitals": share(without(r"\P{Lu}+"), letters),
        "digits": share(without(r"[^0-9]+"), chars),
        "symbols": share(chars - F.length(F.translate(text, _SYMBOLS, "")), F.size(words)),
        "exclamations": share(chars - F.length(F.translate(text, "!?", "")), F.size(words)),
        "sentence_ends": share(chars - without(r"[.!?](?=\s|$)"), F.size(words)),
        "word_variety": variety(words),
        "line_variety": variety(lines),
    }


@dataclass
class QualityModel:
    """Weighted rules; the chance of good quality is the logistic function of ``start`` and the weights of all rules met."""

    start: float
    rules: list[tuple[tuple[Condition, ...], float]]

    def chance(self) -> Column:
        """The model as an expression over columns named like the statistics."""
        total = F.lit(self.start)
        for conditions, weight in self.rules:
            met = F.lit(True)
            for name, above, limit in conditions:
                met = met & ((F.col(name) > limit) if above else (F.col(name) <= limit))
            total = total + F.when(met, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))

    def describe(self) -> list[tuple[str, float]]:
        """The rules as text, with their weights, most telling first."""
        said = [(" and ".join(f"{n} {'>' if above else '<='} {limit:.4g}" for n, above, limit in c), w) for c, w in self.rules]
        return sorted(said, key=lambda x: -abs(x[1]))


def paths_of(trees: Trees, names: list[str]) -> list[tuple[Condition, ...]]:
    """Every distinct path from a root to a node below it, with one condition for each statistic and side."""
    found = set()
    for feature, cut in zip(trees.feature, trees.cut):
        tightest: list[dict | None] = [{}]
        for node in range(1, 2 * len(feature) + 1):
            parent, above = (node - 1) // 2, node % 2 == 0
            known, limit = tightest[parent], float(cut[parent])
            if known is None or math.isinf(limit):
                tightest.append(None)
                continue
            key = (names[feature[parent]], above)
            tighter = max if above else min
            tightest.append(known | {key: tighter(known.get(key, limit), limit)})
            found.add(tuple(sorted((*k, v) for k, v in tightest[node].items())))
    return sorted(found)


def meets(x: np.ndarray, names: list[str], rules: list[tuple[Condition, ...]]) -> np.ndarray:
    """For each row and rule, 1 if the row meets the rule."""
    out = np.ones((len(x), len(rules)), np.float32)
    for j, conditions in enumerate(rules):
        for name, above, limit in conditions:
            value = x[:, names.index(name)]
            out[:, j] *= (value > limit) if above else (value <= limit)
    return out


def lasso_path(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> list[tuple[float, np.ndarray]]:
    """Start value and rule weights of a logistic regression, for falling penalties on the rule weights."""
    weights = weights / weights.sum()
    share = np.clip(weights @ y, 0.001, 0.999)
    centre = weights @ x
    x = x - centre
    # The largest curvature of the loss bounds the step.
    v = np.ones(x.shape[1])
    for _ in range(20):
        v = x.T @ (weights * (x @ v))
        v /= np.linalg.norm(v) + 1e-12
    step = 1 / (0.25 * max(np.linalg.norm(x.T @ (weights * (x @ v))), 1e-6) * 1.1)
    b, w, found = float(np.log(share / (1 - share))), np.zeros(x.shape[1]), []
    for penalty in PENALTIES * np.abs(x.T @ (weights * (y - share))).max(initial=1e-9):
        ahead, pace = w, 1.0
        for _ in range(STEPS):
            p = 1 / (1 + np.exp(-(x @ ahead + b)))
            b -= 4 * float(weights @ (p - y))
            moved = ahead - step * (x.T @ (weights * (p - y)))
            new = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
            faster = (1 + math.sqrt(1 + 4 * pace**2)) / 2
            ahead, w, pace = new + (pace - 1) / faster * (new - w), new, faster
        found.append((b - float(centre @ w), w))
    return found


def _loss(x: np.ndarray, y: np.ndarray, weights: np.ndarray, b: float, w: np.ndarray) -> tuple[float, float]:
    """The mean logistic loss, and how uncertain that mean is."""
    z = np.where(y > 0, 1, -1) * (x @ w + b)
    each = np.logaddexp(0, -z)
    mean = float(np.average(each, weights=weights))
    return mean, float(np.sqrt(((weights * (each - mean)) ** 2).sum()) / weights.sum())


def train_quality_model(x: np.ndarray, labels: np.ndarray, weights: np.ndarray, names: list[str], seed: int = 0) -> QualityModel:
    """Train on statistics of texts labelled 0 or 1; ``weights`` says how many texts each row stands for.

    A quarter of the rows chooses the penalty: the largest whose loss is about as low as the best.
    """
    if len(set(labels.tolist())) < 2:
        mean = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
        return QualityModel(float(np.log(mean / (1 - mean))), [])
    held = np.random.default_rng(seed).permutation(len(x)) % 4 == 0
    rules = paths_of(grow_trees(x[~held], labels[~held]), names)
    met = meets(x, names, rules)
    # Rules that the same rows meet, or fail, say the same.
    _, first = np.unique(np.packbits(met.astype(bool) ^ (met[0] > 0), axis=0), axis=1, return_index=True)
    rules, met = [rules[i] for i in sorted(first)], met[:, sorted(first)]
    losses = [_loss(met[held], labels[held], weights[held], b, w) for b, w in lasso_path(met[~held], labels[~held], weights[~held])]
    best, unsure = min(losses)
    chosen = next(i for i, (loss, _) in enumerate(losses) if loss <= best + unsure)
    b, w = lasso_path(met, labels, weights)[chosen]
    return QualityModel(b, [(rules[i], float(w[i])) for i in np.flatnonzero(w).tolist()])


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_texts: int = 6000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", seed: int = 0
) -> QualityModel:
    """Train on a random sample of about ``max_texts`` documents that ``labels`` marks with 0 or 1.

    Both tables have ``id_col``. Rows without an id or label are ignored. Good and bad texts each give up to half of the
    sample, weighted back to their true shares. Equal texts of the sample count once, as good if any of them is. Only
    statistics leave the tasks, never texts.
    """
    known = labels.select(col(id_col).alias("id"), col(label_col).cast("int").alias("label")).where("id IS NOT NULL AND label IN (0, 1)")
    counts = dict(sorted((r["label"], r["n"]) for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()))
    text, names = F.coalesce(col(text_col), F.lit("")), list(text_statistics(F.lit("")))
    if not counts:
        return train_quality_model(np.zeros((0, len(names))), np.zeros(0), np.zeros(0), names)
    part = F.lit(0.0)
    for (label, n), most in zip(counts.items(), even_shares(list(counts.values()), max_texts)):
        part = F.when(F.col("label") == label, most / n).otherwise(part)
    # The draw bounds the number of rows, so that they may be sent to every task.
    drawn = F.broadcast(known.where((F.xxhash64(F.lit(seed), "id") / 2.0**64 + 0.5) < part))
    found = docs.select(col(id_col).alias("id"), text.alias("text")).join(drawn, "id").withColumn("key", F.xxhash64("text"))
    rows = found.select("key", "label", F.struct(*[c.alias(n) for n, c in text_statistics(F.col("text")).items()]).alias("s"))
    rows = rows.groupBy("key").agg(F.max("label").alias("label"), F.min("s").alias("s")).select("key", "label", "s.*").toPandas().sort_values("key")
    y = rows["label"].to_numpy(float)
    weights = np.array([counts[int(k)] / max(1, (y == k).sum()) for k in y])
    return train_quality_model(rows[names].to_numpy(float), y, weights, names, seed)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Add ``score``, the chance from 0 to 1 that a text is of good quality, to the input rows, in place of a column of that name.

    A null text counts as empty. Equal texts have equal scores.
    """
    rows = packed(docs, None, text=F.coalesce(col(text_col), F.lit("")))
    measured = rows.select("row", *[c.alias(n) for n, c in text_statistics(F.col("text")).items()])
    return unpacked(measured, docs.columns, score=model.chance())
