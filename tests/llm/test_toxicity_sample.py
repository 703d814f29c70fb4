"""The toxicity model's training sample, on made-up texts."""

import pytest

from marketyard.llm import toxicity


def test_toxic_texts_are_drawn_apart_and_weighted_back(spark, monkeypatch):
    made = [("the same text", 0)] * 3000 + [(f"text number {i}", 0) for i in range(999)] + [(f"insult {i}", 1) for i in range(40)]
    monkeypatch.setattr(toxicity, "train_toxicity_model", lambda texts, labels, weights, seed: (texts, labels, weights))
    texts, labels, weights = toxicity.fit_toxicity(spark.createDataFrame(made, "text string, toxic int"), max_texts=100)
    assert len(set(texts)) == len(texts) == 100 and labels.sum() == 40
    assert weights[labels == 0].sum() == pytest.approx(1000) and weights[labels == 1].sum() == pytest.approx(40)
