"""The language model's training sample and memory, on made-up texts."""

import tracemalloc

import pyarrow as pa

from marketyard.llm import languages
from marketyard.llm.words import text_slices


def test_copies_and_common_languages_leave_room_for_rare_ones(spark, monkeypatch):
    made = [("the same text", "en")] * 3000 + [(f"text number {i}", "en") for i in range(500)] + [(f"texte {i}", "fr") for i in range(5)]
    monkeypatch.setattr(languages, "train_language_model", lambda texts, labels, seed: (texts, labels))
    texts, labels = languages.fit_languages(spark.createDataFrame(made, "text string, lang string"), max_texts=100)
    assert len(set(texts)) == len(texts) == 100 and labels.count("fr") == 5


def test_subwords_of_many_texts_take_little_memory_at_a_time():
    texts = pa.array([f"some words of text number {i}" for i in range(30_000)])
    tracemalloc.start()
    for _, some in text_slices(texts, languages.READ_BYTES):
        languages._subwords(some)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 25 << 20
