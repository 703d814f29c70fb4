"""Each stage of the corpus pipeline on small made-up documents, with columns whose names operators use too."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

CLASHING = ("score", "lang_pred", "rejected", "n_shingles", "component_id", "kept", "n_words", "n_removed", "row", "size", "taken")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(6)
    kinds = {"en": "the of and thing tion er with", "de": "der die ung lich keit schen und"}
    rows = []
    for i in range(120):
        lang = ["en", "de"][i % 2]
        parts = kinds[lang].split()
        words = ["".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(rng.randint(40, 80))]
        rows.append((i, " ".join(words), None if i % 9 == 0 else lang, ["a", "b", None][i % 3]))
    copy = rows[4][1].split()
    rows += [(200, rows[4][1], "en", "a"), (201, " ".join([*copy[:-1], "changed"]), "en", "b"), (202, None, "en", "a"), (203, "", None, "b"), (204, "½ ² ①", "en", "a")]
    rows.append((205, " ".join([*rows[8][1].split()[:25], *rows[11][1].split()[:30]]), "en", "a"))
    columns = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)
    return spark.createDataFrame([(*r, len(r[1] or ""), *["mine"] * len(CLASHING)) for r in rows], columns).cache()


def run(spark, stage, docs):
    out = stage(spark, docs, "")
    assert out.columns == docs.columns
    rows = out.collect()
    assert all(r[c] == "mine" for r in rows for c in CLASHING)
    return {r["doc_id"]: r for r in rows}, rows


def test_languages_fill_gaps_and_texts_without_letters_go(spark, docs):
    kept, _ = run(spark, pipeline.keep_known_languages, docs)
    assert not {202, 203, 204} & kept.keys() and len(kept) > 110
    assert sum(kept[i]["lang"] == ["en", "de"][i % 2] for i in kept if i < 120) > 0.97 * len(kept)


def test_one_of_each_group_of_copies_stays(spark, docs):
    kept, _ = run(spark, pipeline.keep_one_of_near_copies, docs)
    assert {r["doc_id"] for r in docs.collect()} - kept.keys() == {200, 201}


def test_passages_of_earlier_documents_are_cut(spark, docs):
    kept, _ = run(spark, pipeline.cut_repeated_passages, docs)
    assert len(kept) == docs.count() and kept[205]["text"].split() == [] and kept[8]["text"] == docs.where("doc_id = 8").first()["text"]
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in kept.values())


def test_mix_repeats_documents_whole(spark, docs):
    kept, rows = run(spark, pipeline.mix_sources, docs)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert len(rows) > len(kept) > 60 and all(r["text"] == texts[r["doc_id"]] for r in rows)


def test_packed_sequences_keep_every_limit(spark, docs, monkeypatch):
    monkeypatch.setattr(pipeline, "MAX_DOCUMENTS", 5)
    sequences = {}
    for r in pipeline.pack_sequences(spark, docs, "").collect():
        sequences.setdefault(r["sequence_id"], []).append(r["length"])
    assert sum(map(len, sequences.values())) >= docs.count()
    for lengths in sequences.values():
        assert len(lengths) <= 5 and sum(lengths) <= pipeline.SEQUENCE
        assert len(lengths) == 1 or sum(x * x for x in lengths) <= pipeline.MAX_ATTENTION


def test_texts_reach_python_in_small_batches(spark):
    docs = spark.range(0, 4000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 2000).alias("text"), F.lit("en").alias("lang"))
    pipeline.keep_known_languages(spark, docs, "")
    sizes = docs.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"size": [x.nbytes]}) for x in batches), "size long").collect()
    assert sum(r["size"] for r in sizes) > 40_000_000
    assert max(r["size"] for r in sizes) < 10_000_000
