"""Document jobs over a folder of Parquet tables: ``job(spark, folder)`` returns a DataFrame.

Jobs that count or pack tokens use the vocabulary ``word_bpe_49k.json`` in the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketyard.llm.fill_middle import fill_in_middle, original_text
from marketyard.llm.fingerprints import compare_with_edits
from marketyard.llm.languages import fit_languages, identify_languages
from marketyard.llm.mixing import plan_mix
from marketyard.llm.near_duplicates import group_near_duplicates
from marketyard.llm.near_vectors import group_near_vectors
from marketyard.llm.packing import pack_documents
from marketyard.llm.quality import fit_quality, score_quality
from marketyard.llm.repeated_passages import remove_repeated_passages
from marketyard.llm.token_counts import count_tokens
from marketyard.llm.toxicity import fit_toxicity, score_toxicity

TOKEN_LIMIT = 2048
SOURCE_WEIGHTS = (1.0, 2.0, 3.0)
TOXIC_FROM = 0.3
GOOD_FROM = 0.3


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select(*columns)


def _held_out(parts: int, part: int):
    """Whether a document is in the part that a model must not learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its words, how many of them an earlier document already held, and a digest of the rest."""
    cut = remove_repeated_passages(_documents(spark, folder, "doc_id", "text"), one_space=True)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its bytes and tokens, and whether it exceeds a context of 2048 tokens."""
    counted = count_tokens(_documents(spark, folder, "doc_id", "text"), tokenizer_path())
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document, or piece of a long one, lies in training sequences of 4096 tokens."""
    return pack_documents(_documents(spark, folder, "doc_id", "text"), tokenizer_path())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the size of its shingle set, its group of near copies, and whether it stands for the group."""
    return group_near_duplicates(_documents(spark, folder, "doc_id", "text")).select("doc_id", "n_shingles", "component_id", "kept")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the chance that it is toxic; a quarter of the labels is held out from training."""
    docs = _documents(spark, folder, "doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = fit_toxicity(docs, labels=labels.where(~_held_out(4, 2)))
    scored = score_toxicity(docs, model).select("doc_id", _held_out(4, 2).alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the language of its text; a third of the documents is held out from training."""
    model = fit_languages(_documents(spark, folder, "doc_id", "text", "lang").where(~_held_out(3, 1)))
    read = identify_languages(_documents(spark, folder, "doc_id", "text"), model)
    return read.select("doc_id", _held_out(3, 1).alias("held_out"), "lang_pred", "score")


def fingerprint_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its fingerprint, that of an edited copy, and how alike it is to the copy and to another document."""
    return compare_with_edits(_documents(spark, folder, "doc_id", "text"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words a mix by source weights takes, and what its source should give."""
    planned = plan_mix(_documents(spark, folder, "doc_id", "text", "source"), SOURCE_WEIGHTS)
    return planned.select("doc_id", "size", "source_size", "target", "taken")


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding vector, how many others are nearly parallel to it, its group, and whether it stands for the group."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return group_near_vectors(vectors).select("vec_id", "n_links", "component_id", "kept")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the chance that its text is of good quality; a fifth of the labels is held out from training."""
    docs = _documents(spark, folder, "doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    model = fit_quality(docs, labels.where(~_held_out(5, 0)))
    scored = score_quality(docs, model).select("doc_id", _held_out(5, 0).alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how it was rearranged for learning to fill in its middle, with digests of the result and of the text restored from it."""
    made = fill_in_middle(_documents(spark, folder, "doc_id", "text"))
    restored = original_text(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )
