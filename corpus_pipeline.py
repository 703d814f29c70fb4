"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and the folder of the tables. All
but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketyard.llm.columns import packed, unpacked
from marketyard.llm.languages import fit_languages, identify_languages
from marketyard.llm.mixing import draw_mix
from marketyard.llm.near_duplicates import group_near_duplicates
from marketyard.llm.packing import pack_documents
from marketyard.llm.queries import SOURCE_WEIGHTS, tokenizer_path
from marketyard.llm.repeated_passages import remove_repeated_passages
from marketyard.session import new_run_dir, send_small_batches

#: Tokens of a training sequence, and the most documents and the largest sum of squared document lengths it may have.
#: A document that exceeds the last alone has a sequence of its own.
SEQUENCE, MAX_DOCUMENTS, MAX_ATTENTION = 4096, 64, 0.75 * 4096**2


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts in none of the languages; fill in languages that are missing.

    Null texts, and texts without letters, have no language and go. Repeated rows fare alike.
    """
    send_small_batches(spark)
    read = identify_languages(packed(docs, "text", text=F.col("text"), lang=F.col("lang")), fit_languages(docs))
    return unpacked(read.where(~F.col("rejected")), docs.columns, text=F.col("text"), lang=F.coalesce("lang", "lang_pred"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group of near copies.

    Null texts, and texts without words, are like no others and stay, as do rows without an id. Rows that repeat an id stay together.
    """
    send_small_batches(spark)
    grouped = group_near_duplicates(packed(docs, "text", text=F.col("text"), doc_id=F.col("doc_id")))
    return unpacked(grouped.where("kept"), docs.columns, text=F.col("text"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document stays even if nothing is left of its text."""
    send_small_batches(spark)
    cut = remove_repeated_passages(packed(docs, "text", text=F.col("text"), doc_id=F.col("doc_id")))
    return unpacked(cut, docs.columns, text=F.col("text"), n_chars=F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw the sources by weight; a document that is taken again is there again.

    Texts without words, null ones included, weigh nothing and come along with their source.
    """
    return draw_mix(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize what is left and pack it, with few documents to a sequence and a bound on its attention cost.

    Null and empty texts are packed as an end token each, and repeated rows as often as they occur.
    """
    send_small_batches(spark)
    return pack_documents(docs, tokenizer_path(), SEQUENCE, max_documents=MAX_DOCUMENTS, max_attention=MAX_ATTENTION)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("repeated passage removal", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the folder's documents; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
