"""From raw documents to packed training sequences, in five stages.

Every stage works on all documents that the one before it kept. All but the last
return documents with their original columns; the last returns where each piece of
each document lies in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.fitting import fit_fold
from rookery.llm.jobs import tokenizer_file
from rookery.llm.language import UNDETERMINED, fit_languages, identify
from rookery.llm.line_dedup import drop_repeated_lines
from rookery.llm.near_duplicates import near_duplicates
from rookery.llm.packing import pack_documents
from rookery.llm.toxicity import fit_examples, labelled_texts, score_toxicity
from rookery.session import work_path

#: Documents with at least this toxicity are removed.
TOXIC_FROM = 0.3


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents without an identifiable language: null texts and those without letters."""
    found = identify(docs, fit_languages(docs.where(fit_fold())))
    return found.where(F.col("lang_pred") != UNDETERMINED).select(docs.columns)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that resemble toxic examples."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = score_toxicity(docs, fit_examples(labelled_texts(docs, labels)), keep_columns=True)
    return scored.where(F.col("toxicity") < TOXIC_FROM).select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one occurrence of every repeated line, and no document without any line left."""
    return drop_repeated_lines(docs, drop_emptied=True).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    dropped = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", with_language),
    ("toxicity", without_toxic),
    ("lines", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written as Parquet
    in the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
