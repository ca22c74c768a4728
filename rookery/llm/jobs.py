"""Named corpus jobs: each applies an operator with production settings to a
whole table below ``tables_dir`` and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.bpe import encoding_digests
from rookery.llm.embedding_links import embedding_links
from rookery.llm.infilling import infilling_digests
from rookery.llm.language import predict_languages
from rookery.llm.licences import licence_summary
from rookery.llm.line_dedup import texts_without_repeats
from rookery.llm.near_duplicates import shingle_groups
from rookery.llm.packing import pack_documents
from rookery.llm.phrases import collocations
from rookery.llm.token_files import document_token_counts
from rookery.llm.top_k import top_inner_products
from rookery.llm.toxicity import toxicity_predictions
from rookery.llm.warc import archive_pages


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the pages and list what each archived record holds."""
    return archive_pages(_table(spark, tables_dir, "pages"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 4096 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents for toxicity by their nearest labelled examples."""
    return toxicity_predictions(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove lines that repeat across documents, exactly or nearly."""
    return texts_without_repeats(_table(spark, tables_dir, "documents"))


def byte_bpe_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents with a byte-level vocabulary, decode them, and digest both."""
    return encoding_digests(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write token files of all documents and count each document's tokens in them."""
    return document_token_counts(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link embeddings with a cosine of at least 0.95 and group them."""
    return embedding_links(_table(spark, tables_dir, "embeddings"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language."""
    return predict_languages(_table(spark, tables_dir, "documents"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding with all others."""
    vectors = _table(spark, tables_dir, "embeddings")
    return top_inner_products(vectors.where(F.col("vec_id") % 50 == 0), vectors)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share four fifths of their four-word shingles."""
    return shingle_groups(_table(spark, tables_dir, "documents"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 tightest phrases of two to four words in every language."""
    return collocations(_table(spark, tables_dir, "documents"))


def infilling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange all documents for fill-in-the-middle training, and digest the results."""
    return infilling_digests(_table(spark, tables_dir, "documents"))


def licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find licence notices in all documents."""
    return licence_summary(_table(spark, tables_dir, "documents"))
