"""Corpus jobs: each takes a Spark session and the folder that holds the tables
(``<table>.parquet``) and returns one row per document, page or conversation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm import alignment, chat, common_lines, decontaminate, exact_dedup, language, mixing, near_dedup, quality, token_counts, token_files, warc, whitening
from curata.session import new_run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    return quality.quality_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages as WARC and returns the records as read back."""
    folder = new_run_dir(spark, "archives")
    warc.write_archives(_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document."""
    return token_counts.token_counts(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json", tokenizer_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the ids."""
    docs = _table(spark, data_dir, "documents")
    held_out = quality.in_fold(F.col("doc_id"), 4, 2)
    found = language.identify(docs, language.train(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Formats conversations for training, stores them and returns one row of
    digests per conversation as read back."""
    path = f"{new_run_dir(conversations.sparkSession, 'chat')}/turns"
    chat.format_turns(conversations).write.parquet(path)
    return chat.read_back(conversations.sparkSession.read.parquet(path))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mix(_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of those with an equal text."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents as compact token files and returns what they hold."""
    folder = new_run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json", tokenizer_dir), folder)
    return token_files.read_token_digests(spark, folder)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items."""
    return decontaminate.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    names = ("byte_bpe_50k.json", "piece_bpe_32k.model")
    documents, _ = alignment.align(_table(spark, data_dir, "documents"), *[_tokenizer(n, tokenizer_dir) for n in names])
    return documents


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings projected on their main components, with variance 1 each."""
    rows = whitening.whiten(_table(spark, data_dir, "embeddings"))
    return rows.withColumnRenamed("id", "vec_id").withColumn("deviation", F.col("deviation").try_cast("bigint"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures and verdict of every document by its words and its common lines."""
    return common_lines.CommonLines(_table(spark, data_dir, "documents")).verdicts().drop("text_key")
