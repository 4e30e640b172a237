"""Telling documents apart by id and text.

An id may be missing, or several texts may share it.  So what is decided about a
document is joined back by its id, where null equals null, and a hash of its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keyed(docs: DataFrame, *columns: str) -> DataFrame:
    """doc_id, text, the named columns and text_key (a hash of the text)."""
    return docs.select("doc_id", "text", *columns, F.xxhash64("text").alias("text_key"))


def same_row(doc_id: str, text_key: str) -> Column:
    """Whether a document has the id and text that two other columns name."""
    return F.col("doc_id").eqNullSafe(F.col(doc_id)) & (F.xxhash64("text") == F.col(text_key))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents, all columns, whose doc_id and text_key ``rejected`` lacks."""
    rejected = rejected.select(F.col("doc_id").alias("rejected_id"), F.col("text_key").alias("rejected_text")).distinct()
    return docs.join(rejected, same_row("rejected_id", "rejected_text"), "left_anti")
