"""Expressions for the two columns that every operator reads from a documents table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64


def document_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return col("doc_id").cast("bigint").alias("doc_id")


def document_text() -> Column:
    """Return ``text``, converting null to an empty string and invalid UTF-8 bytes to replacement characters."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def text_hash() -> Column:
    """Return a fast hash of the text, used to distinguish rows with the same ID."""
    return xxhash64(col("text").cast("string")).alias("text_hash")
