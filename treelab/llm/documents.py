"""Shared helpers for reading document table columns and joining results back to source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def word_count() -> Column:
    """Return the number of words in `text`, or 0 for null."""
    return F.regexp_count(text_bytes().cast("string"), F.lit(WORD_PATTERN)).cast("long")


def document_key() -> Column:
    """Return a non-null composite key that is equal for rows with the same id and text."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text_bytes()).alias("text_hash"))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id` as long and `text` as binary, followed by `extra_cols`."""
    return docs.select(
        F.col("doc_id").cast("long"), text_bytes().alias("text"), *extra_cols
    )


def join_documents(docs: DataFrame, refs: DataFrame) -> DataFrame:
    """Join each row of `refs` (`doc_id`, `text_hash`, ...) to its full `document` struct.

    Documents are deduplicated by id and text, keeping an arbitrary row.
    """
    # Plain join key columns let the join reuse the deduplication shuffle.
    doc_id = F.col("doc_id").cast("long")
    id_cols = F.isnull(doc_id).alias("no_id"), F.coalesce(doc_id, F.lit(0)).alias("id")
    text_hash = F.xxhash64(text_bytes()).alias("text_hash")
    keys = ["no_id", "id", "text_hash"]
    keyed_docs = docs.select(*id_cols, text_hash, F.struct("*").alias("document"))
    return (
        keyed_docs.dropDuplicates(keys)
        .join(refs.select(*id_cols, "*"), keys)
        .drop("no_id", "id")
    )
