"""Configuration and helpers shared by the corpus jobs and the corpus pipeline."""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treelab.llm.packing import pack_pieces
from treelab.llm.quality import QualityModel, train_quality
from treelab.llm.tokens import tokenize_and_chunk

MIN_QUALITY = 0.7
MIN_TOXICITY = 0.5

# Exact deduplication is case-insensitive and keeps the document with the highest id (the newest).
EXACT_MATCHING = {"keep": "largest", "ignore_case": True}

SEQUENCE_TOKENS = 2048
END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"


class HoldoutFold(NamedTuple):
    """The documents held out from training, selected by a checksum of their ids."""

    n_folds: int
    number: int

    def holds(self) -> Column:
        """Return whether the row is held out. Rows with a null id are never held out."""
        checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
        return (checksum % self.n_folds).eqNullSafe(self.number)

    def rest_of(self, df: DataFrame) -> DataFrame:
        """Return the training rows, excluding this fold."""
        return df.filter(~self.holds())


LANGUAGE_MODEL_FOLD = HoldoutFold(5, 1)
TOXICITY_FOLD = HoldoutFold(5, 0)
QUALITY_FOLD = HoldoutFold(4, 2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents in `data_dir`, minus its holdout."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return train_quality(docs, QUALITY_FOLD.rest_of(labels))


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run `tokenize_and_chunk` with the tokenizer in `tokenizer_dir` (default `$TOKENIZER_DIR`)."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_and_chunk(docs, tokenizer_file, SEQUENCE_TOKENS, END_ID)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's placement, with a checksum in place of its token ids."""
    pieces = (
        tokenize_documents(docs, tokenizer_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS).select("record.*", "*").drop("record")
