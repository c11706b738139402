"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage consumes the full output of the previous stage, and all but the last return their input
columns unchanged. Null ids, null sources and extra columns pass through, and empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treelab.llm import recipe
from treelab.llm.exact_duplicates import drop_exact_duplicates
from treelab.llm.mixing import mix_documents
from treelab.llm.near_duplicates import drop_near_duplicates
from treelab.llm.packing import pack_pieces
from treelab.llm.tables import TempTableScope, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that score below the quality threshold, including null and blank texts.

    The classifier is trained on the `documents` and `labels` tables in `sf_dir`, so `docs` does not
    need labels. If `sf_dir` contains no labelled text, every document is filtered out.
    """
    return docs.filter(
        recipe.train_quality_model(spark, sf_dir).score() >= recipe.MIN_QUALITY
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by case-insensitive text, keeping exactly one row with the largest id."""
    return drop_exact_duplicates(docs, **recipe.EXACT_MATCHING)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping one row with the smallest id per cluster."""
    return drop_near_duplicates(docs)


def even_out_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, returning one row per sampled occurrence."""
    return mix_documents(docs).select("record.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token `ids`, `sequence_id` and `offset`.

    The offset is relative to the sequence. A repeated document is packed once per occurrence.
    """
    packed_df = pack_pieces(recipe.tokenize_documents(docs), recipe.SEQUENCE_TOKENS)
    return packed_df.select("record.*", "sequence_id", "offset")


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", even_out_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is written to the shared folder as Parquet and deleted once the next stage's
    output has been written.
    """
    docs = recipe.read_table(spark, sf_dir, "documents")
    with TempTableScope() as pipeline_scope:
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            materialize = (
                stored if stage_number == len(STAGES) else pipeline_scope.store
            )
            with TempTableScope() as stage_scope:
                previous_df, docs = docs, materialize(
                    stage_scope.adopt(stage, spark, docs, sf_dir)
                )
            if stage_number > 1:
                pipeline_scope.release(previous_df)
    return docs
