"""Predefined corpus jobs over the `documents`, `labels` and `embeddings` tables in a data directory.

Jobs that train a model also save it when `model_dir` is provided.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treelab.llm import recipe
from treelab.llm.classifier_store import save_classifier
from treelab.llm.documents import document_key, text_bytes, word_count
from treelab.llm.exact_duplicates import exact_duplicate_groups
from treelab.llm.katz import train_and_score
from treelab.llm.katz_store import save_katz
from treelab.llm.mixing import mix_sources
from treelab.llm.near_duplicates import near_duplicate_clusters
from treelab.llm.recipe import read_table
from treelab.llm.repeated_passages import remove_repeated_passages
from treelab.llm.sharding import assign_shards, document_size
from treelab.llm.top_k import quantise, top_k
from treelab.llm.toxicity import train_toxicity


def katz_scores(
    spark: SparkSession, data_dir: str, order: int = 3, model_dir: str | None = None
) -> DataFrame:
    """Train a Katz n-gram model on an 80% split and score every document.

    `score` is the log10 probability of the text; `base_score` is the smoothed unigram baseline.
    `n_known` of its `n_tokens` tokens are in the vocabulary. `train_tokens` is the training size.
    """
    docs = read_table(spark, data_dir, "documents")
    fold = recipe.LANGUAGE_MODEL_FOLD
    model, scores = train_and_score(docs, ~fold.holds(), order)
    if model_dir:
        save_katz(model, model_dir)
    return scores.select(
        "doc_id",
        fold.holds().alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.expr("pow(10, -score / n_tokens)").alias("perplexity"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack documents into training sequences, splitting only those that are too long.

    Returns one row per piece: its `start` and `length` in the document, the CRC-32 of its token
    ids, its `sequence_id` and `offset`, and its partition's sequence count with its lower bound.
    """
    return recipe.build_packing_plan(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def top_inner_products(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    query_every: int = 100,
    scale: int = 1024,
) -> DataFrame:
    """Find the exact top `k` matches for each embedding whose id is a multiple of `query_every`.

    Vectors are quantised (scaled and floored), so scores are integers and fully reproducible.
    """
    vector = quantise(F.col("embedding"), scale).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k(vectors.filter(F.col("vec_id") % query_every == 0), vectors, k)


def toxicity_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train on 80% of the labels and predict each document's probability of being toxic."""
    docs = read_table(spark, data_dir, "documents")
    fold = recipe.TOXICITY_FOLD
    model = train_toxicity(docs, fold.rest_of(read_table(spark, data_dir, "labels")))
    if model_dir:
        save_classifier(spark, model, model_dir)
    return _build_predictions(docs, fold, model.score(), recipe.MIN_TOXICITY)


def quality_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train on 75% of the labels and predict each document's probability of being high quality."""
    docs = read_table(spark, data_dir, "documents")
    model = recipe.train_quality_model(spark, data_dir)
    if model_dir:
        save_classifier(spark, model, model_dir)
    return _build_predictions(
        docs, recipe.QUALITY_FOLD, model.score(), recipe.MIN_QUALITY
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 24
) -> DataFrame:
    """Assign each document a `slot` in one of `n_shards` shards of nearly equal byte size.

    `law` names the balancing metric. `grown_shard` is null, as adding a shard moves all boundaries.
    """
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        document_size().alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.xxhash64(text_bytes()).alias("text_hash"),
    )
    sharded = assign_shards(
        records, n_shards, F.col("size"), F.col("text_hash"), F.col("doc_id")
    )
    return sharded.selectExpr(
        "record.doc_id",
        "record.size",
        "record.text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance sources by temperature sampling, returning one row per document occurrence.

    The token budget equals the corpus size. Sort by `progress` to get the training order.
    """
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (word_count() + 1).alias("n_tokens"),
        document_key().alias("key"),
    )
    mixed = mix_sources(records, F.col("source"), F.col("n_tokens"), F.col("key"))
    return mixed.select("record.doc_id", "record.source", "*").drop("record")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by weighted Jaccard similarity of 5-word shingles, at a 0.8 threshold."""
    return near_duplicate_clusters(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by case-insensitive text and mark the last of each group as kept."""
    docs = read_table(spark, data_dir, "documents")
    return exact_duplicate_groups(docs, **recipe.EXACT_MATCHING).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's 13-word spans that also occur in a document with a smaller id.

    Returns the word count, the number of words removed, and the SHA-256 of the remaining text.
    """
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).selectExpr("doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256")


def _build_predictions(
    docs: DataFrame, fold: recipe.HoldoutFold, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", fold.holds().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
