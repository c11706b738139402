"""A toxicity classifier: logistic regression on character n-grams with naive Bayes scaling.

Features are hashed character n-grams of the lowercased text. Feature values use sublinear term
frequency with mild length normalization, since a long text contains many n-grams by chance. Each
value is scaled by the naive Bayes log-count ratio: the log of how much more often the n-gram occurs
in toxic texts than in clean ones. With uniform regularization, the regression therefore favors the
n-grams that naive Bayes finds informative (Wang and Manning, 2012).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from treelab.llm.documents import text_bytes
from treelab.llm.supervised import (
    sum_by_class,
    fit_logistic,
    join_labels,
    sigmoid,
    apply_text_udf,
)
from treelab.llm.tables import TempTableScope, hash_bucket
from treelab.llm.tasks import ColumnBatch, Record, map_partitions, iter_text_blocks

HASH_BITS = 22
BLOCK_BYTES = 4 * 2**20
SLICE_CHARACTERS = 2**18
FIT_TASK_BYTES = 8 * 2**20

# A counting task emits one row per observed bucket, and even a small input hits all the common
# ones. More text per task therefore reduces shuffle size, while its count array stays at 32 MB.
COUNT_TASK_BYTES = 64 * 2**20
COUNT_BATCH_ROWS = 2**18

# Approximate maximum buckets per aggregation task. Spark would size tasks by compressed bytes.
SUM_TASK_BUCKETS = 2**18

# Beyond roughly this text length, feature values decay with the fourth root of the length.
LENGTH_DECAY_BYTES = 2000

# An odd multiplier near 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters for the toxicity classifier.

    Feature selection keeps the top n-grams with a chi-squared statistic of at least `min_evidence`,
    clamping their number between `min_features` and `max_features`. `smoothing` is the number of
    pseudo-documents containing every n-gram, and `penalty` is the L2 regularization strength.

    N-gram counts and ratios are computed over all examples. The regression makes many passes, so it
    is fitted on a sample of up to about `max_fit_bytes` of text per class.
    """

    shortest: int = 3
    longest: int = 6
    min_evidence: float = 15.0
    min_features: int = 64
    max_features: int = 2**16
    smoothing: float = 1.0
    penalty: float = 1.0
    max_fit_bytes: int = 16 * 2**20


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier with one log-odds weight per selected hash bucket."""

    settings: ToxicitySettings
    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self) -> Column:
        """Return the toxicity probability of the full `text`. Null or empty text has no features."""
        return apply_text_udf(text_bytes(), self._scorer, "double")

    def _scorer(self) -> Callable[[bytes], float]:
        extract_features = _make_feature_extractor(self.buckets, self.settings)

        def score(text: bytes) -> float:
            indices, values = extract_features(text)
            return sigmoid(self.intercept + self.weights[indices] @ values)

        return score


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train a toxicity classifier on the rows of `docs` that have a label in `labels`.

    Null labels are ignored, and an id with conflicting labels is treated as toxic. If either class
    is missing, every text scores the smoothed fraction of toxic examples, or 0.5 with no examples.
    """
    with TempTableScope() as temp_tables:
        examples = temp_tables.store(join_labels(docs, labels, label))
        class_bytes = sum_by_class(examples, F.length("text") + 1)
        n_cores = docs.sparkSession.sparkContext.defaultParallelism
        n_count_tasks = max(n_cores, math.ceil(sum(class_bytes) / COUNT_TASK_BYTES))
        buckets, ratios = log_count_ratios(examples.coalesce(n_count_tasks), settings)
        sample_rates = [
            settings.max_fit_bytes / max(size, settings.max_fit_bytes)
            for size in class_bytes
        ]
        uniform_hash = hash_bucket(2**53, "doc_id", "text") / 2**53
        sample = examples.filter(uniform_hash < F.get(F.lit(sample_rates), "label"))
        schema = StructType().add("label", "integer").add("features", VectorUDT())
        vectors = map_partitions(
            sample, partial(_vectorize_examples, buckets, ratios, settings), schema
        )
        n_tasks = math.ceil(2 * settings.max_fit_bytes / FIT_TASK_BYTES)
        vectors = temp_tables.store(vectors).coalesce(n_tasks)
        weights, intercept = fit_logistic(vectors, len(buckets), settings.penalty)
    # Sampling the classes at different rates only shifts the intercept.
    intercept += math.log(sample_rates[0] / sample_rates[1])
    return ToxicityModel(settings, buckets, weights * ratios, intercept)


def log_count_ratios(
    examples: DataFrame, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets selected by chi-squared and their naive Bayes log-count ratios."""
    n_clean, n_toxic = map(float, sum_by_class(examples, F.lit(1)))
    if not (n_clean and n_toxic):
        return np.zeros(0, dtype=np.int64), np.zeros(0)
    n_texts = n_clean + n_toxic
    n_tasks = max(2**HASH_BITS // SUM_TASK_BUCKETS, examples.rdd.getNumPartitions())
    # Each task emits a bucket only once, so map-side aggregation would build a needless hash table.
    counts = (
        map_partitions(
            examples, partial(_count, settings), "bucket long, clean long, toxic long"
        )
        .repartition(n_tasks, "bucket")
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    clean, toxic = F.col("clean"), F.col("toxic")
    # Yates's correction keeps an n-gram seen in only one or two texts from looking significant.
    corrected_diff = F.greatest(
        F.abs(toxic * n_clean - clean * n_toxic) - n_texts / 2, F.lit(0)
    )
    marginal_product = (clean + toxic) * (n_texts - clean - toxic) * n_clean * n_toxic
    chi_squared = F.coalesce(
        F.try_divide(n_texts * corrected_diff * corrected_diff, marginal_product),
        F.lit(0),
    )
    smoothing_rate = settings.smoothing / n_texts
    ratio = F.log(
        (toxic / n_toxic + smoothing_rate) / (clean / n_clean + smoothing_rate)
    )
    top_features = (
        counts.select("bucket", ratio.alias("ratio"), chi_squared.alias("evidence"))
        .orderBy(F.desc("evidence"), F.abs("ratio").desc(), "bucket")
        .limit(settings.max_features)
    )
    with TempTableScope() as temp_tables:
        top_features = (
            temp_tables.store(top_features)
            .toArrow()
            .sort_by([("evidence", "descending")])
        )
    n_significant = (top_features["evidence"].to_numpy() >= settings.min_evidence).sum()
    selected = top_features.slice(0, max(n_significant, settings.min_features))
    return selected["bucket"].to_numpy(), selected["ratio"].to_numpy()


def ngram_buckets(text: bytes, settings: ToxicitySettings) -> Iterator[np.ndarray]:
    """Yield the hash bucket of every n-gram of the lowercased text, space-padded at both ends.

    Buckets are yielded in chunks to limit memory overhead on very long texts.
    """
    padded = f" {text.decode(errors='replace').lower()} "
    for start in range(0, len(padded), SLICE_CHARACTERS):
        chunk = padded[start : start + SLICE_CHARACTERS + settings.longest - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), dtype="<u4")
        hashes = np.zeros(len(code_points) + 1, dtype=np.uint32)
        bucket_arrays = []
        for length in range(1, settings.longest + 1):
            hashes = (hashes[:-1] ^ code_points[length - 1 :]) * _HASH_MULTIPLIER
            if length >= settings.shortest:
                bucket_arrays.append(hashes[:SLICE_CHARACTERS] >> (32 - HASH_BITS))
        yield np.concatenate(bucket_arrays)


def _count(
    settings: ToxicitySettings, examples: Iterator[Record]
) -> Iterator[ColumnBatch]:
    """Yield the per-class document frequency of each bucket within one partition."""
    counts = np.zeros((2, 2**HASH_BITS), dtype=np.int32)
    for example in examples:
        # NumPy fancy indexing increments a duplicate index only once.
        counts[example["label"]][
            reduce(np.union1d, ngram_buckets(example["text"], settings))
        ] += 1
    buckets = np.flatnonzero(counts.any(axis=0))
    for start in range(0, len(buckets), COUNT_BATCH_ROWS):
        batch = buckets[start : start + COUNT_BATCH_ROWS]
        # Sort by count: adjacent rows with equal counts compress far better in the shuffle.
        batch = batch[np.lexsort(counts[:, batch])]
        yield {"bucket": batch, "clean": counts[0, batch], "toxic": counts[1, batch]}


def _make_feature_extractor(
    buckets: np.ndarray, settings: ToxicitySettings
) -> Callable[[bytes], tuple[np.ndarray, np.ndarray]]:
    """Build a function that maps a text to sorted indices into `buckets` and feature values."""
    bucket_to_index = np.full(2**HASH_BITS, -1, dtype=np.int32)
    bucket_to_index[buckets] = np.arange(len(buckets))
    is_selected = bucket_to_index >= 0

    def extract_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
        matched = [
            chunk.compress(is_selected.take(chunk))
            for chunk in ngram_buckets(text, settings)
        ]
        indices, counts = np.unique(
            bucket_to_index.take(np.concatenate(matched)), return_counts=True
        )
        return (
            indices,
            np.log2(1 + counts) / (1 + len(text) / LENGTH_DECAY_BYTES) ** 0.25,
        )

    return extract_features


def _vectorize_examples(
    buckets: np.ndarray,
    ratios: np.ndarray,
    settings: ToxicitySettings,
    examples: Iterator[Record],
) -> Iterator[ColumnBatch]:
    extract_features = _make_feature_extractor(buckets, settings)
    for block in iter_text_blocks(examples, BLOCK_BYTES):
        sparse_vectors = [
            {
                "type": 0,
                "size": len(buckets),
                "indices": indices,
                "values": ratios[indices] * values,
            }
            for indices, values in map(extract_features, block["text"])
        ]
        yield {"label": block["label"], "features": sparse_vectors}
