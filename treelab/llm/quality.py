"""A quality classifier based on which of two Zstandard dictionaries compresses a text better.

One dictionary is trained on good text and one on bad. A text is compressed with both, chunk by
chunk, because in one long stream the compressor's history would soon outweigh the dictionary.
The bits that the good dictionary saves per byte of text are converted to a probability by a
logistic regression fitted on labelled texts held out from dictionary training.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import xxhash
import zstandard
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treelab.llm.documents import text_bytes
from treelab.llm.supervised import (
    sum_by_class,
    fit_logistic,
    join_labels,
    sigmoid,
    apply_text_udf,
)
from treelab.llm.tables import TempTableScope, hash_bucket
from treelab.llm.tasks import (
    ColumnBatch,
    Record,
    rows_to_columns,
    map_partitions,
    iter_text_blocks,
)
from treelab.session import run_concurrently

BLOCK_BYTES = 4 * 2**20


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters of the quality classifier.

    Each dictionary is trained on at most `max_sample_chunks` chunks, sampled uniformly from its
    class; only these samples are collected to the driver. Compression savings are smoothed with a
    prior of `prior_bytes` of typical text, since very short texts carry little signal.
    """

    dictionary_bytes: int = 110 * 1024
    chunk_bytes: int = 1024
    max_sample_chunks: int = 8192
    level: int = 3
    prior_bytes: int = 128


@dataclass(frozen=True)
class CompressionDictionaries:
    """One or more `pairs` of (bad text, good text) compression dictionaries."""

    settings: QualitySettings
    pairs: Sequence[tuple[bytes, bytes]]

    def measurer(self) -> Callable[[bytes], list[float]]:
        """Return a feature extractor for a text's mean bits saved per byte and its prior weight."""
        compressor_pairs = [tuple(map(self._compressor, pair)) for pair in self.pairs]
        chunk_bytes = self.settings.chunk_bytes
        prior = self.settings.prior_bytes

        def featurize(text: bytes) -> list[float]:
            bytes_saved = sum(
                len(bad.compress(chunk)) - len(good.compress(chunk))
                for chunk in split_into_chunks(text, chunk_bytes)
                for bad, good in compressor_pairs
            )
            return [
                8 * bytes_saved / len(compressor_pairs) / (len(text) + prior),
                prior / (len(text) + prior),
            ]

        return featurize

    def _compressor(self, dictionary: bytes) -> zstandard.ZstdCompressor:
        dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        return zstandard.ZstdCompressor(
            self.settings.level, dict_data, write_dict_id=False
        )


@dataclass(frozen=True)
class QualityModel:
    """The dictionaries and the logistic regression that calibrates their compression savings."""

    dictionaries: CompressionDictionaries
    weights: np.ndarray
    intercept: float

    def score(self) -> Column:
        """Return the probability that the full `text` is good. Null or blank text scores 0."""
        return apply_text_udf(text_bytes(), self._scorer, "double")

    def _scorer(self) -> Callable[[bytes], float]:
        featurize = self.dictionaries.measurer()

        def score(text: bytes) -> float:
            return (
                sigmoid(self.intercept + self.weights @ featurize(text))
                if text.strip()
                else 0.0
            )

        return score


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Train a dictionary pair on each of two folds of the labelled texts, calibrated on the other.

    Duplicate texts share a fold. If a fold is missing a class, all examples are used in both steps.
    Null labels and empty texts are ignored, and an id with conflicting labels counts as good. Unless
    both classes are present, texts score the smoothed positive rate, or 0.5 with no examples.
    """
    with TempTableScope() as temp_tables:
        examples = join_labels(docs, labels, label).withColumn(
            "n_bytes", F.length("text")
        )
        examples = examples.filter("n_bytes > 0").withColumn(
            "half", hash_bucket(2, "text")
        )
        examples = temp_tables.store(examples)
        folds = [examples.filter(F.col("half") == fold_id) for fold_id in (0, 1)]
        if examples.select("half", "label").distinct().count() < 4:
            folds = [examples]
        training_jobs = (
            partial(_train_dictionary_pair, fold, settings) for fold in folds
        )
        pairs = run_concurrently(docs.sparkSession, training_jobs)
        features = (
            _extract_features(holdout_fold, CompressionDictionaries(settings, [pair]))
            for pair, holdout_fold in zip(pairs, reversed(folds))
        )
        features = temp_tables.store(reduce(DataFrame.union, features))
        # Light regularization keeps the weights finite when the classes are perfectly separable.
        weights, intercept = fit_logistic(features, n_features=2, penalty=0.02)
    return QualityModel(CompressionDictionaries(settings, pairs), weights, intercept)


def split_into_chunks(text: bytes, size: int) -> Iterator[bytes]:
    """Yield chunks of at most `size` bytes, splitting after a newline in the second half if any."""
    start = 0
    while start < len(text):
        end = start + size
        if end < len(text):
            end = text.rfind(b"\n", start + size // 2, end) + 1 or end
        yield text[start:end]
        start = end


def remove_common_lines(samples: Sequence[Sequence[bytes]]) -> list[list[bytes]]:
    """Remove lines that occur in every sample from each sample's chunks.

    Boilerplate carries no quality signal, but it would dominate a short text's score if it happened
    to end up in only one of the dictionaries.
    """
    common_lines = set.intersection(
        *(set(b"\n".join(chunks).split(b"\n")) for chunks in samples)
    )

    def strip_boilerplate(chunk: bytes) -> bytes:
        return b"\n".join(
            line for line in chunk.split(b"\n") if line not in common_lines
        )

    return [list(filter(None, map(strip_boilerplate, chunks))) for chunks in samples]


def _extract_features(
    examples: DataFrame, dictionaries: CompressionDictionaries
) -> DataFrame:
    features = apply_text_udf(F.col("text"), dictionaries.measurer, "array<double>")
    return examples.select("label", array_to_vector(features).alias("features"))


def _train_dictionary_pair(
    examples: DataFrame, settings: QualitySettings
) -> tuple[bytes, bytes]:
    samples = [
        _sample_chunks(examples.filter(F.col("label") == label), total_bytes, settings)
        for label, total_bytes in enumerate(sum_by_class(examples, F.col("n_bytes")))
    ]
    bad_chunks, good_chunks = remove_common_lines(samples)
    return _build_dictionary(bad_chunks, settings), _build_dictionary(
        good_chunks, settings
    )


def _sample_chunks(
    examples: DataFrame, total_bytes: int, settings: QualitySettings
) -> list[bytes]:
    """Sample distinct chunks by hash from texts with a combined size of `total_bytes`."""
    size = settings.chunk_bytes
    max_chunks = settings.max_sample_chunks
    sample_fn = partial(
        _sample_partition_chunks, size, max_chunks * size / max(total_bytes, 1)
    )
    sampled = map_partitions(
        examples.select("text"), sample_fn, "chunk binary, draw double"
    )
    return (
        sampled.distinct()
        .orderBy("draw")
        .limit(max_chunks)
        .toArrow()["chunk"]
        .to_pylist()
    )


def _sample_partition_chunks(
    size: int, rate: float, examples: Iterator[Record]
) -> Iterator[ColumnBatch]:
    for block in iter_text_blocks(examples, BLOCK_BYTES):
        chunks = {
            chunk for text in block["text"] for chunk in split_into_chunks(text, size)
        }
        hashed_chunks = (
            (chunk, xxhash.xxh3_64_intdigest(chunk) / 2**64) for chunk in chunks
        )
        if sampled := [
            {"chunk": chunk, "draw": key} for chunk, key in hashed_chunks if key < rate
        ]:
            yield rows_to_columns(*sampled)


def _build_dictionary(chunks: Sequence[bytes], settings: QualitySettings) -> bytes:
    """Train a dictionary, falling back to the raw text if there is too little to train on."""
    try:
        size = settings.dictionary_bytes
        level = settings.level
        return zstandard.train_dictionary(
            size, list(chunks), k=200, d=8, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(chunks)[: settings.dictionary_bytes]
