"""Shared helpers for the two text classifiers: label joins, logistic regression and scoring."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treelab.llm.documents import select_id_and_text

MAX_BROADCAST_LABELS = 2_000_000


def join_labels(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Return `doc_id`, binary `text` and `label` for rows of `docs` labelled 0 or 1 in `labels`.

    Null ids and other label values are ignored. An id with conflicting labels resolves to 1.
    """
    valid_labels = (
        labels.select(
            F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label")
        )
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    if labels.count() <= MAX_BROADCAST_LABELS:
        valid_labels = F.broadcast(valid_labels)
    return select_id_and_text(docs).join(valid_labels, "doc_id")


def sum_by_class(examples: DataFrame, value: Column) -> tuple[int, int]:
    """Return the sums of `value` for class 0 and class 1."""
    totals = dict(examples.groupBy("label").agg(F.sum(value)).collect())
    return totals.get(0, 0), totals.get(1, 0)


def fit_logistic(
    examples: DataFrame, n_features: int, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression of `label` on `features` and return its weights and intercept.

    The L2 penalty is applied without standardization, since the feature scales are meaningful.
    If there are no features or a class is missing, the model predicts the class 1 prior with
    Laplace (add-one) smoothing.
    """
    n_negative, n_positive = sum_by_class(examples, F.lit(1))
    if not (n_features and n_negative and n_positive):
        return np.zeros(n_features), math.log((n_positive + 1) / (n_negative + 1))
    reg_param = penalty / (n_negative + n_positive)
    model = LogisticRegression(regParam=reg_param, standardization=False).fit(examples)
    return model.coefficients.toArray(), model.intercept


def sigmoid(log_odds: float) -> float:
    """Convert log odds to a probability without overflow."""
    return 0.5 + 0.5 * math.tanh(log_odds / 2)


def apply_text_udf(
    text: Column, func_factory: Callable[[], Callable], result_type: str
) -> Column:
    """Apply a function to the bytes in `text`. Each task calls `func_factory` once to create it."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            yield pa.array([func(value.as_py()) for value in texts])

    return F.arrow_udf(apply, result_type)(text)
