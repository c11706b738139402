"""Train decision trees and random forests as Spark ML models.

Training is deterministic given the records and settings. It does not depend on the file layout or
on the number of cores or partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace

from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treelab.functions.expressions import index_of, aliased_columns, quoted, value_at
from treelab.model import TreeModel
from treelab.operators import training_rows
from treelab.operators.classifier import (
    FittedClassifier,
    FeatureSlot,
    build_feature_slots,
)
from treelab.operators.counting import aggregate_by_category
from treelab.operators.encoding import Vocabulary, fetch_vocabulary
from treelab.operators.forest import fit_forest, fit_tree
from treelab.operators.forest_rows import can_pack
from treelab.operators.parsing import filter_complete_records
from treelab.operators.scoring import encode, feature_columns, score_encoded
from treelab.operators.training_rows import KEY, REPEATS
from treelab.session import cached
from treelab.sources.shared_folder import get_shared_folder
from treelab.spec import FeatureSpec, TreeSettings

# Number of training iterations between checkpoints of the node ID cache.
CHECKPOINT_INTERVAL = 25

# Below this record count, Spark ML's object overhead for a single tree is negligible.
MIN_PACKED_TREE_RECORDS = 1_000_000

# Spark ML squares the bin count as a 32-bit integer, so larger values overflow.
_MAX_SQUARABLE_BINS = math.isqrt(2**31 - 1)


def train(
    records: DataFrame,
    spec: FeatureSpec,
    settings: TreeSettings = TreeSettings(),
    name: str = "model",
    key: str | None = None,
) -> TreeModel:
    """Fit a classifier and return it as a `TreeModel` that can score, be explained or be saved."""
    return fit(records, spec, settings, key=key).model(name)


def fit(
    records: DataFrame,
    spec: FeatureSpec,
    settings: TreeSettings = TreeSettings(),
    fixed_index: Mapping[str, Sequence[str]] | None = None,
    vocabulary: Vocabulary | None = None,
    key: str | None = None,
    repeats: str | None = None,
) -> FittedClassifier:
    """Fit a classifier on the complete records, scanning them once to index and once to encode.

    Categories and classes are indexed by descending frequency, unless `fixed_index` lists the
    values for that field or label. Passing the `vocabulary` of an earlier fit on the same records
    skips the first scan. Passing a unique `key` column avoids a shuffle. Without a key, `repeats`
    may name a column that holds the number of records each row represents.
    """
    with _encoded(
        records, spec, settings, fixed_index, vocabulary, key, repeats
    ) as training_set:
        return training_set.grow(settings)


def fit_with_surrogate(
    records: DataFrame,
    spec: FeatureSpec,
    settings: TreeSettings,
    surrogate_settings: TreeSettings,
    name: str = "model",
    key: str | None = None,
) -> tuple[FittedClassifier, TreeModel, FittedClassifier]:
    """Return a fitted classifier, its model, and a surrogate trained from the same cached rows."""
    with ExitStack() as stack:
        with _encoded(records, spec, settings, None, None, key, None) as training_set:
            fitted = training_set.grow(settings)
            teacher = fitted.model(name)
            features = aliased_columns(
                **dict(zip(feature_columns(teacher), map(quoted, teacher.fields)))
            )
            encoded_df = training_set.rows.select(
                *features, REPEATS, F.lit("scored").alias("status")
            )
            surrogate_set = _label_with_teacher(
                teacher, encoded_df, training_set.n_records, surrogate_settings
            )
            surrogate_set = replace(surrogate_set, n_merged=training_set.n_merged)
            if surrogate_settings.merge_repeats or settings.merge_repeats:
                surrogate_set = surrogate_set.laid_out(surrogate_settings)
            stack.enter_context(cached(surrogate_set.rows))
        return fitted, teacher, surrogate_set.grow(surrogate_settings)


def fit_surrogate(
    rows: DataFrame, teacher: TreeModel, settings: TreeSettings, key: str | None = None
) -> FittedClassifier:
    """Fit a surrogate on the predictions of `teacher` for the rows it can score.

    The surrogate reuses the teacher's indexes without counts, so their class indexes are
    comparable and both can score the same rows.
    """
    rows = rows.select(
        *map(quoted, teacher.fields),
        *aliased_columns(**_weight_and_key_exprs(key, "1")),
    )
    encoded_df = encode(rows, teacher, list(_weight_and_key_exprs(key, "1"))).filter(
        "status = 'scored'"
    )
    n_scorable = encoded_df.count()
    if not n_scorable:
        raise ValueError(
            f"{teacher.name!r} can score no row, so there is nothing to learn"
        )
    training_set = _label_with_teacher(
        teacher, encoded_df, n_scorable, settings
    ).laid_out(settings)
    with cached(training_set.rows):
        return training_set.grow(settings)


def fit_vocabulary(
    records: DataFrame,
    spec: FeatureSpec,
    max_categories: int = TreeSettings.max_categories,
    weight: str = "1",
) -> Vocabulary:
    """Index the label and the categorical features of complete records."""
    fields = [spec.label, *spec.categorical]
    counts_df = aggregate_by_category(records, fields, n_records=f"sum({weight})")
    vocabulary = fetch_vocabulary(counts_df, fields, max_categories)
    if not vocabulary[spec.label]:
        raise ValueError(
            "no record has a label and all features, so there is nothing to learn"
        )
    return vocabulary


def _weight_and_key_exprs(key: str | None, weight: str) -> dict[str, str]:
    return {REPEATS: f"bigint({weight})"} | ({KEY: quoted(key)} if key else {})


def _reindex_counts(counts: dict[str, int], values: Sequence[str]) -> dict[str, int]:
    unindexed_values = sorted(set(counts) - set(values))
    if unindexed_values:
        raise ValueError(
            f"the fixed index {list(values)} lacks the values {unindexed_values}"
        )
    return {value: counts.get(value, 0) for value in values}


@dataclass(frozen=True)
class _TrainingSet:
    """Encoded `rows` representing `n_records`; `n_merged` is the row count if duplicates are merged."""

    spec: FeatureSpec
    vocabulary: Vocabulary
    rows: DataFrame
    n_records: int
    n_merged: int | None = None

    def laid_out(self, settings: TreeSettings) -> _TrainingSet:
        if not settings.merge_repeats:
            rows = training_rows.explode_repeats(self.rows, self.n_records)
            return replace(self, rows=rows, n_merged=None)
        rows, n_merged = training_rows.merge_repeated_rows(
            self.rows, self.spec.continuous, settings.max_bins
        )
        return replace(self, rows=rows, n_merged=n_merged)

    def grow(self, settings: TreeSettings) -> FittedClassifier:
        spark = self.rows.sparkSession
        spec = self.spec
        vocabulary = self.vocabulary
        # Spark ML only checkpoints long runs if the session has a checkpoint directory.
        get_shared_folder(spark)
        slots = build_feature_slots(spec, vocabulary, settings.one_hot)
        max_cardinality = max(slot.n_values for slot in slots)
        n_bins = max(settings.max_bins, max_cardinality)
        if self.n_merged:
            # Above n_bins squared rows, Spark ML picks thresholds from an unweighted sample.
            # Merged rows are already binned, so raising the bin count only disables that sampling.
            n_bins = max(
                n_bins, min(math.isqrt(self.n_merged) + 1, _MAX_SQUARABLE_BINS)
            )
        estimator = _estimator(settings, n_bins)
        class_counts = vocabulary[spec.label]
        n_missing = max_cardinality - (self.n_merged or self.n_records)
        is_packable = n_missing <= 0 and can_pack(self.n_records, settings.n_trees)
        is_large = self.n_records >= MIN_PACKED_TREE_RECORDS and not self.n_merged
        if is_packable and _is_plain_forest(settings):
            classifier = fit_forest(
                self.rows, slots, spec.label, max(len(class_counts), 2), estimator
            )
        elif (
            is_packable
            and is_large
            and settings.n_trees == 1
            and _supports_packed_training(settings)
        ):
            classifier = fit_tree(
                self.rows, slots, spec.label, max(len(class_counts), 2), estimator
            )
        else:
            padded_df = training_rows.pad_rows(self.rows, n_missing)
            classifier = estimator.fit(
                _to_ml_input(padded_df, slots, spec.label, class_counts, settings)
            )
        return FittedClassifier(spark, spec, settings, vocabulary, classifier)


def _supports_packed_training(settings: TreeSettings) -> bool:
    """Return whether splits use only integer counts per field, so packing gives the same trees."""
    return not (
        settings.one_hot or settings.balance_classes or settings.impurity != "gini"
    )


def _is_plain_forest(settings: TreeSettings) -> bool:
    return settings.n_trees > 1 and _supports_packed_training(settings)


@contextmanager
def _encoded(
    records: DataFrame,
    spec: FeatureSpec,
    settings: TreeSettings,
    fixed_index: Mapping[str, Sequence[str]] | None,
    vocabulary: Vocabulary | None,
    key: str | None,
    repeats: str | None,
) -> Iterator[_TrainingSet]:
    """Index and encode the records, caching only compact numeric columns until the context exits."""
    if key and repeats:
        raise ValueError(
            "a row either has a record's key or stands for several records"
        )
    records = filter_complete_records(records, spec)
    weight = quoted(repeats) if repeats else "1"
    base_vocabulary = vocabulary or fit_vocabulary(
        records, spec, settings.max_categories, weight
    )
    vocabulary = {
        name: base_vocabulary[name] for name in (spec.label, *spec.categorical)
    }
    for name, values in (fixed_index or {}).items():
        vocabulary[name] = _reindex_counts(vocabulary[name], values)
    columns = {
        name: (
            index_of(name, vocabulary[name])
            if name in vocabulary
            else f"double({quoted(name)})"
        )
        for name in (*spec.features, spec.label)
    }
    encoded_df = records.select(
        *aliased_columns(**columns, **_weight_and_key_exprs(key, weight))
    )
    n_records = sum(vocabulary[spec.label].values())
    training_set = _TrainingSet(spec, vocabulary, encoded_df, n_records).laid_out(
        settings
    )
    with cached(training_set.rows):
        yield training_set


def _label_with_teacher(
    teacher: TreeModel, encoded_df: DataFrame, n_records: int, settings: TreeSettings
) -> _TrainingSet:
    """Build a training set from encoded rows, using the teacher's predictions as labels."""
    if settings.balance_classes:
        raise ValueError(
            "a surrogate follows its teacher, so its classes cannot be reweighted"
        )
    spec = FeatureSpec(
        teacher.fields, tuple(teacher.categories), label="predicted_label"
    )
    indexes = {spec.label: teacher.class_names, **teacher.categories}
    vocabulary = {name: dict.fromkeys(values, 0) for name, values in indexes.items()}
    columns = dict(zip(teacher.fields, feature_columns(teacher))) | {
        spec.label: "prediction"
    }
    passthrough_columns = [
        name for name in (REPEATS, KEY) if name in encoded_df.columns
    ]
    labelled_df = score_encoded(encoded_df, teacher, encoded_df.columns, ["prediction"])
    return _TrainingSet(
        spec,
        vocabulary,
        labelled_df.select(*aliased_columns(**columns), *passthrough_columns),
        n_records,
    )


def _to_ml_input(
    rows: DataFrame,
    slots: Sequence[FeatureSlot],
    label: str,
    class_counts: Mapping[str, int],
    settings: TreeSettings,
) -> DataFrame:
    """Build Spark ML's features, label and weight columns, marking categorical ones as nominal."""
    weight = f"double({REPEATS})"
    if settings.balance_classes:
        mean_class_count = sum(class_counts.values()) / len(class_counts)
        class_weights = [
            mean_class_count / max(count, 1) for count in class_counts.values()
        ]
        weight += f" * {value_at(quoted(label), class_weights, 'double')}"
    nominal_attrs = [
        {"idx": i, "num_vals": s.n_values} for i, s in enumerate(slots) if s.n_values
    ]
    feature_metadata = {"num_attrs": len(slots)}
    if nominal_attrs:
        feature_metadata["attrs"] = {"nominal": nominal_attrs}
    label_metadata = _nominal_metadata(max(len(class_counts), 2))
    return _with_feature_vector(rows, slots).select(
        F.col("_vector").alias("features", metadata={"ml_attr": feature_metadata}),
        F.col(quoted(label)).cast("double").alias("label", metadata=label_metadata),
        *aliased_columns(weight=weight),
    )


def _with_feature_vector(rows: DataFrame, slots: Sequence[FeatureSlot]) -> DataFrame:
    """Add the `_vector` feature column, which stays sparse for one-hot fields of any cardinality."""
    fields = list(dict.fromkeys(slot.field for slot in slots))
    one_hot_sizes = {
        slot.field: slot.n_categories for slot in slots if slot.hot_index is not None
    }
    if not one_hot_sizes:
        feature_array = F.expr(
            f"array({', '.join(f'double({quoted(name)})' for name in fields)})"
        )
        return rows.withColumn("_vector", array_to_vector(feature_array))
    input_columns = [f"_part{i}" for i in range(len(fields))]
    for name, column in zip(fields, input_columns):
        if name in one_hot_sizes:
            index = F.col(quoted(name)).alias(
                f"{column}_index", metadata=_nominal_metadata(one_hot_sizes[name])
            )
            rows = rows.select("*", index)
            rows = (
                OneHotEncoder(inputCol=f"{column}_index", outputCol=column)
                .fit(rows)
                .transform(rows)
            )
        else:
            rows = rows.withColumn(column, F.col(quoted(name)))
    return VectorAssembler(inputCols=input_columns, outputCol="_vector").transform(rows)


def _nominal_metadata(n_values: int) -> dict:
    return {"ml_attr": {"type": "nominal", "num_vals": n_values}}


def _estimator(
    settings: TreeSettings, n_bins: int
) -> DecisionTreeClassifier | RandomForestClassifier:
    common_params = {
        "weightCol": "weight",
        "maxDepth": settings.max_depth,
        "maxBins": n_bins,
        "impurity": settings.impurity,
        "seed": settings.seed,
    }
    if settings.n_trees == 1:
        return DecisionTreeClassifier(**common_params)
    return RandomForestClassifier(
        numTrees=settings.n_trees,
        cacheNodeIds=True,
        checkpointInterval=CHECKPOINT_INTERVAL,
        **common_params,
    )
