"""Tree depth tuning and feature selection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from fractions import Fraction
from functools import partial
from statistics import mean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treelab.functions.expressions import index_of, aliased_columns, quoted
from treelab.functions.scores import gini_gain
from treelab.operators.classifier import FittedClassifier
from treelab.operators.counting import aggregate_by_numeric_value
from treelab.operators.parsing import filter_complete_records
from treelab.operators.running import running_totals
from treelab.operators.scoring import score
from treelab.operators.traffic import error_by_depth, node_traffic
from treelab.operators.training import fit, train
from treelab.session import cached, run_concurrently
from treelab.sources.literal_rows import create_literal_dataframe
from treelab.sources.shared_folder import checkpointed
from treelab.spec import FeatureSpec, TreeSettings

# Gains within this tolerance are treated as ties, which resolve to the smallest threshold.
GAIN_TOLERANCE = 1e-12

_FOLD_SCHEMA = (
    "max_depth int, fold int, n_train bigint, n_test bigint, n_correct bigint, "
    "mean_accuracy double, is_best boolean"
)
_STEP_SCHEMA = (
    "step_no int, field_name string, importance double, is_dropped boolean, "
    "n_test bigint, accuracy double"
)


def cross_validate_depths(
    records: DataFrame,
    key: str,
    spec: FeatureSpec,
    settings: TreeSettings,
    depths: Sequence[int],
    n_folds: int,
) -> DataFrame:
    """Return one row per depth and non-empty fold; `is_best` marks the most accurate depth.

    A record's fold is its integer key modulo `n_folds`. Records with a category unseen in training
    count as misclassified. Trees are built greedily, so a shallow tree is a truncated deep one:
    each fold is trained once and evaluated at every depth in a single pass.
    """
    if settings.n_trees > 1:
        raise ValueError(
            "depths are compared by cutting off a single tree, not a forest"
        )
    spark = records.sparkSession
    cv_settings = replace(settings, max_depth=max(depths))
    folds_df = filter_complete_records(records, spec).selectExpr(
        *map(quoted, [key, *spec.columns]),
        f"int(pmod({quoted(key)}, {int(n_folds)})) AS _fold",
    )

    def evaluate_fold(fold: int) -> dict[int, int]:
        if len(fold_sizes) == 1:
            return dict.fromkeys(depths, 0)
        model = train(folds_df.filter(f"_fold != {fold}"), spec, cv_settings, key=key)
        errors = error_by_depth(
            node_traffic(folds_df.filter(f"_fold = {fold}"), model, spec.label)
        )
        correct_by_depth = dict(
            errors.selectExpr("max_depth", "n_records - n_wrong").collect()
        )
        return {
            depth: correct_by_depth[min(depth, max(correct_by_depth))]
            for depth in depths
        }

    fold_sizes = dict(sorted(folds_df.groupBy("_fold").count().collect()))
    if not fold_sizes:
        return create_literal_dataframe(spark, [], _FOLD_SCHEMA)
    correct_counts = run_concurrently(
        spark, [partial(evaluate_fold, fold) for fold in fold_sizes]
    )

    def mean_accuracy(depth: int) -> Fraction:
        return mean(
            Fraction(n[depth], size)
            for n, size in zip(correct_counts, fold_sizes.values())
        )

    best_depth = max(sorted(depths), key=mean_accuracy)
    n_total = sum(fold_sizes.values())
    rows = [
        (
            depth,
            fold,
            n_total - size,
            size,
            n[depth],
            float(mean_accuracy(depth)),
            depth == best_depth,
        )
        for depth in depths
        for n, (fold, size) in zip(correct_counts, fold_sizes.items())
    ]
    return create_literal_dataframe(spark, rows, _FOLD_SCHEMA)


def eliminate_fields(
    training: DataFrame,
    test: DataFrame,
    spec: FeatureSpec,
    settings: TreeSettings,
    n_to_drop: int,
    key: str | None = None,
) -> DataFrame:
    """Run recursive feature elimination for `n_to_drop` steps, breaking importance ties by name.

    Returns one row per `step_no` and remaining field. Every step uses the same training and test
    records: those with no missing values or unseen categories in any of the original fields.
    """
    if n_to_drop >= len(spec.fields):
        raise ValueError(f"cannot drop {n_to_drop} of {len(spec.fields)} fields")
    spark = training.sparkSession
    training = filter_complete_records(training, spec)
    dropped = {}
    classifiers = [fit(training, spec, settings, key=key)]
    for step_no in range(n_to_drop):
        previous = classifiers[-1]
        importances = classifiers[-1].importances()
        dropped[step_no] = min(sorted(importances), key=importances.get)
        remaining = previous.spec.without(dropped[step_no])
        classifiers.append(
            fit(training, remaining, settings, vocabulary=previous.vocabulary, key=key)
        )

    test = filter_complete_records(test, spec).select(*map(quoted, spec.columns))
    for name in spec.categorical:
        test = test.filter(
            f"{index_of(name, classifiers[0].vocabulary[name])} IS NOT NULL"
        )

    def evaluate(fitted: FittedClassifier) -> tuple[int, float | None]:
        scored = score(test, fitted.model("candidate"), [spec.label], [])
        is_correct = f"predicted_label = string({quoted(spec.label)})"
        return scored.selectExpr("count(*)", f"avg(int({is_correct}))").first()

    with cached(test):
        metrics = run_concurrently(
            spark, [partial(evaluate, fitted) for fitted in classifiers]
        )
    rows = [
        (step_no, name, importance, name == dropped.get(step_no), *metrics[step_no])
        for step_no, fitted in enumerate(classifiers)
        for name, importance in fitted.importances().items()
    ]
    return create_literal_dataframe(spark, rows, _STEP_SCHEMA)


def find_best_thresholds(
    records: DataFrame, fields: Sequence[str], label: str
) -> DataFrame:
    """Find the threshold with the highest Gini gain for each numeric field, given a 0/1 label.

    Evaluates every midpoint between adjacent values, without binning. Nulls are ignored per field,
    and fields with fewer than two distinct values are omitted from the result.
    """
    label = quoted(label)
    counts = aggregate_by_numeric_value(
        records.filter(f"{label} IN (0, 1)"),
        fields,
        n0=f"count_if({label} = 0)",
        n1=f"count_if({label} = 1)",
    )
    cumulative = running_totals(
        counts, ["field_name"], ["value"], sums=["n0", "n1"], maxima=["value"]
    )
    candidates = checkpointed(
        cumulative.filter("value_before IS NOT NULL").selectExpr(
            "field_name",
            "n0_total + n1_total AS n_records",
            "(value_before + value) / 2 AS threshold",
            "n0_before + n1_before AS n_left",
            f"{gini_gain(['n0_before', 'n1_before'], ['n0_total', 'n1_total'])} AS gain",
        )
    )
    # Small enough to broadcast: one row per field.
    max_gains = F.broadcast(
        candidates.groupBy("field_name").agg(*aliased_columns(largest_gain="max(gain)"))
    )
    best = candidates.join(max_gains, "field_name").filter(
        f"gain >= largest_gain - {GAIN_TOLERANCE}"
    )
    return best.groupBy("field_name", "n_records").agg(
        *aliased_columns(
            threshold="min(threshold)",
            n_left="min(n_left)",
            gain="min_by(gain, threshold)",
        )
    )
