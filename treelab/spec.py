"""Feature specifications and training hyperparameters."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class FeatureSpec:
    """A flat record's feature fields in column order, the categorical subset, and the label column."""

    fields: tuple[str, ...]
    categorical: tuple[str, ...] = ()
    label: str = "label"

    def __post_init__(self):
        self._require_known(self.categorical)
        if len(set(self.columns)) < len(self.columns):
            raise ValueError(f"field names repeat in {self.columns}")

    @property
    def continuous(self) -> tuple[str, ...]:
        return tuple(name for name in self.fields if name not in self.categorical)

    @property
    def features(self) -> tuple[str, ...]:
        """The fields in feature vector order: categorical, then continuous."""
        return (*self.categorical, *self.continuous)

    @property
    def columns(self) -> tuple[str, ...]:
        """The fields in column order, followed by the label."""
        return (*self.fields, self.label)

    def without(self, *names: str) -> FeatureSpec:
        """Return a copy without the given fields. Raises `ValueError` for unknown field names."""
        self._require_known(names)
        return replace(
            self,
            fields=tuple(name for name in self.fields if name not in names),
            categorical=tuple(name for name in self.categorical if name not in names),
        )

    def _require_known(self, names: tuple[str, ...]) -> None:
        unknown_fields = [name for name in names if name not in self.fields]
        if unknown_fields:
            raise ValueError(
                f"unknown fields {unknown_fields}; the fields are {list(self.fields)}"
            )


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for a decision tree, or a random forest if `n_trees` is greater than 1.

    `max_bins` is a lower bound: it is raised to the highest categorical cardinality if needed.
    `one_hot` one-hot encodes categorical features, dropping the last category.
    `balance_classes` weights the records so that every class has the same total weight.
    `merge_repeats` bins continuous features at quantiles of all records, then trains a single tree
    on deduplicated rows weighted by their count. This is much faster when there are few features.
    `max_categories` bounds memory use, since a model stores all its categories. Exceeding the
    limit is an error.
    """

    max_depth: int = 5
    max_bins: int = 32
    n_trees: int = 1
    impurity: str = "gini"
    seed: int = 100
    one_hot: bool = False
    balance_classes: bool = False
    merge_repeats: bool = False
    max_categories: int = 1_000_000

    def __post_init__(self):
        if self.merge_repeats and self.n_trees > 1:
            raise ValueError(
                "a forest samples single records, so repeats cannot be merged"
            )
