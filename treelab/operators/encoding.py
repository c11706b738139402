"""Category indexing and feature vector encoding.

Categories are indexed from 0 by descending frequency, with ties broken by Unicode code point.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from treelab.functions.expressions import constant_text, index_of, quoted, select_once
from treelab.operators.counting import category_counts
from treelab.operators.joins import skew_aware_join
from treelab.operators.running import number_rows
from treelab.sources.literal_rows import (
    TooManyRowsError,
    collect_bounded,
    create_literal_dataframe,
)
from treelab.sources.shared_folder import checkpointed
from treelab.spec import FeatureSpec

# Indexes with up to this many categories are inlined in the query plan; larger ones are joined.
MAX_INLINE_CATEGORIES = 2_000

INDEX_SCHEMA = (
    "field_name string, category string, category_index int, n_records bigint"
)

# Maps field name -> category -> record count, with categories in index order.
Vocabulary = dict[str, dict[str, int]]


def fetch_vocabulary(
    counts_df: DataFrame, fields: Sequence[str], max_categories: int
) -> Vocabulary:
    """Collect `category_counts` output to the driver and build a vocabulary from it.

    Raises `TooManyRowsError` if there are more than `max_categories` categories.
    """
    non_null_df = counts_df.filter("category IS NOT NULL")
    rows = collect_bounded(
        non_null_df, max_categories, f"categories in {list(fields)}"
    ).to_pylist()
    vocabulary = {name: {} for name in fields}
    for row in sorted(rows, key=lambda row: (-row["n_records"], row["category"])):
        vocabulary[row["field_name"]][row["category"]] = row["n_records"]
    return vocabulary


def vocabulary_to_df(spark: SparkSession, vocabulary: Vocabulary) -> DataFrame:
    """Convert a vocabulary to a DataFrame with `INDEX_SCHEMA`."""
    rows = [
        (name, category, index, n_records)
        for name, counts in vocabulary.items()
        for index, (category, n_records) in enumerate(counts.items())
    ]
    return create_literal_dataframe(spark, rows, INDEX_SCHEMA)


def index_column(field: str) -> str:
    """Return the name of a field's category index column."""
    return f"{field}_index"


@dataclass(frozen=True)
class CategoryIndex:
    """A category-to-index mapping for fields of any cardinality.

    `sizes` holds each field's cardinality. `vocabulary` is set only when the index is small
    enough to inline.
    """

    table: DataFrame
    sizes: Mapping[str, int]
    vocabulary: Vocabulary | None = None

    @classmethod
    def fit(cls, rows: DataFrame, fields: Sequence[str]) -> CategoryIndex:
        """Build an index from the non-null values of each field in `rows`."""
        counts_df = category_counts(rows, fields)
        try:
            vocabulary = fetch_vocabulary(counts_df, fields, MAX_INLINE_CATEGORIES)
        except TooManyRowsError:
            index_df = checkpointed(
                _rank_categories(counts_df.filter("category IS NOT NULL"))
            )
            sizes = dict(index_df.groupBy("field_name").count().collect())
            return cls(index_df, {name: sizes.get(name, 0) for name in fields})
        sizes = {name: len(categories) for name, categories in vocabulary.items()}
        return cls(vocabulary_to_df(rows.sparkSession, vocabulary), sizes, vocabulary)

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add a `<field>_index` column per field. Null and unseen values are encoded as null."""
        if self.vocabulary is not None:
            index_exprs = {
                index_column(name): index_of(name, categories)
                for name, categories in self.vocabulary.items()
            }
            return select_once(rows, rows.columns, index_exprs)
        for name in self.sizes:
            lookup_df = self.table.filter(
                f"field_name = {constant_text(name)}"
            ).selectExpr(
                "category AS _category",
                f"category_index AS {quoted(index_column(name))}",
            )
            keyed_df = rows.selectExpr("*", f"string({quoted(name)}) AS _category")
            rows = skew_aware_join(keyed_df, lookup_df, ["_category"]).drop("_category")
        return rows

    def one_hot(self, field: str) -> str:
        """Return SQL for an encoded field's dense one-hot array, dropping the last category."""
        index_col = quoted(index_column(field))
        width = max(self.sizes[field] - 1, 0)
        padded_expr = f"concat(array_repeat(0D, {index_col}), array(1D), array_repeat(0D, {width}))"
        return f"slice({padded_expr}, 1, {width})"

    def sparse_one_hot(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """One-hot encode all fields into one sparse vector, dropping each field's last category.

        Returns the `keep` columns, the vector size (`n_slots`), the active indexes in ascending
        order (`hot_slots`) and the number of null or unseen values (`n_unknown`), which are
        encoded as all zeros.
        """
        widths = [max(size - 1, 0) for size in self.sizes.values()]
        index_cols = [quoted(index_column(name)) for name in self.sizes]
        slot_exprs = [
            f"if({index_col} < {width}, {offset} + {index_col}, -1)"
            for index_col, width, offset in zip(
                index_cols, widths, accumulate(widths, initial=0)
            )
        ]
        return self.encode(rows).selectExpr(
            *map(quoted, keep),
            f"{sum(widths)} AS n_slots",
            f"array_remove(array({', '.join(slot_exprs)}), -1) AS hot_slots",
            " + ".join(f"int({index_col} IS NULL)" for index_col in index_cols)
            + " AS n_unknown",
        )


def feature_vector_sql(spec: FeatureSpec) -> str:
    """Return SQL for an encoded row's feature array: category indexes, then continuous values."""
    columns = [*map(index_column, spec.categorical), *spec.continuous]
    return f"array({', '.join(f'double({quoted(column)})' for column in columns)})"


def feature_positions(spark: SparkSession, spec: FeatureSpec) -> DataFrame:
    """Return the field name and kind for each position in the feature array."""
    rows = [
        (position, name, "categorical" if name in spec.categorical else "continuous")
        for position, name in enumerate(spec.features)
    ]
    return create_literal_dataframe(
        spark, rows, "feature_no int, field_name string, field_kind string"
    )


def merge_index(index_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Upsert `category_counts` output into a stored index, preserving existing category indexes.

    Unseen categories get their field's next available indexes and are flagged `is_new`. The flag
    persists across later merges. Counts are overwritten rather than summed, so the merge is
    idempotent.
    """
    join_keys = ["field_name", "category"]
    joined_df = index_df.drop("n_records").join(
        counts_df.filter("category IS NOT NULL"), join_keys, "full"
    )
    order_by = ["category_index IS NULL", "category_index", "-n_records", "category"]
    return number_rows(joined_df, ["field_name"], order_by, "position").selectExpr(
        *join_keys,
        "int(position) AS category_index",
        "coalesce(n_records, 0) AS n_records",
        "coalesce(is_new, true) AS is_new",
    )


def _rank_categories(counts_df: DataFrame) -> DataFrame:
    ranked_df = number_rows(
        counts_df, ["field_name"], ["-n_records", "category"], "position"
    )
    return ranked_df.selectExpr(
        "field_name", "category", "int(position) AS category_index", "n_records"
    )
