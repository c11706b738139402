"""Load input for the census training jobs from tables, text lines or CSV files."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from treelab.datasets import CENSUS
from treelab.functions.expressions import any_null, index_of
from treelab.functions.scores import expanded_scores
from treelab.model import TreeModel
from treelab.operators import parsing
from treelab.operators.scoring import encode, score
from treelab.plans.records import load_census_records
from treelab.sources.inputs import read_input
from treelab.sources.outputs import OutputFolder
from treelab.sources.text_files import read_lines_by_role
from treelab.spec import FeatureSpec

ROLES = ("train", "test")


@dataclass(frozen=True)
class CensusData:
    """Cleaned records, including incomplete ones, with the `key` column and the columns of `spec`.

    Cleaning is recomputed on each pass, which at scale is cheaper than caching the string data.
    """

    spec: FeatureSpec
    key: str
    training: DataFrame
    test: DataFrame
    malformed_lines: DataFrame | None = None
    has_own_keys: bool = True

    @classmethod
    def read(
        cls,
        out: OutputFolder,
        spec: FeatureSpec,
        data_dir: str | None,
        train_csv: str | None = None,
        test_csv: str | None = None,
        as_lines: bool = False,
    ) -> CensusData:
        """Read the CSV files if given, otherwise the records or lines in `data_dir`.

        CSV lines have no id, so they are assigned a surrogate key and written to `input_lines`.
        """
        spark = out.spark
        key = "line_id" if as_lines else "record_id"
        if train_csv and test_csv and not data_dir:
            lines = read_lines_by_role(spark, {"train": train_csv, "test": test_csv})
            lines_with_ids = out.write(
                "input_lines", parsing.with_row_ids(lines, key), ["file_role"]
            )
            return replace(
                cls._from_lines(lines_with_ids, spec, key), has_own_keys=False
            )
        if not data_dir or train_csv or test_csv:
            raise ValueError(
                "give either a data folder or both the training and the test CSV"
            )
        if as_lines:
            return cls._from_lines(
                read_input(spark, data_dir, "census_lines"), spec, key
            )
        splits = (
            load_census_records(spark, data_dir, role, spec.columns, [key])
            for role in ROLES
        )
        return cls(spec, key, *splits)

    @property
    def training_key(self) -> str | None:
        """The key column, or None for a surrogate key, whose values depend on the file layout."""
        return self.key if self.has_own_keys else None

    def predictions(self, model: TreeModel) -> DataFrame:
        """Return the valid test records with their true and predicted class, scores and fields."""
        scored = score(parsing.filter_complete_records(self.test, self.spec), model)
        return scored.filter("status = 'scored'").selectExpr(
            self.key,
            "label",
            "predicted_label",
            f"{index_of('label', model.class_names)} AS indexed_label",
            "prediction",
            *expanded_scores(),
            *self.spec.fields,
        )

    def left_out(self, model: TreeModel) -> dict[str, DataFrame]:
        """Return `quarantine` (rows with nulls or unseen categories) and any `malformed_lines`."""
        columns = self.test.columns
        has_nulls = any_null(self.spec.columns)
        training = self.training.filter(has_nulls).selectExpr(
            "'train' AS origin", *columns, "'missing_value' AS reason"
        )
        test = encode(self.test, model, columns).selectExpr(
            "'test' AS origin",
            *columns,
            f"if({has_nulls}, 'missing_value', status) AS reason",
        )
        tables = {"quarantine": training.union(test.filter("reason != 'scored'"))}
        if self.malformed_lines is not None:
            tables["malformed_lines"] = self.malformed_lines
        return tables

    @classmethod
    def _from_lines(cls, lines: DataFrame, spec: FeatureSpec, key: str) -> CensusData:
        raw = parsing.split_lines(lines, CENSUS)
        splits = (
            parsing.clean_records(
                raw.filter(f"file_role = '{role}'"), CENSUS, spec.columns, [key]
            )
            for role in ROLES
        )
        malformed = parsing.rejected_lines(lines, CENSUS).filter("field_name IS NULL")
        return cls(spec, key, *splits, malformed.drop("field_name"))
