"""A trained Spark ML tree or forest, exportable as model tables or as a standard pipeline."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.feature import (
    IndexToString,
    OneHotEncoder,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame, SparkSession

from treelab.functions.expressions import constant_text, quoted, value_at
from treelab.functions.scores import compute_impurity
from treelab.model import ModelTables, TreeModel
from treelab.operators.encoding import Vocabulary, index_column
from treelab.sources.inputs import SCHEMAS
from treelab.sources.literal_rows import create_literal_dataframe
from treelab.sources.shared_folder import checkpointed, generate_unique_path
from treelab.spec import FeatureSpec, TreeSettings

# Schema of a node in the Parquet files of a saved Spark ML tree.
SAVED_NODE_SCHEMA = (
    "id int, prediction double, impurity double, impurityStats array<double>, gain double, "
    "leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>"
)


class FeatureSlot(NamedTuple):
    """One element of the feature vector: a whole field, or one category of a one-hot field."""

    field: str
    feature_no: int
    n_categories: int
    hot_index: int | None

    @property
    def n_values(self) -> int:
        """The slot's cardinality, or 0 if it is continuous."""
        return self.n_categories if self.hot_index is None else 2


def build_feature_slots(
    spec: FeatureSpec, vocabulary: Vocabulary, one_hot: bool
) -> list[FeatureSlot]:
    """Build the feature vector layout. One-hot encoding drops each field's last category."""
    slots = []
    for feature_no, field in enumerate(spec.features):
        n_categories = len(vocabulary.get(field, ()))
        hot_indexes = (
            range(n_categories - 1) if one_hot and n_categories > 1 else [None]
        )
        slots += [
            FeatureSlot(field, feature_no, n_categories, index) for index in hot_indexes
        ]
    return slots


@dataclass(frozen=True)
class FittedClassifier:
    """A trained `classifier` with the category and label vocabulary used to train it."""

    spark: SparkSession
    spec: FeatureSpec
    settings: TreeSettings
    vocabulary: Vocabulary
    classifier: DecisionTreeClassificationModel | RandomForestClassificationModel

    @property
    def slots(self) -> list[FeatureSlot]:
        return build_feature_slots(self.spec, self.vocabulary, self.settings.one_hot)

    @property
    def class_names(self) -> list[str]:
        return list(self.vocabulary[self.spec.label])

    def tables(self, name: str) -> ModelTables:
        """Export the model as tables, mapping splits on one-hot slots back to the source field."""
        features = [
            (name, feature_no, field, list(self.vocabulary.get(field, ())))
            for feature_no, field in enumerate(self.spec.features)
        ]
        return ModelTables(
            catalog=create_literal_dataframe(
                self.spark, [(name, self.class_names)], SCHEMAS["model_catalog"]
            ),
            features=create_literal_dataframe(
                self.spark, features, SCHEMAS["model_features"]
            ),
            nodes=checkpointed(self._node_table(name)),
        )

    def model(self, name: str) -> TreeModel:
        """Return a `TreeModel` for scoring, explaining or saving."""
        # The model is already on the driver, so the configured size limit does not apply.
        is_tree = self.settings.n_trees == 1
        n_nodes = self.classifier.numNodes if is_tree else self.classifier.totalNumNodes
        return self.tables(name).load(
            name, max_rows=n_nodes + len(self.spec.fields) + 1
        )

    def importances(self) -> dict[str, float]:
        """Return each field's normalized impurity-based importance, in feature order."""
        importances = dict.fromkeys(self.spec.features, 0.0)
        for slot, importance in zip(
            self.slots, self.classifier.featureImportances.toArray()
        ):
            importances[slot.field] += float(importance)
        return importances

    def as_spark_ml(self, handle_invalid: str = "error") -> PipelineModel:
        """Export the model as a pipeline of standard Spark ML stages, usable without this library.

        Rows with a null or an unseen category raise an error, or are dropped if `handle_invalid` is
        'skip'. If the label column is present, `indexed_label` is added for Spark ML's evaluators;
        a null or unseen label is indexed after the last class.
        """
        index_cols = {field: index_column(field) for field in self.spec.categorical}
        one_hot_cols = {
            s.field: f"{s.field}_one_hot" for s in self.slots if s.hot_index is not None
        }
        stages = [
            StringIndexerModel.from_labels(
                list(self.vocabulary[f]), f, index_cols[f], handle_invalid
            )
            for f in index_cols
        ]
        stages += [
            OneHotEncoder(inputCol=index_cols[f], outputCol=one_hot_cols[f])
            for f in one_hot_cols
        ]
        input_cols = [
            (index_cols | one_hot_cols).get(field, field)
            for field in self.spec.features
        ]
        labels = self.class_names
        stages += [
            VectorAssembler(
                inputCols=input_cols, outputCol="features", handleInvalid=handle_invalid
            ),
            self.classifier,
            IndexToString(
                inputCol="prediction", outputCol="predicted_label", labels=labels
            ),
        ]
        # The encoders read their sizes from column metadata, so they can be fitted on empty input.
        schema = ", ".join(
            f"{quoted(field)} {'string' if field in index_cols else 'double'}"
            for field in self.spec.fields
        )
        fitted = Pipeline(stages=stages).fit(
            create_literal_dataframe(self.spark, [], schema)
        )
        indexer = StringIndexerModel.from_labels(
            labels, self.spec.label, "indexed_label", "keep"
        )
        return PipelineModel([indexer, *fitted.stages])

    def _saved_nodes(self) -> DataFrame:
        """Save the model and read its nodes back, since PySpark does not expose them directly."""
        folder = generate_unique_path(self.spark, "model")
        self.classifier.save(folder)
        if self.settings.n_trees == 1:
            reader = self.spark.read.schema(SAVED_NODE_SCHEMA)
            return reader.parquet(f"{folder}/data").selectExpr("0 AS treeID", "*")
        reader = self.spark.read.schema(
            f"treeID int, nodeData struct<{SAVED_NODE_SCHEMA}>"
        )
        return reader.parquet(f"{folder}/data").select("treeID", "nodeData.*")

    def _node_table(self, name: str) -> DataFrame:
        slot = value_at(
            "split.featureIndex",
            (slot._asdict() for slot in self.slots),
            "struct<feature_no int, n_categories int, hot_index int>",
        )
        # Spark ML reports an impurity of -1 for an impure leaf that no split could improve.
        recomputed_impurity = compute_impurity("impurityStats", self.settings.impurity)
        nodes = self._saved_nodes().selectExpr(
            "*", f"{slot} AS slot", "split.leftCategoriesOrThreshold AS operands"
        )
        return nodes.selectExpr(
            f"{constant_text(name)} AS model_name",
            "treeID AS tree_no",
            "id AS node_no",
            "int(prediction) AS prediction",
            f"if(impurity = -1, {recomputed_impurity}, impurity) AS impurity",
            "impurityStats AS class_counts",
            "gain",
            "leftChild AS left_no",
            "rightChild AS right_no",
            "coalesce(slot.feature_no, -1) AS feature_no",
            """CASE WHEN slot.hot_index IS NULL THEN operands
                    WHEN operands[0] = 1 THEN array(slot.hot_index)
                    ELSE array_remove(sequence(0, slot.n_categories - 1), slot.hot_index)
               END AS split_values""",
            "coalesce(nullif(slot.n_categories, 0), -1) AS n_categories",
        )
