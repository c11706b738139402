"""Jobs that classify furniture shape from a single feature.

Each job splits the records that have both the label and the feature into training and test sets,
then trains a decision tree. Labels are indexed before the split, so a rare shape keeps its index
even if it is absent from the training set.

All jobs write `accuracy` and `rules`. Jobs that return records also write them as `predictions`,
partitioned by `side` (train or test). If `model_dir` is set, the tree is saved as 'shape_tree'.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from treelab.datasets import SHAPE_BY_HAND_REST, SHAPE_BY_HEIGHT
from treelab.functions.expressions import index_of, aliased_columns, value_at
from treelab.model import ModelTables, TreeModel, load_model
from treelab.operators.parsing import filter_complete_records
from treelab.operators.scoring import score
from treelab.operators.splitting import random_split
from treelab.operators.structure import rule_lines
from treelab.operators.traffic import class_traffic
from treelab.operators.training import fit, fit_vocabulary
from treelab.plans.training.reports import Reports, accuracy_report, write_documents
from treelab.sources.inputs import read_input
from treelab.sources.outputs import OutputFolder
from treelab.sources.shared_folder import checkpointed
from treelab.spec import FeatureSpec, TreeSettings

# With a single feature, the training set reduces to one weighted row per bin and shape.
SHAPE_TREE = TreeSettings(max_depth=5, max_bins=32, merge_repeats=True)
ONE_HOT_SHAPE_TREE = replace(SHAPE_TREE, one_hot=True)
TRAIN_FRACTION = 0.8
MODEL_NAME = "shape_tree"


def shape_tree_random_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    seed: int = 1,
) -> DataFrame:
    """Predict shape from height using a random 80/20 train/test split.

    Returns every record with its `side`. Only test records get a `predicted_shape`.
    """
    furniture = _FurnitureData.read(spark, data_dir, SHAPE_BY_HEIGHT, seed)
    return furniture.predict(furniture.train(SHAPE_TREE, model_dir), out_dir)


def shape_tree_stratified(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    seed: int = 100,
) -> DataFrame:
    """Predict shape from height, training on an 80% sample of each shape.

    Records are sampled independently with the same fraction for every shape, so this is
    equivalent to the random split.
    """
    return shape_tree_random_split(spark, data_dir, out_dir, model_dir, seed)


def shape_tree_one_hot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    seed: int = 100,
) -> DataFrame:
    """Predict shape from one-hot encoded `hand_rest`, training on an 80% sample of each shape.

    Records with a `hand_rest` value unseen during training get no prediction.
    """
    furniture = _FurnitureData.read(spark, data_dir, SHAPE_BY_HAND_REST, seed)
    return furniture.predict(furniture.train(ONE_HOT_SHAPE_TREE, model_dir), out_dir)


def shape_tree_height_grid(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    seed: int = 1,
    n_heights: int = 40,
) -> DataFrame:
    """Train on height and write the predicted shape and probability per integer height to `grid`."""
    furniture = _FurnitureData.read(spark, data_dir, SHAPE_BY_HEIGHT, seed)
    model = furniture.train(SHAPE_TREE, model_dir)
    heights_df = spark.range(0, n_heights, numPartitions=1).selectExpr(
        "double(id) AS height"
    )
    grid_df = score(heights_df, model, outputs=["probability"]).selectExpr(
        "height",
        "predicted_label AS predicted_shape",
        "probability[prediction] AS probability",
    )
    tables = {"grid": grid_df, **furniture.reports(model)}
    return OutputFolder(spark, out_dir).write_all(tables)["grid"]


def shape_tree_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    seed: int = 1,
) -> DataFrame:
    """Train and save the height tree, then return the saved nodes with their record counts.

    `train_counts` and `test_counts` are ordered by shape index. Also writes the tree as JSON to
    `documents`. Skips training if `model_dir` (default `<out_dir>/model`) already contains the tree.
    """
    output = OutputFolder(spark, out_dir)
    model_dir = model_dir or f"{output.path}/model"
    furniture = _FurnitureData.read(spark, data_dir, SHAPE_BY_HEIGHT, seed)
    if not ModelTables.is_saved_in(spark, model_dir):
        furniture.train(SHAPE_TREE, model_dir)
    model = load_model(spark, model_dir, MODEL_NAME)
    test_counts_df = furniture.counts.filter("side = 'test'")
    nodes_df = class_traffic(test_counts_df, model, "shape", "n_records").selectExpr(
        "node_no",
        "nullif(left_no, -1) AS left_no",
        "nullif(right_no, -1) AS right_no",
        "get(split_values, 0) AS threshold",
        f"cast(slice(class_counts, 1, {len(model.class_names)}) AS array<bigint>) AS train_counts",
        "passing_counts AS test_counts",
        "impurity",
        f"{value_at('prediction', model.class_names)} AS predicted_shape",
    )
    write_documents(output, model.tables)
    return output.write_all({"nodes": nodes_df, **furniture.reports(model)})["nodes"]


@dataclass(frozen=True)
class _FurnitureData:
    """Furniture `records` tagged with their `side`, and `counts` by side, feature and shape.

    Label indexing, training and evaluation only need the counts, which are computed in one pass.
    """

    spec: FeatureSpec
    shapes: list[str]
    records: DataFrame
    counts: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, spec: FeatureSpec, seed: int
    ) -> _FurnitureData:
        input_df = read_input(spark, data_dir, "furniture").select(
            "rec_number", *spec.columns
        )
        split_df = random_split(
            filter_complete_records(input_df, spec), "rec_number", TRAIN_FRACTION, seed
        )
        grouped = split_df.groupBy("side", *spec.columns)
        counts_df = checkpointed(grouped.agg(*aliased_columns(n_records="count(*)")))
        shapes = fit_vocabulary(
            counts_df, spec.without(*spec.fields), weight="n_records"
        )["shape"]
        label_columns = aliased_columns(indexed_label=index_of("shape", shapes))
        indexed_df = split_df.select(*input_df.columns, *label_columns, "side")
        return cls(spec, list(shapes), indexed_df, counts_df)

    def train(self, settings: TreeSettings, model_dir: str | None) -> TreeModel:
        if model_dir:
            ModelTables.require_none_in(self.counts.sparkSession, model_dir)
        train_df = self.counts.filter("side = 'train'")
        vocabulary = {"shape": self.shapes}
        model = fit(
            train_df, self.spec, settings, vocabulary, repeats="n_records"
        ).model(MODEL_NAME)
        if model_dir:
            model.tables.save(model_dir)
        return model

    def reports(self, model: TreeModel) -> Reports:
        label_columns = aliased_columns(
            indexed_label=index_of("shape", model.class_names)
        )
        scored_df = score(
            self.counts.filter("side = 'test'").select("*", *label_columns),
            model,
            outputs=[],
        )
        accuracy_df = accuracy_report(scored_df, model, "n_records")
        return {"accuracy": accuracy_df, "rules": rule_lines(model.tables)}

    def predict(self, model: TreeModel, out_dir: str | None) -> DataFrame:
        """Write the predictions and reports, and return the stored predictions."""
        prediction_expr = "if(side = 'test', predicted_label, NULL) AS predicted_shape"
        scored_df = score(self.records, model, outputs=[]).selectExpr(
            *self.records.columns, prediction_expr
        )
        output = OutputFolder(scored_df.sparkSession, out_dir)
        tables = {"predictions": scored_df, **self.reports(model)}
        return output.write_all(tables, {"predictions": ["side"]})["predictions"]
