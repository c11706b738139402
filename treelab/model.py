"""Tree models stored as tables.

A model consists of three tables: class names, features with their categories, and nodes. Newly
trained and persisted models share this representation, so every operator works on both.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from treelab.functions.expressions import constant_text
from treelab.functions.routing import Router
from treelab.session import run_concurrently
from treelab.sources.folders import exists
from treelab.sources.inputs import read_input
from treelab.sources.literal_rows import collect_bounded
from treelab.sources.manifests import Manifests

TABLE_NAMES = ("model_catalog", "model_features", "tree_nodes")

# The full model is sent to every scoring task; at the default limit it uses a few hundred MB.
MAX_ROWS_SETTING = "spark.treelab.maxModelRows"
DEFAULT_MAX_ROWS = 2_000_000


@dataclass(frozen=True)
class ModelTables:
    """Catalog, feature and node tables for any number of models. See the README for schemas."""

    catalog: DataFrame
    features: DataFrame
    nodes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> ModelTables:
        """Read the active version in `folder`, or its top-level tables if it is unversioned."""
        if manifest := Manifests(spark, folder).latest():
            folder = f"{folder}/{manifest['in_service']}"
        return cls(*(read_input(spark, folder, name) for name in TABLE_NAMES))

    @staticmethod
    def is_saved_in(spark: SparkSession, folder: str) -> bool:
        """Return whether `read` would find models in `folder`. An interrupted `save` is ignored."""
        tables_exist = (
            exists(spark, f"{folder}/{name}.parquet") for name in TABLE_NAMES
        )
        return Manifests(spark, folder).count() > 0 or all(tables_exist)

    @staticmethod
    def require_none_in(spark: SparkSession, folder: str) -> None:
        """Raise if `folder` already contains a model, so callers can fail fast before training."""
        if ModelTables.is_saved_in(spark, folder):
            raise FileExistsError(
                f"{folder} already holds a model; choose a new folder"
            )

    def save(self, folder: str) -> None:
        """Save these models to a folder that has none yet. Safe to retry if interrupted."""
        spark = self.nodes.sparkSession
        self.require_none_in(spark, folder)
        put_in_service(spark, folder, self.add_version(folder))

    def add_version(self, folder: str) -> str:
        """Write the tables to a new version subfolder and return its name. Does not activate it."""
        spark = self.nodes.sparkSession
        version = Manifests(spark, folder).new_name()
        writes = [
            partial(table.write.parquet, f"{folder}/{version}/{name}.parquet")
            for name, table in zip(
                TABLE_NAMES, (self.catalog, self.features, self.nodes)
            )
        ]
        run_concurrently(spark, writes)
        return version

    def only(self, name: str) -> ModelTables:
        """Filter the tables to the named model."""
        predicate = f"model_name = {constant_text(name)}"
        return ModelTables(
            *(t.filter(predicate) for t in (self.catalog, self.features, self.nodes))
        )

    def replacing(self, name: str, other: ModelTables) -> ModelTables:
        """Return these tables with the named model replaced by the one in `other`."""
        keep_predicate = f"model_name != {constant_text(name)}"
        replacement = other.only(name)
        return ModelTables(
            self.catalog.filter(keep_predicate).unionByName(replacement.catalog),
            self.features.filter(keep_predicate).unionByName(replacement.features),
            self.nodes.filter(keep_predicate).unionByName(replacement.nodes),
        )

    def load(self, name: str, max_rows: int | None = None) -> TreeModel:
        """Collect one model for scoring. Fails above `max_rows` (default: `MAX_ROWS_SETTING`)."""
        conf = self.nodes.sparkSession.conf
        max_rows = max_rows or int(conf.get(MAX_ROWS_SETTING, str(DEFAULT_MAX_ROWS)))
        tables = self.only(name)
        combined = tables.nodes
        for table in (tables.features, tables.catalog):
            combined = combined.unionByName(table, allowMissingColumns=True)
        error_context = (
            f"rows in model {name!r}; raise {MAX_ROWS_SETTING} if tasks have the memory"
        )
        rows = collect_bounded(combined.coalesce(1), max_rows, error_context)
        catalog, features, nodes = (
            rows.filter(pc.is_valid(rows[key]))
            for key in ("class_names", "field_name", "node_no")
        )
        if not (len(catalog) and len(nodes)):
            raise LookupError(
                f"there is no saved model {name!r} with classes and trees"
            )
        features = features.sort_by("feature_no")
        vocabulary = dict(
            zip(features["field_name"].to_pylist(), features["categories"].to_pylist())
        )
        return TreeModel(
            name=name,
            class_names=tuple(catalog["class_names"][0].as_py()),
            fields=tuple(vocabulary),
            categories={
                field: tuple(values) for field, values in vocabulary.items() if values
            },
            nodes=nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")]),
            tables=tables,
        )


@dataclass(frozen=True)
class TreeModel:
    """An in-memory tree or forest, ready for scoring.

    `fields` are in feature order, and `categories` lists each categorical field's values by index.
    """

    name: str
    class_names: tuple[str, ...]
    fields: tuple[str, ...]
    categories: dict[str, tuple[str, ...]]
    nodes: pa.Table
    tables: ModelTables

    @cached_property
    def router(self) -> Router:
        return Router(
            self.nodes, [len(self.categories.get(field, ())) for field in self.fields]
        )

    @property
    def n_trees(self) -> int:
        return self.router.n_trees

    @property
    def continuous(self) -> tuple[str, ...]:
        return tuple(field for field in self.fields if field not in self.categories)

    def thresholds(self, field: str) -> list[float]:
        """Return the distinct split thresholds of a continuous field in ascending order."""
        return self.router.thresholds[self.fields.index(field)].tolist()

    def leaf_paths(self) -> Iterator[list[dict]]:
        """Yield every root-to-leaf path of every tree as a list of nodes.

        Non-root nodes include `share`, their fraction of the training weight of both siblings.
        """
        nodes = {
            (node["tree_no"], node["node_no"]): node for node in self.nodes.to_pylist()
        }
        stack = [[nodes[tree_no, 0]] for tree_no in range(self.n_trees)]
        while stack:
            path = stack.pop()
            current = path[-1]
            if current["left_no"] < 0:
                yield path
                continue
            children = [
                nodes[current["tree_no"], current[side]]
                for side in ("left_no", "right_no")
            ]
            weights = [sum(child["class_counts"]) for child in children]
            for child, weight in zip(children, weights):
                stack.append([*path, child | {"share": weight / sum(weights)}])


def put_in_service(spark: SparkSession, folder: str, version: str) -> None:
    """Atomically make a version written by `add_version` the active version in `folder`."""
    manifests = Manifests(spark, folder)
    previous = manifests.latest() or {}
    manifests.add({"in_service": version, "replaced": previous.get("in_service")})


def load_model(spark: SparkSession, folder: str, name: str) -> TreeModel:
    """Load the model saved in `folder` under `name`."""
    return ModelTables.read(spark, folder).load(name)
