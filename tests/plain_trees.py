"""Row-at-a-time Python tree models used as a reference for testing the Spark operators."""

from __future__ import annotations

import json
import random
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow.parquet as pq

from treelab.model import ModelTables
from treelab.sources.inputs import SCHEMAS
from treelab.sources.literal_rows import create_literal_dataframe


@dataclass
class ReferenceModel:
    """Reference implementation of a decision tree or forest.

    `categories` contains every field in feature order. `trees` holds each tree's nodes,
    indexed by node number.
    """

    class_names: list[str]
    categories: dict[str, list[str]]
    trees: list[list[dict]]

    @classmethod
    def read(cls, model_dir: str, model_name: str) -> ReferenceModel:
        if manifests := sorted(Path(model_dir).glob("_manifests/*.json")):
            model_dir = (
                f"{model_dir}/{json.loads(manifests[-1].read_text())['in_service']}"
            )

        def read_rows(table: str) -> list[dict]:
            filters = [("model_name", "=", model_name)]
            return pq.read_table(
                f"{model_dir}/{table}.parquet", filters=filters
            ).to_pylist()

        features = sorted(
            read_rows("model_features"), key=lambda feature: feature["feature_no"]
        )
        trees = {}
        for node in sorted(
            read_rows("tree_nodes"), key=lambda n: (n["tree_no"], n["node_no"])
        ):
            trees.setdefault(node["tree_no"], []).append(node)
        categories = {
            feature["field_name"]: feature["categories"] for feature in features
        }
        return cls(
            read_rows("model_catalog")[0]["class_names"],
            categories,
            list(trees.values()),
        )

    @classmethod
    def random(
        cls,
        seed: int,
        n_trees: int,
        depth: int,
        n_classes: int = 2,
        split_chance: float = 0.9,
    ) -> ReferenceModel:
        """Generate a random model with two categorical and two continuous features.

        The trees can contain tied class counts and unreachable branches.
        """
        rng = random.Random(seed)
        colours = ["red", "green", "blue"]
        towns = [f"town{i}" for i in range(70)]
        categories = {"colour": colours, "town": towns, "width": [], "net-weight": []}
        cardinalities = [len(levels) for levels in categories.values()]

        def build_subtree(nodes: list[dict], tree_no: int, remaining_depth: int) -> int:
            counts = [float(rng.randint(1, 4)) for _ in range(n_classes)]
            node = {"model_name": "random", "tree_no": tree_no, "node_no": len(nodes)}
            node |= {"prediction": counts.index(max(counts)), "impurity": 0.5}
            node |= {
                "class_counts": counts,
                "gain": -1.0,
                "left_no": -1,
                "right_no": -1,
            }
            node |= {"feature_no": -1, "split_values": [], "n_categories": -1}
            nodes.append(node)
            if remaining_depth and (len(nodes) == 1 or rng.random() < split_chance):
                i = rng.randrange(len(cardinalities))
                split_values = rng.sample(
                    range(cardinalities[i]), cardinalities[i] // 2
                ) or [rng.randint(-6, 6) / 2]
                node |= {
                    "gain": 0.1,
                    "feature_no": i,
                    "n_categories": cardinalities[i] or -1,
                }
                node["split_values"] = sorted(map(float, split_values))
                node["right_no"] = build_subtree(nodes, tree_no, remaining_depth - 1)
                node["left_no"] = build_subtree(nodes, tree_no, remaining_depth - 1)
            return node["node_no"]

        trees = [[] for _ in range(n_trees)]
        for tree_no, nodes in enumerate(trees):
            build_subtree(nodes, tree_no, depth)
        return cls([f"class{i}" for i in range(n_classes)], categories, trees)

    def random_records(self, seed: int, n_records: int) -> list[dict]:
        """Generate labelled records, including nulls, unseen categories and threshold values."""
        rng = random.Random(seed)

        def sample_value(levels: list[str]) -> str | float | None:
            if rng.random() < 0.06:
                return rng.choice([None, "unlisted" if levels else 1e300])
            return rng.choice(levels) if levels else rng.randint(-8, 8) / 2

        columns = {**self.categories, "label": self.class_names}
        return [
            {
                "id": i,
                **{name: sample_value(levels) for name, levels in columns.items()},
            }
            for i in range(n_records)
        ]

    def frame_of(self, spark, records: list[dict]):
        column_defs = (
            f"`{f}` {'string' if levels else 'double'}"
            for f, levels in self.categories.items()
        )
        schema = f"id int, {', '.join(column_defs)}, label string"
        return create_literal_dataframe(
            spark, [record.values() for record in records], schema
        ).repartition(3)

    def tables(self, spark) -> ModelTables:
        model_name = self.trees[0][0]["model_name"]
        rows = {
            "model_catalog": [(model_name, self.class_names)],
            "model_features": [
                (model_name, i, *f) for i, f in enumerate(self.categories.items())
            ],
            "tree_nodes": [
                node.values() for tree in self.trees for node in reversed(tree)
            ],
        }
        return ModelTables(
            *(
                create_literal_dataframe(spark, rows[table], SCHEMAS[table])
                for table in rows
            )
        )

    def can_score(self, record: dict) -> bool:
        return all(
            record[field] in levels if levels else record[field] is not None
            for field, levels in self.categories.items()
        )

    def goes_left(self, record: dict, split: dict) -> bool:
        field = list(self.categories)[split["feature_no"]]
        if split["n_categories"] < 0:
            return record[field] <= split["split_values"][0]
        return self.categories[field].index(record[field]) in split["split_values"]

    def path(self, record: dict, tree_no: int = 0) -> list[dict]:
        nodes = self.trees[tree_no]
        path = [nodes[0]]
        while (node := path[-1])["left_no"] >= 0:
            path.append(
                nodes[node["left_no" if self.goes_left(record, node) else "right_no"]]
            )
        return path

    def raw_scores(self, record: dict) -> list[float]:
        counts = [
            self.path(record, i)[-1]["class_counts"] for i in range(len(self.trees))
        ]
        if len(counts) == 1:
            return counts[0]
        return [
            sum(leaf[i] / sum(leaf) for leaf in counts) for i in range(len(counts[0]))
        ]

    def score1(self, record: dict) -> float:
        scores = self.raw_scores(record)
        return scores[1] / sum(scores)

    def predicted_label(self, record: dict) -> str:
        scores = self.raw_scores(record)
        return next(
            name for name, s in zip(self.class_names, scores) if s >= max(scores) - 1e-9
        )

    def importances(self) -> dict[str, float]:
        totals = dict.fromkeys(self.categories, 0.0)
        for nodes in self.trees:
            splits = [node for node in nodes if node["left_no"] >= 0]
            gains = [split["gain"] * sum(split["class_counts"]) for split in splits]
            for split, gain in zip(splits, gains):
                totals[list(totals)[split["feature_no"]]] += gain / sum(gains)
        return {field: total / sum(totals.values()) for field, total in totals.items()}

    def rules(self, tree_no: int, node_no: int = 0) -> Iterator[tuple]:
        """Yield (keyword, field, operands) for each line of a subtree's decision rules."""
        node = self.trees[tree_no][node_no]
        if node["left_no"] < 0:
            yield "Predict", None, [node["prediction"]]
            return
        for keyword, child in (("If", node["left_no"]), ("Else", node["right_no"])):
            yield keyword, list(self.categories)[node["feature_no"]], node[
                "split_values"
            ]
            yield from self.rules(tree_no, child)


def assert_rules_match_model(rules_df, model: ReferenceModel) -> None:
    lines_df = rules_df.orderBy("tree_no", "line_no").select(
        "keyword", "field_name", "operands"
    )
    assert lines_df.collect() == [
        line for i in range(len(model.trees)) for line in model.rules(i)
    ]
