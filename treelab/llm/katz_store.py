"""Save and load Katz models, using one Parquet table per n-gram order."""

from __future__ import annotations

from dataclasses import fields

import numpy as np
from pyspark.sql import SparkSession

from treelab.llm.katz import KatzModel, NgramLevel, Vocabulary
from treelab.llm.ngram_tables import NgramPartitioner
from treelab.sources.manifests import Manifests


def save_katz(model: KatzModel, model_dir: str) -> None:
    """Save a new model version to `model_dir`. Readers see the previous one until it commits."""
    manifests = Manifests(model.vocabulary.rows.sparkSession, model_dir)
    version, tables = manifests.new_name(), {}
    for order, table in enumerate((model.vocabulary, *model.levels)):
        name = f"{version}/{order}-grams" if order else f"{version}/vocabulary"
        table.rows.write.parquet(f"{model_dir}/{name}")
        tables[name] = {"layout": _to_json_dict(table.layout), **_to_json_dict(table)}
    manifests.add({"tables": tables, "task_tokens": model.task_tokens})


def load_katz(spark: SparkSession, model_dir: str) -> KatzModel:
    """Load the latest model version from `model_dir`."""
    manifest = Manifests(spark, model_dir).latest()
    if manifest is None:
        raise FileNotFoundError(f"no model has been saved to {model_dir}")
    tables = []
    for name, metadata in manifest["tables"].items():
        layout = _from_json_dict(metadata.pop("layout"))
        layout["split"] = (
            layout["split"].astype(np.int64).reshape(-1, len(layout["spreads"]))
        )
        table_cls = NgramLevel if tables else Vocabulary
        rows = spark.read.parquet(f"{model_dir}/{name}")
        tables.append(
            table_cls(rows, NgramPartitioner(**layout), **_from_json_dict(metadata))
        )
    return KatzModel(tables[0], tuple(tables[1:]), manifest["task_tokens"])


def _to_json_dict(record: NgramPartitioner | NgramLevel | Vocabulary) -> dict:
    names = (
        field.name for field in fields(record) if field.name not in ("rows", "layout")
    )
    return {name: np.asarray(getattr(record, name)).tolist() for name in names}


def _from_json_dict(metadata: dict) -> dict:
    return {
        name: np.array(v) if isinstance(v, list) else v for name, v in metadata.items()
    }
