"""Save and load trained text classifiers so that later runs can score unlabelled corpora.

A classifier's size is bounded by its settings (about 2 MB by default), so it is saved as a single
JSON file.
"""

from __future__ import annotations

from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from treelab.llm.quality import CompressionDictionaries, QualityModel, QualitySettings
from treelab.llm.toxicity import ToxicityModel, ToxicitySettings
from treelab.sources.manifests import Manifests

Classifier = QualityModel | ToxicityModel


def save_classifier(spark: SparkSession, model: Classifier, model_dir: str) -> None:
    """Save `model` to `model_dir`. Readers see the previous version until the write completes."""
    payload = {"weights": model.weights.tolist(), "intercept": model.intercept}
    if isinstance(model, ToxicityModel):
        payload |= {
            "settings": asdict(model.settings),
            "buckets": model.buckets.tolist(),
        }
    else:
        pairs = [[bad.hex(), good.hex()] for bad, good in model.dictionaries.pairs]
        payload |= {
            "settings": asdict(model.dictionaries.settings),
            "dictionaries": pairs,
        }
    manifests = Manifests(spark, model_dir)
    manifests.add(payload | {"version": manifests.count()})


def load_classifier(spark: SparkSession, model_dir: str) -> Classifier:
    """Load the latest quality or toxicity classifier from `model_dir`."""
    payload = Manifests(spark, model_dir).latest()
    if payload is None:
        raise FileNotFoundError(f"no classifier has been saved to {model_dir}")
    coefs = np.array(payload["weights"], dtype=float), payload["intercept"]
    if "buckets" in payload:
        buckets = np.array(payload["buckets"], dtype=np.int64)
        return ToxicityModel(ToxicitySettings(**payload["settings"]), buckets, *coefs)
    pairs = [tuple(map(bytes.fromhex, pair)) for pair in payload["dictionaries"]]
    return QualityModel(
        CompressionDictionaries(QualitySettings(**payload["settings"]), pairs), *coefs
    )
