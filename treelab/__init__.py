"""Train, score, evaluate and explain decision trees and random forests on Spark."""

import sys

from pyspark import cloudpickle

from treelab.model import ModelTables, TreeModel, load_model
from treelab.operators.scoring import score
from treelab.operators.training import fit, train
from treelab.sources.outputs import OutputFolder
from treelab.spec import FeatureSpec, TreeSettings

# Pickle the few functions that run in Python workers by value, so executors don't need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "FeatureSpec",
    "ModelTables",
    "OutputFolder",
    "TreeModel",
    "TreeSettings",
    "fit",
    "load_model",
    "score",
    "train",
]
