"""Compare the batch router with a reference traversal on random models. No Spark required."""

import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.plain_trees import ReferenceModel
from treelab.functions.routing import Router, argmax_class

models = st.builds(
    ReferenceModel.random,
    seed=st.integers(),
    n_trees=st.integers(1, 3),
    depth=st.integers(0, 6),
    n_classes=st.integers(2, 3),
)


def make_routing_inputs(model, n_records):
    """Return a router for the model, random scorable records and their encoded features."""
    nodes = pa.Table.from_pylist([node for tree in model.trees for node in tree])
    split_values = nodes["split_values"].cast(pa.list_(pa.float64()))
    nodes = nodes.drop("split_values").append_column("split_values", split_values)
    router = Router(
        nodes, [len(categories) for categories in model.categories.values()]
    )
    records = list(filter(model.can_score, model.random_records(0, n_records)))
    columns = [
        pa.array(
            [categories.index(r[field]) if categories else r[field] for r in records]
        )
        for field, categories in model.categories.items()
    ]
    return router, records, next(router.chunks([columns]))


@settings(deadline=None, database=None)
@given(models)
def test_leaves_match_reference_traversal(model):
    router, records, codes = make_routing_inputs(model, 40)
    assert router.node_no[router.leaves(codes)].tolist() == [
        [model.path(record, tree_no)[-1]["node_no"] for record in records]
        for tree_no in range(len(model.trees))
    ]


@settings(deadline=None, database=None, max_examples=40)
@given(models)
def test_reachable_leaves_cover_all_free_feature_values(model):
    router, records, codes = make_routing_inputs(model, 10)
    row_indices, leaves = router.reachable(router.descend(codes), free=[0, 2])
    reachable = list(zip(row_indices, router.tree_no[leaves], router.node_no[leaves]))
    assert len(set(reachable)) == len(reachable)
    for colour, width in product(model.categories["colour"], np.arange(-4, 4, 0.5)):
        for (row_index, record), tree_no in product(
            enumerate(records), range(len(model.trees))
        ):
            leaf = model.path(record | {"colour": colour, "width": width}, tree_no)[-1]
            assert (row_index, tree_no, leaf["node_no"]) in reachable


def test_argmax_breaks_near_ties_by_lowest_class_index():
    raw_scores = np.array([[0.3, 0.3, 0.1], [0.1 + 0.2, 0.31, 0.5], [0.0, 0.0, 0.5]])
    assert argmax_class(raw_scores).tolist() == [0, 1, 1]


def test_leaf_lookup_does_not_keep_paths_in_memory():
    router, _, _ = make_routing_inputs(
        ReferenceModel.random(7, n_trees=30, depth=8), 20
    )
    codes = np.random.default_rng(1).integers(router.n_codes, size=(2000, 4)).T
    tracemalloc.start()
    leaves = router.leaves(codes)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert leaves.ravel().tolist() == router.descend(codes).leaves.tolist()
    assert peak_bytes < 3 * leaves.nbytes
