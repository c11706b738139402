import pytest

from tests.plain_trees import ReferenceModel
from tests.support import assert_same_rows, cleaned_census, collect_tuples
from treelab import ModelTables, OutputFolder, load_model, score
from treelab.operators.scoring import OUTPUT_TYPES, score_record
from treelab.plans.scoring import saved_models
from treelab.sources.literal_rows import TooManyRowsError


def expected_prediction(reference, record):
    if not reference.can_score(record):
        has_null = any(record[field] is None for field in reference.categories)
        return ("missing_value" if has_null else "unseen_category", *[None] * 5)
    raw_scores = reference.raw_scores(record)
    leaves = [
        reference.path(record, tree_no)[-1] for tree_no in range(len(reference.trees))
    ]
    votes = [
        sum(leaf["prediction"] == i for leaf in leaves) for i in range(len(raw_scores))
    ]
    probs = [weight / sum(raw_scores) for weight in raw_scores]
    return (
        "scored",
        reference.predicted_label(record),
        leaves[0]["node_no"],
        raw_scores,
        probs,
        votes,
    )


@pytest.mark.parametrize(
    "n_trees, depth, n_classes",
    [(1, 0, 2), (1, 5, 3), (1, 10, 2), (6, 4, 3)],
    ids=["lone leaf", "small tree", "deep tree", "forest"],
)
def test_scores_match_reference_model(spark, n_trees, depth, n_classes):
    reference = ReferenceModel.random(1, n_trees, depth, n_classes)
    records = reference.random_records(2, 400)
    model = reference.tables(spark).load("random")
    scored_df = score(
        reference.frame_of(spark, records), model, ["id"], list(OUTPUT_TYPES)
    ).select(
        "id",
        "status",
        "predicted_label",
        "leaf_no",
        "raw_prediction",
        "probability",
        "votes",
    )
    assert_same_rows(
        collect_tuples(scored_df),
        [(r["id"], *expected_prediction(reference, r)) for r in records],
    )


def test_score_record_requires_features_but_not_label(spark, data_dir):
    model = load_model(spark, data_dir, "shape_tree")
    record = {"height": 18, "hand_rest": "padded"}
    result = score_record(model, record).first()
    assert result.raw_prediction == ReferenceModel.read(
        data_dir, "shape_tree"
    ).raw_scores(record)
    with pytest.raises(ValueError, match="lacks the fields"):
        score_record(model, {"height": 18})


def test_score_rejects_output_column_name_collisions(spark, data_dir):
    model = load_model(spark, data_dir, "shape_tree")
    with pytest.raises(ValueError, match="rename"):
        score(score_record(model, {"height": 18, "hand_rest": "padded"}), model)


def test_unscorable_records_are_quarantined(spark, awkward_dir, out_dir):
    saved_models.saved_forest_scores(spark, awkward_dir, out_dir)
    reference = ReferenceModel.read(awkward_dir, "income_forest")
    records = cleaned_census(awkward_dir, "test")
    rejected_ids = [
        record["record_id"] for record in records if not reference.can_score(record)
    ]
    quarantined_rows = OutputFolder(spark, out_dir).read("quarantine").collect()
    assert sorted(row.record_id for row in quarantined_rows) == sorted(rejected_ids)


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, out_dir):
    reference = ReferenceModel.random(3, n_trees=2, depth=3)
    reference.tables(spark).save(out_dir)
    with pytest.raises(FileExistsError, match="already holds a model"):
        ReferenceModel.random(4, n_trees=1, depth=1).tables(spark).save(out_dir)
    assert ReferenceModel.read(out_dir, "random") == reference


def test_load_rejects_unknown_model(spark, data_dir):
    with pytest.raises(LookupError, match="no saved model"):
        load_model(spark, data_dir, "it's not there")


def test_load_rejects_oversized_model_instead_of_truncating(spark, data_dir):
    with pytest.raises(TooManyRowsError):
        ModelTables.read(spark, data_dir).load("income_forest", max_rows=100)
