import pytest
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.functions import vector_to_array

from tests.support import assert_matches_sql, assert_same_rows, collect_tuples, run_sql
from treelab import OutputFolder
from treelab.datasets import CENSUS_CORE
from treelab.definitions import sql_definition
from treelab.operators import encoding, joins
from treelab.plans.preparation import encodings
from treelab.sources.literal_rows import create_literal_dataframe


def make_texts_df(spark, values):
    return create_literal_dataframe(spark, enumerate(values), "id int, text string")


def test_indexes_and_one_hot_vectors_match_spark_ml(spark):
    df = make_texts_df(spark, "b a c c B d d d".split())
    index = encoding.CategoryIndex.fit(df, ["text"])
    actual_df = index.encode(df).selectExpr(
        "id", "double(text_index)", index.one_hot("text")
    )

    indexed_df = StringIndexer(inputCol="text", outputCol="index").fit(df).transform(df)
    expected_df = (
        OneHotEncoder(inputCol="index", outputCol="hot")
        .fit(indexed_df)
        .transform(indexed_df)
    )
    assert_same_rows(
        collect_tuples(actual_df),
        collect_tuples(expected_df.select("id", "index", vector_to_array("hot"))),
    )


def test_single_category_encodes_to_empty_vector(spark):
    df = make_texts_df(spark, ["only", None])
    index = encoding.CategoryIndex.fit(df, ["text"])
    assert collect_tuples(index.encode(df).selectExpr(index.one_hot("text"))) == [
        ([],),
        (None,),
    ]


@pytest.mark.parametrize(
    "job", [encodings.census_category_index, encodings.furniture_one_hot]
)
def test_index_too_large_to_inline_or_broadcast_matches_sql(
    spark, awkward_dir, many_tasks, monkeypatch, job
):
    monkeypatch.setattr(encoding, "MAX_INLINE_CATEGORIES", 2)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert_matches_sql(
        job(spark, awkward_dir), awkward_dir, sql_definition(job.__name__)
    )


def test_every_record_is_vectorized_or_quarantined(spark, awkward_dir, out_dir):
    vectors_df = encodings.census_feature_vectors(spark, awkward_dir, out_dir)
    out = OutputFolder(spark, out_dir)
    key_cols = ["origin", "record_id"]
    quarantine_df = out.read("quarantine")
    expected_keys = run_sql(awkward_dir, sql_definition("census_format")).select(
        key_cols
    )
    assert_same_rows(
        collect_tuples(
            vectors_df.select(key_cols).union(quarantine_df.select(key_cols))
        ),
        zip(*expected_keys.to_pydict().values()),
    )
    assert {row.reason for row in quarantine_df.collect()} == {
        "missing_value",
        "unseen_category",
    }
    positions_df = out.read("feature_positions").select("feature_no", "field_name")
    assert_same_rows(collect_tuples(positions_df), enumerate(CENSUS_CORE.features))


def test_dropping_unknown_field_raises(spark, awkward_dir):
    with pytest.raises(ValueError, match="unknown fields"):
        encodings.census_feature_vectors(spark, awkward_dir, drop=["weight"])


def test_merge_is_idempotent_and_preserves_existing_indexes(
    spark, awkward_dir, data_dir, out_dir
):
    initial = collect_tuples(
        encodings.category_index_merge(spark, awkward_dir, out_dir)
    )
    assert_same_rows(
        collect_tuples(encodings.category_index_merge(spark, awkward_dir, out_dir)),
        initial,
    )

    merged = collect_tuples(encodings.category_index_merge(spark, data_dir, out_dir))
    assert {row[:3] for row in initial} < {row[:3] for row in merged}
    for field in {row[0] for row in merged}:
        indexes = sorted(row[2] for row in merged if row[0] == field)
        assert indexes == list(range(len(indexes)))
