import pytest

from tests.awkward_data import EDGE_CASE_TEXTS
from tests.support import collect_tuples
from treelab.functions.expressions import (
    constant_text,
    index_of,
    quoted,
    select_once,
    value_at,
)
from treelab.sources.literal_rows import create_literal_dataframe

# Synthetic strings that would break SQL if interpolated without escaping.
TEXTS = [text for text in EDGE_CASE_TEXTS if text is not None] + [
    "'); DROP --",
    "a\nb",
    "\\",
    "\0",
]


def test_strings_round_trip_as_sql_constants(spark):
    assert list(spark.range(1).selectExpr(*map(constant_text, TEXTS)).first()) == TEXTS


@pytest.mark.parametrize("n_more", [0, 3000], ids=["short list", "long list"])
def test_value_at_is_inverse_of_index_of(spark, n_more):
    values = [*TEXTS, *(f"value {i}" for i in range(n_more))]
    df = create_literal_dataframe(
        spark, [[text] for text in [*values, "absent", None]], "text string"
    )
    index_expr = index_of("text", values)
    actual = collect_tuples(df.selectExpr(index_expr, value_at(index_expr, values)))
    assert actual == [*enumerate(values), (None, None), (None, None)]


def test_selects_column_names_with_special_characters(spark):
    names = ["a-b", "a.b", "a b", "a`b"]
    df = spark.range(1).selectExpr("1", "2", "3", "4").toDF(*names)
    result_df = select_once(df, names, {"the sum": " + ".join(map(quoted, names))})
    assert result_df.first().asDict() == {
        **dict(zip(names, [1, 2, 3, 4])),
        "the sum": 10,
    }
