"""Tests for parsing and ingestion. All malformed values and lines are synthetic."""

import math
import re
from collections import Counter
from itertools import product

import pytest

from tests.awkward_data import EDGE_CASE_NUMBERS, VALID_CENSUS_LINE
from tests.support import assert_same_rows, collect_tuples, run_sql
from treelab import FeatureSpec, OutputFolder
from treelab.functions.cleaning import clean_label, clean_number, clean_text
from treelab.operators.parsing import clean_records, rejected_lines, valid_lines
from treelab.plans.preparation import ingest
from treelab.sources.literal_rows import create_literal_dataframe

SPEC = FeatureSpec(("net-weight", "colour"), categorical=("colour",))


def plain_number(text):
    decimal_regex = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    is_number = (
        text is not None
        and re.fullmatch(decimal_regex, text)
        and math.isfinite(float(text))
    )
    return float(text) if is_number else None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_clean_number_parses_only_finite_decimals(spark, setting, ansi):
    short_texts = [
        "".join(chars) for n in range(6) for chars in product(" 19.e-+f", repeat=n)
    ]
    texts = [
        *EDGE_CASE_NUMBERS,
        "7\n",
        "1e-999",
        "1.7976931348623157e308",
        *short_texts,
    ]
    raw_df = create_literal_dataframe(spark, [[text] for text in texts], "raw string")
    with setting("spark.sql.ansi.enabled", ansi):
        numbers = raw_df.selectExpr(clean_number("raw")).toArrow()[0].to_pylist()
    assert numbers == list(map(plain_number, texts))


def test_cleaning_strips_leading_spaces_and_label_dots(spark):
    texts = ["  a.b. ", "\ta", "   ", " ..", ". a", None]
    raw_df = create_literal_dataframe(spark, [[text] for text in texts], "raw string")
    assert collect_tuples(raw_df.selectExpr(clean_text("raw"), clean_label("raw"))) == [
        ("a.b. ", "ab "),
        ("\ta", "\ta"),
        (None, None),
        ("..", None),
        (". a", " a"),
        (None, None),
    ]


def test_clean_records_accepts_default_csv_column_names(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1.5, red, yes.\nx,,no\n")
    cleaned_df = clean_records(spark.read.csv(str(tmp_path)), SPEC, prefix="_c")
    assert cleaned_df.columns == ["net-weight", "colour", "label"]
    assert collect_tuples(cleaned_df) == [(1.5, "red", "yes"), (None, None, "no")]


def test_every_non_empty_line_is_valid_or_rejected(spark):
    valid = {"1, red,yes.": (1.0, "red", "yes"), ' 2e1 ,"red,.no': (20.0, '"red', "no")}
    rejected = {
        " ": (1, "too_few_values", None),
        '1,"a,b",yes': (4, "too_many_values", None),
        "x,,yes": (3, "bad_number", "net-weight"),
        "1e999,red,yes": (3, "bad_number", "net-weight"),
        " ,red,yes": (3, "missing_value", "net-weight"),
        "1, ,yes": (3, "missing_value", "colour"),
        "1,red, ..": (3, "missing_value", "label"),
    }
    lines_df = create_literal_dataframe(
        spark, [[text] for text in ["", *valid, *rejected]], "line_text string"
    )
    assert_same_rows(collect_tuples(valid_lines(lines_df, SPEC)), valid.values())
    assert {
        row[0]: row[1:] for row in collect_tuples(rejected_lines(lines_df, SPEC))
    } == rejected


def test_reingest_overwrites_records_and_quarantine(spark, tmp_path, out_dir):
    train_path = tmp_path / "train.csv"
    test_path = tmp_path / "test.csv"
    train_path.write_bytes(
        f"{VALID_CENSUS_LINE}\r\n\r\n{VALID_CENSUS_LINE}\r\n".encode()
    )
    test_path.write_text(f"  |a banner \n{VALID_CENSUS_LINE}.\n")
    ingest.census_csv_ingest(
        spark, {"train": str(train_path), "test": str(test_path)}, out_dir
    )
    out = OutputFolder(spark, out_dir)
    role_counts = Counter(row.file_role for row in out.read("records").collect())
    assert role_counts == {"train": 2, "test": 1}
    assert collect_tuples(
        out.read("quarantine").select("file_name", "line_text", "reason")
    ) == [("test.csv", "  |a banner ", "too_few_values")]

    test_path.write_text(f"{VALID_CENSUS_LINE}\n" * 3)
    ingest.census_csv_ingest(
        spark, {"train": str(train_path), "test": str(test_path)}, out_dir
    )
    assert (out.read("records").count(), out.read("quarantine").count()) == (5, 0)


def test_schema_is_inferred_from_all_files(spark, tmp_path, out_dir):
    csv_dir = tmp_path / "files"
    csv_dir.mkdir()
    (csv_dir / "a.csv").write_text("small,large,blank\n1,2,\n")
    (csv_dir / "b.csv").write_text("small,large,blank\n,4294967296,\n-3,5,\n")
    assert collect_tuples(
        ingest.credit_csv_schema_report(spark, str(csv_dir), out_dir)
    ) == [
        ("small", 0, "int", 3, 1, -3, 1),
        ("large", 1, "bigint", 3, 0, 2, 2**32),
        ("blank", 2, "string", 3, 3, None, None),
    ]
    assert OutputFolder(spark, out_dir).read("accounts").count() == 3


def test_row_ids_are_unique_and_persisted(spark, awkward_dir, out_dir):
    rows = collect_tuples(ingest.census_row_ids(spark, awkward_dir, out_dir))
    sql = "SELECT file_role, line_text FROM census_lines WHERE line_text != ''"
    lines = run_sql(awkward_dir, sql)
    assert_same_rows([row[1:] for row in rows], zip(*lines.to_pydict().values()))
    ids = {row[0] for row in rows}
    assert len(ids) == len(rows) and min(ids) >= 0
    assert_same_rows(
        collect_tuples(OutputFolder(spark, out_dir).read("rows").repartition(5)), rows
    )
