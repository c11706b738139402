import pytest

from tests.plain_trees import ReferenceModel
from tests.support import assert_matches_sql
from treelab import OutputFolder
from treelab.cli import all_jobs, main
from treelab.definitions import sql_definition

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_show_prints_rows_and_schema(awkward_dir, capsys):
    main(
        ["census_age_slice", "--data-dir", awkward_dir, "--age", "24.5", "--show", "1"]
    )
    stdout = capsys.readouterr().out
    assert "age: double" in stdout and "|24.5|" in stdout


def test_save_to_writes_full_result(spark, awkward_dir, out_dir):
    main(["score_accuracy", "--data-dir", awkward_dir, "--save-to", out_dir])
    assert_matches_sql(
        spark.read.parquet(out_dir), awkward_dir, sql_definition("score_accuracy")
    )


def test_training_and_scoring_are_separate_commands(spark, awkward_dir, out_dir):
    dir_args = ["--data-dir", awkward_dir, "--model-dir", f"{out_dir}/model"]
    main(["save_income_model", *dir_args, "--settings", '{"max_depth": 1}'])
    assert len(ReferenceModel.read(f"{out_dir}/model", "income_tree").trees[0]) <= 3
    main(["score_requests", *dir_args, "--out-dir", out_dir])
    assert (
        OutputFolder(spark, out_dir).read("scores").filter("status = 'scored'").count()
        > 0
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["score_accuracy"],
        ["census_income_tree", "--out-dir", "out", "--settings", '{"depth": 1}'],
        ["census_income_tree", "--data-dir", "data"],
        ["no_such_job"],
    ],
)
def test_invalid_arguments_exit_with_usage_message(arguments, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
    assert "usage:" in capsys.readouterr().err
