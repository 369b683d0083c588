"""Test the CLI using the shared test Spark session."""

from __future__ import annotations

import pytest

from gradeloom.cli import main
from gradeloom.plans import all_jobs


def test_list_describes_every_job(capsys):
    main(["list"])
    output = capsys.readouterr().out
    assert all(f"{name}(" in output for name in all_jobs())


def test_run_passes_parameters_and_saves_the_result(spark, small_dir, tmp_path):
    main(
        [
            "run",
            "top_students",
            "--data",
            small_dir,
            "--param",
            "k=3",
            "--save",
            str(tmp_path / "top"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 3


def test_arrays_are_saved_to_csv_as_json(spark, small_dir, tmp_path):
    main(
        [
            "sql",
            "SELECT array(1, 2) AS pair",
            "--data",
            small_dir,
            "--save",
            str(tmp_path / "out"),
            "--format",
            "csv",
        ]
    )
    assert next(tmp_path.glob("out/*.csv")).read_text() == 'pair\n"[1,2]"\n'


def test_unknown_table_is_reported_without_traceback(spark, small_dir, capsys):
    with pytest.raises(SystemExit):
        main(["sql", "SELECT * FROM studnts", "--data", small_dir])
    assert "`studnts` cannot be found" in capsys.readouterr().err


def test_sql_prints_query_result(spark, small_dir, capsys):
    main(
        [
            "sql",
            "SELECT lo FROM grade_scale WHERE grade = :grade",
            "--data",
            small_dir,
            "--param",
            "grade=B",
        ]
    )
    assert "80" in capsys.readouterr().out


def test_questions_saves_one_result_per_sql_file(spark, small_dir, tmp_path, capsys):
    sql_file = tmp_path / "passing_grades.sql"
    sql_file.write_text("SELECT grade FROM grade_scale WHERE lo >= :mark;\n")
    main(
        [
            "questions",
            str(sql_file),
            "--data",
            small_dir,
            "--param",
            "mark=60",
            "--output",
            str(tmp_path),
        ]
    )
    assert capsys.readouterr().out == "passing_grades: 4 rows\n"


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["no_such_job"], "there is no job"),
        (["top_students", "--param", "size=3"], "takes no size"),
        (["top_students", "--param", "3"], "expected NAME=VALUE"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    small_dir, capsys, arguments, message
):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--data", small_dir])
    assert message in capsys.readouterr().err
