"""Tests for batch job outputs and rerun behavior. All uploads are synthetic."""

from __future__ import annotations

import csv
import re

import pytest

from gradeloom.operators.sql import NamedQuery, run_named_queries, run_sql
from gradeloom.plans import (
    all_jobs,
    changes,
    cohorts,
    intake,
    predictions,
    questions,
    schools,
)
from gradeloom.sources.folders import Folder
from gradeloom.sources.versioned import KeyedTable, VersionedTable
from tests import awkward
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_rows,
    get_query_plan,
    collect_sorted_rows,
    write_tables,
)


def make_upload(file_id, *lines):
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ]


def fail_after_writes(monkeypatch, n_writes):
    """Make a job fail once it has completed ``n_writes`` writes."""
    original_mark_complete = Folder.mark_complete
    completed_folders = []

    def mark_complete(folder, *args):
        original_mark_complete(folder, *args)
        completed_folders.append(folder)
        if len(completed_folders) == n_writes:
            raise ConnectionError("made-up failure")

    monkeypatch.setattr(Folder, "mark_complete", mark_complete)


def test_prep_subject_summary_matches_ad_hoc_sql(spark, awkward_dir):
    sql_df = questions.sql_ad_hoc(spark, awkward_dir, cohorts.PREP_SUBJECT_SUMMARY)
    assert_rows(
        sql_df, collect_sorted_rows(cohorts.prep_subject_summary(spark, awkward_dir))
    )


def test_query_parameters_prevent_sql_injection(spark, small_dir):
    payload = "standard' OR '1' = '1"
    query = "SELECT count(*), :lunch FROM students WHERE lunch = :lunch"
    assert_rows(
        questions.sql_ad_hoc(spark, small_dir, query, {"lunch": payload}),
        [(0, payload)],
    )


@pytest.mark.parametrize("n_writes", [1, 2, 3, 4, 11, 12])
def test_restart_leaves_one_complete_output_per_query(
    spark, small_dir, tmp_path, monkeypatch, n_writes
):
    fail_after_writes(monkeypatch, n_writes)
    with pytest.raises(ConnectionError):
        questions.sql_question_set(spark, small_dir, output=str(tmp_path))
    completed_files = {file.name for file in tmp_path.glob("*/*.parquet")}
    partial_dir = tmp_path / questions.STANDARD_QUERIES[2].name
    if not partial_dir.exists():
        partial_dir.mkdir()
        (partial_dir / "part-0.parquet").write_text("cut short")

    results_df = questions.sql_question_set(spark, small_dir, output=str(tmp_path))
    assert_matches_sql(results_df, "sql_question_set", small_dir)
    assert completed_files <= {file.name for file in tmp_path.glob("[!.]*/*.parquet")}
    completed_queries = sorted(
        marker.parent.name for marker in tmp_path.rglob("_SUCCESS")
    )
    assert completed_queries == sorted(
        query.name for query in questions.STANDARD_QUERIES
    )


def test_query_is_recomputed_when_parameters_change(spark, tmp_path):
    for value in (1, 2):
        results = run_named_queries(
            spark, [NamedQuery("echo", "SELECT :x AS x", {"x": value})], str(tmp_path)
        )
        assert_rows(results["echo"], [(value,)])


def test_query_is_recomputed_when_input_changes(spark, tmp_path):
    query = NamedQuery("size", "SELECT 'all' AS label, count(*) AS value FROM students")
    for n_students in (1, 2):
        data_dir = write_tables(
            tmp_path / "with space", students=[{"student_id": n_students}]
        )
        results_df = questions.sql_question_set(
            spark, data_dir, [query], str(tmp_path / "out")
        )
        assert_rows(results_df, [("size", "all", float(n_students))])


def test_rejects_model_saved_with_different_pass_mark(spark, small_dir, tmp_path):
    predictions.pass_risk_model(spark, small_dir, 60, str(tmp_path / "model"))
    with pytest.raises(FileExistsError, match="another mark than 80"):
        predictions.pass_risk_model(spark, small_dir, 80, str(tmp_path / "model"))


def test_query_names_must_be_path_safe_and_unique(spark, tmp_path):
    with pytest.raises(ValueError, match="cannot name a folder"):
        NamedQuery("../elsewhere", "SELECT 1")
    with pytest.raises(ValueError, match="name of its own"):
        run_named_queries(
            spark,
            [NamedQuery("same", "SELECT 1"), NamedQuery("Same", "SELECT 2")],
            str(tmp_path),
        )


@pytest.mark.parametrize(
    "name",
    [
        "csv_round_trip",
        "publish_long_scores",
        "school_report_card",
        "public_grade_report",
        "student_record_history",
    ],
)
def test_rejects_existing_output_directory(spark, small_dir, tmp_path, name):
    with pytest.raises(FileExistsError):
        all_jobs()[name](spark, small_dir, output=str(tmp_path))


def test_published_scores_are_partitioned_and_queryable(spark, small_dir, tmp_path):
    published_df = intake.publish_long_scores(
        spark, small_dir, output=str(tmp_path / "scores")
    )
    partition_dirs = sorted(path.name for path in tmp_path.glob("scores/subject=*"))
    assert partition_dirs == ["subject=math", "subject=reading", "subject=writing"]
    math_df = run_sql(
        spark, "SELECT * FROM scores WHERE subject = :name", {"name": "math"}
    )
    assert 3 * math_df.count() == published_df.count()
    assert re.search(
        r"PartitionFilters: .*subject#\d+ = math", get_query_plan(math_df, "formatted")
    )


def test_public_report_omits_suppressed_counts(spark, small_dir, tmp_path):
    schools.public_grade_report(spark, small_dir, output=str(tmp_path / "public"))
    rows = [
        row
        for file in tmp_path.glob("public/*.csv")
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert {row["n_students"] for row in rows if row["suppressed"] == "true"} == {""}
    assert (
        min(int(row["n_students"]) for row in rows if row["suppressed"] == "false") >= 5
    )


def test_rejected_lines_are_quarantined_with_reasons(spark, tmp_path):
    header = awkward.HEADERS[1]
    lines = make_upload(
        1,
        header,
        "1,,,,,, None ,1,2,3",
        "2,,,,,,,1,2,3",
        "",
        "3,,,,,,,x,2,3",
        ",,,,,,,101,,3",
    )
    lines += make_upload(2, header, "2,,,,,,,1,2,3", "3,,,,,,,4,5,6") + make_upload(
        3, "id;score", "1,,,,,,,1,2,3"
    )
    data_dir = write_tables(tmp_path, result_lines=lines)
    output_dir = tmp_path / "out"

    report_df = intake.file_to_report(spark, data_dir, output=str(output_dir))
    assert_rows(
        report_df.filter("subject = 'math'").select("test_prep", "sum_score"),
        [("none", 1), (None, 4)],
    )
    assert (output_dir / "report" / "test_prep=none").is_dir()
    expected = [
        (1, 3, ["duplicate_key"]),
        (1, 5, ["malformed"]),
        (1, 6, ["missing_key", "missing_score", "out_of_range"]),
        (2, 2, ["duplicate_key"]),
        (3, 2, ["bad_header"]),
    ]
    assert_rows(spark.read.parquet(str(output_dir / "quarantine")), expected)
    with pytest.raises(FileExistsError):
        intake.file_to_report(spark, data_dir, output=str(output_dir))
    assert (
        intake.file_to_report(
            spark, data_dir, output=str(output_dir), overwrite=True
        ).count()
        == 6
    )


def test_rerun_loads_only_new_files(spark, tmp_path):
    lines = awkward.generate_tables()["result_lines"]
    for is_first_run in (True, False):
        data_dir = write_tables(
            tmp_path,
            result_lines=[
                line for line in lines if (line["file_id"] < 30) == is_first_run
            ],
        )
        load_status_df = intake.load_result_files(
            spark, data_dir, output=str(tmp_path / "out")
        )
        assert_matches_sql(load_status_df, "load_result_files", data_dir)


def test_rerun_reprocesses_modified_files(spark, tmp_path):
    line_a = "1,,,,,,,1,2,3"
    line_b = "2,,,,,,,4,5,6"
    bad_line = "3,,,,,,,x,2,3"
    # One tuple per file: (first-run records, second-run records).
    files = [
        ([line_a], [line_a, line_b]),
        ([line_a, line_b], [line_b]),
        ([line_a], [line_a, bad_line]),
        ([bad_line], [line_a]),
        ([line_a], [line_a]),
    ]
    for run in (0, 1):
        lines = [
            line
            for file_id, versions in enumerate(files)
            for line in make_upload(file_id, awkward.HEADERS[0], *versions[run])
        ]
        data_dir = write_tables(tmp_path / str(run), result_lines=lines)
        load_status_df = intake.load_result_files(
            spark, data_dir, str(tmp_path / "out")
        )
    expected = [
        (0, "loaded", 2, None, 2),
        (2, "malformed", 2, 3, 0),
        *((n, "loaded", 1, None, 1) for n in (1, 3, 4)),
    ]
    assert_rows(load_status_df, expected)
    schema = "file_id bigint, line_no int, student_id bigint"
    table = KeyedTable(spark, str(tmp_path / "out"), schema, ["file_id", "line_no"])
    assert_rows(table.read(), [(0, 2, 1), (0, 3, 2), (1, 2, 2), (3, 2, 1), (4, 2, 1)])


def test_reimport_reflects_current_directory_contents(spark, tmp_path):
    upload_dir = tmp_path / "uploads"
    output_dir = tmp_path / "out"
    header = awkward.HEADERS[0]
    reversed_header = ";".join(reversed(header.split(",")))
    upload_dir.mkdir()
    (upload_dir / "week-9.csv").write_text(
        f"{header}\n1,,,,,,,1,2,3\n\n2,,,,,,,101,2,3\n,,,,,,,1,2,3\n3,,,,,,,+1,2,3\n"
    )
    (upload_dir / "week-10.csv").write_bytes(
        f'{reversed_header}\r\n6;5;4;;;college, no degree;"a;""b";"";7;1\r\n'.encode()
    )
    (upload_dir / "notes.csv").write_text("id,score\n1,2\n")

    students_df = intake.import_uploads(spark, str(upload_dir), str(output_dir))
    assert_rows(
        students_df,
        [(1, 7, None, 'a;"b', "college, no degree", None, None, 4, 5, 6, 10, 2)],
    )
    quarantine_df = spark.read.parquet(str(output_dir / "quarantine")).select(
        "line_no", "reason"
    )
    assert_rows(
        quarantine_df,
        [(1, "bad_header"), (4, "out_of_range"), (5, "missing_key"), (6, "malformed")],
    )
    assert (
        intake.parse_result_lines(spark, "unused", csv_folder=str(upload_dir)).count()
        == 4
    )

    (upload_dir / "week-10.csv").unlink()
    intake.import_uploads(spark, str(upload_dir), str(output_dir))
    assert_rows(
        spark.sql(
            "SELECT student_id, math_score, file_id, n_lines FROM imported_students"
        ),
        [(1, 1, 9, 1)],
    )


def test_merge_is_idempotent_and_failure_leaves_table_intact(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def run_merge():
        return changes.merge_submissions(spark, awkward_dir, output=str(tmp_path))

    initial_rows = collect_sorted_rows(run_merge())
    fail_after_writes(monkeypatch, 1)
    with pytest.raises(ConnectionError):
        run_merge()
    stored_df = VersionedTable(
        spark, str(tmp_path / "merged"), "student_id bigint, outcome string"
    ).read()
    assert_rows(stored_df, [(row[0], row[-1]) for row in initial_rows])
    assert_rows(run_merge(), [(*row[:-1], "unchanged") for row in initial_rows])


def test_rejected_submissions_are_quarantined(spark, tmp_path):
    submissions = [
        {"student_id": 1, "lunch": "Standard "},
        {"student_id": 1, "lunch": "standard"},
        {"student_id": 2, "math_score": 50},
        {"student_id": 2, "math_score": 999},
        {"math_score": 50},
    ]
    merged_df = changes.merge_submissions(
        spark, write_tables(tmp_path, submissions=submissions), str(tmp_path / "out")
    )
    assert_rows(
        merged_df.select("student_id", "lunch", "outcome"),
        [(1, "standard", "inserted")],
    )
    quarantine = VersionedTable(
        spark,
        str(tmp_path / "out" / "quarantine"),
        "student_id bigint, reasons array<string>",
    )
    assert_rows(
        quarantine.read(),
        [
            (2, ["duplicate_key"]),
            (2, ["duplicate_key", "out_of_range"]),
            (None, ["missing_key"]),
        ],
    )


def test_corrections_handle_out_of_order_and_overlapping_batches(
    spark, awkward_dir, tmp_path
):
    tables = awkward.generate_tables()
    newest_first = sorted(
        tables["corrections"], key=lambda change: change["changed_at"], reverse=True
    )
    for batch_id, batch in enumerate(
        [newest_first[:300:2], newest_first[1:300:2], newest_first[250:]]
    ):
        batch_dir = tmp_path / f"batch{batch_id}"
        add_file(batch_dir, "students", tables["students"])
        add_file(batch_dir, "corrections", batch)
        corrected_df = changes.apply_corrections(
            spark, str(batch_dir), output=str(tmp_path / "out")
        )
    assert_matches_sql(corrected_df, "apply_corrections", awkward_dir)
