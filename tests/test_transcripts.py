"""Tests for grading all subjects of a transcript without extra scans per subject."""

from __future__ import annotations

import pytest

from gradeloom.operators.joins import join_aggregate_per_column
from gradeloom.operators.transcripts import transcripts
from gradeloom.sources.local import MAX_LOCAL_BYTES, create_local_df
from gradeloom.sources.schemas import SCORES
from gradeloom.sources.tables import read_table
from tests.support import (
    assert_rows,
    get_query_plan,
    settings,
    collect_job_metrics,
    write_tables,
)

GRADE_SCALE = [{"grade": "F", "lo": 0, "hi": 60}, {"grade": "P", "lo": 50, "hi": 101}]


def make_student(student_id, *scores):
    return {"student_id": student_id, **dict(zip(SCORES, scores))}


def build_transcripts(spark, data_dir, score_columns=SCORES):
    table_names = "students", "schools", "grade_scale", "sittings", "rosters"
    return transcripts(
        *(read_table(spark, data_dir, name) for name in table_names), score_columns
    )


def test_rows_read_is_independent_of_subject_count(spark, tmp_path):
    students = [
        make_student(i, i % 100, (i + 1) % 100, (i + 2) % 100) for i in range(5000)
    ]
    data_dir = write_tables(tmp_path, students=students, grade_scale=GRADE_SCALE)

    def count_rows_read(score_columns):
        return collect_job_metrics(
            spark, lambda: build_transcripts(spark, data_dir, score_columns).toArrow()
        )["read"]

    assert 0 < count_rows_read(SCORES) == count_rows_read(SCORES[:1])


@pytest.mark.parametrize(
    ("scale", "large"), [(GRADE_SCALE, False), (GRADE_SCALE, True), ([], False)]
)
def test_grades_each_row_with_edge_case_scores_and_null_or_duplicate_ids(
    spark, tmp_path, request, scale, large
):
    if large:
        request.getfixturevalue("as_if_large")
    cases = [
        (1, [49, 50, 100], ["F", "P", "P"]),
        (1, [49, 50, 100], ["F", "P", "P"]),
        (1, [None, 0, 101], [None, "F", None]),
        (2, [None, None, None], [None, None, None]),
        (None, [-1, 2**31 - 1, 77], [None, None, "P"]),
    ]
    students = [make_student(student_id, *scores) for student_id, scores, _ in cases]
    actual_df = build_transcripts(
        spark, write_tables(tmp_path, students=students, grade_scale=scale)
    )
    expected = [
        (student_id, scores, grades if scale else [None] * 3)
        for student_id, scores, grades in cases
    ]
    assert_rows(
        actual_df.select("student_id", "subjects.score", "subjects.grade"), expected
    )


def test_skewed_score_join_is_salted_when_lookup_is_too_large_to_broadcast(spark):
    scores_df = spark.range(100_000).selectExpr("70L AS math", "id AS reading")
    lookup_df = create_local_df(spark, [(70, "P")], "score bigint, grade string")
    with settings(
        spark, {MAX_LOCAL_BYTES: "1", "spark.sql.autoBroadcastJoinThreshold": "0"}
    ):
        graded_df = join_aggregate_per_column(
            scores_df, lookup_df, {"math": "math_grade", "reading": "reading_grade"}
        )
        plan = get_query_plan(graded_df)
        assert_rows(
            graded_df.groupBy("math_grade", "reading_grade").count(),
            [("P", "P", 1), ("P", None, 99_999)],
        )
    assert "Broadcast" not in plan and "_salt" in plan
