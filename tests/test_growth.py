"""Test growth percentiles, early-warning thresholds and reliability on small, hand-verifiable datasets."""

from __future__ import annotations

import math

from gradeloom.plans import practice
from tests.support import assert_rows, at, write_tables


def make_math_sittings(scores_by_student):
    """Build math sitting records from each student's practice scores, duplicating every record."""
    student_scores = [
        (student_id, score)
        for student_id, scores in scores_by_student.items()
        for score in scores
    ]
    common_fields = {"subject": "math", "taken_at": at(), "reported_at": at()}
    return 2 * [
        {
            "sitting_id": sitting_id,
            "student_id": student_id,
            "score": score,
            **common_fields,
        }
        for sitting_id, (student_id, score) in enumerate(student_scores)
    ]


def test_students_are_compared_within_practice_level(spark, tmp_path):
    final_scores = {1: 45, 2: 45, 3: 62, 4: 59, 5: None, 6: 99}
    practice_scores = {
        1: [40, 41],
        2: [40],
        3: [30, 50, None],
        4: [90],
        5: [40],
        6: [None],
    }
    students = [
        {"student_id": student_id, "math_score": score}
        for student_id, score in final_scores.items()
    ]
    data_dir = write_tables(
        tmp_path, students=students, sittings=make_math_sittings(practice_scores)
    )

    growth_df = practice.student_growth_percentiles(spark, data_dir).select(
        "student_id", "n_peers", "growth_percentile"
    )
    assert_rows(
        growth_df, [(1, 3, 100 / 3), (2, 3, 100 / 3), (3, 3, 250 / 3), (4, 1, 50.0)]
    )
    thresholds_df = practice.early_warning_thresholds(spark, data_dir)
    assert_rows(
        thresholds_df, [("math", 40, 3, 2, 2 / 3, 2 / 3), ("math", 90, 4, 3, 0.75, 1.0)]
    )


def test_reliability_matches_published_example(spark, tmp_path):
    # Ratings from Shrout and Fleiss (1979): within-target mean square 6.26, intraclass correlation 0.17.
    ratings = [
        [9, 2, 5, 8],
        [6, 1, 3, 2],
        [8, 4, 6, 8],
        [7, 1, 2, 6],
        [10, 5, 6, 9],
        [6, 2, 4, 7],
    ]
    data_dir = write_tables(
        tmp_path,
        sittings=make_math_sittings(
            {**dict(enumerate(ratings)), 77: [100], None: [0, 100]}
        ),
    )
    expected = [("math", 6, 24, math.sqrt(6.26), 0.17)]
    assert_rows(
        practice.practice_reliability(spark, data_dir), expected, tolerance=0.005
    )
