"""Test jobs against hand-calculated results on small synthetic student and sitting datasets."""

from __future__ import annotations

from datetime import date
from statistics import NormalDist

import pytest

from gradeloom.plans import all_jobs
from gradeloom.sources.schemas import SCORES, TABLE_SCHEMAS
from tests.support import assert_rows, at, collect_sorted_rows, write_tables

JOBS = all_jobs()
SEPTEMBER, OCTOBER, NOVEMBER = (date(2024, month, 1) for month in (9, 10, 11))
EVERY_ROW, MATH = "true", "subject = 'math'"

ROWS = {
    "students": [
        (1, 1, "female", "A", None, "standard", "completed", 90, 80, 70),
        (2, 1, "female", "A", None, "standard", "none", 70, 60, 50),
        (3, 1, "male", "A", None, "free/reduced", "none", 50, None, 40),
        (4, 2, "male", "B", "", "free/reduced", "completed", 60, 60, 60),
        (5, 2, "male", "B", "", "free/reduced", "none", 30, 30, 30),
        (6, None, None, None, "master"),
    ],
    "schools": [(1, "North", 7), (2, "South", 7), (3, "Empty", None)],
    "grade_scale": [("F", 0, 60), ("P", 60, 101)],
    "rosters": [
        *[(1, "tutoring", date(2024, 9, 10), date(2024, 9, 12))] * 2,
        (2, "Tutoring"),
        (None, "tutoring"),
    ],
    "sittings": [
        *[(1, 1, 1, "math", "M-1", 40, at(), at(hours=25))] * 2,
        (2, 1, 1, "math", "M-1", 70, at(days=10), at(days=11)),
        (3, 1, 1, "math", "M-1", 61, at(days=70), at(days=70)),
        (4, 4, 2, "math", "M-1", None, at(), at()),
        (5, None, 2, "math", "M-1", 101, at(days=10), at(days=9)),
    ],
}

# Maps each job name to a (row filter, expected rows) pair.
EXPECTED = {
    "grade_bands": (
        EVERY_ROW,
        [
            (1, 90, "A"),
            (2, 70, "C"),
            (3, 50, "F"),
            (4, 60, "D"),
            (5, 30, "F"),
            (6, None, None),
        ],
    ),
    "students_on_roster": (EVERY_ROW, [(1, 1, 90, 80, 70)]),
    "students_off_rosters": (
        "student_id < 5",
        [(3, 1, 50, None, 40), (4, 2, 60, 60, 60)],
    ),
    "above_overall_mean": (EVERY_ROW, [(1, 90, 60.0), (2, 70, 60.0)]),
    "above_school_mean": (EVERY_ROW, [(1, 1, 90, 70.0), (4, 2, 60, 45.0)]),
    "cohort_shares": (
        EVERY_ROW,
        [(None, 3, 1 / 2), ("", 2, 1 / 3), ("master", 1, 1 / 6)],
    ),
    "profile_columns": (
        "column_name IN ('student_id', 'parent_education', 'reading_score')",
        [
            ("student_id", 6, 0, 6),
            ("parent_education", 6, 3, 2),
            ("reading_score", 6, 2, 3),
        ],
    ),
    "cohort_crosstab": (EVERY_ROW, [("A", 1, 2), ("B", 1, 1), (None, 0, 0)]),
    "cohort_gap": (
        MATH,
        [("math", 2, 3, 75.0, 50.0, 25.0, (450 / 2 + 400 / 3) ** 0.5)],
    ),
    "cumulative_distribution": (
        "subject = 'reading'",
        [
            ("reading", 30, 1, 1, 1, None, 30),
            ("reading", 60, 2, 3, 2, 30, 20),
            ("reading", 80, 1, 4, 1, 20, None),
        ],
    ),
    "summary_by_each_attribute": (
        "attribute = 'gender' AND subject = 'reading'",
        [
            ("gender", "female", "reading", 2, 2, 70.0, 60, 80),
            ("gender", "male", "reading", 3, 2, 45.0, 30, 60),
            ("gender", None, "reading", 1, 0, None, None, None),
        ],
    ),
    "adjusted_prep_gap": (MATH, [("math", 2, 2, 2, (20 + 30) / 2, 75.0 - 50)]),
    "attribute_association": (
        "attribute_a = 'gender' AND attribute_b IN ('lunch', 'test_prep')",
        [
            ("gender", "lunch", 5, 5.0, 1, 1.0),
            ("gender", "test_prep", 5, 5 / 36, 1, 1 / 6),
        ],
    ),
    "district_lunch_gap": (MATH, [(7, "math", 2, 3, 100 / 3, 5**0.5, 2 / 3)]),
    "school_distribution_shift": (
        EVERY_ROW,
        [(1, 3, 3 / 5 - 1 / 3), (2, 2, 1 - 3 / 5)],
    ),
    "school_report_card": (
        EVERY_ROW,
        [
            (1, "North", 7, 3, 2, 70.0, 70.0, 160 / 3, 210.0, 0.5, 1),
            (2, "South", 7, 2, 2, 45.0, 45.0, 45.0, 135.0, 0.5, 4),
            (3, "Empty", None, 0, 0, *[None] * 6),
        ],
    ),
    "latest_scores_wide": (EVERY_ROW, [(1, 61, None, None, 3, at(days=70))]),
    "student_progress": (EVERY_ROW, [(1, "math", 3, 40, 61, 21, 9, 410 / (8600 / 3))]),
    "monthly_school_trend": (
        "school_id = 1",
        [
            (1, "math", SEPTEMBER, 2, 55.0, None, 55.0),
            (1, "math", NOVEMBER, 1, 61.0, None, 57.0),
        ],
    ),
    "tutoring_phases": (
        EVERY_ROW,
        [
            ("math", "before", 1, 1, 40.0),
            ("math", "during", 1, 1, 70.0),
            ("math", "after", 1, 1, 61.0),
        ],
    ),
    "stream_daily_pass_rates": (
        "month(exam_day) = 9",
        [
            (date(2024, 9, 2), "math", 2, 1, 1, 40.0, 0.0),
            (date(2024, 9, 12), "math", 2, 2, 0, 85.5, 1.0),
        ],
    ),
    "stream_district_windows": (
        EVERY_ROW,
        [
            (7, at(weeks=week), at(weeks=week + 4), *metrics)
            for weeks, metrics in [
                ([-3], (1, 0, 40.0)),
                ([-2, -1, 0], (3, 2, 211 / 3)),
                ([1], (2, 2, 85.5)),
                ([7, 8, 9, 10], (1, 1, 61.0)),
            ]
            for week in weeks
        ],
    ),
    "stream_student_scorebook": (
        EVERY_ROW,
        [(1, "math", 3, 70, 61, at(days=70), at(days=10))],
    ),
    "practice_retention": (
        EVERY_ROW,
        [
            (SEPTEMBER, SEPTEMBER, 2, 2, 1.0),
            (SEPTEMBER, OCTOBER, 0, 2, 0.0),
            (SEPTEMBER, NOVEMBER, 1, 2, 0.5),
        ],
    ),
    "pass_mark_bunching": ("school_id = 2", [(2, 0, 3, 0.5, 1.5)]),
    "school_feed_quality": (
        EVERY_ROW,
        [(1, 3, 1, 0, 0, 0, 1, 0), (2, 2, 0, 1, 1, 1, 0, 1)],
    ),
    "district_segregation": (EVERY_ROW, [(7, 2, 3, 2, 2 / 3)]),
    "lunch_gap_decomposition": (MATH, [("math", 100 / 3, 30.0, 10 / 3)]),
    "prep_gap_by_percentile": (
        f"{MATH} AND percentile = 10",
        [("math", 10, 63.0, 34.0, 29.0)],
    ),
    "results_by_practice": (
        MATH,
        [
            ("math", 0, 3, 50.0, 1 / 3),
            ("math", 1, 1, 60.0, 1.0),
            ("math", 3, 1, 90.0, 1.0),
        ],
    ),
    "school_pass_rate_intervals": (
        "school_id = 2",
        [(2, 2, 1, 0.5, 0.6, 0.061713, 0.938287, "in line")],
    ),
    "early_warning_backtest": (
        f"{MATH} AND month(as_of) = 10",
        [(OCTOBER, "math", 1, 1, 1, 0, 2, 0.0, 0.0)],
    ),
    "student_transcripts": (
        f"{MATH} AND student_id IN (1, 6)",
        [
            (1, "math", "North", 90, "P", [40, 70, 61], ["tutoring"]),
            (6, "math", None, None, None, [], []),
        ],
    ),
    "tutoring_effect": (
        "subject < 'writing'",
        [("math", 3, 2, 30.0, 0.0), ("reading", 0, 0, None, None)],
    ),
}


def write_tables_from_rows(data_dir, **rows):
    return write_tables(
        data_dir,
        **{
            name: [dict(zip(TABLE_SCHEMAS[name].names, row)) for row in rows[name]]
            for name in rows
        },
    )


def make_math_sittings(*results):
    """Build math sitting rows from (student ID, score, day of term) tuples."""
    return [
        (sitting_id, student_id, 1, "math", "M-1", score, at(days=day), at(days=day))
        for sitting_id, (student_id, score, day) in enumerate(results)
    ]


@pytest.fixture(scope="module")
def few_rows(tmp_path_factory):
    return write_tables_from_rows(tmp_path_factory.mktemp("few"), **ROWS)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_expected_rows(spark, few_rows, name):
    row_filter, expected = EXPECTED[name]
    assert_rows(
        JOBS[name](spark, few_rows).filter(row_filter), expected, tolerance=1e-6
    )


def test_league_table_ranks_ties_equally_and_excludes_small_schools(spark, tmp_path):
    sizes_and_scores = {1: (10, 50), 2: (30, 70), 3: (10, 70), 4: (9, 100)}
    students = [
        (100 * school_id + index, school_id, *[None] * 5, *[score] * 3)
        for school_id, (size, score) in sizes_and_scores.items()
        for index in range(size)
    ]
    data_dir = write_tables_from_rows(
        tmp_path,
        students=students,
        schools=[(1, "", 7), (2, "", 7), (3, "", 8), (4, "", 8)],
    )
    expected = [
        (1, 7, 10, 150.0, 195.0, 2, 3),
        (2, 7, 30, 210.0, 195.0, 1, 1),
        (3, 8, 10, 210.0, 210.0, 1, 1),
    ]
    assert_rows(JOBS["district_league_table"](spark, data_dir), expected)


def test_reidentification_risk_depends_on_equivalence_class_size(spark, tmp_path):
    students = [(student_id, 1, gender) for student_id, gender in enumerate("abbccccc")]
    assert_rows(
        JOBS["reidentification_risk"](
            spark, write_tables_from_rows(tmp_path, students=students)
        ),
        [(1, 8, 1, 3, 3 / 8)],
    )


def test_bunching_detects_only_the_school_with_inflated_scores(spark, tmp_path):
    students = []
    for school_id, mean in enumerate([78, 55, 66, 66]):
        scores = [
            round(score)
            for score in NormalDist(mean, 12).samples(15_000, seed=school_id)
        ]
        if school_id == 3:
            scores = [60 if 57 <= score <= 59 else score for score in scores]
        students += (
            {"school_id": school_id, **dict(zip(SCORES, scores[start::5000]))}
            for start in range(5000)
        )
    rows = collect_sorted_rows(
        JOBS["pass_mark_bunching"](spark, write_tables(tmp_path, students=students))
    )
    *control_z_scores, inflated_z_score = (row[-1] for row in rows)
    assert max(map(abs, control_z_scores)) < 3
    assert inflated_z_score > 10


def test_time_to_pass_handles_right_censoring(spark, tmp_path):
    results = [(1, 10, 0), (1, 60, 2), (2, 90, 0), (2, 10, 5), (2, 90, 5)]
    results += [(3, 10, 0), (3, 20, 1), (3, 70, 8), (4, 10, 0)]
    curve_df = JOBS["time_to_pass"](
        spark, write_tables_from_rows(tmp_path, sittings=make_math_sittings(*results))
    )
    assert_rows(
        curve_df,
        [
            ("math", 2, 4, 1, 0, 1 / 4),
            ("math", 3, 3, 0, 1, 1 / 4),
            ("math", 8, 2, 1, 1, 1 - 3 / 4 / 2),
        ],
    )


def test_equating_maps_raw_scores_to_final_scores_by_percentile_rank(spark, tmp_path):
    students = [
        (student_id, *[None] * 6, final_score)
        for student_id, final_score in enumerate([80, 50, 60])
    ]
    data_dir = write_tables_from_rows(
        tmp_path,
        students=students,
        sittings=make_math_sittings((0, 20, 0), (1, 20, 0), (2, 40, 0)),
    )
    equating_df = JOBS["paper_equating"](spark, data_dir).drop("subject", "paper_code")
    expected = [
        (0, 0, 0.0, 50.0),
        (20, 2, 1 / 3, 55.0),
        (30, 0, 2 / 3, 70.0),
        (40, 1, 5 / 6, 80.0),
        (99, 0, 1.0, 80.0),
    ]
    assert_rows(equating_df.filter("raw_score IN (0, 20, 30, 40, 99)"), expected)


def test_warning_thresholds_are_point_in_time_correct(spark, few_rows):
    for as_of, level in (("2024-09-13", 40), (date(2024, 9, 14), 55), (None, 57)):
        assert_rows(
            JOBS["early_warning_thresholds"](spark, few_rows, as_of=as_of).select(
                "practice_level"
            ),
            [(level,)],
        )
