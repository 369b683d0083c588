"""Test operator edge cases and options that no job uses against hand-computed results."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gradeloom.operators import (
    aggregate,
    cleaning,
    comparison,
    distribution,
    enrolments,
    grading,
    joins,
    patterns,
    ranking,
    relative,
    sets,
    transform,
)
from gradeloom.sources.local import create_local_df
from gradeloom.sources.schemas import SCORES
from tests.support import assert_rows, at, collect_sorted_rows


@pytest.fixture
def students(spark):
    rows = [
        (1, 1, 100, 100, 100),
        (2, 1, 100, 90, 89),
        (3, 1, 0, 59, 60),
        (4, 2, 70, None, 80),
        (5, 2, 70, None, 40),
        (6, 3, 65, 75, 85),
        (7, None, None, None, None),
        (8, None, 50, 50, 50),
    ]
    return create_local_df(
        spark,
        rows,
        "id bigint, school int, math_score int, reading_score int, writing_score int",
    )


def column(df, name):
    return [row[1] for row in collect_sorted_rows(df.select("id", name))]


def test_null_score_is_not_treated_as_zero(students):
    totals = column(transform.composite_score(students, SCORES), "total_score")
    assert totals == [300, 279, 119, None, None, 225, None, 150]
    assert column(transform.with_pass_status(students, SCORES), "overall_pass")[
        2:5
    ] == [False, None, False]
    assert column(transform.shortfall(students, SCORES), "shortfall") == [
        0,
        0,
        61,
        0,
        20,
        0,
        0,
        30,
    ]


def test_best_subject_breaks_ties_alphabetically_regardless_of_column_order(students):
    best_subjects = column(
        transform.best_subject(students, SCORES[::-1]), "best_subject"
    )
    assert best_subjects == [
        "math",
        "math",
        "writing",
        "writing",
        "math",
        "writing",
        None,
        "math",
    ]


def test_filter_accepts_sql_expression(students):
    assert_rows(
        transform.filter_students(
            students, "reading_score IS NULL AND school = 2", ["id"]
        ),
        [(4,), (5,)],
    )


def test_null_cohort_is_imputed_with_its_own_mean(students):
    filled_df = relative.fill_missing(students, ["school"], "reading_score").filter(
        "reading_score IS NULL"
    )
    assert_rows(
        filled_df.drop("school", *SCORES),
        [(4, None, False), (5, None, False), (7, 50.0, True)],
    )


def test_constant_scores_have_zero_variance_regardless_of_partitioning(spark):
    df = spark.range(0, 1000, 1, 7).select(
        lit(0.1).alias("x_score"), col("id").alias("y_score")
    )
    assert (
        relative.standardize(df, [], "x_score").filter("z_score IS NOT NULL").isEmpty()
    )
    assert_rows(
        comparison.subject_correlation(df, ["x_score", "y_score"]),
        [("x", "y", 1000, None, None, None)],
    )
    assert_rows(
        comparison.subject_correlation(df, ["y_score", "x_score"]),
        [("y", "x", 1000, None, 0.0, 0.1)],
    )


def test_correlation_per_cohort(students):
    slopes_df = comparison.subject_correlation(
        students, SCORES[:2], by=["school"]
    ).select("school", "n_pairs", "slope")
    assert_rows(slopes_df, [(1, 3, 0.36), (2, 0, None), (3, 1, None), (None, 1, None)])


def test_variance_is_exact_for_large_nearly_equal_scores(spark):
    rows = [
        (cohort, 2**31 - 1 - shift)
        for cohort, shift in [("a", 0), ("a", 2), ("b", 4), ("b", 6)]
    ]
    anova_df = comparison.variance_explained(
        create_local_df(spark, rows, "cohort string, x int"), ["cohort"], ["x"]
    )
    assert_rows(anova_df, [("cohort", "x", 4, 2, 0.8, 8.0)])


@pytest.mark.parametrize(("how", "size"), [("inner", 3), ("left", 8), ("full", 10)])
def test_null_join_keys_match_no_dimension_row(spark, students, how, size):
    schools = create_local_df(
        spark,
        [(1, "North"), (9, "Empty"), (None, "Nowhere")],
        "school int, name string",
    )
    joined_df = joins.join_dimension(students, schools, ["school"], how)
    assert joined_df.count() == size
    assert_rows(
        joined_df.dropna(subset=["id", "name"]).select("id"), [(1,), (2,), (3,)]
    )


@pytest.mark.parametrize(
    ("op", "as_sets", "with_repeats"),
    [
        ("union", [1, 2, 3, None], [1, 1, 1, 1, 2, 3, None, None, None, None]),
        ("intersect", [1, None], [1, None, None]),
        ("except", [2], [1, 1, 2]),
    ],
)
def test_set_operations(spark, op, as_sets, with_repeats):
    a, b = (
        create_local_df(spark, zip(ids), "id bigint")
        for ids in ([1, 1, 1, 2, None, None], [1, 3, None, None])
    )
    assert_rows(sets.combine_cohorts(a, b, op), list(zip(as_sets)))
    assert_rows(
        sets.combine_cohorts(a, b, op, keep_duplicates=True), list(zip(with_repeats))
    )


def test_level_id_distinguishes_null_cohort_from_subtotal(students):
    subtotals_df = aggregate.subtotals(
        students, ["school", "id"], ["math_score"], sets=[["school"], []]
    )
    null_school_df = subtotals_df.filter("school IS NULL").select(
        "level_id", "n_students", "n_math", "mean_math"
    )
    assert_rows(null_school_df, [(1, 2, 1, 50.0), (3, 8, 7, 65.0)])


def test_pass_rate_threshold_is_inclusive(spark):
    scores = spark.range(25).select((col("id") + 52).alias("score"))
    assert_rows(
        aggregate.pass_rates(scores, [], "score", min_rate=0.68), [(25, 17, 0.68)]
    )


def test_last_histogram_bin_includes_upper_bound(students):
    bins = distribution.score_histogram(students, [], "math_score", bins=8)
    assert_rows(
        bins,
        [
            (1, 0.0, 12.5, 1),
            (5, 50.0, 62.5, 1),
            (6, 62.5, 75.0, 3),
            (8, 87.5, 100.0, 2),
        ],
    )


def test_spread_per_cohort(students):
    spread = distribution.score_spread(
        students.filter("school > 1"), ["school"], "writing_score"
    )
    assert_rows(
        spread, [(2, 2, 50.0, 60.0, 70.0, 800**0.5), (3, 1, 85.0, 85.0, 85.0, None)]
    )


def test_top_k_with_and_without_ties(students):
    def collect_top_k(k, **options):
        return collect_sorted_rows(
            ranking.top_k(students, "math_score", "id", k, **options).drop(
                "school", *SCORES
            )
        )

    assert collect_top_k(3) == [(1, 1), (2, 2), (4, 3)]
    assert collect_top_k(3, ties=True) == [(1, 1), (2, 1), (4, 3), (5, 3)]
    assert collect_top_k(2, ascending=True) == [(3, 1), (8, 2)]
    assert len(collect_top_k(99, ties=True)) == 7


@pytest.mark.parametrize("n_ranges", [128, 129, 5000])
def test_scales_of_any_size_accept_fractional_and_infinite_bounds(spark, n_ranges):
    ranges = [(f"g{n}", n / 2 - 0.25, n / 2 + 0.25) for n in range(n_ranges - 1)] + [
        ("any", -math.inf, math.inf)
    ]
    scale = create_local_df(spark, ranges, "grade string, lo double, hi double")
    scores = create_local_df(
        spark,
        [("old", score) for score in (None, -1, 0, 7, 2**31 - 1)],
        "grade string, score int",
    )
    expected = [(None, None), ("any", -1), ("g0", 0), ("g14", 7), ("any", 2**31 - 1)]
    assert_rows(grading.grade_by_scale(scores, scale, "score"), expected)


def test_single_small_count_also_suppresses_next_smallest(spark):
    rows = [
        (1, "A", 4),
        (1, "C", 5),
        (1, "B", 5),
        (2, "A", 1),
        (2, "B", 2),
        (2, "C", 5),
        (3, "A", 5),
    ]
    counts_df = create_local_df(spark, rows, "school int, grade string, n bigint")
    unsuppressed_df = grading.suppress_small_counts(
        counts_df, ["school"], "grade", "n"
    ).dropna()
    assert_rows(
        unsuppressed_df, [(1, "C", 5, False), (2, "C", 5, False), (3, "A", 5, False)]
    )


def test_labels_are_cleaned_by_unicode_rules_in_any_locale(spark):
    cases = {
        " High\u00a0\tSchool\u3000": "high school",
        "\u2028\x85 ": None,
        "LİSE IÉ": "li\u0307se ié",
        "ΟΔΟΣ": "οδος",
        "LYCE\u0301E\u200b": "lyce\u0301e\u200b",
    }
    labels = create_local_df(spark, enumerate(cases), "id int, label string")
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        cleaned_df = cleaning.clean_labels(labels, ["label"])
        assert column(cleaned_df, "label") == [*cases.values()]
        assert column(cleaning.clean_labels(cleaned_df, ["label"]), "label") == [
            *cases.values()
        ]
    finally:
        locale.setDefault(original_locale)


def test_adjacent_or_overlapping_periods_count_student_once(spark):
    periods = [
        (1, 1, 9),
        (1, 2, 3),
        (1, 10, 12),
        (1, 14, None),
        (2, 13, 13),
        (2, 20, 19),
        (None, 1, 2),
        (3, None, 5),
    ]
    rows = [
        ("sports", student, *(day and date(2025, 1, day) for day in days))
        for student, *days in periods
    ]
    roster = create_local_df(
        spark,
        rows,
        "roster_name string, student_id bigint, joined_on date, left_on date",
    )
    headcount_df = enrolments.headcount(roster, ["roster_name"]).withColumn(
        "from_day", F.day("from_day")
    )
    assert_rows(
        headcount_df.drop("roster_name"), [(1, 1, 0, 1), (13, 1, 1, 1), (14, 1, 1, 1)]
    )


def test_pattern_operators_accept_custom_thresholds(spark):
    rows = [
        (i, 1, "math", score, at(minutes=10 * i))
        for i, score in [(0, 1), (1, 2), (3, 50), (4, 3)]
    ]
    sittings = create_local_df(
        spark,
        rows,
        "sitting_id int, student_id int, subject string, score int, taken_at timestamp",
    )
    sessions = patterns.sessionize(sittings, gap=timedelta(minutes=10))
    assert_rows(
        sessions.select("first_taken_at", "mean_score"),
        [(at(), 1.5), (at(minutes=30), 26.5)],
    )
    streaks = patterns.find_fail_streaks(sittings, mark=50, min_length=2)
    assert_rows(streaks, [(0, 1, "math", at(minutes=10), 2, at(minutes=30))])
    assert_rows(
        patterns.retake_pairs(sittings, sittings, 50, timedelta(minutes=20)),
        [(1, 3, 1, "math", 48)],
    )


def test_fail_streak_can_span_all_slices(spark, as_if_large):
    rows = [(i, 1, "math", 99 if i == 70 else 0, at(days=i)) for i in range(71)]
    sittings = create_local_df(
        spark,
        rows,
        "sitting_id int, student_id int, subject string, score int, taken_at timestamp",
    )
    streaks = patterns.find_fail_streaks(sittings, min_length=5)
    assert_rows(streaks, [(0, 1, "math", at(days=4), 70, at(days=70))])


@pytest.mark.parametrize(
    ("misuse", "error"),
    [
        (lambda df: transform.composite_score(df, SCORES, [1, 2]), ValueError),
        (lambda df: joins.join_dimension(df, df, ["id"], "cross"), ValueError),
        (lambda df: sets.combine_cohorts(df, df, "xor"), ValueError),
        (lambda df: aggregate.subtotals(df, ["school"], SCORES, "pyramid"), ValueError),
        (
            lambda df: distribution.score_histogram(df, [], "math_score", bins=0),
            ValueError,
        ),
        (
            lambda df: comparison.exact_moments(
                df.withColumn("x", lit(0.5)), [], ["x"]
            ),
            TypeError,
        ),
    ],
)
def test_invalid_arguments_raise(students, misuse, error):
    with pytest.raises(error):
        misuse(students)


def test_no_grouping_columns_treats_all_rows_as_one_cohort(students):
    filled_df = relative.fill_missing(students, [], "math_score").filter("was_filled")
    assert_rows(filled_df.select("id", "filled_score"), [(7, 65.0)])
    outliers = distribution.score_outliers(students, [], ["math_score"])
    assert_rows(
        outliers.select("id", "score", "low_fence", "high_fence"),
        [(3, 0, 16.25, 126.25)],
    )
