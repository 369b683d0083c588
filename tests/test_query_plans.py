"""Test the query plan properties that determine whether a job scales."""

from __future__ import annotations

import re

import pytest

from gradeloom.plans import all_jobs
from gradeloom.sources.tables import read_table
from tests.support import get_query_plan, collect_job_metrics

JOBS = all_jobs()


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("filter_students", 0),
        ("composite_score", 0),
        ("grade_by_scale", 0),
        ("combine_cohorts", 0),
        ("clean_labels", 0),
        ("impute_by_regression", 0),
        ("absence_weights", 0),
        ("top_students", 0),
        ("bottom_students_with_ties", 0),
        ("prep_subject_summary", 1),
        ("subject_correlation", 1),
        ("rank_in_school", 1),
        ("subtotals_all_combinations", 2),
        ("standardize", 0),
        ("score_outliers", 0),
        ("validate_results", 0),
        ("parse_result_lines", 0),
        ("latest_scores_wide", 1),
        ("monthly_school_trend", 1),
        ("student_progress", 1),
    ],
)
def test_shuffle_count_in_final_step(spark, small_dir, name, shuffles):
    assert (
        len(re.findall(r"- Exchange ", get_query_plan(JOBS[name](spark, small_dir))))
        == shuffles
    )


@pytest.mark.parametrize(
    ("name", "table", "share"),
    [
        ("grade_by_scale", "students", 0.05),
        ("standardize", "students", 0.05),
        ("impute_by_regression", "students", 0.05),
        ("parse_result_lines", "result_lines", 0.1),
        ("validate_results", "submissions", 1),
        # At most one count per student and subject; partial aggregation saves little with fifty students per school.
        ("score_outliers", "students", 3),
    ],
)
def test_total_shuffled_rows_are_bounded_relative_to_table_size(
    spark, sample_dir, name, table, share
):
    metrics = collect_job_metrics(
        spark,
        lambda: JOBS[name](spark, sample_dir)
        .write.format("noop")
        .mode("overwrite")
        .save(),
    )
    assert (
        0 < metrics["shuffled"] <= share * read_table(spark, sample_dir, table).count()
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_query_plan(JOBS["filter_students"](spark, small_dir), "formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(math_score,80\).*In\(student_group", plan
    )
    assert (
        "ReadSchema: struct<student_id:bigint,student_group:string,parent_education:string,math_score:int>"
        in plan
    )


@pytest.mark.parametrize(
    "name", ["latest_scores_wide", "monthly_school_trend", "reporting_delay_approx"]
)
def test_deduplication_does_not_read_remark_column(spark, small_dir, name):
    assert "remark" not in get_query_plan(JOBS[name](spark, small_dir), "formatted")


def test_top_k_applies_partial_limit_before_shuffle(spark, small_dir, as_if_large):
    assert re.search(
        r"WindowGroupLimit .* 3, Partial",
        get_query_plan(JOBS["top_per_school"](spark, small_dir)),
    )


@pytest.mark.parametrize("name", ["rank_overall", "district_league_table"])
def test_global_ranking_avoids_single_partition(spark, small_dir, name):
    assert "SinglePartition" not in get_query_plan(JOBS[name](spark, small_dir))
