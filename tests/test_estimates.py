"""Test sketches, sampling and nearest-neighbour search against exact reference values."""

from __future__ import annotations

import math
import random
from statistics import fmean, variance

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from gradeloom.operators import neighbours, sampling, sketches
from gradeloom.plans import comparisons, distributions, practice, schools
from gradeloom.sources.local import create_local_df
from gradeloom.sources.schemas import SCORES, TABLE_SCHEMAS
from gradeloom.sources.tables import read_table
from tests.support import (
    assert_rows,
    group_records,
    read_distinct_sittings,
    read_records,
    collect_sorted_rows,
)


def group_by_month(sittings, *columns):
    return group_records(
        ({**s, "month": s["taken_at"].date().replace(day=1)} for s in sittings),
        *columns,
        "month",
    )


def assert_approx_count(estimate, exact):
    assert abs(estimate - exact) <= 0.03 * exact


def assert_approx_quantile(estimate, values, p, rank_error):
    assert estimate in values
    assert fmean(value < estimate for value in values) <= p + rank_error
    assert fmean(value <= estimate for value in values) >= p - rank_error


def test_profile_estimates_every_column(spark, data_dir):
    sittings = read_records(data_dir, "sittings")
    profile = {
        row[0]: row[1:]
        for row in collect_sorted_rows(practice.profile_columns_approx(spark, data_dir))
    }
    assert sorted(profile) == sorted(TABLE_SCHEMAS["sittings"].names)
    for name, (n_rows, n_null, estimate) in profile.items():
        values = [sitting[name] for sitting in sittings]
        assert (n_rows, n_null) == (len(values), values.count(None))
        assert_approx_count(estimate, len(set(values) - {None}))


def test_score_quartiles_are_within_rank_error(spark, data_dir):
    results = [
        {
            "school_id": s["school_id"],
            "subject": score_col.removesuffix("_score"),
            "score": s[score_col],
        }
        for s in read_records(data_dir, "students")
        for score_col in SCORES
        if s[score_col] is not None
    ]
    cohorts = group_records(results, "school_id", "subject")
    rows = collect_sorted_rows(distributions.score_spread_approx(spark, data_dir))
    assert_rows(
        [row[:3] for row in rows],
        [(*key, len(cohort)) for key, cohort in cohorts.items()],
    )
    for school_id, subject, _, *estimates in rows:
        for estimate, p in zip(estimates, (0.25, 0.5, 0.75)):
            assert_approx_quantile(
                estimate,
                [result["score"] for result in cohorts[school_id, subject]],
                p,
                0.01,
            )


def test_delay_quantiles_are_within_rank_error(spark, data_dir):
    monthly_sittings = group_by_month(read_distinct_sittings(data_dir))
    rows = collect_sorted_rows(practice.reporting_delay_approx(spark, data_dir))
    assert_rows(
        [row[:2] for row in rows],
        [(month, len(sittings)) for month, sittings in monthly_sittings.items()],
    )
    for month, _, *estimates in rows:
        delays = [
            (s["reported_at"] - s["taken_at"]).total_seconds()
            for s in monthly_sittings[month]
        ]
        for estimate, p in zip(estimates, (0.5, 0.9, 0.99)):
            assert_approx_quantile(estimate, delays, p, 0.002)


def test_monthly_and_cumulative_active_student_counts(spark, data_dir):
    monthly_sittings = group_by_month(
        (s for s in read_distinct_sittings(data_dir) if s["student_id"] is not None),
        "subject",
    )
    active_students = {
        key: {s["student_id"] for s in sittings}
        for key, sittings in monthly_sittings.items()
    }
    rows = collect_sorted_rows(practice.active_students_approx(spark, data_dir))
    assert_rows([row[:2] for row in rows], list(active_students))
    for subject, month, monthly_count, cumulative_count in rows:
        student_sets_to_date = (
            students
            for key, students in active_students.items()
            if key[0] == subject and key[1] <= month
        )
        assert_approx_count(monthly_count, len(active_students[subject, month]))
        assert_approx_count(cumulative_count, len(set().union(*student_sets_to_date)))


def test_high_cardinality_sketches_are_invariant_to_duplicates_and_partitioning(spark):
    df = spark.range(0, 300_000, 1, 1).select(
        lit("x").alias("g"), (col("id") % 3).alias("period"), "id"
    )
    estimates = collect_sorted_rows(
        sketches.approx_running_distinct(df, ["g"], "period", "id")
    )
    assert estimates == collect_sorted_rows(
        sketches.approx_running_distinct(
            df.union(df).repartition(7), ["g"], "period", "id"
        )
    )
    for _, period, period_count, cumulative_count in estimates:
        assert_approx_count(period_count, 100_000)
        assert_approx_count(cumulative_count, 100_000 * (period + 1))


def test_stratified_sample_selects_ten_percent_per_school(spark, data_dir):
    cohorts = group_records(read_records(data_dir, "students"), "school_id")
    samples_by_school = group_records(
        schools.stratified_sample(spark, data_dir).collect(), "school_id"
    )
    assert set(samples_by_school) == set(cohorts)
    for school_id, rows in samples_by_school.items():
        ids = {row.student_id for row in rows}
        expected_size = math.ceil(len(cohorts[school_id]) / 10)
        assert (
            len(rows)
            == len(ids & {s["student_id"] for s in cohorts[school_id]})
            == expected_size
        )
        assert {row.weight for row in rows} == {len(cohorts[school_id]) / expected_size}


def test_sample_is_unbiased_and_deterministic_per_seed(spark, sample_dir):
    students = read_table(spark, sample_dir, "students").select(
        "student_id", "school_id"
    )

    def draw_sample(df, seed):
        return collect_sorted_rows(
            sampling.stratified_sample(df, ["school_id"], "student_id", 0.1, seed)
        )

    sample = draw_sample(students, seed=1)
    assert (
        sample
        == draw_sample(students.repartition(5), seed=1)
        != draw_sample(students, seed=2)
    )
    ids, _, weights = zip(*sample)
    median = np.median([s["student_id"] for s in read_records(sample_dir, "students")])
    assert np.average(ids < median, weights=weights) == pytest.approx(
        0.5, abs=2.5 / math.sqrt(len(sample))
    )


def test_bootstrap_interval_matches_normal_approximation(spark, data_dir):
    cohorts = group_records(read_records(data_dir, "students"), "test_prep")
    rows = collect_sorted_rows(comparisons.bootstrap_gap_interval(spark, data_dir))
    assert [row[0] for row in rows] == ["math", "reading", "writing"]
    for score_col, (_, gap, low, high) in zip(SCORES, rows):
        a, b = (
            [s[score_col] for s in cohorts.get(label, []) if s[score_col] is not None]
            for label in ("completed", "none")
        )
        if not (a and b):
            assert (gap, low, high) == (None, None, None)
            continue
        std_error = math.sqrt(variance(a) / len(a) + variance(b) / len(b))
        assert gap == pytest.approx(fmean(a) - fmean(b))
        assert (low, high) == pytest.approx(
            (gap - 1.96 * std_error, gap + 1.96 * std_error), abs=0.4 * std_error
        )


def test_bootstrap_is_deterministic_per_seed(spark, small_dir):
    students = read_table(spark, small_dir, "students")

    def compute_interval(df, seed):
        return collect_sorted_rows(
            sampling.bootstrap_mean_difference(
                df, "test_prep", "completed", "none", SCORES, resamples=200, seed=seed
            )
        )

    assert (
        compute_interval(students, seed=1)
        == compute_interval(students.repartition(5), seed=1)
        != compute_interval(students, seed=2)
    )


def assert_exact_neighbours(result, points, k):
    neighbours_by_key = group_records(collect_sorted_rows(result), 0)
    assert set(neighbours_by_key) == (set(points) if len(points) > 1 else set())
    for key, rows in neighbours_by_key.items():
        expected_distances = sorted(
            math.dist(points[key], point)
            for other_key, point in points.items()
            if other_key != key
        )[:k]
        assert [row[1] for row in rows] == list(range(1, len(expected_distances) + 1))
        assert len({row[2] for row in rows} - {key}) == len(rows)
        assert [row[3] for row in rows] == pytest.approx(expected_distances)
        assert [
            math.dist(points[key], points[row[2]]) for row in rows
        ] == pytest.approx(expected_distances)


def test_peer_schools_are_exact_nearest_neighbours(spark, data_dir):
    school_features = {
        school_id: (
            fmean(s["lunch"] == "free/reduced" for s in cohort),
            fmean(s["test_prep"] == "completed" for s in cohort),
            fmean(
                s["parent_education"] in ("bachelor", "master", "doctorate")
                for s in cohort
            ),
        )
        for school_id, cohort in group_records(
            read_records(data_dir, "students"), "school_id"
        ).items()
        if school_id is not None and len(cohort) >= 10
    }
    assert_exact_neighbours(schools.peer_schools(spark, data_dir), school_features, 5)


def make_skewed_points():
    rng = random.Random(3)
    cluster = [
        (0.5 + rng.gauss(0, 1e-7), 0.25 + rng.gauss(0, 1e-7)) for _ in range(300)
    ]
    return (
        [(0.3, 0.3)] * 400
        + cluster
        + [(rng.random(), rng.random()) for _ in range(300)]
        + [(0.0, 0.0), (1.0, 1.0)]
    )


@pytest.mark.parametrize(
    "points",
    [[(0.5, 0.5)], [(0.0, 0.0), (1.0, 1.0), (1.0, 1.0)], make_skewed_points()],
    ids=["alone", "fewer than wanted", "copies, a tight cluster and stragglers"],
)
def test_neighbours_are_exact_at_any_density(spark, as_if_large, points):
    df = create_local_df(
        spark,
        [(key, *point) for key, point in enumerate(points)],
        "id bigint, x double, y double",
    )
    assert_exact_neighbours(
        neighbours.nearest_neighbours(df, "id", ["x", "y"], 4),
        dict(enumerate(points)),
        4,
    )
