"""Test that pairing failed sittings with retakes avoids unnecessary reads and writes."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, get, lit, timestamp_seconds

from gradeloom.operators.patterns import retake_pairs
from gradeloom.sources.local import create_local_df
from gradeloom.sources.scratch import materialize
from tests.support import assert_rows, at, collect_job_metrics

N_SITTINGS = 10_000
SCHEMA = "sitting_id bigint, student_id bigint, subject string, score int, taken_at timestamp"


def write_score_series(spark, scores, days_apart):
    """Materialize a sittings table in which every student has the given sequence of scores."""
    score_idx = (col("id") % len(scores)).cast("int")
    sittings = spark.range(N_SITTINGS).select(
        col("id").alias("sitting_id"),
        (col("id") - score_idx).alias("student_id"),
        lit("math").alias("subject"),
        get(lit(scores), score_idx).alias("score"),
        timestamp_seconds(score_idx * days_apart * 86_400).alias("taken_at"),
    )
    return materialize(sittings)


def test_fails_and_passes_from_same_table_share_scans(spark):
    sittings = write_score_series(spark, [90, 10, 10, 10, 10], days_apart=1)
    metrics = collect_job_metrics(spark, lambda: retake_pairs(sittings, sittings))
    # The input is sampled and sorted, then the materialized rows are sampled for each side of the join.
    assert 0 < metrics["read"] <= 2 * N_SITTINGS + 2 * metrics["written"]


def test_passes_before_or_after_all_windows_are_not_materialized(spark):
    sittings = write_score_series(spark, [90, 10, 70, 90, 90], days_apart=20)
    n_pairs = N_SITTINGS // 5

    def assert_retake_pairs():
        assert_rows(
            retake_pairs(sittings, sittings).groupBy("gain").count(), [(60, n_pairs)]
        )

    assert collect_job_metrics(spark, assert_retake_pairs)["written"] == 2 * n_pairs


@pytest.mark.parametrize("large", [False, True])
def test_nulls_ties_and_duplicate_ids_give_same_pairs_for_one_or_two_tables(
    spark, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    rows = [
        (1, 1, "math", 90, at(days=-1)),
        (2, 1, "math", -1, at()),
        (2, 1, "math", -1, at()),
        (3, 1, "math", 90, at()),
        (4, 1, "math", None, at(days=1)),
        (5, 1, "Math", 90, at(days=1)),
        (6, 1, "math", 101, at(days=30)),
        (6, 1, "math", 101, at(days=30)),
        (7, 1, "math", 90, at(days=30, microseconds=1)),
        (8, 1, "math", 10, None),
        (9, 1, "math", 90, None),
        (10, None, "math", 10, at()),
        (11, None, "math", 90, at(days=1)),
        (12, 2, None, 10, at()),
        (13, 2, None, 90, at(days=1)),
        # For a duplicate ID with two timestamps, a pass uses the earliest and a fail's window spans both.
        (14, 3, "math", 70, at(days=-1)),
        (14, 3, "math", 70, at(days=1)),
        (15, 3, "math", 50, at()),
        (15, 3, "math", 50, at(days=100)),
        (16, 3, "math", 60, at(days=50)),
    ]
    sittings = create_local_df(spark, rows, SCHEMA)
    expected = [(2, 6, 1, "math", 102), (15, 16, 3, "math", 10)]
    assert_rows(retake_pairs(sittings, sittings), expected)
    assert_rows(retake_pairs(sittings, create_local_df(spark, rows, SCHEMA)), expected)


def test_empty_input_returns_no_pairs(spark):
    sittings = create_local_df(spark, [], SCHEMA)
    assert_rows(retake_pairs(sittings, sittings), [])
