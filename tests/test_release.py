"""Test that anonymization shuffles each record once and never sends a large group to a single task."""

from __future__ import annotations

import pytest

from gradeloom.operators.release import anonymize
from gradeloom.operators.skew import MIN_SLICE_ROWS
from gradeloom.sources.local import create_local_df
from tests.support import (
    assert_rows,
    measure_max_task_shuffle_rows,
    settings,
    collect_job_metrics,
)

TRAITS = ("school", "district", "lunch")
SCHEMA = "id bigint, school bigint, district bigint, lunch string, score int"


def assert_suppression_counts(df, expected):
    released_df, _ = anonymize(df, "id", TRAITS)
    assert_rows(released_df.groupBy("n_hidden").count(), expected)


def test_records_and_keys_are_each_shuffled_once_for_two_failed_attempts(spark):
    df = spark.range(10_000).selectExpr(
        "id", "id AS school", "id div 2 AS district", "'standard' AS lunch"
    )
    assert (
        0
        < collect_job_metrics(
            spark, lambda: assert_suppression_counts(df, [(2, 10_000)])
        )["shuffled"]
        < 2.1 * 10_000
    )


def test_skewed_district_is_not_shuffled_to_single_task(spark):
    df = spark.range(40_000).selectExpr(
        "id", "least(id, 10000) AS school", "1 AS district", "'free' AS lunch"
    )
    with settings(
        spark,
        {
            MIN_SLICE_ROWS: "500",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        max_task_rows = measure_max_task_shuffle_rows(
            spark, lambda: assert_suppression_counts(df, [(0, 30_000), (1, 10_000)])
        )
    assert 0 < max_task_rows < 8000


@pytest.mark.parametrize("large", [False, True])
def test_null_quasi_identifiers_and_null_or_duplicate_keys(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    cases = [
        ((1, None, None, None, None), (None, None, None, None, 0)),
        ((2, None, None, None, -1), (None, None, None, -1, 0)),
        ((3, 1, 1, "", 30), (None, 1, "", 30, 1)),
        ((4, 2, 1, "", 40), (None, 1, "", 40, 1)),
        ((5, 3, 2, "free", 50), (None, None, "free", 50, 2)),
        ((6, 4, 3, "Free", 60), (None, None, None, 60, 3)),
        ((7, 5, 4, "free ", 70), (None, None, None, 70, 3)),
        # A record with a null key counts towards group sizes, but accumulates no failed release attempts.
        ((None, 6, 5, "free", 80), (6, 5, "free", 80, 0)),
        # Failed release attempts are summed across records with the same key.
        ((8, 7, 6, "standard", 90), (None, None, "standard", 90, 2)),
        ((8, 8, 6, "standard", 91), (None, None, "standard", 91, 2)),
    ]
    records, expected = zip(*cases)
    released_df, n_withheld = anonymize(
        create_local_df(spark, records, SCHEMA), "id", TRAITS, min_count=2
    )
    assert_rows(released_df, expected)
    assert n_withheld == 0


@pytest.mark.parametrize(
    ("n_records", "traits"), [(0, TRAITS), (4, TRAITS), (4, TRAITS[:1]), (4, ())]
)
def test_all_records_are_withheld_below_min_count(spark, n_records, traits):
    df = create_local_df(
        spark, [(i, 1, 1, "free", 50) for i in range(n_records)], SCHEMA
    )
    released_df, n_withheld = anonymize(df, "id", traits)
    assert (released_df.count(), n_withheld) == (0, n_records)
