"""Tests that larger inputs get more tasks rather than larger ones, even with few shuffle partitions configured."""

from __future__ import annotations

import random

import pytest

from gradeloom.operators.practice import deduplicate_sittings
from gradeloom.plans import practice
from gradeloom.sources.tables import read_table
from tests.support import (
    assert_rows,
    at,
    measure_max_task_shuffle_rows,
    collect_sorted_rows,
    settings,
    write_tables,
)

SMALL_TASKS_CONF = {
    "spark.sql.shuffle.partitions": "2",
    "spark.gradeloom.maxTaskRows": "2000",
}


@pytest.fixture(scope="module")
def feed_dir(tmp_path_factory):
    rng = random.Random(6)
    sittings = [
        {
            "sitting_id": sitting_id,
            "student_id": rng.randrange(2000),
            "subject": rng.choice(["math", "reading", "writing"]),
            "paper_code": rng.choice("ABCD"),
            "score": rng.randrange(101),
            "taken_at": at(days=rng.randrange(110)),
            "reported_at": at(days=110),
        }
        for sitting_id in range(30_000)
    ]
    rosters = [
        {
            "student_id": student_id,
            "roster_name": "tutoring",
            "joined_on": at(days=rng.randrange(110)).date(),
        }
        for student_id in range(0, 2000, 4)
    ]
    return write_tables(
        tmp_path_factory.mktemp("feed"),
        sittings=sittings + sittings[:500],
        rosters=rosters,
    )


def assert_same_rows_from_small_tasks(spark, job):
    expected = collect_sorted_rows(job())
    with settings(spark, SMALL_TASKS_CONF):
        assert (
            0
            < measure_max_task_shuffle_rows(spark, lambda: assert_rows(job(), expected))
            < 4000
        )


def test_paper_difficulty_task_size_is_bounded(spark, feed_dir):
    assert_same_rows_from_small_tasks(
        spark, lambda: practice.paper_difficulty(spark, feed_dir)
    )


def test_tutoring_effect_task_size_is_bounded(spark, feed_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows_from_small_tasks(
            spark, lambda: practice.tutoring_effect(spark, feed_dir)
        )


def test_deduplication_task_size_is_bounded_with_skewed_key(spark, feed_dir):
    duplicates_df = spark.range(60_000).selectExpr("-1L AS sitting_id", "50 AS score")
    sittings_df = (
        read_table(spark, feed_dir, "sittings")
        .select("sitting_id", "score")
        .union(duplicates_df)
    )
    assert deduplicate_sittings(sittings_df, "score").count() == 30_001
    assert_same_rows_from_small_tasks(
        spark, lambda: deduplicate_sittings(sittings_df, "score")
    )
