"""Test every job that reads corrections against hand-calculated results for a small change log."""

from __future__ import annotations

import pytest

from gradeloom.plans import changes, streams
from tests.support import assert_rows, at, write_tables


@pytest.fixture(scope="module")
def story_dir(tmp_path_factory):
    """Write data where student 1 transfers twice at one timestamp, 2 is deleted and reinserted, and 3 is unchanged."""
    events = [
        (11, "upsert", 1, 5, 30, 65),
        (10, "upsert", 1, 5, 20, 50),
        (12, "upsert", 1, 2, 10, 50),
        (20, "delete", 2, 3, None, None),
        (21, "upsert", 2, 6, 10, 50),
        (30, "draft", 3, 1, 99, 99),
        (40, "delete", 4, 1, None, None),
    ]
    columns = (
        "correction_id",
        "change_kind",
        "student_id",
        "changed_at",
        "school_id",
        "math_score",
    )
    corrections = [
        dict(zip(columns, event), changed_at=at(days=event[3])) for event in events
    ]
    sitting_times = [
        (1, at(days=5, microseconds=-1)),
        (1, at(days=5)),
        (2, at(days=4)),
        (3, at(days=9)),
        (None, at()),
    ]
    sittings = [
        {
            "sitting_id": sitting_id,
            "student_id": student_id,
            "school_id": 77,
            "subject": "math",
            "taken_at": taken_at,
        }
        for sitting_id, (student_id, taken_at) in enumerate(sitting_times)
    ]
    return write_tables(
        tmp_path_factory.mktemp("story"),
        students=[
            {"student_id": student_id, "school_id": 10, "math_score": 50}
            for student_id in (1, 2, 3)
        ],
        corrections=corrections * 2,
        sittings=sittings * 2,
        grade_scale=[
            {"grade": "F", "lo": 0, "hi": 60},
            {"grade": "P", "lo": 60, "hi": 101},
        ],
    )


def test_applies_latest_correction_with_highest_id_as_tiebreaker(spark, story_dir):
    corrected_df = changes.apply_corrections(spark, story_dir).select(
        "student_id", "school_id", "last_correction_id"
    )
    assert_rows(corrected_df, [(1, 30, 11), (2, 10, 21), (3, 10, None)])


def test_streaming_applies_same_correction_order_as_batch(spark, story_dir):
    summary_df = streams.stream_corrected_school_summary(spark, story_dir)
    assert_rows(summary_df, [(10, 2, 2, 0, 50.0, 50), (30, 1, 1, 1, 65.0, 65)])


def test_history_skips_noop_changes_but_keeps_zero_length_intervals(spark, story_dir):
    history_df = changes.student_record_history(spark, story_dir).drop(
        "math_score", "reading_score", "writing_score"
    )
    expected = [
        (1, 1, 10, None, at(days=5)),
        (1, 2, 20, at(days=5), at(days=5)),
        (1, 3, 30, at(days=5), None),
        (2, 1, 10, None, at(days=3)),
        (2, 2, 10, at(days=6), None),
        (3, 1, 10, None, None),
    ]
    assert_rows(history_df, expected)


def test_correction_effective_timestamp_is_inclusive(spark, story_dir):
    expected = [(0, 1, 77, 10, 12), (1, 1, 77, 30, 11), (3, 3, 77, 10, None)]
    assert_rows(changes.sittings_at_other_school(spark, story_dir), expected)


def test_turnover_counts_every_arrival_and_departure(spark, story_dir):
    expected = [(10, 1, 2, 50.0, 50.0), (20, 1, 1, 50.0, 50.0), (30, 1, 0, 65.0, None)]
    assert_rows(changes.school_turnover(spark, story_dir), expected)


def test_regrade_transitions_include_only_changed_scores(spark, story_dir):
    assert_rows(
        changes.regrade_transitions(spark, story_dir), [("math", "F", "P", 1, 15.0)]
    )
