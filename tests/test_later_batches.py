"""The cost of an incremental batch must scale with the batch size, regardless of the size of the stored state."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from gradeloom.operators.patterns import retake_pairs
from gradeloom.operators.skew import MIN_SLICE_ROWS
from gradeloom.plans import all_jobs
from gradeloom.sources.local import create_local_df
from gradeloom.sources.schemas import TABLE_SCHEMAS
from gradeloom.streaming.live import SittingLog
from gradeloom.streaming.patterns import FailAlerts
from tests.support import (
    add_file,
    assert_rows,
    at,
    settings,
    collect_job_metrics,
    write_tables,
)

N_STORED = 30_000
HOT_STUDENT = 1

# Lower the thresholds so the test tables count as large and the hot student's sittings are split across tasks.
LARGE_TABLE_CONF = {"spark.sql.autoBroadcastJoinThreshold": "64k", MIN_SLICE_ROWS: "50"}


def make_sitting(sitting_id, student_id, day):
    record = {
        "sitting_id": sitting_id,
        "student_id": student_id,
        "school_id": student_id,
        "subject": "math",
    }
    taken_at = at(days=day, minutes=sitting_id % 997)
    return {
        **record,
        "score": sitting_id % 100,
        "taken_at": taken_at,
        "reported_at": taken_at,
    }


def make_correction(correction_id):
    record = {
        "student_id": correction_id % N_STORED,
        "school_id": correction_id % 9000,
        "math_score": correction_id % 101,
    }
    return {
        **record,
        "correction_id": correction_id,
        "change_kind": "upsert",
        "changed_at": at(seconds=correction_id),
    }


@pytest.mark.parametrize(
    ("name", "feed"),
    [
        ("stream_ingest_sittings", "sittings"),
        ("stream_district_windows", "sittings"),
        ("stream_student_scorebook", "sittings"),
        ("stream_practice_sessions", "sittings"),
        ("stream_retake_pairs", "sittings"),
        ("stream_fail_alerts", "sittings"),
        ("stream_corrected_school_summary", "corrections"),
        ("apply_corrections", "corrections"),
        ("merge_submissions", "submissions"),
    ],
)
def test_incremental_batch_does_not_shuffle_or_rewrite_state(
    spark, tmp_path, name, feed
):
    if feed == "sittings":
        initial_batch = [make_sitting(i, i, i // 150) for i in range(N_STORED)]
        incremental_batch = [
            initial_batch[0],
            *(make_sitting(N_STORED + i, HOT_STUDENT, 201) for i in range(62)),
        ]
    else:
        initial_batch = [make_correction(i) for i in range(N_STORED)]
        incremental_batch = [
            initial_batch[0],
            *(make_correction(N_STORED + i) for i in range(20)),
        ]
    schools = [{"school_id": i, "district_id": i} for i in range(1000)]
    data_dir = write_tables(
        tmp_path, students=initial_batch, schools=schools, **{feed: initial_batch}
    )

    def run_job():
        all_jobs()[name](spark, data_dir, output=str(tmp_path / "out"))

    run_job()
    if not name.startswith("stream_"):
        data_dir = write_tables(tmp_path / "next batch")
    add_file(data_dir, feed, incremental_batch)
    with settings(spark, LARGE_TABLE_CONF):
        metrics = collect_job_metrics(spark, run_job)
    assert 0 < metrics["shuffled"] < N_STORED / 10
    assert 0 < metrics["written"] < N_STORED / 50


def test_late_duplicate_does_not_trigger_full_log_scan(spark, tmp_path):
    log = SittingLog(spark, str(tmp_path), "sitting_id bigint")
    log.append(spark.range(0, 2_000_000, 1, 20).toDF("sitting_id"), version=1)
    batch_df = create_local_df(spark, zip([5, 1_999_999, 2_000_000]), log.schema)
    metrics = collect_job_metrics(
        spark, lambda: assert_rows(log.admit(batch_df, version=2), [(2_000_000,)])
    )
    assert metrics["read"] < 250_000


def test_fail_alerts_read_only_history_since_last_pass(spark, tmp_path):
    job = FailAlerts(spark, str(tmp_path))

    def process_batch(version, records):
        rows = [
            [record.get(name) for name in TABLE_SCHEMAS["sittings"].names]
            for record in records
        ]
        job.update(create_local_df(spark, rows, TABLE_SCHEMAS["sittings"]), version)

    process_batch(1, [make_sitting(i, i % 50, i // 150) for i in range(N_STORED)])
    process_batch(
        2,
        [
            make_sitting(N_STORED + 99, HOT_STUDENT, 210),
            make_sitting(N_STORED + 100, HOT_STUDENT, 211),
        ],
    )
    failed_sittings = [make_sitting(N_STORED + i, HOT_STUDENT, 212) for i in (101, 102)]
    assert (
        collect_job_metrics(spark, lambda: process_batch(3, failed_sittings))["read"]
        < N_STORED / 10
    )
    assert_rows(
        job.result().filter(f"first_sitting_id > {N_STORED}").select("run_length"),
        [(3,)],
    )


def test_retake_pairs_avoids_comparing_fails_with_earlier_passes(spark):
    sittings_df = spark.range(400_000).select(
        col("id").alias("sitting_id"),
        lit(HOT_STUDENT).alias("student_id"),
        lit("math").alias("subject"),
        when(col("id").between(1, 199_999) | (col("id") == 399_999), 90)
        .otherwise(10)
        .alias("score"),
        timestamp_seconds("id").alias("taken_at"),
    )
    # The first fail pairs with every pass, and the last pass with all remaining fails.
    # A cross join would take 4e10 comparisons.
    assert retake_pairs(sittings_df, sittings_df).count() == 200_000 + 199_999
