"""Test that streaming jobs match batch results regardless of batch boundaries, duplicates or failures."""

from __future__ import annotations

import os
import random
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from gradeloom.plans import all_jobs, streams
from gradeloom.sources.folders import Folder
from gradeloom.sources.tables import MAX_BATCH_BYTES, stream_table
from gradeloom.streaming.ingest import SittingIngest
from gradeloom.streaming.live import LiveJob
from gradeloom.streaming.totals import DailyPassRates
from tests import awkward
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_rows,
    at,
    settings,
    write_tables,
)

STREAMING_JOBS = {
    name: job for name, job in all_jobs().items() if job.__module__ == streams.__name__
}


def make_sitting(sitting_id, score, taken_at, student_id=1):
    record = {
        "sitting_id": sitting_id,
        "student_id": student_id,
        "subject": "math",
        "score": score,
    }
    return {**record, "taken_at": taken_at, "reported_at": taken_at}


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that adds a file to a source table, resumes a job and returns its result."""

    def append_and_run(job, records, source_table="sittings"):
        add_file(tmp_path, source_table, records)
        return job(spark, str(tmp_path), output=str(tmp_path / "output"))

    return append_and_run


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_matches_sql_across_batches_duplicates_and_failures(
    spark, tmp_path, monkeypatch, name
):
    tables = awkward.generate_tables(seed=2)
    source_table = (
        "corrections" if name == "stream_corrected_school_summary" else "sittings"
    )
    records = tables.pop(source_table)
    data_dir = str(tmp_path)
    batch_size = len(records) // 3
    for table, rows in tables.items():
        add_file(data_dir, table, rows)

    def resume_job():
        return STREAMING_JOBS[name](spark, data_dir, output=str(tmp_path / "output"))

    def resume_and_fail_after(target_class, method_name):
        original_method = getattr(target_class, method_name)

        def call_then_fail(*args):
            original_method(*args)
            raise ConnectionError("made-up failure")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up failure"
        ):
            patch.setattr(target_class, method_name, call_then_fail)
            resume_job()

    add_file(data_dir, source_table, records[:batch_size])
    assert_matches_sql(resume_job(), name, data_dir)

    add_file(data_dir, source_table, records[batch_size : 2 * batch_size])
    resume_and_fail_after(Folder, "mark_complete")
    resume_and_fail_after(LiveJob, "_run_batch")

    add_file(
        data_dir,
        source_table,
        records[2 * batch_size :] + random.Random(0).sample(records, batch_size),
    )
    assert_matches_sql(resume_job(), name, data_dir)


@pytest.mark.parametrize(
    "name", ["stream_practice_sessions", "stream_retake_pairs", "stream_fail_alerts"]
)
def test_later_batch_updates_patterns_for_skewed_student_key(
    deliver, tmp_path, as_if_large, name
):
    data_dir = write_tables(tmp_path)
    sittings = awkward.generate_tables(seed=3)["sittings"]
    deliver(STREAMING_JOBS[name], sittings[::2])
    assert_matches_sql(deliver(STREAMING_JOBS[name], sittings[1::2]), name, data_dir)


def test_processes_backlog_in_bounded_batches(spark, awkward_dir, tmp_path):
    job = DailyPassRates(spark, str(tmp_path))
    with settings(spark, {MAX_BATCH_BYTES: "1"}):
        query = job.start(stream_table(spark, awkward_dir, "sittings"))
    query.awaitTermination()
    assert query.lastProgress.batchId == 2
    assert_matches_sql(job.result(), "stream_daily_pass_rates", awkward_dir)


def test_running_job_picks_up_new_files(spark, tmp_path):
    add_file(tmp_path, "sittings", [{**make_sitting(1, 70, at()), "remark": "kept"}])
    job = SittingIngest(spark, str(tmp_path / "output"))
    query = job.start(
        stream_table(spark, str(tmp_path), "sittings"), every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        add_file(
            tmp_path,
            "sittings",
            [make_sitting(2, 101, at()), make_sitting(3, None, at(), student_id=None)],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.results.read().select("sitting_id", "remark"), [(1, "kept")])
    assert_rows(
        job.quarantine.read().select("sitting_id", "status"),
        [(2, "out_of_range"), (3, "missing_student")],
    )


def test_ingests_file_with_old_modification_time(deliver, tmp_path):
    deliver(streams.stream_ingest_sittings, [make_sitting(1, 70, at())])
    add_file(tmp_path, "sittings", [make_sitting(2, 70, at())])
    os.utime(max(tmp_path.glob("sittings.parquet/*")), (at().timestamp(),) * 2)
    assert deliver(streams.stream_ingest_sittings, []).count() == 2


def test_rejects_existing_output_without_checkpoint(spark, deliver, tmp_path):
    deliver(streams.stream_ingest_sittings, [make_sitting(1, 70, at())])
    output_copy = shutil.copytree(
        tmp_path / "output",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("checkpoint"),
    )
    with pytest.raises(FileExistsError, match="checkpoint is gone"):
        streams.stream_ingest_sittings(spark, str(tmp_path), output=str(output_copy))


def test_missing_source_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="sittings.parquet"):
        streams.stream_daily_pass_rates(spark, str(tmp_path / "mistyped"))


def test_late_sitting_merges_two_sessions(deliver):
    job = streams.stream_practice_sessions
    assert (
        deliver(
            job, [make_sitting(1, 40, at()), make_sitting(2, None, at(hours=2))]
        ).count()
        == 2
    )
    assert_rows(
        deliver(job, [make_sitting(3, 80, at(hours=1))]),
        [(1, at(), at(hours=2), 3, 60.0)],
    )


def test_late_sittings_update_and_retract_alert(deliver):
    job = streams.stream_fail_alerts
    failed_sittings = [make_sitting(day, 10, at(days=day)) for day in (2, 4, 6)]
    assert_rows(deliver(job, failed_sittings), [(2, 1, "math", at(days=6), 3, None)])
    earlier_fail_and_pass = [
        make_sitting(11, 59, at(days=1)),
        make_sitting(12, 60, at(days=7)),
    ]
    assert_rows(
        deliver(job, earlier_fail_and_pass),
        [(11, 1, "math", at(days=4), 4, at(days=7))],
    )
    assert_rows(deliver(job, [make_sitting(13, 90, at(days=3))]), [])


def test_retake_is_paired_once_regardless_of_arrival_order(deliver):
    job = streams.stream_retake_pairs
    passed_sittings = [
        make_sitting(1, 60, at()),
        make_sitting(2, 70, at(days=30)),
        make_sitting(3, 80, at(days=30, microseconds=1)),
    ]
    assert_rows(deliver(job, passed_sittings), [])
    assert_rows(deliver(job, [make_sitting(4, 50, at())]), [(4, 2, 1, "math", 20)])
    assert_rows(
        deliver(job, [make_sitting(4, 50, at()), *passed_sittings]),
        [(4, 2, 1, "math", 20)],
    )


def test_transfer_lowers_max_score_and_delete_removes_empty_school(deliver, tmp_path):
    def change(correction_id, change_kind, student_id, day, **record):
        return dict(
            record,
            correction_id=correction_id,
            change_kind=change_kind,
            changed_at=at(days=day),
            student_id=student_id,
        )

    job = streams.stream_corrected_school_summary
    write_tables(
        tmp_path,
        students=[
            {"student_id": n, "school_id": 1, "math_score": 45 * n} for n in (1, 2)
        ],
    )
    transfer = change(1, "upsert", 2, day=5, school_id=2, math_score=90)
    assert_rows(
        deliver(job, [transfer], "corrections"),
        [(1, 1, 1, 0, 45.0, 45), (2, 1, 1, 1, 90.0, 90)],
    )
    stale_delete = change(2, "delete", 2, day=4)
    withdrawal = change(3, "delete", 1, day=6)
    assert_rows(
        deliver(job, [stale_delete, withdrawal], "corrections"),
        [(2, 1, 1, 1, 90.0, 90)],
    )
