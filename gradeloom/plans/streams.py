"""Streaming jobs that process all available input and then stop.

Rerun a job with the same ``output`` to process only new files. To run it
continuously, call ``start(stream, every=...)`` on its class in :mod:`gradeloom.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradeloom.sources.scratch import resolve_output_folder
from gradeloom.sources.tables import read_table, stream_table
from gradeloom.streaming.corrections import CorrectedSchoolSummary
from gradeloom.streaming.ingest import SittingIngest
from gradeloom.streaming.patterns import FailAlerts, PracticeSessions, RetakePairs
from gradeloom.streaming.totals import DailyPassRates, DistrictWindows, StudentScorebook


def stream_ingest_sittings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest practice results exactly once, quarantining invalid records."""
    job = SittingIngest(spark, resolve_output_folder(spark, output, "landed_sittings"))
    return job.catch_up(stream_table(spark, data_dir, "sittings"))


def stream_daily_pass_rates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update daily counts, means and pass rates per subject, including late-arriving results."""
    job = DailyPassRates(
        spark, resolve_output_folder(spark, output, "daily_pass_rates")
    )
    return job.catch_up(stream_table(spark, data_dir, "sittings"))


def stream_district_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate practice results per district over four-week sliding windows that start every Monday."""
    schools = read_table(spark, data_dir, "schools")
    job = DistrictWindows(
        spark, resolve_output_folder(spark, output, "district_windows"), schools
    )
    return job.catch_up(stream_table(spark, data_dir, "sittings"))


def stream_student_scorebook(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each student's attempt count, best score and latest score per subject."""
    job = StudentScorebook(spark, resolve_output_folder(spark, output, "scorebook"))
    return job.catch_up(stream_table(spark, data_dir, "sittings"))


def stream_practice_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each student's practice exams by inactivity gap."""
    job = PracticeSessions(
        spark, resolve_output_folder(spark, output, "practice_sessions")
    )
    return job.catch_up(stream_table(spark, data_dir, "sittings"))


def stream_retake_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match failed practice exams with passed retakes within 30 days, regardless of arrival order."""
    job = RetakePairs(spark, resolve_output_folder(spark, output, "retake_pairs"))
    return job.catch_up(stream_table(spark, data_dir, "sittings"))


def stream_fail_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update alerts for students with three or more consecutive failures in a subject."""
    job = FailAlerts(spark, resolve_output_folder(spark, output, "fail_alerts"))
    return job.catch_up(stream_table(spark, data_dir, "sittings"))


def stream_corrected_school_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally apply regrades, transfers and withdrawals to each school's math summary."""
    students = read_table(spark, data_dir, "students")
    job = CorrectedSchoolSummary(
        spark, resolve_output_folder(spark, output, "corrected_summary"), students
    )
    return job.catch_up(stream_table(spark, data_dir, "corrections"))
