"""Reports on the year's practice exams."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gradeloom.functions.scores import PASS_MARK, subject_of
from gradeloom.functions.times import micros_between, utc_month_start
from gradeloom.models import difficulty, panel
from gradeloom.operators import equating, growth, practice, sketches, survival
from gradeloom.sources.files import write_report
from gradeloom.sources.schemas import SCORES
from gradeloom.sources.scratch import resolve_output_folder
from gradeloom.sources.tables import read_table

DELAY_QUANTILES = {"delay_p50": 0.5, "delay_p90": 0.9, "delay_p99": 0.99}
MONTH_STARTS = (
    *(f"2024-{month}-01" for month in (10, 11, 12)),
    *(f"2025-0{month}-01" for month in range(1, 7)),
)


def _read_practice_and_final_scores(
    spark: SparkSession, data_dir: str, as_of: date | str | None = None
) -> DataFrame:
    students, sittings = (
        read_table(spark, data_dir, name) for name in ("students", "sittings")
    )
    if as_of:
        sittings = sittings.filter(
            practice.is_known_before(lit(date.fromisoformat(str(as_of))))
        )
    return growth.join_practice_and_final(students, sittings, SCORES)


def latest_scores_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's latest practice score per subject, in the exam table's wide format."""
    return practice.get_latest_scores(read_table(spark, data_dir, "sittings"), SCORES)


def student_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's score gain, largest drop and trend per subject over the year."""
    return practice.student_progress(read_table(spark, data_dir, "sittings"))


def monthly_school_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly practice results per school and subject, with the change and a three-month moving average."""
    return practice.compute_monthly_trend(
        read_table(spark, data_dir, "sittings"), ["school_id", "subject"]
    )


def tutoring_phases(
    spark: SparkSession, data_dir: str, roster: str = "tutoring"
) -> DataFrame:
    """Summarize the practice scores of tutored students before, during and after tutoring."""
    enrolments = read_table(spark, data_dir, "rosters").filter(
        col("roster_name") == roster
    )
    return practice.summarize_enrolment_phases(
        read_table(spark, data_dir, "sittings"), enrolments
    )


def results_by_practice(
    spark: SparkSession, data_dir: str, bands: Sequence[int] = (1, 3, 6, 12)
) -> DataFrame:
    """Summarize final results per subject, bucketed by number of practice sittings (0 to 12+ by default)."""
    students, sittings = (
        read_table(spark, data_dir, name) for name in ("students", "sittings")
    )
    return practice.results_by_practice(students, sittings, SCORES, bands)


def practice_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for student cohorts defined by their first month of practice."""
    return practice.compute_retention(read_table(spark, data_dir, "sittings"))


def student_growth_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each final score's percentile rank among students at the same practice level."""
    return growth.growth_percentiles(_read_practice_and_final_scores(spark, data_dir))


def early_warning_thresholds(
    spark: SparkSession,
    data_dir: str,
    mark: int = PASS_MARK,
    as_of: date | str | None = None,
) -> DataFrame:
    """Report the true and false positives of each practice score threshold as a predictor of final exam failure.

    Practice levels use the results known before ``as_of`` if it is set, and the whole year otherwise.
    """
    return growth.warning_thresholds(
        _read_practice_and_final_scores(spark, data_dir, as_of), mark
    )


def early_warning_backtest(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date | str] = MONTH_STARTS,
    mark: int = PASS_MARK,
) -> DataFrame:
    """Backtest how early fails can be flagged, using only the practice results known at each cutoff date."""
    students, sittings = (
        read_table(spark, data_dir, name) for name in ("students", "sittings")
    )
    return growth.backtest_warnings(
        students,
        sittings,
        SCORES,
        [date.fromisoformat(str(cutoff)) for cutoff in cutoffs],
        mark,
    )


def time_to_pass(
    spark: SparkSession, data_dir: str, mark: int = PASS_MARK
) -> DataFrame:
    """Estimate each subject's cumulative pass rate by days since the first fail (Kaplan-Meier)."""
    return survival.compute_kaplan_meier_curve(
        survival.compute_time_to_pass(read_table(spark, data_dir, "sittings"), mark),
        ["subject"],
    )


def tutoring_effect(
    spark: SparkSession, data_dir: str, roster: str = "tutoring"
) -> DataFrame:
    """Estimate the effect of tutoring in points, controlling for student baselines and overall progress over time."""
    enrolments = read_table(spark, data_dir, "rosters").filter(
        col("roster_name") == roster
    )
    effects = panel.estimate_enrolment_effect(
        read_table(spark, data_dir, "sittings"),
        enrolments,
        list(map(subject_of, SCORES)),
    )
    return effects.withColumnRenamed("n_enrolled", "n_tutored")


def paper_equating(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write a table that converts each practice paper's raw scores to the scale of the final exam."""
    conversions = equating.equate_papers(
        *(read_table(spark, data_dir, name) for name in ("sittings", "students")),
        SCORES,
    )
    return write_report(
        conversions,
        resolve_output_folder(spark, output, "paper_conversions"),
        overwrite=overwrite,
    )


def practice_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the test-retest reliability and measurement error, in points, of a single practice score per subject."""
    return growth.retest_reliability(read_table(spark, data_dir, "sittings"))


def paper_difficulty(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Estimate how easy each paper is, adjusting for the ability of the students who took it."""
    return difficulty.estimate_paper_ease(
        read_table(spark, data_dir, "sittings"), iterations
    )


def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of the large ``sittings`` table, using approximate distinct counts to reduce cost."""
    sittings = read_table(spark, data_dir, "sittings")
    return sketches.profile_columns_approx(sittings, sittings.columns)


def active_students_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly and cumulative counts of distinct students who practised each subject."""
    sittings = read_table(spark, data_dir, "sittings").withColumn(
        "month_start", utc_month_start("taken_at")
    )
    active_counts = sketches.approx_running_distinct(
        sittings, ["subject"], "month_start", "student_id"
    )
    return active_counts.withColumnsRenamed(
        {"in_period": "month_students", "so_far": "students_so_far"}
    )


def reporting_delay_approx(
    spark: SparkSession, data_dir: str, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the monthly p50, p90 and p99 delay, in seconds, between an exam and its reported result."""
    delays = read_table(spark, data_dir, "sittings").withColumns(
        {
            "month_start": utc_month_start("taken_at"),
            "delay": micros_between("taken_at", "reported_at") / 1e6,
        }
    )
    deduplicated = practice.deduplicate_sittings(delays, "month_start", "delay")
    estimates = sketches.approx_quantiles(
        deduplicated, ["month_start"], "delay", DELAY_QUANTILES, rank_error
    )
    return estimates.withColumnRenamed("n_scored", "n_sittings")
