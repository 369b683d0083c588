"""Jobs that apply and report on changes to the exam table. The input tables are never modified."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from gradeloom.operators import changes, cleaning, history, transcripts
from gradeloom.sources.files import write_report
from gradeloom.sources.schemas import SCORES, STUDENT_SCHEMA
from gradeloom.sources.scratch import materialize, resolve_output_folder
from gradeloom.sources.tables import read_table
from gradeloom.sources.versioned import VersionedTable


def merge_submissions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean and validate a batch of submitted records, and upsert it into the exam table.

    The table ``output/merged`` is initialized from ``students``, and later runs write only their changes.
    Rejected rows and their reasons are written as a new version of ``output/quarantine``.
    """
    folder = resolve_output_folder(spark, output, "merged_students")
    student_ddl = STUDENT_SCHEMA.toDDL()
    quarantine = VersionedTable(
        spark,
        posixpath.join(folder, "quarantine"),
        f"{student_ddl}, reasons array<string>",
    )

    validated = materialize(
        changes.validate_submissions(read_table(spark, data_dir, "submissions"))
    )
    quarantine.replace(cleaning.filter_rejected_rows(validated))
    students = read_table(spark, data_dir, "students")
    return changes.merge_records(
        students,
        cleaning.filter_valid_rows(validated),
        posixpath.join(folder, "merged"),
    )


def apply_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply regrades, new records and withdrawals to the exam table.

    Rerun with the same ``output`` for each additional batch. Batches can be applied in any order.
    """
    students, corrections = (
        read_table(spark, data_dir, name) for name in ("students", "corrections")
    )
    return changes.apply_corrections(
        students,
        corrections,
        resolve_output_folder(spark, output, "corrected_students"),
    )


def student_record_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write every version of each student's school and scores with its validity interval (SCD Type 2)."""
    students, corrections = (
        read_table(spark, data_dir, name) for name in ("students", "corrections")
    )
    versions = history.record_history(students, corrections, ["school_id", *SCORES])
    return write_report(
        versions,
        resolve_output_folder(spark, output, "record_history"),
        overwrite=overwrite,
    )


def student_transcripts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Publish one JSON transcript per student, with corrected scores, grades, practice history and enrolments.

    Returns the published data, flattened to one row per student and subject.
    """
    students, corrections = (
        read_table(spark, data_dir, name) for name in ("students", "corrections")
    )
    records = transcripts.corrected_records(
        students, corrections, ["school_id", *SCORES]
    )
    tables = (
        read_table(spark, data_dir, name)
        for name in ("schools", "grade_scale", "sittings", "rosters")
    )
    nested = transcripts.transcripts(records, *tables, SCORES)
    published = write_report(
        nested,
        resolve_output_folder(spark, output, "transcripts"),
        "json",
        overwrite=overwrite,
    )
    flattened = published.select("*", inline("subjects"))
    return flattened.select(
        "student_id",
        "subject",
        "school_name",
        "score",
        "grade",
        "practice_scores",
        "roster_names",
    )


def sittings_at_other_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find practice exams whose recorded school differs from the student's school at the time of the exam."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("sittings", "students", "corrections")
    )
    return history.find_school_mismatches(*tables)


def regrade_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the letter grade transitions caused by corrections in each subject."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("students", "corrections", "grade_scale")
    )
    return changes.grade_transitions(*tables, SCORES)


def school_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students who joined and left each school during the year, and summarize their math scores."""
    students, corrections = (
        read_table(spark, data_dir, name) for name in ("students", "corrections")
    )
    return history.school_turnover(students, corrections, "math_score")
