"""Jobs that ingest uploads and submissions, and export results.

Upload jobs read the CSV files under ``csv_folder`` recursively if it is set, and the ``result_lines`` table otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, isnotnull, isnull, regexp_extract, when

from gradeloom.operators import aggregate, cleaning, imports, transform, uploads
from gradeloom.operators.sql import register_table
from gradeloom.sources.files import (
    read_results,
    require_writable,
    write_partitioned_by_label,
    write_report,
)
from gradeloom.sources.folders import Folder
from gradeloom.sources.lines import read_lines
from gradeloom.sources.schemas import ATTRIBUTES, SCORES
from gradeloom.sources.scratch import materialize, resolve_output_folder
from gradeloom.sources.tables import read_table


def _read_uploaded_lines(
    spark: SparkSession, data_dir: str, csv_folder: str | None
) -> DataFrame:
    return (
        read_lines(spark, csv_folder)
        if csv_folder
        else read_table(spark, data_dir, "result_lines")
    )


def parse_result_lines(
    spark: SparkSession, data_dir: str, csv_folder: str | None = None
) -> DataFrame:
    """Parse uploads with a valid header into typed rows, flagging malformed lines."""
    parsed = uploads.parse_files(_read_uploaded_lines(spark, data_dir, csv_folder))
    return parsed.filter(~col("bad_header")).drop("bad_header")


def load_result_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Load each uploaded file atomically and idempotently, and return the status of every file."""
    lines = _read_uploaded_lines(spark, data_dir, csv_folder)
    return uploads.load_files(
        lines, resolve_output_folder(spark, output, "loaded_results")
    )


def import_uploads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    name: str = "imported_students",
    id_pattern: str = r"(\d+)[^/\d]*$",
) -> DataFrame:
    """Build one exam table from a directory of CSV files in any layout, deduplicated to the latest records.

    ``file_id`` is extracted from each path with ``id_pattern``, by default the last number in the file name. Every
    run is a full refresh of ``output/students``, so it reflects added, corrected and removed files. The table is
    registered as ``name``, and ``output/quarantine`` lists the unusable files and rejected lines.
    """
    folder = Folder(spark, resolve_output_folder(spark, output, name))
    records = materialize(imports.parse_records(read_lines(spark, data_dir)))
    rejected = records.filter(isnotnull("reason")).select(
        "file_path", "line_no", "reason"
    )
    write_report(rejected, folder.child("quarantine").path, overwrite=True)
    file_id = regexp_extract("file_path", id_pattern, 1).try_cast("long")
    students = imports.get_latest_records(records.filter(isnull("reason")), file_id)
    return register_table(
        write_report(students, folder.child("students").path, overwrite=True), name
    )


def file_to_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
    csv_folder: str | None = None,
) -> DataFrame:
    """Write a report of scores by test preparation from uploaded files, quarantining invalid lines.

    ``output/quarantine`` lists every rejected line with its reasons. ``output/report`` is written
    last, so a complete report guarantees that its quarantine table was written too.
    """
    folder = Folder(spark, resolve_output_folder(spark, output, "upload_report"))
    report_folder = folder.child("report")
    require_writable(report_folder, overwrite)

    line_key = ["file_id", "line_no"]
    parse_error = when(col("bad_header"), "bad_header").when(
        col("malformed"), "malformed"
    )
    parsed = uploads.parse_files(_read_uploaded_lines(spark, data_dir, csv_folder))
    records = materialize(
        parsed.select(
            *line_key, parse_error.alias("flaw"), "student_id", "test_prep", *SCORES
        )
    )
    parse_failures = records.filter(col("flaw").isNotNull()).select(
        *line_key, array("flaw").alias("reasons")
    )
    validated = cleaning.check_results(
        records.filter(col("flaw").isNull()), "student_id", SCORES
    )

    rejected = parse_failures.unionByName(
        cleaning.filter_rejected_rows(validated).select(*line_key, "reasons")
    )
    write_report(rejected, folder.child("quarantine").path, overwrite=True)
    valid_rows = cleaning.clean_labels(
        cleaning.filter_valid_rows(validated), ["test_prep"]
    )
    summary = aggregate.cohort_summary(valid_rows, ["test_prep"], SCORES).drop("n_rows")
    return write_partitioned_by_label(
        summary, report_folder.path, "test_prep", overwrite
    )


def validate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the submitted rows with a missing or duplicate key, or a missing or out-of-range score."""
    submissions = read_table(spark, data_dir, "submissions").select(
        "student_id", "school_id", *SCORES
    )
    return cleaning.validate_results(submissions, "student_id", SCORES)


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize manually entered labels in submissions, so that spelling variants map to one cohort."""
    submissions = read_table(spark, data_dir, "submissions").select(
        "student_id", *ATTRIBUTES
    )
    return cleaning.clean_labels(submissions, ATTRIBUTES)


def csv_round_trip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Export the exam table to CSV and read it back with strict parsing, to show that the round trip is lossless."""
    folder = resolve_output_folder(spark, output, "students_csv")
    write_report(
        read_table(spark, data_dir, "students"), folder, "csv", overwrite=overwrite
    )
    return read_results(spark, folder, "csv")


def publish_long_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
    name: str = "scores",
) -> DataFrame:
    """Publish one row per student and subject as a table partitioned by subject and registered as ``name``."""
    students = read_table(spark, data_dir, "students")
    scores = transform.unpivot_scores(
        students, ["student_id", "school_id", *ATTRIBUTES], SCORES
    )
    folder = resolve_output_folder(spark, output, name)
    return register_table(
        write_report(scores, folder, partition_by=["subject"], overwrite=overwrite),
        name,
    )
