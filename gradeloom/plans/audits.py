"""Audits of marking, practice feed quality and the disclosure risk of data releases."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from gradeloom.functions.scores import PASS_MARK
from gradeloom.operators import audits, release
from gradeloom.operators.joins import join_dimension
from gradeloom.sources.files import require_writable, write_report
from gradeloom.sources.folders import Folder
from gradeloom.sources.local import create_local_df
from gradeloom.sources.schemas import ATTRIBUTES, SCORES
from gradeloom.sources.scratch import resolve_output_folder
from gradeloom.sources.tables import read_table

# Quasi-identifiers that could re-identify a student, in the order a release suppresses them.
SUPPRESSION_ORDER = (
    "school_id",
    "district_id",
    "parent_education",
    "student_group",
    "gender",
    "lunch",
    "test_prep",
)

_log = logging.getLogger(__name__)


def pass_mark_bunching(
    spark: SparkSession, data_dir: str, mark: int = PASS_MARK, width: int = 3
) -> DataFrame:
    """Measure score bunching at the pass mark by comparing each school's narrow passes with its narrow fails."""
    return audits.measure_bunching(
        read_table(spark, data_dir, "students"), ["school_id"], SCORES, mark, width
    )


def reidentification_risk(
    spark: SparkSession, data_dir: str, min_count: int = 5
) -> DataFrame:
    """Count the students per school who could be re-identified from their attributes in a release without IDs."""
    return audits.disclosure_risk(
        read_table(spark, data_dir, "students"), ["school_id"], ATTRIBUTES, min_count
    )


def anonymous_release(
    spark: SparkSession,
    data_dir: str,
    min_count: int = 5,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Publish k-anonymous records (k = ``min_count``) by dropping student IDs and suppressing quasi-identifiers.

    Writes the release to ``output/records`` and the count of withheld students to ``output/withheld``.
    """
    folder = Folder(spark, resolve_output_folder(spark, output, "anonymous_release"))
    require_writable(folder.child("records"), overwrite)
    students, schools = (
        read_table(spark, data_dir, name) for name in ("students", "schools")
    )
    with_district = join_dimension(
        students, schools.select("school_id", "district_id"), ["school_id"]
    )
    records = with_district.select(
        "student_id", "school_id", "district_id", *ATTRIBUTES, *SCORES
    )
    anonymized, n_withheld = release.anonymize(
        records, "student_id", SUPPRESSION_ORDER, min_count
    )
    _log.info("%d students are withheld", n_withheld)
    withheld = create_local_df(spark, [(n_withheld,)], "n_withheld bigint")
    write_report(withheld, folder.child("withheld").path, overwrite=True)
    # Sort so that row order does not leak student IDs.
    sorted_records = anonymized.orderBy(*SCORES, *SUPPRESSION_ORDER)
    return write_report(
        sorted_records, folder.child("records").path, overwrite=overwrite
    )


def school_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each school's duplicate, late, unscored and invalid practice results for follow-up."""
    return audits.feed_quality(read_table(spark, data_dir, "sittings"), ["school_id"])
