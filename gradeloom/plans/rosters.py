"""Reports on support roster membership and at-risk students."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gradeloom.functions.scores import PASS_MARK
from gradeloom.operators import enrolments, joins, ranking, sets, transform
from gradeloom.sources.schemas import SCORES
from gradeloom.sources.scratch import materialize
from gradeloom.sources.tables import read_table

SUPPORT_ROSTERS = ("tutoring", "summer school")


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "students").select(
        "student_id", "school_id", *SCORES
    )


def _entries(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "rosters")
        .filter(col("roster_name").isin(*names))
        .select("student_id")
    )


def students_on_roster(
    spark: SparkSession, data_dir: str, roster: str = "tutoring"
) -> DataFrame:
    """Return one row per student who has ever been on the given roster."""
    return joins.filter_by_roster(
        _read_scores(spark, data_dir), _entries(spark, data_dir, roster), ["student_id"]
    )


def students_off_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students who have never been on any roster."""
    rosters = read_table(spark, data_dir, "rosters")
    return joins.filter_by_roster(
        _read_scores(spark, data_dir), rosters, ["student_id"], present=False
    )


def combine_rosters_with_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The union, intersection and difference of tutoring and summer school, keeping repeated entries."""
    tutoring, summer = (_entries(spark, data_dir, name) for name in SUPPORT_ROSTERS)
    union_df = sets.combine_cohorts(tutoring, summer, "union", keep_duplicates=True)
    set_operations = {"both": "intersect", "tutoring_only": "except"}
    comparison_df = sets.compare_cohorts(
        tutoring, summer, set_operations, keep_duplicates=True
    )
    return comparison_df.unionByName(union_df.withColumn("combination", lit("either")))


def unsupported_at_risk_students(
    spark: SparkSession,
    data_dir: str,
    support_rosters: Sequence[str] = SUPPORT_ROSTERS,
    min_failed: int = 2,
    mark: int = PASS_MARK,
) -> DataFrame:
    """Return students who failed at least ``min_failed`` subjects and appear on no support roster.

    Students are prioritized within each school by descending score shortfall.
    """
    at_risk = transform.shortfall(_read_scores(spark, data_dir), SCORES, mark).filter(
        col("n_failed") >= min_failed
    )
    supported = _entries(spark, data_dir, *support_rosters)
    unsupported = materialize(
        joins.filter_by_roster(
            at_risk.drop(*SCORES), supported, ["student_id"], present=False
        )
    )
    ranked = ranking.with_ranks(unsupported, ["school_id"], "shortfall", "student_id")
    return ranked.select(*unsupported.columns, col("list_position").alias("priority"))


def roster_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct students on each roster over time, for capacity and staff planning."""
    return enrolments.headcount(read_table(spark, data_dir, "rosters"), ["roster_name"])
