"""Summaries of the exam table by cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gradeloom.functions.scores import PASS_MARK
from gradeloom.operators import aggregate
from gradeloom.sources.schemas import ATTRIBUTES, SCORES
from gradeloom.sources.tables import read_table

# Spark SQL equivalent of the main job over the registered table, as a starting point for ad hoc queries.
PREP_SUBJECT_SUMMARY = """
    SELECT test_prep, subject, count(*) AS n_rows, count(score) AS n_scored, sum(score) AS sum_score,
           avg(score) AS mean_score, min(score) AS min_score, max(score) AS max_score
    FROM students
    UNPIVOT INCLUDE NULLS (
        score FOR subject IN (math_score AS math, reading_score AS reading, writing_score AS writing)
    )
    GROUP BY test_prep, subject
"""


def prep_subject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize scores by subject and test preparation status. This is the main job."""
    return aggregate.cohort_summary(
        read_table(spark, data_dir, "students"), ["test_prep"], SCORES
    )


def cohort_shares(
    spark: SparkSession, data_dir: str, attribute: str = "parent_education"
) -> DataFrame:
    """Compute each cohort's size and share of all students, grouping by parental education by default."""
    return aggregate.cohort_shares(read_table(spark, data_dir, "students"), [attribute])


def cohort_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate student group against test preparation in wide format."""
    students = read_table(spark, data_dir, "students")
    return aggregate.cohort_crosstab(
        students, "student_group", "test_prep", ["completed", "none"]
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls and distinct values in every column of the exam table."""
    students = read_table(spark, data_dir, "students")
    return aggregate.profile_columns(students, students.columns, unique=["student_id"])


def pass_rates(
    spark: SparkSession, data_dir: str, mark: int = PASS_MARK, min_rate: float = 0.68
) -> DataFrame:
    """Return the schools whose math pass rate is at least ``min_rate``."""
    return aggregate.pass_rates(
        read_table(spark, data_dir, "students"),
        ["school_id"],
        "math_score",
        mark,
        min_rate,
    )


def subtotals_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up math results by lunch and parental education, with subtotals per lunch type and a grand total."""
    group_cols = ["lunch", "parent_education"]
    rollup = aggregate.subtotals(
        read_table(spark, data_dir, "students"), group_cols, ["math_score"], "rollup"
    )
    metrics = col("n_math").alias("n_scored"), col("mean_math").alias("mean_score")
    return rollup.select("level_id", *group_cols, "n_students", *metrics)


def subtotals_all_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of student counts and subject means over the five attributes."""
    cube = aggregate.subtotals(
        read_table(spark, data_dir, "students"), ATTRIBUTES, SCORES, "cube"
    )
    return cube.select(
        "level_id",
        *ATTRIBUTES,
        "n_students",
        "mean_math",
        "mean_reading",
        "mean_writing",
    )


def summary_by_each_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every subject by each attribute separately, in a single table."""
    return aggregate.summarize_by_attribute(
        read_table(spark, data_dir, "students"), ATTRIBUTES, SCORES
    )
