"""Student-level results, grades and comparisons."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from gradeloom.functions.scores import PASS_MARK
from gradeloom.operators import grading, joins, relative, sets, transform
from gradeloom.sources.schemas import SCORES
from gradeloom.sources.tables import read_table

GRADE_CUTOFFS = {"A": 90, "B": 80, "C": 70, "D": 60, "F": 0}


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "students").select("student_id", *SCORES)


def _read_math_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "students").select(
        "student_id", "school_id", "math_score"
    )


def filter_students(
    spark: SparkSession,
    data_dir: str,
    min_score: int = 80,
    max_score: int = 100,
    groups: Sequence[str] = ("group A", "group B"),
    education_pattern: str = "%school",
) -> DataFrame:
    """Filter students by math score range, group, and parental education that is null or matches a LIKE pattern."""
    parent_education = col("parent_education")
    condition = (
        col("math_score").between(min_score, max_score)
        & col("student_group").isin(list(groups))
        & (parent_education.isNull() | parent_education.like(education_pattern))
    )
    columns = ["student_id", "student_group", "parent_education", "math_score"]
    return transform.filter_students(
        read_table(spark, data_dir, "students"), condition, columns
    )


def composite_score(
    spark: SparkSession, data_dir: str, weights: Sequence[float] = (2, 1, 1)
) -> DataFrame:
    """Compute the total, mean and weighted mean of each student's math, reading and writing scores."""
    return transform.composite_score(
        _read_scores(spark, data_dir), SCORES, weights
    ).drop(*SCORES)


def pass_status(spark: SparkSession, data_dir: str, mark: int = PASS_MARK) -> DataFrame:
    """Return each student's pass status per subject and overall."""
    return transform.with_pass_status(_read_scores(spark, data_dir), SCORES, mark).drop(
        *SCORES
    )


def best_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's highest-scoring subject and its score."""
    return transform.best_subject(_read_scores(spark, data_dir), SCORES).drop(*SCORES)


def grade_bands(
    spark: SparkSession, data_dir: str, cutoffs: Mapping[str, int] = GRADE_CUTOFFS
) -> DataFrame:
    """Assign each student a math letter grade using the lower bounds in ``cutoffs``."""
    return grading.grade_bands(
        _read_math_scores(spark, data_dir), "math_score", cutoffs
    ).drop("school_id")


def grade_by_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each student's grade per subject from the score ranges in ``grade_scale``."""
    results = transform.unpivot_scores(
        _read_scores(spark, data_dir), ["student_id"], SCORES
    )
    return grading.grade_by_scale(
        results, read_table(spark, data_dir, "grade_scale"), "score"
    )


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing math scores with the school mean and flag the imputed rows."""
    return relative.fill_missing(
        _read_math_scores(spark, data_dir), ["school_id"], "math_score"
    ).drop("math_score")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert math scores to z-scores within each school."""
    return relative.standardize(
        _read_math_scores(spark, data_dir), ["school_id"], "math_score"
    )


def above_overall_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students whose math score is above the overall mean."""
    above_mean = relative.filter_above_mean(
        _read_math_scores(spark, data_dir), "math_score"
    )
    return above_mean.select(
        "student_id", "math_score", col("cohort_mean").alias("overall_mean")
    )


def above_school_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students whose math score is above their school's mean."""
    above_mean = relative.filter_above_mean(
        _read_math_scores(spark, data_dir), "math_score", ["school_id"]
    )
    return above_mean.withColumnRenamed("cohort_mean", "school_mean")


def combine_cohorts(
    spark: SparkSession, data_dir: str, min_score: int = 90
) -> DataFrame:
    """Return the union, intersection and difference (math only) of the high scorers in math and reading."""
    set_operations = {"either": "union", "both": "intersect", "math_only": "except"}
    high_math = col("math_score") >= min_score
    high_reading = col("reading_score") >= min_score
    return sets.compare_conditions(
        _read_scores(spark, data_dir), high_math, high_reading, set_operations
    ).drop(*SCORES)


def attach_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join students to schools, flagging unmatched rows from either side in ``match_kind``."""
    students = read_table(spark, data_dir, "students").select("student_id", "school_id")
    schools = read_table(spark, data_dir, "schools").withColumn("known", lit(True))
    kind = (
        when(col("student_id").isNull(), "school_only")
        .when(col("known"), "both")
        .otherwise("student_only")
    )
    joined = joins.join_dimension(students, schools, ["school_id"], "full")
    return joined.withColumn("match_kind", kind).drop("known")
