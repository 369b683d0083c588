"""Student rankings. Rankings by total score exclude students missing any of the three scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradeloom.functions.scores import sum_scores
from gradeloom.operators import ranking
from gradeloom.sources.schemas import SCORES
from gradeloom.sources.tables import read_table


def _read_total_scores(
    spark: SparkSession, data_dir: str, *group_cols: str
) -> DataFrame:
    return read_table(spark, data_dir, "students").select(
        "student_id", *group_cols, sum_scores(SCORES).alias("total_score")
    )


def _read_math_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "students").select(
        "student_id", "school_id", "math_score"
    )


def rank_in_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank students within each school by descending math score."""
    return ranking.rank_students(
        _read_math_scores(spark, data_dir), ["school_id"], "math_score", "student_id"
    )


def rank_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all students by total score and assign deciles."""
    ranked = ranking.with_ranks(
        _read_total_scores(spark, data_dir), [], "total_score", "student_id"
    )
    return ranked.withColumn("decile", ranking.tile(10)).drop("last_place", "n_ranked")


def percentile_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's math percentile rank and quartile within their school."""
    ranked = ranking.with_percentile_ranks(
        _read_math_scores(spark, data_dir), ["school_id"], "math_score", "student_id"
    )
    return ranked.withColumnRenamed("tile", "quartile")


def top_students(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` students by total score, breaking ties by lowest student ID."""
    return ranking.top_k(
        _read_total_scores(spark, data_dir), "total_score", "student_id", k
    )


def bottom_students_with_ties(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the bottom ``k`` students by total score, including ties at the cutoff."""
    return ranking.top_k(
        _read_total_scores(spark, data_dir),
        "total_score",
        "student_id",
        k,
        ascending=True,
        ties=True,
    )


def top_per_school(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` students per school by total score, including ties at the cutoff."""
    totals = _read_total_scores(spark, data_dir, "school_id")
    return ranking.top_k_per_cohort(
        totals, ["school_id"], "total_score", "student_id", k, ties=True
    )
