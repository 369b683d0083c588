"""Jobs that summarize score distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradeloom.functions.scores import subject_of
from gradeloom.operators import aggregate, distribution, sketches, transform
from gradeloom.sources.schemas import SCORES
from gradeloom.sources.tables import read_table


def _read_long_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return transform.unpivot_scores(read_table(spark, data_dir, "students"), [], SCORES)


def score_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and standard deviation of each subject's scores."""
    spread = distribution.score_spread(
        _read_long_scores(spark, data_dir), ["subject"], "score"
    )
    return aggregate.fill_missing_combinations(
        spread, {"subject": [subject_of(score) for score in SCORES]}, ["n_scored"]
    )


def score_spread_approx(
    spark: SparkSession, data_dir: str, rank_error: float = 0.01
) -> DataFrame:
    """Compute approximate quartiles per school and subject, accurate to within ``rank_error``."""
    students = read_table(spark, data_dir, "students")
    return sketches.approx_quantiles(
        students, ["school_id"], SCORES, rank_error=rank_error
    )


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Count each subject's scores in equal-width bins from 0 to 100."""
    return distribution.score_histogram(
        _read_long_scores(spark, data_dir), ["subject"], "score", bins=bins
    )


def cumulative_distribution(
    spark: SparkSession, data_dir: str, band: int = 5
) -> DataFrame:
    """Compute the cumulative count, count within ``band`` and gaps to adjacent scores, per subject and score."""
    return distribution.cumulative_distribution(
        _read_long_scores(spark, data_dir), ["subject"], "score", band
    )


def score_outliers(
    spark: SparkSession, data_dir: str, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Flag scores outside their school's interquartile range (IQR) fences for review."""
    students = read_table(spark, data_dir, "students").select(
        "student_id", "school_id", *SCORES
    )
    outliers = distribution.score_outliers(
        students, ["school_id"], SCORES, iqr_multiplier
    )
    return outliers.select(
        "student_id", "subject", "school_id", "score", "low_fence", "high_fence"
    )


def school_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each school's math score distribution deviates from the overall distribution."""
    return distribution.distribution_shift(
        read_table(spark, data_dir, "students"), ["school_id"], "math_score"
    )
