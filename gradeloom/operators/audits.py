"""Data quality and disclosure checks to run before results are used or published."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import cbrt, col, count, count_if, sqrt, when

from gradeloom.functions.arithmetic import sum_columns
from gradeloom.functions.scores import PASS_MARK, any_out_of_range
from gradeloom.operators.aggregate import alias_columns
from gradeloom.operators.practice import is_late


def measure_bunching(
    df: DataFrame,
    by: Sequence[str],
    scores: Sequence[str],
    mark: int = PASS_MARK,
    width: int = 3,
) -> DataFrame:
    """Count each cohort's narrow fails and passes within ``width`` points of the pass mark, and test for bunching.

    Lenient marking turns narrow fails into passes. ``z_score`` is the number of standard errors by which a
    cohort's narrow passes exceed the ``expected_share``. High-scoring cohorts naturally have more of them, so that
    share is estimated from the cohort's slope between the two outer bands. These are three times as far apart, so
    for a normal distribution the odds of a narrow pass are the cube root of the ratio of their counts.
    """

    def count_in_band(start: int) -> Column:
        return sum_columns(
            count_if((col(name) >= start) & (col(name) < start + width))
            for name in scores
        )

    n_passes = col("n_narrow_passes")
    expected_share = col("expected_share")
    n_near_mark = col("n_narrow_fails") + n_passes
    band_starts = {
        "below": mark - 2 * width,
        "n_narrow_fails": mark - width,
        "n_narrow_passes": mark,
        "above": mark + width,
    }
    counts = (
        df.groupBy(*by)
        .agg(*(count_in_band(start).alias(name) for name, start in band_starts.items()))
        .filter(n_near_mark > 0)
    )
    n_below = col("below") + 0.5
    n_above = col("above") + 0.5
    binomial_var = n_near_mark * expected_share * (1 - expected_share)
    # The slope is an estimate too, and adds its own variance.
    z_score = (n_passes - n_near_mark * expected_share) / sqrt(
        binomial_var + binomial_var**2 * (1 / n_below + 1 / n_above) / 9
    )
    shares = counts.withColumn("expected_share", 1 / (1 + cbrt(n_below / n_above)))
    return shares.withColumn("z_score", z_score).drop("below", "above")


def disclosure_risk(
    df: DataFrame,
    by: Sequence[str],
    quasi_identifiers: Sequence[str],
    min_count: int = 5,
) -> DataFrame:
    """Measure each cohort's risk of student re-identification from ``quasi_identifiers``.

    ``n_unique`` counts students whose labels are unique in the cohort, and ``n_exposed`` those in equivalence
    classes smaller than ``min_count`` (k-anonymity; Sweeney, 2002). ``match_rate`` is the expected share
    of students re-identified by a random guess within their equivalence class.
    """
    group_size = col("count")
    return (
        df.groupBy(*by, *quasi_identifiers)
        .count()
        .groupBy(*by)
        .agg(
            F.sum(group_size).alias("n_students"),
            count_if(group_size == 1).alias("n_unique"),
            F.sum(when(group_size < min_count, group_size).otherwise(0)).alias(
                "n_exposed"
            ),
            (count("*") / F.sum(group_size)).alias("match_rate"),
        )
    )


def feed_quality(sittings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count sittings (``n_sittings``), duplicates (``n_repeats``) and sittings failing each quality check, per cohort."""
    quality_flags = {
        "n_without_student": col("student_id").isNull(),
        "n_unmarked": col("score").isNull(),
        "n_out_of_range": any_out_of_range(["score"]),
        "n_late": is_late(),
        "n_reported_before_taken": col("reported_at") < col("taken_at"),
    }
    return (
        sittings.groupBy("sitting_id", *by, *alias_columns(quality_flags))
        .count()
        .groupBy(*by)
        .agg(
            count("*").alias("n_sittings"),
            F.sum(col("count") - 1).alias("n_repeats"),
            *(count_if(name).alias(name) for name in quality_flags),
        )
    )
