"""Exact score distributions.

Each cohort is pre-aggregated to one row per distinct score before the shuffle. Quantiles and cumulative
proportions use window functions over those rows, so window size depends on the number of distinct
scores rather than the number of students. No score range is assumed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    width_bucket,
)

from gradeloom.functions.scores import MAX_SCORE, MIN_SCORE, subject_of
from gradeloom.operators.joins import join_aggregate
from gradeloom.operators.ordering import Ordering, running_sum, so_far
from gradeloom.operators.transform import unpivot_scores
from gradeloom.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "median_score": 0.5, "q3": 0.75}


def score_counts(
    df: DataFrame, by: Sequence[str], score: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per cohort and non-null score, with ``n_students``, ``n_at_or_below`` and ``n_scored``.

    ``n_scored`` is the cohort's total count of non-null scores. ``extra_aggs`` are additional aggregates per score.
    """
    cohort_window = Window.partitionBy(*by)
    return (
        df.filter(col(score).isNotNull())
        .groupBy(*by, score)
        .agg(count("*").alias("n_students"), *extra_aggs)
        .withColumn(
            "n_at_or_below",
            F.sum("n_students").over(so_far(cohort_window.orderBy(score))),
        )
        .withColumn("n_scored", F.sum("n_students").over(cohort_window))
    )


def quantile(score: str, p: float) -> Column:
    """Return an aggregate over :func:`score_counts` for the linearly interpolated quantile at ``p``."""
    position = p * (col("n_scored") - 1)
    lower, upper = (
        F.min(when(col("n_at_or_below") > index, col(score))).cast("double")
        for index in (floor(position), ceil(position))
    )
    return lower + (upper - lower) * F.max(position - floor(position))


def score_spread(df: DataFrame, by: Sequence[str], score: str) -> DataFrame:
    """Compute ``n_scored``, exact quartiles and the sample ``std_dev`` for each cohort with at least one score."""
    n = col("n_students")
    value = col(score).cast("double")
    mean = F.sum(n * value).over(Window.partitionBy(*by)) / col("n_scored")
    return (
        score_counts(df, by, score)
        .withColumn("_deviation", value - mean)
        .groupBy(*by)
        .agg(
            F.sum(n).alias("n_scored"),
            *(quantile(score, p).alias(name) for name, p in QUARTILES.items()),
            sqrt(try_divide(F.sum(n * F.pow("_deviation", 2)), F.sum(n) - 1)).alias(
                "std_dev"
            ),
        )
    )


def score_histogram(
    df: DataFrame,
    by: Sequence[str],
    score: str,
    lo: int = MIN_SCORE,
    hi: int = MAX_SCORE,
    bins: int = 10,
) -> DataFrame:
    """Count the scores from ``lo`` to ``hi`` in equal-width bins, the last of which includes ``hi``.

    Empty bins are omitted. ``bin_lo`` and ``bin_hi`` are integers when the bin width is an integer.
    """
    if bins < 1 or hi <= lo:
        raise ValueError("A histogram needs at least one bin and lo below hi")
    width = (hi - lo) // bins if (hi - lo) % bins == 0 else (hi - lo) / bins
    bin_no = least(width_bucket(col(score), lit(lo), lit(hi), bins), lit(bins)).cast(
        "int"
    )
    return (
        df.filter(col(score).between(lo, hi))
        .groupBy(*by, bin_no.alias("bin_no"))
        .agg(count("*").alias("n_scores"))
        .withColumns(
            {
                "bin_lo": lo + (col("bin_no") - 1) * width,
                "bin_hi": lo + col("bin_no") * width,
            }
        )
        .select(*by, "bin_no", "bin_lo", "bin_hi", "n_scores")
    )


def cumulative_distribution(
    df: DataFrame, by: Sequence[str], score: str, band: int = 5
) -> DataFrame:
    """Return each score's count, cumulative count, count within ``band`` points, and gaps to adjacent scores."""
    value = col("_value")
    score_window = Window.partitionBy(*by).orderBy(value)
    return (
        score_counts(df, by, score)
        .withColumn("_value", col(score) + lit(0).cast("long"))
        .select(
            *by,
            score,
            "n_students",
            "n_at_or_below",
            F.sum("n_students")
            .over(score_window.rangeBetween(-band, band))
            .alias("n_within_band"),
            (value - lag(value).over(score_window)).alias("gap_below"),
            (lead(value).over(score_window) - value).alias("gap_above"),
        )
    )


def score_outliers(
    df: DataFrame, by: Sequence[str], scores: Sequence[str], iqr_factor: float = 1.5
) -> DataFrame:
    """Return one row per score more than ``iqr_factor`` interquartile ranges outside its cohort's quartiles.

    The score columns are replaced by ``subject``, ``score``, ``low_fence`` and ``high_fence``.
    """
    q1 = quantile("score", 0.25)
    q3 = quantile("score", 0.75)
    fences = (
        score_counts(unpivot_scores(df, by, scores), [*by, "subject"], "score")
        .groupBy(*by, "subject")
        .agg(
            (q1 - iqr_factor * (q3 - q1)).alias("low_fence"),
            (q3 + iqr_factor * (q3 - q1)).alias("high_fence"),
        )
        .groupBy(*by)
        .agg(
            collect_list(struct("subject", "low_fence", "high_fence")).alias("_fences")
        )
    )
    score = coalesce(
        *(when(col("subject") == subject_of(name), col(name)) for name in scores)
    )
    return (
        join_aggregate(df, fences, by, "inner")
        .select("*", inline("_fences"))
        .withColumn("score", score)
        .filter(~col("score").between(col("low_fence"), col("high_fence")))
        .drop("_fences", *scores)
    )


def distribution_shift(df: DataFrame, by: Sequence[str], score: str) -> DataFrame:
    """Compute the Kolmogorov-Smirnov ``ks_distance`` between each cohort and the overall score distribution.

    A cohort's empirical CDF only changes at its observed scores. The maximum difference therefore occurs
    at or just below one of them, so scores absent from the cohort need no rows.
    """
    overall_counts = materialize(
        df.filter(col(score).isNotNull()).groupBy(score).agg(count("*").alias("_n"))
    )
    total_count = overall_counts.agg(F.sum("_n")).scalar()
    overall_cdf = (
        Ordering(overall_counts, [], [score])
        .scan(overall_counts, _so_far=running_sum(col("_n")))
        .select(
            score,
            (col("_so_far") / total_count).alias("_all_at"),
            ((col("_so_far") - col("_n")) / total_count).alias("_all_below"),
        )
    )
    cohort_cdf_at = col("n_at_or_below") / col("n_scored")
    cohort_cdf_below = (col("n_at_or_below") - col("n_students")) / col("n_scored")
    cdf_diff = greatest(
        F.abs(cohort_cdf_at - col("_all_at")),
        F.abs(cohort_cdf_below - col("_all_below")),
    )
    return (
        score_counts(df, by, score)
        .join(materialize(overall_cdf), score)
        .groupBy(*by)
        .agg(
            F.sum("n_students").alias("n_scored"), F.max(cdf_diff).alias("ks_distance")
        )
    )
