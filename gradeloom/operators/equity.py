"""Equity metrics for two cohorts: within- and between-school gaps, quantile gaps and segregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from gradeloom.operators.comparison import cohort_gap
from gradeloom.operators.distribution import quantile, score_counts
from gradeloom.operators.relative import with_cohort_aggregates
from gradeloom.operators.transform import unpivot_scores
from gradeloom.sources.scratch import materialize


def decompose_gap(
    df: DataFrame, factor: str, a: str, b: str, scores: Sequence[str], unit: str
) -> DataFrame:
    """Decompose each subject's ``gap`` between two labels into within-unit and between-unit components.

    ``within_gap`` is the gap that remains with a fixed effect per unit, such as a school.
    ``between_gap`` is the remainder, due to the two labels being distributed differently across units.
    """
    n_a, n_b = col("n_a"), col("n_b")

    def weighted_mean(metric: str, weight: Column) -> Column:
        return try_divide(F.sum(weight * col(metric)), F.sum(weight))

    gap = weighted_mean("mean_a", n_a) - weighted_mean("mean_b", n_b)
    within_gap = weighted_mean("gap", n_a * (n_b / (n_a + n_b)))
    return (
        cohort_gap(df.filter(col(unit).isNotNull()), factor, a, b, list(scores), [unit])
        .filter(n_a + n_b > 0)
        .groupBy("subject")
        .agg(
            gap.alias("gap"),
            within_gap.alias("within_gap"),
            (gap - within_gap).alias("between_gap"),
        )
    )


def quantile_gaps(
    df: DataFrame,
    factor: str,
    a: str,
    b: str,
    scores: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Compute the exact quantiles of two labels and the ``gap`` between them, per subject and ``percentile``."""
    unpivoted = unpivot_scores(df.filter(col(factor).isin(a, b)), [factor], scores)
    quantiles = [
        struct(lit(p).alias("percentile"), quantile("score", p / 100).alias("score"))
        for p in percentiles
    ]
    score_a, score_b = (
        F.max(when(col(factor) == label, col("score"))) for label in (a, b)
    )
    return (
        score_counts(unpivoted, ["subject", factor], "score")
        .groupBy("subject", factor)
        .agg(inline(array(*quantiles)))
        .groupBy("subject", "percentile")
        .agg(
            score_a.alias("score_a"),
            score_b.alias("score_b"),
            (score_a - score_b).alias("gap"),
        )
    )


def segregation(
    students: DataFrame, schools: DataFrame, factor: str, a: str, b: str
) -> DataFrame:
    """Measure how unevenly two labels are distributed across each district's schools.

    ``dissimilarity`` (Duncan and Duncan, 1955) is the share of either label's students who would have
    to change schools for all schools to have the same composition. It is null if a label is absent.
    """
    school_counts = materialize(
        students.filter(col(factor).isin(a, b))
        .groupBy("school_id")
        .agg(
            count_if(col(factor) == a).alias("own_a"),
            count_if(col(factor) == b).alias("own_b"),
        )
        .join(schools.select("school_id", "district_id").dropna(), "school_id")
    )
    share_diff = F.abs(try_divide("own_a", "n_a") - try_divide("own_b", "n_b"))
    return (
        with_cohort_aggregates(
            school_counts, ["district_id"], n_a=F.sum("own_a"), n_b=F.sum("own_b")
        )
        .groupBy("district_id", "n_a", "n_b")
        .agg(
            count("*").alias("n_schools"),
            (F.sum(share_diff) / 2).alias("dissimilarity"),
        )
    )
