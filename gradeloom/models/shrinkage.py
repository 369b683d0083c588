"""Empirical Bayes shrinkage of cohort means, to account for sampling noise in small cohorts.

This is a one-way random-effects model fitted by expectation-maximization (Dempster, Laird and
Rubin, 1977). Cohorts of equal size share a shrinkage factor, so the fit needs one row per distinct size.
With N students there are at most sqrt(2 N) distinct sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    try_divide,
    var_pop,
    when,
)

from gradeloom.operators.comparison import (
    exact_moments,
    squared_deviations_from_moments,
)
from gradeloom.sources.scratch import materialize


def shrunken_means(
    df: DataFrame, by: Sequence[str], score: str, iterations: int = 20
) -> DataFrame:
    """Return ``raw_mean``, its ``reliability`` (0 to 1) and ``shrunken_mean`` for each cohort with a score."""
    n, raw_mean = col("n_scored"), col("raw_mean")
    cohort_stats = materialize(
        exact_moments(df, by, [score]).select(
            *by,
            col("n").alias("n_scored"),
            (col("total") / col("n")).alias("raw_mean"),
            squared_deviations_from_moments().alias("within"),
        )
    )
    stats_by_size = cohort_stats.groupBy("n_scored").agg(
        count("*").alias("cohorts"),
        avg(raw_mean).alias("mean"),
        when(F.min(raw_mean) < F.max(raw_mean), var_pop(raw_mean))
        .otherwise(0.0)
        .alias("variance"),
        F.sum("within").alias("within"),
    )
    # The final iteration runs only the E-step (below), without another parameter update.
    grand_mean, between_var, within_var = _fit_variance_components(
        stats_by_size.toArrow(), iterations - 1
    )
    reliability = coalesce(
        try_divide(n * between_var, n * between_var + within_var), lit(0.0)
    )
    shrunken_mean = grand_mean + reliability * (raw_mean - grand_mean)
    return cohort_stats.select(
        *by,
        n,
        raw_mean,
        reliability.alias("reliability"),
        shrunken_mean.alias("shrunken_mean"),
    )


def _fit_variance_components(
    stats_by_size: pa.Table, iterations: int
) -> tuple[float, float, float]:
    """Estimate the grand mean and the between-cohort and within-cohort variances."""
    n, n_cohorts, mean, variance, within_ss = (
        stats_by_size[name].to_numpy().astype(float)
        for name in ("n_scored", "cohorts", "mean", "variance", "within")
    )
    if not (within_ss.any() or variance.any() or (mean != mean[:1]).any()):
        return (float(mean[0]) if len(mean) else 0.0), 0.0, 0.0

    n_students = n * n_cohorts
    pooled_var = within_ss.sum() / n_students.sum()
    grand_mean = np.average(mean, weights=n_students)
    between_var = within_var = (
        pooled_var + np.average(variance + (mean - grand_mean) ** 2, weights=n_students)
    ) / 2
    for _ in range(iterations):
        reliability = n * between_var / (n * between_var + within_var)
        shrunken_mean = grand_mean + reliability * (mean - grand_mean)
        posterior_var = between_var * (1 - reliability)
        grand_mean = np.average(shrunken_mean, weights=n_cohorts)
        between_var = np.average(
            (shrunken_mean - grand_mean) ** 2
            + reliability**2 * variance
            + posterior_var,
            weights=n_cohorts,
        )
        squared_residual = (mean - shrunken_mean) ** 2 + (
            1 - reliability
        ) ** 2 * variance
        within_var = pooled_var + np.average(
            squared_residual + posterior_var, weights=n_students
        )
    return float(grand_mean), float(between_var), float(within_var)
