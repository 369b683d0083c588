"""Deterministic sampling and resampling.

Randomness comes from hashing the data with a seed rather than from a per-partition random generator,
so results do not depend on row order, partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    lit,
    pandas_udf,
    percentile,
    posexplode,
    try_divide,
    when,
    xxhash64,
)

from gradeloom.functions.arithmetic import truncating_div, to_wide_decimal
from gradeloom.functions.scores import subject_of
from gradeloom.operators.aggregate import fill_missing_combinations
from gradeloom.operators.ordering import Ordering, group_size, row_number
from gradeloom.operators.transform import unpivot_scores


def stratified_sample(
    df: DataFrame, by: Sequence[str], key: str, fraction: float, seed: int = 0
) -> DataFrame:
    """Sample exactly ``fraction`` of every cohort, rounded up, without replacement.

    ``weight`` is the number of input rows that each sampled row represents.
    """
    if not 0 < fraction <= 1:
        raise ValueError("The fraction must be above 0 and at most 1")
    ratio = Fraction(str(fraction))
    cohort_size = col("_size")
    sample_size = truncating_div(
        to_wide_decimal(cohort_size) * ratio.numerator + (ratio.denominator - 1),
        ratio.denominator,
    )
    hashed = df.withColumn("_ticket", xxhash64(lit(seed), key))
    return (
        Ordering(hashed, by, ["_ticket", key])
        .scan(hashed, _position=row_number(), _size=group_size())
        .filter(col("_position") <= sample_size)
        .select(*df.columns, (cohort_size / sample_size).alias("weight"))
    )


def bootstrap_mean_difference(
    df: DataFrame,
    factor: str,
    label_a: str,
    label_b: str,
    scores: Sequence[str],
    resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute the difference in means (``gap``) of two labels per subject, with a bootstrap confidence interval.

    Uses the Poisson bootstrap (Hanley and MacGibbon, 2006), in which each student has a Poisson(1)
    weight in each resample. The n students who share a label and a score have a combined Poisson(n)
    weight, so the table is read once and resampled from its counts.
    """
    group_cols = ["subject", factor, "score"]
    counts = (
        unpivot_scores(df.filter(col(factor).isin(label_a, label_b)), [factor], scores)
        .filter(col("score").isNotNull())
        .groupBy(*group_cols)
        .count()
    )
    draws = _poisson_draws(col("count"), xxhash64(lit(seed), *group_cols), resamples)
    # Resample 0 holds the observed counts.
    resampled = counts.select(
        *group_cols,
        posexplode(array_prepend(draws, col("count"))).alias("resample", "n"),
    )

    def weighted_mean(label: str) -> Column:
        weight = when(col(factor) == label, col("n"))
        return try_divide(F.sum(weight * col("score")), F.sum(weight))

    mean_diff = col("gap")
    tail_prob = (1 - confidence) / 2
    bounds = percentile(
        when(col("resample") > 0, mean_diff), [tail_prob, 1 - tail_prob]
    )
    intervals = (
        resampled.groupBy("subject", "resample")
        .agg((weighted_mean(label_a) - weighted_mean(label_b)).alias("gap"))
        .groupBy("subject")
        .agg(
            F.max(when(col("resample") == 0, mean_diff)).alias("gap"),
            bounds[0].alias("ci_low"),
            bounds[1].alias("ci_high"),
        )
    )
    return fill_missing_combinations(
        intervals, {"subject": [subject_of(score) for score in scores]}, []
    )


def _poisson_draws(mean: Column, seed: Column, size: int) -> Column:
    """Return an array of ``size`` Poisson variates. Uses a pandas UDF because Spark has no built-in for this."""

    @pandas_udf("array<bigint>")
    def draw(means: pd.Series, seeds: pd.Series) -> pd.Series:
        generators = map(np.random.default_rng, seeds.to_numpy().view(np.uint64))
        return pd.Series(
            [
                generator.poisson(rate, size)
                for generator, rate in zip(generators, means)
            ]
        )

    return draw(mean, seed)
