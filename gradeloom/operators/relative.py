"""Scores relative to their cohort.

Cohort statistics are aggregated and joined back, because a window would process an entire cohort in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, sqrt, try_divide

from gradeloom.functions.arithmetic import sample_variance
from gradeloom.operators.aggregate import alias_columns
from gradeloom.operators.joins import join_lookup, join_aggregate
from gradeloom.operators.skew import find_hot_keys


def with_cohort_aggregates(
    df: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add aggregates over each row's cohort, or over all rows if ``by`` is empty."""
    return join_aggregate(df, df.groupBy(*by).agg(*alias_columns(aggregates)), by)


def filter_above_mean(df: DataFrame, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Keep rows scoring strictly above their cohort's mean, which is added as ``cohort_mean``."""
    scored = df.filter(col(score).isNotNull())
    return with_cohort_aggregates(scored, by, cohort_mean=avg(score)).filter(
        col(score) > col("cohort_mean")
    )


def standardize(df: DataFrame, by: Sequence[str], score: str) -> DataFrame:
    """Return the scored rows with their ``z_score``, which is null if the cohort has no variance."""
    scored = df.filter(col(score).isNotNull())
    with_stats = with_cohort_aggregates(
        scored, by, _mean=avg(score), _deviation=sqrt(sample_variance(col(score)))
    )
    return with_stats.select(
        *df.columns,
        try_divide(col(score) - col("_mean"), col("_deviation")).alias("z_score"),
    )


def fill_missing(df: DataFrame, by: Sequence[str], score: str) -> DataFrame:
    """Impute null scores with the cohort mean, adding ``filled_score`` and a ``was_filled`` flag."""
    unscored = df.filter(col(score).isNull())
    cohort_means = df.groupBy(*by).agg(avg(score).cast("double").alias("filled_score"))
    # Only the few rows with a null score need the join.
    imputed = join_lookup(
        unscored, cohort_means, by, hot=find_hot_keys(unscored, by) if by else None
    )
    scored = df.filter(col(score).isNotNull()).withColumn(
        "filled_score", col(score).cast("double")
    )
    return scored.unionByName(imputed).withColumn(
        "was_filled", col(score).isNull() & col("filled_score").isNotNull()
    )
