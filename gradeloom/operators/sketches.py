"""Approximate aggregates using mergeable sketches, whose size is fixed regardless of row count."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from gradeloom.operators.aggregate import summarize
from gradeloom.operators.distribution import QUARTILES

# 2**14 entries give a standard error of about 0.8%.
_LOG_SKETCH_SIZE = 14


def profile_columns_approx(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column, with exact row and null counts and a HyperLogLog ``distinct_estimate``.

    The table is scanned once, and each task emits one sketch per column.
    """

    def profile_column(name: str) -> Column:
        # Hash first to support all data types and to count empty strings, which the sketch would skip.
        sketch = hll_sketch_agg(
            when(col(name).isNotNull(), xxhash64(name)), _LOG_SKETCH_SIZE
        )
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(col(name).isNull()).alias("n_null"),
            hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )

    return df.agg(array(*map(profile_column, columns)).alias("_columns")).select(
        inline("_columns")
    )


def approx_quantiles(
    df: DataFrame,
    by: Sequence[str],
    score: str | Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
    rank_error: float = 0.01,
) -> DataFrame:
    """Return the exact ``n_scored`` and one column per entry of ``quantiles`` for each cohort with a score.

    Each estimate is an observed value whose rank is off by at most ``rank_error`` times the cohort size.
    """
    # Merging partial sketches can exceed their nominal error, so use four times the accuracy.
    accuracy = math.ceil(4 / rank_error)
    summary = summarize(
        df,
        by,
        score,
        lambda value: {
            "n_scored": count(value),
            "_estimates": percentile_approx(value, list(quantiles.values()), accuracy),
        },
    )
    estimates = {name: col("_estimates")[index] for index, name in enumerate(quantiles)}
    return summary.filter(col("n_scored") > 0).withColumns(estimates).drop("_estimates")


def approx_running_distinct(
    df: DataFrame, by: Sequence[str], period: str, key: str
) -> DataFrame:
    """Estimate each cohort's distinct non-null keys per period (``in_period``) and cumulatively (``so_far``).

    Theta sketches keep the smallest hashes seen, so duplicates and row order do not affect an
    estimate, and small counts are exact. The cumulative count merges the per-period sketches.
    """
    sketches = (
        df.filter(col(key).isNotNull())
        .groupBy(*by, period)
        .agg(theta_sketch_agg(key, _LOG_SKETCH_SIZE).alias("_sketch"))
    )
    cumulative_sketch = theta_union_agg("_sketch", _LOG_SKETCH_SIZE).over(
        Window.partitionBy(*by).orderBy(period)
    )
    return sketches.select(
        *by,
        period,
        theta_sketch_estimate("_sketch").alias("in_period"),
        theta_sketch_estimate(cumulative_sketch).alias("so_far"),
    )
