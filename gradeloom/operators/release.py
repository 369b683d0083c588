"""K-anonymization of records, to prevent re-identification through quasi-identifiers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, row_number, when

from gradeloom.operators.joins import join_aggregate
from gradeloom.operators.skew import apply_per_group
from gradeloom.sources.scratch import Workspace


def anonymize(
    df: DataFrame, key: str, traits: Sequence[str], min_count: int = 5
) -> tuple[DataFrame, int]:
    """Return the k-anonymized rows and the number of rows withheld.

    The unique ``key`` is dropped, and the first ``n_hidden`` quasi-identifiers in ``traits`` are set to null.
    Groups of at least ``min_count`` rows that match on all traits are released. The remaining rows are regrouped
    with the first trait suppressed, then the first two, and so on. Rows that fail every attempt are withheld.

    Each group of the first attempt is a subset of a group of the second, so both share one shuffle of the
    full rows. Only keys that also fail a later attempt have to be joined back.
    """
    count_failures = partial(_count_failed_attempts, traits=traits, min_count=min_count)
    n_failed = col("_failed")
    with Workspace() as workspace:
        # Materialize the input so the extra scan for hot keys does not recompute an upstream join.
        attempted = apply_per_group(
            workspace.table(df),
            traits[1:],
            ordinary=count_failures,
            hot=partial(count_failures, hot=True),
        )
        attempted = workspace.keep(workspace.table(attempted))
        pending, failures = attempted.filter(n_failed == 2), [
            attempted.select(key, n_failed)
        ]
        for n_hidden in range(2, len(traits) + 1):
            pending = workspace.table(
                _filter_small_groups(pending, key, traits[n_hidden:], min_count)
            )
            failures.append(pending.select(key, lit(1)))
        n_withheld = pending.count()
        aggregates = F.sum(n_failed).alias("n_hidden"), count("*").alias("_entries")
        failure_totals = reduce(DataFrame.union, failures).groupBy(key).agg(*aggregates)
        # Keys with a single entry already have their total in _failed.
        failure_totals = workspace.keep(
            workspace.table(failure_totals.filter(col("_entries") > 1).drop("_entries"))
        )
    n_hidden = (
        when(col(key).isNull(), 0).otherwise(coalesce("n_hidden", n_failed)).cast("int")
    )
    masked_traits = {
        name: when(n_hidden <= index, col(name)) for index, name in enumerate(traits)
    }
    released = join_aggregate(attempted, failure_totals, [key]).filter(
        n_hidden <= len(traits)
    )
    return (
        released.withColumns({**masked_traits, "n_hidden": n_hidden}).drop(
            key, "_failed"
        ),
        n_withheld,
    )


def _count_failed_attempts(
    rows: DataFrame, traits: Sequence[str], min_count: int, hot: bool = False
) -> DataFrame:
    """Add ``_failed``, counting how many of the first two attempts each row fails.

    With ``hot``, group sizes are aggregated and joined back to avoid shuffling a whole group to one task.
    """
    rows = rows.withColumn("_failed", lit(0))
    n_failed = col("_failed")
    # Move the first trait to the end so that both windows share one sort.
    for n_hidden, by in enumerate(([*traits[1:], *traits[:1]], traits[1:])):
        is_pending = n_failed == n_hidden
        if hot:
            with_size = join_aggregate(
                rows, rows.groupBy(*by).agg(count_if(is_pending).alias("_size")), by
            )
        else:
            with_size = rows.withColumn(
                "_size", count_if(is_pending).over(Window.partitionBy(*by))
            )
        rows = with_size.withColumn(
            "_failed", n_failed + (is_pending & (col("_size") < min_count)).cast("int")
        ).drop("_size")
    return rows


def _filter_small_groups(
    rows: DataFrame, key: str, by: Sequence[str], min_count: int
) -> DataFrame:
    """Keep groups with fewer than ``min_count`` rows. Each task shuffles at most that many per group, avoiding skew."""
    group_window = Window.partitionBy(*by)
    capped = rows.withColumn(
        "_place", row_number().over(group_window.orderBy(key))
    ).filter(col("_place") <= min_count)
    return (
        capped.withColumn("_size", count("*").over(group_window))
        .filter(col("_size") < min_count)
        .select(key, *by)
    )
