"""Survival analysis of the time from a fail to a pass, accounting for right-censored students."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    isnotnull,
    product,
    when,
)

from gradeloom.functions.scores import PASS_MARK
from gradeloom.functions.times import utc_date
from gradeloom.operators.joins import join_lookup
from gradeloom.operators.practice import STUDENT_SUBJECT, filter_scored_sittings
from gradeloom.operators.relative import with_cohort_aggregates
from gradeloom.operators.skew import apply_per_group


def compute_time_to_pass(sittings: DataFrame, mark: int = PASS_MARK) -> DataFrame:
    """Compute ``n_days`` (UTC) from the first fail to the next pass, per student and subject with a fail.

    If ``passed`` is false, the duration is right-censored at the last scored sitting in the whole feed.
    """
    scored = filter_scored_sittings(sittings).select(
        *STUDENT_SUBJECT, "taken_at", (col("score") >= mark).alias("is_pass")
    )
    taken_at = col("taken_at")
    is_pass = col("is_pass")
    first_fail = F.min(when(~is_pass, taken_at))
    window = Window.partitionBy(*STUDENT_SUBJECT)

    def find_next_pass(df: DataFrame) -> DataFrame:
        passed_at = F.min(
            when(is_pass & (taken_at > col("failed_at")), taken_at)
        ).alias("passed_at")
        return (
            df.dropna(subset="failed_at")
            .groupBy(*STUDENT_SUBJECT, "failed_at")
            .agg(passed_at)
        )

    intervals = apply_per_group(
        scored,
        STUDENT_SUBJECT,
        ordinary=lambda df: find_next_pass(
            df.withColumn("failed_at", first_fail.over(window))
        ),
        hot=lambda df: find_next_pass(
            with_cohort_aggregates(df, STUDENT_SUBJECT, failed_at=first_fail)
        ),
    )
    n_days = datediff(
        utc_date(coalesce("passed_at", "feed_end")), utc_date("failed_at")
    )
    with_feed_end = join_lookup(
        intervals, scored.agg(F.max(taken_at).alias("feed_end")), []
    )
    return with_feed_end.select(
        *STUDENT_SUBJECT, n_days.alias("n_days"), isnotnull("passed_at").alias("passed")
    )


def compute_kaplan_meier_curve(
    durations: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the cumulative pass rate per cohort and duration.

    Each cohort has one row per duration in days, so the date range bounds the window partition size.
    """
    cohort_window = Window.partitionBy(*group_cols)
    n_at_risk = F.sum(col("n_passed") + col("n_open")).over(
        cohort_window.orderBy(desc("n_days"))
    )
    survival_prob = product(1 - col("n_passed") / col("n_waiting")).over(
        cohort_window.orderBy("n_days")
    )
    return (
        durations.groupBy(*group_cols, "n_days")
        .agg(
            count_if("passed").alias("n_passed"),
            count_if(~col("passed")).alias("n_open"),
        )
        .select(
            *group_cols, "n_days", n_at_risk.alias("n_waiting"), "n_passed", "n_open"
        )
        .withColumn("passed_share", 1 - survival_prob)
    )
