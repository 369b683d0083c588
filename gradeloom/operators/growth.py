"""Practice exam metrics: student growth percentiles, early-warning thresholds and test-retest reliability."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    isnotnull,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from gradeloom.functions.arithmetic import sample_variance
from gradeloom.functions.scores import PASS_MARK, subject_of
from gradeloom.operators.aggregate import alias_columns
from gradeloom.operators.distribution import score_counts
from gradeloom.operators.joins import join_aggregate
from gradeloom.operators.practice import (
    STUDENT_SUBJECT,
    is_known_before,
    filter_scored_sittings,
    aggregate_per_student,
    summarize_sittings,
)
from gradeloom.operators.transform import unpivot_scores
from gradeloom.sources.local import create_local_df
from gradeloom.sources.scratch import materialize

_PEER_GROUP_KEYS = ["subject", "practice_level"]


def join_practice_and_final(
    students: DataFrame, sittings: DataFrame, scores: Sequence[str]
) -> DataFrame:
    """Return one row per student and subject with both a final ``score`` and a ``practice_level``.

    The level is the mean of the student's practice scores in the subject, rounded down.
    """

    def compute_level(name: str) -> Column:
        return floor(avg(when(col("subject") == subject_of(name), col("score")))).alias(
            name
        )

    def build_result(name: str) -> Column:
        fields = {
            "subject": lit(subject_of(name)),
            "practice_level": col("levels")[name],
            "score": col(name),
        }
        return struct(*alias_columns(fields))

    practice_levels = aggregate_per_student(
        filter_scored_sittings(sittings),
        ["subject", "score"],
        struct(*map(compute_level, scores)).alias("levels"),
    )
    return (
        students.join(practice_levels, "student_id")
        .select("student_id", "school_id", inline(array(*map(build_result, scores))))
        .dropna(subset=["practice_level", "score"])
    )


def growth_percentiles(results: DataFrame) -> DataFrame:
    """Rank each row of :func:`join_practice_and_final` among the ``n_peers`` with the same subject and practice level.

    ``growth_percentile`` is the percentage of peers with a lower final score, counting ties as half. A
    student with low practice scores who outperforms their peers therefore ranks high (Betebenner, 2009).
    """
    results = materialize(results)
    percentile = 100 * (col("n_at_or_below") - col("n_students") / 2) / col("n_scored")
    percentile_ranks = score_counts(results, _PEER_GROUP_KEYS, "score").select(
        *_PEER_GROUP_KEYS,
        "score",
        col("n_scored").alias("n_peers"),
        percentile.alias("growth_percentile"),
    )
    return join_aggregate(results, percentile_ranks, [*_PEER_GROUP_KEYS, "score"])


def warning_thresholds(results: DataFrame, mark: int = PASS_MARK) -> DataFrame:
    """Evaluate each practice level from :func:`join_practice_and_final` as an early-warning threshold.

    ``n_warned`` counts students at or below the level, and ``n_caught`` counts those among them who fail the final.
    ``precision`` is ``n_caught / n_warned``, and ``recall`` is ``n_caught`` divided by all failing students.
    """
    window = Window.partitionBy("subject")
    n_warned, n_caught = (
        F.sum(name).over(window.orderBy("practice_level")) for name in ("n", "n_failed")
    )
    return (
        results.groupBy(*_PEER_GROUP_KEYS)
        .agg(count("*").alias("n"), count_if(col("score") < mark).alias("n_failed"))
        .select(
            *_PEER_GROUP_KEYS,
            n_warned.alias("n_warned"),
            n_caught.alias("n_caught"),
            (n_caught / n_warned).alias("precision"),
            try_divide(n_caught, F.sum("n_failed").over(window)).alias("recall"),
        )
    )


def backtest_warnings(
    students: DataFrame,
    sittings: DataFrame,
    scores: Sequence[str],
    cutoffs: Sequence[date],
    mark: int = PASS_MARK,
) -> DataFrame:
    """Backtest how well practice results predict final exam failures, per cutoff date (``as_of``) and subject.

    A student is warned if the results known by the cutoff average below ``mark``. The feed is read once
    for all cutoffs.
    """
    dates = sorted(set(cutoffs))
    if not dates:
        raise ValueError("At least one cut-off date is needed")
    margin = col("score").cast("long") - mark
    warnings = array(
        *(F.sum(when(is_known_before(lit(as_of)), margin)) < 0 for as_of in dates)
    ).alias("warnings")
    student_warnings = summarize_sittings(
        filter_scored_sittings(sittings),
        STUDENT_SUBJECT,
        ["score", "taken_at", "reported_at"],
        lambda df: df.groupBy(*STUDENT_SUBJECT).agg(warnings),
    )
    is_warned = col("warned").eqNullSafe(True)
    has_failed = col("score") < mark
    count_conditions = {
        "n_known": isnotnull("warned"),
        "n_warned": is_warned,
        "n_first_warned": array_position("warnings", True) == col("turn") + 1,
        "n_caught": is_warned & has_failed,
        "n_missed": ~is_warned & has_failed,
    }
    null_warnings = array_repeat(lit(None).cast("boolean"), len(dates))
    counts = (
        unpivot_scores(students, ["student_id"], scores)
        .dropna(subset="score")
        .join(student_warnings, list(STUDENT_SUBJECT), "left")
        .select(
            "*", posexplode(coalesce("warnings", null_warnings)).alias("turn", "warned")
        )
        .groupBy("turn", "subject")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    grid_rows = [
        (index, as_of, subject_of(name))
        for index, as_of in enumerate(dates)
        for name in scores
    ]
    grid = create_local_df(
        students.sparkSession, grid_rows, "turn int, as_of date, subject string"
    )
    return grid.join(counts, ["turn", "subject"], "left").select(
        "as_of",
        "subject",
        *(zeroifnull(name).alias(name) for name in count_conditions),
        try_divide("n_caught", "n_warned").alias("warning_precision"),
        try_divide("n_caught", col("n_caught") + col("n_missed")).alias(
            "warning_recall"
        ),
    )


def retest_reliability(sittings: DataFrame) -> DataFrame:
    """Estimate test-retest reliability per subject, using students with at least two practice scores.

    ``measurement_error`` is the pooled within-student standard deviation.
    ``reliability`` is the one-way intraclass correlation (Shrout and Fleiss, 1979) for groups of
    unequal size: the proportion of total variance due to true differences between students.
    """
    n = col("n")
    mean = col("mean")
    score = col("score")
    aggs = alias_columns(
        {"n": count("*"), "mean": avg(score), "variance": sample_variance(score)}
    )
    student_stats = summarize_sittings(
        filter_scored_sittings(sittings),
        STUDENT_SUBJECT,
        ["score"],
        lambda df: df.groupBy(*STUDENT_SUBJECT).agg(*aggs),
    )
    n_students, n_sittings = count("*"), F.sum(n)
    ms_within = F.sum((n - 1) * col("variance")) / (n_sittings - n_students)
    ms_between = try_divide(
        F.sum(n * mean * mean) - F.pow(F.sum(n * mean), 2) / n_sittings, n_students - 1
    )
    effective_n = try_divide(
        n_sittings - F.sum(F.pow(n, 2)) / n_sittings, n_students - 1
    )
    return (
        student_stats.filter(n >= 2)
        .groupBy("subject")
        .agg(
            n_students.alias("n_students"),
            n_sittings.alias("n_sittings"),
            sqrt(ms_within).alias("measurement_error"),
            try_divide(
                ms_between - ms_within, ms_between + (effective_n - 1) * ms_within
            ).alias("reliability"),
        )
    )
