"""Detect patterns in a student's practice exams: sessions, retakes and fail streaks.

These operators expect deduplicated sittings and are shared by batch queries and streaming jobs.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    get,
    lag,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
    try_divide,
    unix_micros,
    when,
)

from gradeloom.functions.arithmetic import truncating_div
from gradeloom.functions.scores import PASS_MARK
from gradeloom.functions.times import to_micros, micros_between, period_index
from gradeloom.operators.joins import join_many_to_many
from gradeloom.operators.ordering import (
    Ordering,
    preceding_rows,
    group_count,
    row_number,
    running_count,
)
from gradeloom.operators.practice import SITTING_ORDER, STUDENT_SUBJECT
from gradeloom.operators.skew import apply_per_group
from gradeloom.sources.scratch import materialize

SESSION_GAP = timedelta(minutes=60)
RETAKE_WINDOW = timedelta(days=30)

_PASSES_PER_BLOCK = 256


def _merge_spans(spans: DataFrame, group_col: str) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_sittings", "n_scored", "points"))
    bounds = F.min("first_taken_at").alias("first_taken_at"), F.max(
        "last_taken_at"
    ).alias("last_taken_at")
    return spans.groupBy("student_id", group_col).agg(*bounds, *sums).drop(group_col)


def sessionize(
    sittings: DataFrame, known: DataFrame | None = None, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Group each student's sittings into sessions separated by more than ``gap`` of inactivity.

    ``known`` holds sessions from an earlier call, which new sittings may extend or merge. Sittings in
    the same tumbling window of length ``gap`` always share a session. Pre-aggregating those windows
    for hot keys bounds a student's row count by the time range, however many sittings they have.
    """

    def sessionize_hot_keys(df: DataFrame) -> DataFrame:
        return _build_sessions(
            _merge_spans(
                df.withColumn("period", period_index("first_taken_at", gap)), "period"
            ),
            gap,
        )

    spans = sittings.filter(col("student_id").isNotNull()).select(
        "student_id",
        col("taken_at").alias("first_taken_at"),
        col("taken_at").alias("last_taken_at"),
        lit(1).alias("n_sittings"),
        col("score").isNotNull().cast("int").alias("n_scored"),
        col("score").alias("points"),
    )
    if known is not None:
        spans = spans.unionByName(known.select(*spans.columns))
    return apply_per_group(
        spans,
        ["student_id"],
        ordinary=partial(_build_sessions, gap=gap),
        hot=sessionize_hot_keys,
    )


def _build_sessions(spans: DataFrame, gap: timedelta) -> DataFrame:
    window = Window.partitionBy("student_id").orderBy("first_taken_at")
    idle_micros = micros_between(
        F.max("last_taken_at").over(preceding_rows(window)), "first_taken_at"
    )
    numbered = spans.withColumn("after_break", idle_micros > to_micros(gap)).withColumn(
        "session_no", count_if("after_break").over(window)
    )
    return _merge_spans(numbered, "session_no").withColumn(
        "mean_score", try_divide("points", "n_scored")
    )


def retake_pairs(
    attempts: DataFrame,
    retakes: DataFrame,
    mark: int = PASS_MARK,
    retake_window: timedelta = RETAKE_WINDOW,
) -> DataFrame:
    """Join each fail in ``attempts`` to each later pass in ``retakes`` within the window, by student and subject.

    Passes are numbered chronologically. The running pass counts at a fail and at the end of its
    ``retake_window`` give the range of pass numbers it matches. The fail is joined only to the blocks of
    passes in that range, so the cost scales with the output size. If both sides are the same DataFrame,
    its fails and passes are read in the same scan.
    """

    def build_events(sittings: DataFrame, condition: Column) -> DataFrame:
        event_types = when(is_passing_score, lit([pass_event])).otherwise(
            lit([open_event, close_event])
        )
        events = sittings.filter(col("student_id").isNotNull() & condition).withColumn(
            "kind", explode(event_types)
        )
        event_time = unix_micros("taken_at") + when(
            col("kind") == close_event, to_micros(retake_window)
        ).otherwise(0)
        return events.select(
            *STUDENT_SUBJECT, event_time.alias("instant"), "kind", "sitting_id", "score"
        )

    # Passes sort first on timestamp ties, so a retake window excludes its start and includes its end.
    pass_event, open_event, close_event = 0, 1, 2
    is_passing_score = col("score") >= mark
    if attempts is retakes:
        timeline = build_events(attempts, col("score").isNotNull())
    else:
        timeline = build_events(retakes, is_passing_score).union(
            build_events(attempts, ~is_passing_score)
        )
    is_pass = col("kind") == pass_event
    n_edges = col("n_edges")
    total_edges = col("all_edges")
    ordering = Ordering(timeline, STUDENT_SUBJECT, ["instant", "kind", "sitting_id"])
    counts = {
        "place": row_number(),
        "n_edges": running_count(~is_pass),
        "all_edges": group_count(~is_pass),
    }
    n_passes = col("place") - n_edges
    # An edge is a window open or close event. A pass after the last edge or before the first matches no fail,
    # so its range gets a null bound and is filtered out before materializing.
    range_start = F.min(when(n_edges < total_edges, n_passes + (~is_pass).cast("long")))
    range_end = F.max(when(n_edges > 0, n_passes))
    ranges = materialize(
        ordering.scan(timeline, **counts)
        .filter(total_edges > 0)
        .groupBy(*STUDENT_SUBJECT, "sitting_id", "score", is_pass.alias("is_pass"))
        .agg(range_start.alias("first"), range_end.alias("last"))
        .filter(col("first") <= col("last"))
    )
    blocks = sequence(
        *(truncating_div(col(bound), _PASSES_PER_BLOCK) for bound in ("first", "last"))
    )
    sitting = struct(
        "sitting_id", col("score").cast("long").alias("score"), "first", "last"
    )
    passes, fails = (
        ranges.filter(condition).select(
            *STUDENT_SUBJECT, explode(blocks).alias("block"), sitting.alias(name)
        )
        for name, condition in (("retake", col("is_pass")), ("failed", ~col("is_pass")))
    )
    return (
        join_many_to_many(passes, fails, [*STUDENT_SUBJECT, "block"])
        .filter(col("retake.first").between(col("failed.first"), col("failed.last")))
        .select(
            col("failed.sitting_id").alias("failed_sitting_id"),
            col("retake.sitting_id").alias("retake_sitting_id"),
            *STUDENT_SUBJECT,
            (col("retake.score") - col("failed.score")).alias("gain"),
        )
    )


def find_fail_streaks(
    sittings: DataFrame, mark: int = PASS_MARK, min_length: int = 3
) -> DataFrame:
    """Return one row per streak of at least ``min_length`` consecutive fails by a student in a subject.

    ``raised_at`` is when the streak reached that length, and ``cleared_at`` is when a pass ended it.
    Every sitting must have a non-null student and score.
    """
    find_streaks = partial(_find_fail_streaks, mark=mark, min_length=min_length)
    return apply_per_group(
        sittings,
        STUDENT_SUBJECT,
        ordinary=partial(find_streaks, split=False),
        hot=partial(find_streaks, split=True),
    )


def _find_fail_streaks(
    sittings: DataFrame, mark: int, min_length: int, split: bool
) -> DataFrame:
    is_fail = col("score") < mark
    streak_id = col("run_no")
    taken_at = col("taken_at")
    ordering = Ordering(sittings, STUDENT_SUBJECT, SITTING_ORDER, split)
    with_counts = ordering.scan(
        sittings, keep_slice=True, position=row_number(), passes=running_count(~is_fail)
    )
    # A streak's ID is the number of preceding passes, so the pass that ends it is its last row.
    streaks = with_counts.withColumn("run_no", col("passes") - (~is_fail).cast("long"))
    if ordering.is_split:
        # A streak can start in one slice and reach min_length in another, so collect its first timestamps from each.
        is_candidate = (
            ~lag(streak_id, min_length).over(ordering.window).eqNullSafe(streak_id)
        )
        raised_at = get(sort_array(collect_list("candidate")), min_length - 1)
    else:
        is_candidate = lag(streak_id, min_length - 1).over(ordering.window) == streak_id
        raised_at = F.min("candidate")
    return (
        streaks.withColumn("candidate", when(is_candidate, taken_at))
        .groupBy(*STUDENT_SUBJECT, "run_no")
        .agg(
            min_by("sitting_id", "position").alias("first_sitting_id"),
            raised_at.alias("raised_at"),
            count_if(is_fail).alias("run_length"),
            F.max(when(~is_fail, taken_at)).alias("cleared_at"),
        )
        .filter(col("run_length") >= min_length)
        .select(
            "first_sitting_id",
            *STUDENT_SUBJECT,
            "raised_at",
            "run_length",
            "cleared_at",
        )
    )
