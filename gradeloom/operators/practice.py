"""Reports over the practice exam feed, which may contain duplicate deliveries of a sitting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from operator import methodcaller

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_min,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    map_from_entries,
    max_by,
    min_by,
    months_between,
    regr_slope,
    sequence,
    struct,
    try_element_at,
    when,
    year,
    zeroifnull,
)

from gradeloom.functions.arithmetic import has_multiple_values
from gradeloom.functions.scores import PASS_MARK, subject_of
from gradeloom.functions.times import (
    DAY,
    to_micros,
    micros_between,
    period_index,
    utc_midnight,
    utc_month_start,
)
from gradeloom.operators.aggregate import alias_columns
from gradeloom.operators.enrolments import enrolment_periods
from gradeloom.operators.joins import join_lookup, filter_by_roster
from gradeloom.operators.ordering import Ordering, lag, row_number, running_min
from gradeloom.operators.skew import Transform, find_hot_keys, apply_per_group

STUDENT_SUBJECT = ("student_id", "subject")
SITTING_ORDER = ("taken_at", "sitting_id")
LATENESS_THRESHOLD = timedelta(hours=24)


def deduplicate_sittings(sittings: DataFrame, *columns: str) -> DataFrame:
    """Return one row per sitting, with ``sitting_id`` and the given columns.

    Duplicate deliveries are identical in every column, so only the selected columns are shuffled.
    """
    deliveries = sittings.select("sitting_id", *columns)
    return apply_per_group(
        deliveries,
        ["sitting_id"],
        ordinary=methodcaller("distinct"),
        hot=methodcaller("distinct"),
    )


def summarize_sittings(
    sittings: DataFrame, by: Sequence[str], columns: Sequence[str], summarize: Transform
) -> DataFrame:
    """Deduplicate the sittings and apply ``summarize``, which must operate within the groups of ``by``.

    ``summarize`` receives ``sitting_id``, ``by`` and ``columns``. Except for hot groups, deduplication
    and aggregation share one shuffle.
    """
    return apply_per_group(
        sittings.select("sitting_id", *by, *columns),
        by,
        ordinary=lambda df: summarize(
            _drop_duplicate_deliveries(
                df, Window.partitionBy(*by).orderBy("sitting_id")
            )
        ),
        hot=lambda df: summarize(deduplicate_sittings(df, *by, *columns)),
    )


def aggregate_per_student(
    sittings: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` over ``columns`` of the deduplicated sittings, returning one row per student."""
    student_sittings = sittings.filter(col("student_id").isNotNull())
    return summarize_sittings(
        student_sittings,
        ["student_id"],
        columns,
        lambda df: df.groupBy("student_id").agg(*aggregates),
    )


def _drop_duplicate_deliveries(sittings: DataFrame, window: WindowSpec) -> DataFrame:
    """Deduplicate by ``sitting_id``. Duplicates must be adjacent in the ordering of ``window``."""
    is_duplicate = F.lag("sitting_id").over(window).eqNullSafe(col("sitting_id"))
    return (
        sittings.withColumn("_is_repeat", is_duplicate)
        .filter(~col("_is_repeat"))
        .drop("_is_repeat")
    )


def is_late() -> Column:
    """Return whether a sitting's result was reported more than a day after it was taken."""
    return micros_between("taken_at", "reported_at") > to_micros(LATENESS_THRESHOLD)


def is_known_before(day: Column) -> Column:
    """Return whether a sitting was both taken and reported before the start of ``day`` in UTC."""
    return greatest("taken_at", "reported_at") < utc_midnight(day)


def filter_scored_sittings(sittings: DataFrame) -> DataFrame:
    """Keep sittings with a non-null ``student_id`` and ``score``."""
    return sittings.filter(col("student_id").isNotNull() & col("score").isNotNull())


def get_latest_scores(sittings: DataFrame, scores: Sequence[str]) -> DataFrame:
    """Return each student's latest score for each of ``scores``, in the exam table's wide format."""
    subject = col("subject")
    sort_key = struct(*SITTING_ORDER)
    subject_sittings = filter_scored_sittings(sittings).filter(
        subject.isin([subject_of(score) for score in scores])
    )
    latest_scores = [
        max_by("score", when(subject == subject_of(score), sort_key)).alias(score)
        for score in scores
    ]
    activity_aggs = count("*").alias("n_sittings"), F.max("taken_at").alias(
        "last_taken_at"
    )
    return aggregate_per_student(
        subject_sittings,
        ["subject", "score", "taken_at"],
        *latest_scores,
        *activity_aggs,
    )


def student_progress(sittings: DataFrame) -> DataFrame:
    """Compute the gain, largest drop and trend for each student and subject with at least two scores."""

    def process_ordinary_groups(df: DataFrame) -> DataFrame:
        ordering = Ordering(df, STUDENT_SUBJECT, SITTING_ORDER, split=False)
        return _compute_progress(
            _drop_duplicate_deliveries(df, ordering.window), ordering
        )

    def process_hot_groups(df: DataFrame) -> DataFrame:
        return _compute_progress(
            df.distinct(), Ordering(df, STUDENT_SUBJECT, SITTING_ORDER)
        )

    return apply_per_group(
        filter_scored_sittings(sittings).select(
            *STUDENT_SUBJECT, *SITTING_ORDER, "score"
        ),
        STUDENT_SUBJECT,
        process_ordinary_groups,
        process_hot_groups,
    )


def _compute_progress(sittings: DataFrame, ordering: Ordering) -> DataFrame:
    score = col("score")
    attempts = ordering.scan(
        sittings,
        attempt_no=row_number(),
        score_before=lag(score.cast("long")),
        began_at=running_min(col("taken_at")),
    )
    # Measure days from the student's first sitting to keep the slope precise for sittings seconds apart.
    elapsed_days = micros_between("began_at", "taken_at") / to_micros(DAY)
    first_score = min_by(score, "attempt_no")
    last_score = max_by(score, "attempt_no")
    return (
        attempts.groupBy(*STUDENT_SUBJECT)
        .agg(
            count("*").alias("n_sittings"),
            first_score.alias("first_score"),
            last_score.alias("last_score"),
            (last_score.cast("long") - first_score).alias("gain"),
            greatest(F.max(col("score_before") - score), lit(0)).alias("largest_drop"),
            when(
                has_multiple_values(col("taken_at")), regr_slope(score, elapsed_days)
            ).alias("points_per_day"),
        )
        .filter(col("n_sittings") >= 2)
    )


def compute_monthly_trend(sittings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the mean score, month-over-month change and three-month rolling mean per cohort and UTC month."""
    scored = sittings.filter(col("score").isNotNull()).withColumn(
        "month_start", utc_month_start("taken_at")
    )
    return summarize_sittings(
        scored, by, ["month_start", "score"], lambda df: _compute_trend(df, by)
    )


def _compute_trend(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    monthly_totals = scored.groupBy(*by, "month_start").agg(
        count("*").alias("n_scored"), F.sum("score").alias("points")
    )
    month_window = Window.partitionBy(*by).orderBy("month_no")
    mean = col("points") / col("n_scored")
    previous_mean, rolling_mean = (
        F.sum("points").over(frame) / F.sum("n_scored").over(frame)
        for frame in (
            month_window.rangeBetween(-1, -1),
            month_window.rangeBetween(-2, 0),
        )
    )
    return monthly_totals.withColumn(
        "month_no", year("month_start") * 12 + F.month("month_start")
    ).select(
        *by,
        "month_start",
        "n_scored",
        mean.alias("mean_score"),
        (mean - previous_mean).alias("mean_change"),
        rolling_mean.alias("three_month_mean"),
    )


def summarize_enrolment_phases(sittings: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Summarize enrolled students' scores per subject ``before``, ``during`` and ``after`` enrolment.

    ``enrolments`` are roster rows, which may be overlapping, duplicated or open-ended. Periods and
    sittings are aggregated per day and unioned into one timeline per student, with a running maximum
    of the period end dates. This bounds a timeline's size by the date range and avoids a range join
    between sittings and periods.
    """
    periods = enrolment_periods(enrolments, ["student_id"])
    scored = filter_scored_sittings(sittings).withColumn(
        "day", period_index("taken_at", DAY)
    )
    enrolled = filter_by_roster(
        scored, periods, ["student_id"], hot=find_hot_keys(sittings, ["student_id"])
    )
    daily_totals = (
        deduplicate_sittings(enrolled, *STUDENT_SUBJECT, "day", "score")
        .groupBy(*STUDENT_SUBJECT, "day")
        .agg(count("*").alias("n"), F.sum("score").alias("points"))
    )
    enrolled_until = F.max("last_day").over(
        Window.partitionBy("student_id").orderBy("day")
    )
    phase = (
        when(enrolled_until.isNull(), "before")
        .when(col("day") <= enrolled_until, "during")
        .otherwise("after")
    )
    return (
        daily_totals.unionByName(periods, allowMissingColumns=True)
        .withColumn("phase", phase)
        .filter(col("n").isNotNull())
        .groupBy("subject", "phase")
        .agg(
            F.sum("n").alias("n_sittings"),
            count_distinct("student_id").alias("n_students"),
            (F.sum("points") / F.sum("n")).alias("mean_score"),
        )
    )


def results_by_practice(
    students: DataFrame,
    sittings: DataFrame,
    scores: Sequence[str],
    bands: Sequence[int],
) -> DataFrame:
    """Summarize final results per subject, bucketing students by their number of practice sittings.

    A student's bucket, ``min_sittings``, is the highest threshold in ``bands`` that their sitting
    count reaches, or 0 if it reaches none.
    """
    subject_counts = struct(
        *(count_if(col("subject") == subject_of(name)).alias(name) for name in scores)
    )
    practice_counts = aggregate_per_student(
        sittings, ["subject"], subject_counts.alias("n")
    )

    def build_result_struct(name: str) -> Column:
        band = greatest(
            lit(0), *(when(col("n")[name] >= bound, bound) for bound in bands)
        )
        return struct(
            *alias_columns(
                {
                    "subject": lit(subject_of(name)),
                    "min_sittings": band,
                    "score": col(name),
                }
            )
        )

    return (
        students.join(practice_counts, "student_id", "left")
        .select(inline(array(*map(build_result_struct, scores))))
        .filter(col("score").isNotNull())
        .groupBy("subject", "min_sittings")
        .agg(
            count("*").alias("n_students"),
            avg("score").alias("mean_score"),
            avg((col("score") >= PASS_MARK).cast("int")).alias("pass_rate"),
        )
    )


def compute_retention(sittings: DataFrame) -> DataFrame:
    """Compute monthly retention (``n_active`` out of ``n_starters``) by UTC month of first practice.

    Each cohort runs through the last month in which any student practised, including its inactive months.
    Each student is aggregated to a set of active months, whose size is bounded by the date range.
    """
    cohorts = (
        sittings.filter(col("student_id").isNotNull())
        .groupBy("student_id")
        .agg(collect_set(utc_month_start("taken_at")).alias("months"))
        .select(
            array_min("months").alias("first_month"), explode("months").alias("month")
        )
        .groupBy("first_month", "month")
        .count()
        .groupBy("first_month")
        .agg(map_from_entries(collect_list(struct("month", "count"))).alias("active"))
    )
    last_month = sittings.filter(col("student_id").isNotNull()).agg(
        utc_month_start(F.max("taken_at")).alias("last_month")
    )
    n_active, n_starters = (
        zeroifnull(try_element_at("active", month))
        for month in ("month_start", "first_month")
    )
    metrics = {
        "n_active": n_active,
        "n_starters": n_starters,
        "share_active": n_active / n_starters,
    }
    month_offset = explode(
        sequence(lit(0), months_between("last_month", "first_month").cast("int"))
    )
    cohort_months = join_lookup(cohorts, last_month, []).withColumn(
        "later", month_offset
    )
    cohort_months = cohort_months.withColumn(
        "month_start", add_months("first_month", "later")
    )
    return cohort_months.select("first_month", "month_start", *alias_columns(metrics))
