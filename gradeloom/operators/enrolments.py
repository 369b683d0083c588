"""Enrolment periods, which may be overlapping, duplicated or open-ended. Start and end dates are inclusive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    inline,
    lead,
    lit,
    struct,
    unix_date,
    when,
)

from gradeloom.operators.ordering import preceding_rows

_OPEN_END_SENTINEL = 2**62


def enrolment_periods(enrolments: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the latest ``last_day`` per ``by`` and start ``day``, both as days since the Unix epoch.

    Rows with a null student ID or start date, or that end before they start, are dropped.
    """
    day = unix_date("joined_on").cast("long")
    last_day = coalesce(unix_date("left_on"), lit(_OPEN_END_SENTINEL))
    return (
        enrolments.filter(col("student_id").isNotNull() & (last_day >= day))
        .groupBy(*by, day.alias("day"))
        .agg(F.max(last_day).alias("last_day"))
    )


def headcount(enrolments: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count distinct enrolled students (``n_enrolled``) as of each date on which enrolment changes.

    ``n_joined`` students start on ``from_day``, and ``n_left`` ended the day before. A student's
    overlapping or adjacent periods are merged. Periods are encoded as +1 and -1 deltas rather than
    exploded to one row per day, so the cost is independent of their length.
    """
    student_window = Window.partitionBy(*by, "student_id").orderBy("day")
    day = col("day")
    max_last_day = F.max("last_day")
    periods = enrolment_periods(enrolments, [*by, "student_id"]).select(
        *by,
        day,
        max_last_day.over(preceding_rows(student_window)).alias("reach_before"),
        max_last_day.over(student_window).alias("reach"),
        lead(day).over(student_window).alias("next_day"),
    )
    is_start = col("reach_before").isNull() | (day > col("reach_before") + 1)
    is_end = coalesce("next_day", lit(_OPEN_END_SENTINEL)) > col("reach") + 1
    deltas = array(
        struct(when(is_start, day).alias("day"), lit(1).alias("step")),
        struct(when(is_end, col("reach") + 1).alias("day"), lit(-1).alias("step")),
    )
    date_window = Window.partitionBy(*by).orderBy("from_day")
    return (
        periods.select(*by, inline(deltas))
        .filter(day.isNotNull())
        .groupBy(*by, date_from_unix_date(day.cast("int")).alias("from_day"))
        .agg(
            count_if(col("step") > 0).alias("n_joined"),
            count_if(col("step") < 0).alias("n_left"),
        )
        .withColumn(
            "n_enrolled", F.sum(col("n_joined") - col("n_left")).over(date_window)
        )
    )
