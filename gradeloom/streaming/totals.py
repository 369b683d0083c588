"""Running totals over the sittings stream by day, district and student."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from gradeloom.functions.scores import PASS_MARK
from gradeloom.functions.times import utc_date, utc_midnight, utc_week_start
from gradeloom.operators.practice import (
    STUDENT_SUBJECT,
    is_late,
    filter_scored_sittings,
)
from gradeloom.sources.versioned import KeyedTable
from gradeloom.streaming.live import LiveJob

WINDOW_WEEKS = 4

_SCORE_SUMS_SCHEMA = "n_scored bigint, n_passed bigint, points bigint"


def _score_sums(mark: int) -> list[Column]:
    score = col("score")
    return [
        count(score).alias("n_scored"),
        count_if(score >= mark).alias("n_passed"),
        F.sum(score).alias("points"),
    ]


def _upsert_increments(table: KeyedTable, increments: DataFrame, version: int) -> None:
    """Add ``increments`` (one row per key) to the table's running totals. All non-key columns must be additive."""
    sum_cols = [name for name in table.schema.names if name not in table.key]
    totals = increments.fillna(0, sum_cols)
    if table.exists(before=version):
        combined = totals.unionByName(table.look_up(totals.select(*table.key), version))
        totals = combined.groupBy(*table.key).agg(
            *(F.sum(name).alias(name) for name in sum_cols)
        )
    table.upsert(totals, version)


class DailyPassRates(LiveJob):
    """Maintain counts, mean score and pass rate per UTC day and subject. Late results update their exam day."""

    def __init__(self, spark: SparkSession, folder: str, mark: int = PASS_MARK) -> None:
        super().__init__(spark, folder)
        self._mark = mark
        self.history = self._history("subject", "score", "taken_at", "reported_at")
        schema = f"exam_day date, subject string, n_sittings bigint, n_late bigint, {_SCORE_SUMS_SCHEMA}"
        self.days = KeyedTable(
            spark, self._path("days"), schema, ["exam_day", "subject"]
        )

    def update(self, batch: DataFrame, version: int) -> None:
        increments = (
            self.history.admit(batch, version)
            .groupBy(utc_date("taken_at").alias("exam_day"), "subject")
            .agg(
                count("*").alias("n_sittings"),
                count_if(is_late()).alias("n_late"),
                *_score_sums(self._mark),
            )
        )
        _upsert_increments(self.days, increments, version)

    def result(self) -> DataFrame:
        return self.days.read().select(
            "exam_day",
            "subject",
            "n_sittings",
            "n_scored",
            "n_late",
            try_divide("points", "n_scored").alias("mean_score"),
            try_divide("n_passed", "n_scored").alias("pass_rate"),
        )


class DistrictWindows(LiveJob):
    """Aggregate results per district over four-week sliding windows starting every Monday at 00:00 UTC.

    Each batch is pre-aggregated by school and week before it is joined to ``schools`` and exploded
    into four windows, so large schools do not cause data skew.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schools: DataFrame,
        mark: int = PASS_MARK,
    ) -> None:
        super().__init__(spark, folder)
        self._schools = schools.select("school_id", "district_id")
        self._mark = mark
        self.history = self._history("school_id", "score", "taken_at")
        schema = f"district_id bigint, first_day date, {_SCORE_SUMS_SCHEMA}"
        self.windows = KeyedTable(
            spark, self._path("windows"), schema, ["district_id", "first_day"]
        )

    def update(self, batch: DataFrame, version: int) -> None:
        window_starts = array(
            *(date_sub("week", 7 * week_offset) for week_offset in range(WINDOW_WEEKS))
        )
        increments = (
            self.history.admit(batch.filter(col("score").isNotNull()), version)
            .groupBy("school_id", utc_week_start("taken_at").alias("week"))
            .agg(*_score_sums(self._mark))
            .join(self._schools, "school_id", "left")
            .withColumn("first_day", explode(window_starts))
            .groupBy("district_id", "first_day")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("n_scored", "n_passed", "points")
                )
            )
        )
        _upsert_increments(self.windows, increments, version)

    def result(self) -> DataFrame:
        return self.windows.read().select(
            "district_id",
            utc_midnight(col("first_day")).alias("window_start"),
            utc_midnight(date_add("first_day", 7 * WINDOW_WEEKS)).alias("window_end"),
            "n_scored",
            "n_passed",
            (col("points") / col("n_scored")).alias("mean_score"),
        )


class StudentScorebook(LiveJob):
    """Maintain the attempt count, best score, latest score and first pass time per student and subject."""

    def __init__(self, spark: SparkSession, folder: str, mark: int = PASS_MARK) -> None:
        super().__init__(spark, folder)
        self._mark = mark
        self.history = self._history(*STUDENT_SUBJECT, "score", "taken_at")
        schema = """student_id bigint, subject string, n_attempts bigint, best_score int, latest_score int,
            latest_taken_at timestamp, latest_sitting_id bigint, first_passed_at timestamp"""
        self.scorebook = KeyedTable(
            spark, self._path("scorebook"), schema, STUDENT_SUBJECT
        )

    def update(self, batch: DataFrame, version: int) -> None:
        new_rows = self.history.admit(filter_scored_sittings(batch), version)
        partial_aggregates = new_rows.select(
            *STUDENT_SUBJECT,
            lit(1).alias("n_attempts"),
            col("score").alias("best_score"),
            *(
                col(name).alias(f"latest_{name}")
                for name in ("score", "taken_at", "sitting_id")
            ),
            when(col("score") >= self._mark, col("taken_at")).alias("first_passed_at"),
        )
        merged = (
            self.scorebook.look_up(new_rows.select(*STUDENT_SUBJECT), version)
            .unionByName(partial_aggregates)
            .groupBy(*STUDENT_SUBJECT)
            .agg(
                F.sum("n_attempts").alias("n_attempts"),
                F.max("best_score").alias("best_score"),
                F.max(
                    struct("latest_taken_at", "latest_sitting_id", "latest_score")
                ).alias("latest"),
                F.min("first_passed_at").alias("first_passed_at"),
            )
        )
        self.scorebook.upsert(merged.select("*", "latest.*"), version)

    def result(self) -> DataFrame:
        return self.scorebook.read().drop("latest_sitting_id")
