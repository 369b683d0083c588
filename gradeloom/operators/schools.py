"""Reports with one row per school."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, max_by, sqrt, when

from gradeloom.functions.scores import (
    PASS_MARK,
    has_all_scores,
    passes_all,
    subject_of,
    sum_scores,
)
from gradeloom.operators.aggregate import pass_rates
from gradeloom.operators.distribution import quantile, score_counts
from gradeloom.operators.joins import join_lookup
from gradeloom.operators.ranking import with_ranks
from gradeloom.operators.relative import with_cohort_aggregates
from gradeloom.sources.scratch import materialize


def report_cards(
    students: DataFrame,
    schools: DataFrame,
    scores: Sequence[str],
    mark: int = PASS_MARK,
) -> DataFrame:
    """Add each school's student count, subject means, median total, pass rate and top student.

    The last three consider only students with all scores, who are counted in ``n_complete``.
    """
    subject_means = [avg(score).alias(f"mean_{subject_of(score)}") for score in scores]
    school_stats = students.groupBy("school_id").agg(
        count("*").alias("n_students"),
        count_if(has_all_scores(scores)).alias("n_complete"),
        *subject_means,
    )
    total_histogram = score_counts(
        students.withColumn("total", sum_scores(scores)),
        ["school_id"],
        "total",
        count_if(passes_all(scores, mark)).alias("n_passed"),
        F.min("student_id").alias("first_student"),
    )
    complete_case_stats = total_histogram.groupBy("school_id").agg(
        quantile("total", 0.5).alias("median_total"),
        (F.sum("n_passed") / F.sum("n_students")).alias("pass_rate"),
        max_by("first_student", "total").alias("top_student_id"),
    )
    report = schools.join(school_stats, "school_id", "left").join(
        complete_case_stats, "school_id", "left"
    )
    return report.fillna(0, ["n_students", "n_complete"])


def rank_schools(
    students: DataFrame,
    schools: DataFrame,
    scores: Sequence[str],
    min_students: int = 10,
) -> DataFrame:
    """Rank schools by their mean total, within their district and overall.

    A school is eligible if it has a district and at least ``min_students`` students with all scores.
    ``district_mean`` is the mean over the students of the district's eligible schools.
    """
    eligible_schools = materialize(
        students.filter(has_all_scores(scores))
        .groupBy("school_id")
        .agg(count("*").alias("n_students"), F.sum(sum_scores(scores)).alias("points"))
        .filter(col("n_students") >= min_students)
        .join(schools.select("school_id", "district_id").dropna(), "school_id")
        .withColumn("mean_total", col("points") / col("n_students"))
    )

    def rank_within(by: Sequence[str], rank_col: str) -> DataFrame:
        return with_ranks(eligible_schools, by, "mean_total", "school_id").select(
            "school_id", col("place").alias(rank_col)
        )

    return (
        with_cohort_aggregates(
            eligible_schools,
            ["district_id"],
            district_mean=F.sum("points") / F.sum("n_students"),
        )
        .select("school_id", "district_id", "n_students", "mean_total", "district_mean")
        .join(rank_within(["district_id"], "district_place"), "school_id")
        .join(rank_within([], "overall_place"), "school_id")
    )


def compute_pass_rate_intervals(
    df: DataFrame,
    by: Sequence[str],
    score: str,
    mark: int = PASS_MARK,
    confidence: float = 0.99,
) -> DataFrame:
    """Compute each cohort's pass rate, Wilson score interval and ``standing`` against the overall rate.

    A cohort is ``above`` or ``below`` only if its entire interval is, so small schools are rarely
    flagged because of sampling noise. All others are ``in line``.
    """
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    n = col("n_scored")
    rate = col("pass_rate")
    overall_rate = col("overall_rate")
    centre = col("n_passed") + z**2 / 2
    margin = z * sqrt(n * rate * (1 - rate) + z**2 / 4)
    low = (centre - margin) / (n + z**2)
    high = (centre + margin) / (n + z**2)
    # Equivalent to comparing against the bounds, but avoids their rounding error at rates of 0 and 1.
    is_significant = F.abs(rate - overall_rate) > z * sqrt(
        overall_rate * (1 - overall_rate) / n
    )
    standing = (
        when(~is_significant, "in line")
        .when(rate > overall_rate, "above")
        .otherwise("below")
    )
    cohort_rates = pass_rates(df.filter(col(score).isNotNull()), by, score, mark)
    overall_stats = cohort_rates.agg(
        (F.sum("n_passed") / F.sum(n)).alias("overall_rate")
    )
    return join_lookup(cohort_rates, overall_stats, []).withColumns(
        {"rate_low": low, "rate_high": high, "standing": standing}
    )
