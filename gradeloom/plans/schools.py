"""School-level reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from gradeloom.functions.scores import sum_scores
from gradeloom.models import shrinkage, value_added
from gradeloom.models.indicators import build_indicators
from gradeloom.operators import grading, neighbours, sampling, schools, transform
from gradeloom.sources.files import write_report
from gradeloom.sources.schemas import SCORES
from gradeloom.sources.scratch import resolve_output_folder
from gradeloom.sources.tables import read_table


def school_report_card(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Publish a report card per school: student count, subject means, median total, pass rate and top student."""
    students = read_table(spark, data_dir, "students")
    report_cards = schools.report_cards(
        students, read_table(spark, data_dir, "schools"), SCORES
    )
    return write_report(
        report_cards,
        resolve_output_folder(spark, output, "report_cards"),
        overwrite=overwrite,
    )


def district_league_table(
    spark: SparkSession, data_dir: str, min_students: int = 10
) -> DataFrame:
    """Rank schools by their mean total score, within their district and overall."""
    students = read_table(spark, data_dir, "students")
    return schools.rank_schools(
        students, read_table(spark, data_dir, "schools"), SCORES, min_students
    )


def school_pass_rate_intervals(
    spark: SparkSession, data_dir: str, confidence: float = 0.99
) -> DataFrame:
    """Compute math pass rate confidence intervals to flag schools that differ significantly from the overall rate."""
    students = read_table(spark, data_dir, "students")
    return schools.compute_pass_rate_intervals(
        students, ["school_id"], "math_score", confidence=confidence
    )


def public_grade_report(
    spark: SparkSession,
    data_dir: str,
    min_count: int = 5,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Publish grade counts per school and subject as CSV, suppressing counts that could identify students."""
    students = read_table(spark, data_dir, "students").filter(
        col("school_id").isNotNull()
    )
    results = transform.unpivot_scores(students, ["school_id"], SCORES)
    grade_counts = (
        grading.grade_by_scale(
            results, read_table(spark, data_dir, "grade_scale"), "score"
        )
        .filter(col("grade").isNotNull())
        .groupBy("school_id", "subject", "grade")
        .agg(count("*").alias("n_students"))
    )
    report = grading.suppress_small_counts(
        grade_counts, ["school_id", "subject"], "grade", "n_students", min_count
    )
    return write_report(
        report,
        resolve_output_folder(spark, output, "public_grades"),
        "csv",
        overwrite=overwrite,
    )


def stratified_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample for regrading, stratified by school and with sampling weights."""
    students = read_table(spark, data_dir, "students").select("student_id", "school_id")
    return sampling.stratified_sample(
        students, ["school_id"], "student_id", fraction, seed
    )


def peer_schools(
    spark: SparkSession, data_dir: str, k: int = 5, min_students: int = 10
) -> DataFrame:
    """Find each school's ``k`` nearest neighbours by student demographics, for fair comparison.

    The features are the proportions of students with reduced lunch, test preparation, and parents with a degree.
    """
    indicators = build_indicators("reduced_lunch", "prepared", "parent_degree")
    school_features = (
        read_table(spark, data_dir, "students")
        .filter(col("school_id").isNotNull())
        .groupBy("school_id")
        .agg(
            count("*").alias("n_students"),
            *(avg(expr).alias(name) for name, expr in indicators.items()),
        )
        .filter(col("n_students") >= min_students)
    )
    peers = neighbours.nearest_neighbours(
        school_features, "school_id", list(indicators), k
    )
    return peers.withColumnsRenamed(
        {"neighbour_no": "peer_no", "neighbour": "peer_school_id"}
    )


def shrunken_school_means(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Estimate each school's mean math score, shrinking estimates for small schools towards the overall mean."""
    students = read_table(spark, data_dir, "students").filter(
        col("school_id").isNotNull()
    )
    return shrinkage.shrunken_means(students, ["school_id"], "math_score", iterations)


def school_value_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each school's mean total score with the score expected from its student demographics."""
    students = read_table(spark, data_dir, "students").withColumn(
        "total", sum_scores(SCORES)
    )
    covariates = ["gender", "student_group", "parent_education", "lunch"]
    estimates = value_added.value_added(students, ["school_id"], covariates, "total")
    return estimates.withColumnsRenamed(
        {"mean_score": "mean_total", "expected_score": "expected_total"}
    )
