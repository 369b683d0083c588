"""Jobs that measure score gaps between cohorts, correlations and associations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradeloom.models import weighting
from gradeloom.models.indicators import build_indicators
from gradeloom.operators import comparison, equity, sampling
from gradeloom.sources.schemas import ATTRIBUTES, SCORES
from gradeloom.sources.tables import read_table

# Each comparison is (factor column, label A, label B). Gaps are computed as A minus B.
PREPARATION = ("test_prep", "completed", "none")
LUNCH = ("lunch", "standard", "free/reduced")


def cohort_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score gap between prepared and unprepared students per subject, with its standard error."""
    return comparison.cohort_gap(
        read_table(spark, data_dir, "students"), *PREPARATION, SCORES
    )


def bootstrap_gap_interval(
    spark: SparkSession, data_dir: str, resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the test preparation gap in each subject."""
    students = read_table(spark, data_dir, "students")
    return sampling.bootstrap_mean_difference(
        students, *PREPARATION, SCORES, resamples=resamples, seed=seed
    )


def prep_gap_by_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test preparation gap at each decile, to compare low- and high-scoring students."""
    gaps = equity.quantile_gaps(
        read_table(spark, data_dir, "students"),
        *PREPARATION,
        SCORES,
        range(10, 100, 10),
    )
    return gaps.withColumnsRenamed(
        {"score_a": "score_completed", "score_b": "score_none"}
    )


def adjusted_prep_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test preparation gap, stratified by school, lunch and parental education."""
    strata = ["school_id", "lunch", "parent_education"]
    gaps = comparison.stratified_gap(
        read_table(spark, data_dir, "students"), *PREPARATION, SCORES, strata
    )
    return gaps.withColumnsRenamed({"n_a": "n_completed", "n_b": "n_none"})


def prep_effect_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of test preparation, using propensity score weighting to adjust for selection bias."""
    covariates = build_indicators("female", "reduced_lunch", "parent_degree")
    effects = weighting.propensity_weighted_gap(
        read_table(spark, data_dir, "students"), *PREPARATION, covariates, SCORES
    )
    return effects.withColumnsRenamed(
        {"mean_a": "mean_completed", "mean_b": "mean_none"}
    )


def district_lunch_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effect size of the gap between standard and free/reduced lunch students per district and subject."""
    students, schools = (
        read_table(spark, data_dir, name) for name in ("students", "schools")
    )
    return comparison.effect_sizes(
        students, *LUNCH, SCORES, schools, on="school_id", by="district_id"
    )


def lunch_gap_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the gap between the lunch cohorts into within-school and between-school components."""
    return equity.decompose_gap(
        read_table(spark, data_dir, "students"), *LUNCH, SCORES, "school_id"
    )


def district_segregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the segregation of free/reduced lunch students across each district's schools."""
    students, schools = (
        read_table(spark, data_dir, name) for name in ("students", "schools")
    )
    return equity.segregation(students, schools, *LUNCH).withColumnsRenamed(
        {"n_a": "n_standard", "n_b": "n_reduced"}
    )


def subject_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and least-squares regression line for each pair of subjects."""
    return comparison.subject_correlation(
        read_table(spark, data_dir, "students"), SCORES
    )


def variance_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each subject's variance is explained by school and by each attribute."""
    students = read_table(spark, data_dir, "students")
    by_school = comparison.variance_explained(students, ["school_id"], SCORES)
    return by_school.unionByName(
        comparison.variance_explained(students, ATTRIBUTES, SCORES)
    )


def attribute_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for association between attributes, such as lunch and test preparation."""
    return comparison.attribute_association(
        read_table(spark, data_dir, "students"), ATTRIBUTES
    )
