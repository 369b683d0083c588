"""Model jobs that explain and predict student exam scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from gradeloom.functions.scores import PASS_MARK, has_all_scores, passes_all
from gradeloom.models import clusters, forecast, linear, risk, rules, tree, weighting
from gradeloom.models.indicators import build_indicators
from gradeloom.operators import grading, transform
from gradeloom.sources.folders import Folder
from gradeloom.sources.schemas import ATTRIBUTES, SCORES
from gradeloom.sources.scratch import materialize, resolve_output_folder
from gradeloom.sources.tables import read_table

# One main effect per attribute, plus the interaction of lunch and test preparation.
RISK_FEATURES = (*((name,) for name in ATTRIBUTES), ("lunch", "test_prep"))


def score_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each indicator's effect on each subject score, controlling for the other indicators."""
    return linear.fit_indicator_regression(
        read_table(spark, data_dir, "students"), build_indicators(), SCORES
    )


def impute_by_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing score from the student's other scores."""
    return linear.impute_scores(
        read_table(spark, data_dir, "students"), "student_id", SCORES
    )


def score_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of the scores, such as general ability and math versus language."""
    return linear.principal_components(read_table(spark, data_dir, "students"), SCORES)


def score_profile_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Cluster students into ``k`` profiles by their three scores."""
    students = read_table(spark, data_dir, "students").select("student_id", *SCORES)
    return clusters.cluster_score_profiles(students, SCORES, k).drop(*SCORES)


def absence_weights(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Compute raking weights so math exam takers match all students on gender, lunch and parental education."""
    students = read_table(spark, data_dir, "students")
    has_score = col("math_score").isNotNull()
    weighted = weighting.with_raking_weights(
        students, has_score, ["gender", "lunch", "parent_education"], iterations
    )
    return weighted.select("student_id", "weight")


def final_score_forecast(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 0
) -> DataFrame:
    """Compute out-of-fold predictions of final math scores from practice results and student attributes."""
    students, sittings = (
        read_table(spark, data_dir, name) for name in ("students", "sittings")
    )
    return forecast.forecast_final_score(students, sittings, "math_score", folds, seed)


def pass_risk_model(
    spark: SparkSession,
    data_dir: str,
    mark: int = PASS_MARK,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Predict each student's risk of failing a subject, using only their five attributes.

    The model is trained on students with complete scores and saved to ``output``. An existing model
    is reused unless ``overwrite`` forces retraining. Reusing a model trained for a different ``mark``
    raises ``FileExistsError``.
    """
    failed = when(has_all_scores(SCORES), ~passes_all(SCORES, mark))
    students = read_table(spark, data_dir, "students").withColumn("failed", failed)
    model_dir = Folder(spark, resolve_output_folder(spark, output, "risk_model"))
    outcome_name = f"any_score_below_{mark}"
    if overwrite or not model_dir.is_complete():
        risk.train_risk_model(
            students,
            col("failed"),
            RISK_FEATURES,
            model_dir.path,
            overwrite,
            outcome_name,
        )
    elif not risk.is_trained_for(model_dir, outcome_name):
        raise FileExistsError(
            f"{model_dir.path} holds a model for another mark than {mark}; ask for overwriting"
        )
    return risk.score_risk(students, ATTRIBUTES, model_dir.path).select(
        "student_id", "failed", "risk"
    )


def failure_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.01,
    min_lift: float = 1.25,
) -> DataFrame:
    """Mine association rules for frequent attribute combinations with an elevated rate of failing a subject."""
    students = read_table(spark, data_dir, "students")
    return rules.mine_failure_rules(
        students, ATTRIBUTES, SCORES, min_support=min_support, min_lift=min_lift
    )


def grade_decision_tree(
    spark: SparkSession, data_dir: str, depth: int = 3
) -> DataFrame:
    """Fit a shallow decision tree that predicts letter grades from attributes, and rank them by importance.

    The tree is trained on all graded results across the three subjects.
    """
    results = transform.unpivot_scores(
        read_table(spark, data_dir, "students"), ATTRIBUTES, SCORES
    )
    graded = grading.grade_by_scale(
        results, read_table(spark, data_dir, "grade_scale"), "score"
    )
    grade_counts = materialize(
        graded.filter(col("grade").isNotNull()).groupBy(*ATTRIBUTES, "grade").count()
    )
    return tree.explain_tree(
        tree.grow_tree(grade_counts, ATTRIBUTES, "grade", depth), grade_counts, "grade"
    )
