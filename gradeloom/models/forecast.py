"""Forecast final scores from practice results, with cross-validation."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    get,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from gradeloom.functions.arithmetic import sum_columns
from gradeloom.functions.scores import subject_of
from gradeloom.models.indicators import build_indicators
from gradeloom.operators.aggregate import alias_columns
from gradeloom.operators.practice import filter_scored_sittings, aggregate_per_student
from gradeloom.sources.scratch import materialize


def cross_validated_fit(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    folds: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Add a hash-based ``fold_no`` and an out-of-fold least-squares ``forecast`` of ``target``.

    Gram matrices are additive across folds, so one pass over ``df`` trains all the models. Forecasts
    are clipped to the range of the training targets, even for rows with extreme feature values.
    """
    if folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    folds_df = df.withColumn(
        "fold_no", (pmod(xxhash64(lit(seed), key), folds) + 1).cast("int")
    )
    terms = [lit(1.0), *(col(name).cast("double") for name in (*features, target))]
    upper_indices = np.triu_indices(len(terms))
    products = array(*(F.sum(terms[i] * terms[j]) for i, j in zip(*upper_indices)))
    agg_exprs = {
        "products": products,
        "lowest": F.min(terms[-1]),
        "highest": F.max(terms[-1]),
    }
    fold_stats = folds_df.groupBy("fold_no").agg(*alias_columns(agg_exprs)).collect()

    def fit_fold_model(fold_no: int) -> list[float]:
        training_folds = [fold for fold in fold_stats if fold.fold_no != fold_no]
        gram = np.zeros((len(terms), len(terms)))
        gram[upper_indices] = gram.T[upper_indices] = np.sum(
            [fold.products for fold in training_folds], axis=0
        )
        bounds = [
            bound for fold in training_folds for bound in (fold.lowest, fold.highest)
        ] or [0.0]
        return [min(bounds), max(bounds), *_solve_normal_equations(gram).tolist()]

    models = [fit_fold_model(fold_no) for fold_no in range(1, folds + 1)]
    min_target, max_target, *weights = (
        get(lit(list(values)), col("fold_no") - 1) for values in zip(*models)
    )
    prediction = sum_columns(weight * term for weight, term in zip(weights, terms))
    return folds_df.withColumn(
        "forecast", greatest(min_target, least(prediction, max_target))
    )


def _solve_normal_equations(gram: np.ndarray) -> np.ndarray:
    """Solve the normal equations, with the target last in ``gram``. Collinear features share their effect."""
    scale = np.sqrt(gram.diagonal()[:-1])
    scale[scale == 0] = 1
    return (
        np.linalg.lstsq(
            gram[:-1, :-1] / np.outer(scale, scale), gram[:-1, -1] / scale, rcond=1e-10
        )[0]
        / scale
    )


def forecast_final_score(
    students: DataFrame, sittings: DataFrame, score: str, folds: int = 5, seed: int = 0
) -> DataFrame:
    """Forecast ``score`` for students who have both that score and practice results in its subject.

    A mean over few sittings is noisy, so the model can give ``practice_mean`` less weight for those
    students. The features also include student traits, but no final scores.
    """
    subject_sittings = filter_scored_sittings(sittings).filter(
        col("subject") == subject_of(score)
    )
    agg_exprs = avg("score").alias("practice_mean"), count("*").alias("n_sittings")
    practice_stats = aggregate_per_student(subject_sittings, ["score"], *agg_exprs)
    features = {
        "practice_mean": col("practice_mean"),
        "noise": 1 / col("n_sittings"),
        "noisy_mean": col("practice_mean") / col("n_sittings"),
        **build_indicators(),
    }
    scored_students = students.filter(col(score).isNotNull()).join(
        practice_stats, "student_id"
    )
    features_df = materialize(
        scored_students.select("student_id", score, *alias_columns(features))
    )
    forecasts = cross_validated_fit(
        features_df, "student_id", list(features), score, folds, seed
    )
    return forecasts.select("student_id", score, "practice_mean", "fold_no", "forecast")
