"""Raking and inverse propensity weighting to balance groups of students."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from gradeloom.functions.scores import subject_of
from gradeloom.operators.aggregate import alias_columns
from gradeloom.operators.joins import join_lookup, join_aggregate
from gradeloom.operators.skew import find_hot_keys
from gradeloom.sources.local import create_local_df
from gradeloom.sources.scratch import Workspace

MAX_NEWTON_STEPS = 200


def with_raking_weights(
    df: DataFrame, present: Column, attributes: Sequence[str], iterations: int = 10
) -> DataFrame:
    """Return the ``present`` rows with a ``weight`` calibrated to each attribute's marginal totals over all rows.

    This is iterative proportional fitting (Deming and Stephan, 1940). Each iteration loops over the
    attributes and scales each label's weights to the total row count for that label.
    A weight is thus the product of one factor per label. Each step reads the counts per label
    combination and writes only the factors of one attribute.
    """
    with Workspace() as workspace:
        count_aggs = count("*").alias("_n_all"), count_if(present).alias("_n_present")
        cells = workspace.table(df.groupBy(*attributes).agg(*count_aggs))
        hot_keys = {name: find_hot_keys(cells, [name]) for name in attributes}
        factors: dict[str, DataFrame] = {}

        def compute_cell_weights() -> DataFrame:
            joined = cells
            for name, factor_df in factors.items():
                joined = join_lookup(joined, factor_df, [name], "inner", hot_keys[name])
            return joined.withColumn(
                "weight",
                math.prod((col(f"_by_{name}") for name in factors), start=lit(1.0)),
            )

        factor = try_divide(F.sum("_n_all"), F.sum(col("_n_present") * col("weight")))
        for name in list(attributes) * iterations:
            if name in factors:
                workspace.release(factors.pop(name))
            factors[name] = workspace.table(
                compute_cell_weights().groupBy(name).agg(factor.alias(f"_by_{name}"))
            )
        weights = workspace.keep(
            workspace.table(compute_cell_weights().select(*attributes, "weight"))
        )
    return join_aggregate(df.filter(present), weights, attributes)


def propensity_weighted_gap(
    df: DataFrame,
    factor: str,
    label_a: str,
    label_b: str,
    covariates: Mapping[str, Column],
    scores: Sequence[str],
) -> DataFrame:
    """Return the inverse-propensity-weighted mean scores of two groups and their difference, per subject.

    A logistic model of having ``label_a`` is fitted on a few binary ``covariates``, and each student is weighted
    by the inverse probability of their observed label. Students with the same covariates and label share a weight,
    so the input is scanned once and aggregated to one cell per combination of covariates and label.
    """
    score_aggs = [
        struct(count(score), zeroifnull(F.sum(score))).alias(score) for score in scores
    ]
    cells = (
        df.filter(col(factor).isin(label_a, label_b))
        .groupBy(*alias_columns(covariates), (col(factor) == label_a).alias("_in_a"))
        .agg(count("*").alias("_n"), *score_aggs)
        .collect()
    )
    design = np.array(
        [[1, *(cell[name] for name in covariates)] for cell in cells], float
    ).reshape(-1, len(covariates) + 1)
    in_a = np.array([cell["_in_a"] for cell in cells], bool)
    weight = 1 / _observed_label_probability(
        design, in_a, np.array([cell["_n"] for cell in cells], float)
    )

    rows = []
    for score in scores:
        weighted_totals = weight[:, None] * np.array(
            [tuple(cell[score]) for cell in cells], float
        ).reshape(-1, 2)
        group_totals = (weighted_totals[mask].sum(axis=0) for mask in (in_a, ~in_a))
        rows.append(
            (
                subject_of(score),
                *(total / n if n else None for n, total in group_totals),
            )
        )
    means = create_local_df(
        df.sparkSession, rows, "subject string, mean_a double, mean_b double"
    )
    return means.withColumn("effect", col("mean_a") - col("mean_b"))


def _observed_label_probability(
    design: np.ndarray, is_positive: np.ndarray, n: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression by damped Newton steps and return the probability of each cell's observed outcome.

    If the covariates separate the outcomes, the coefficients diverge but the probabilities
    still converge, so convergence is tested on the probabilities.
    """
    signed_design = np.where(is_positive[:, None], design, -design)

    def log_loss(margins: np.ndarray) -> float:
        return n @ np.logaddexp(0, -margins)

    margin = np.zeros(len(n))
    for _ in range(MAX_NEWTON_STEPS):
        p_observed = np.exp(-np.logaddexp(0, -margin))
        p_other = np.exp(-np.logaddexp(0, margin))
        sqrt_weight = np.sqrt(n * p_observed * p_other)
        step = (
            signed_design
            @ np.linalg.lstsq(
                signed_design * sqrt_weight[:, None],
                np.sqrt(n * p_other / p_observed),
                rcond=1e-9,
            )[0]
        )
        while log_loss(margin + step) > log_loss(margin) * (1 + 1e-12):
            step /= 2
        margin += step
        if np.all(np.abs(step) * p_other < 1e-13):
            return np.exp(-np.logaddexp(0, -margin))
    raise ArithmeticError(
        f"The propensity model did not converge in {MAX_NEWTON_STEPS} steps"
    )
