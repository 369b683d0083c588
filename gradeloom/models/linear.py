"""Least-squares regression and principal component analysis from exact sums of products.

One pass over the table yields a matrix of a few dozen integers. Solving it with rational arithmetic
detects linear dependence exactly, which floating-point arithmetic cannot do reliably.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from gradeloom.functions.arithmetic import sum_columns, all_of, sum_of_products
from gradeloom.functions.scores import has_all_scores, subject_of
from gradeloom.operators.comparison import exact_moments, require_integers
from gradeloom.sources.local import create_local_df


def exact_inverse(matrix: np.ndarray) -> np.ndarray | None:
    """Return the inverse of a positive semi-definite integer matrix as fractions, or None if it is singular."""
    size = len(matrix)
    augmented = np.hstack([matrix, np.eye(size, dtype=object)]) * Fraction(1)
    for index in range(size):
        if augmented[index, index] == 0:
            return None
        pivot_row = augmented[index] / augmented[index, index]
        augmented = augmented - np.outer(augmented[:, index], pivot_row)
        augmented[index] = pivot_row
    return augmented[:, size:]


def gram_matrix(df: DataFrame, scores: Sequence[str]) -> np.ndarray:
    """Compute the exact Gram matrix of an intercept and the scores, over rows with no missing scores."""
    require_integers(df, scores)
    terms = [lit(1), *map(col, scores)]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = (
        df.filter(has_all_scores(scores))
        .agg(*(sum_of_products(terms[i], terms[j]) for i, j in pairs))
        .first()
    )
    gram = np.zeros((len(terms), len(terms)), dtype=object)
    for (i, j), total in zip(pairs, sums):
        gram[i, j] = gram[j, i] = int(total or 0)
    return gram


def fit_indicator_regression(
    df: DataFrame, terms: Mapping[str, Column], scores: Sequence[str]
) -> DataFrame:
    """Fit ordinary least squares per subject on an intercept and a few 0/1 ``terms``.

    Returns one row per subject and ``term``, with the ``estimate`` and its classical ``std_error``.
    Both are null if the terms are linearly dependent or there are no residual degrees of freedom.
    """
    # Collects at most 2 ** len(terms) rows per subject.
    cells = exact_moments(df.withColumns(dict(terms)), list(terms), scores).collect()
    term_names = ["intercept", *terms]
    rows = []
    for subject in map(subject_of, scores):
        subject_cells = [cell for cell in cells if cell.subject == subject]
        design = np.array(
            [[1, *(cell[term] for term in terms)] for cell in subject_cells],
            dtype=object,
        ).reshape(-1, len(term_names))
        counts, totals = (
            np.array([cell[name] for cell in subject_cells], dtype=object)
            for name in ("n", "total")
        )
        residual_dof = sum(counts) - len(term_names)
        inverse = (
            exact_inverse(design.T * counts @ design) if residual_dof > 0 else None
        )
        if inverse is None:
            rows += [(subject, name, sum(counts), None, None) for name in term_names]
            continue
        moments = design.T @ totals
        estimates = inverse @ moments
        residual_variance = (
            sum(int(cell.squares) for cell in subject_cells) - estimates @ moments
        ) / residual_dof
        rows += [
            (
                subject,
                name,
                sum(counts),
                float(estimate),
                math.sqrt(residual_variance * scale),
            )
            for name, estimate, scale in zip(term_names, estimates, inverse.diagonal())
        ]
    schema = "subject string, term string, n_scored bigint, estimate double, std_error double"
    return create_local_df(df.sparkSession, rows, schema)


def impute_scores(df: DataFrame, key: str, scores: Sequence[str]) -> DataFrame:
    """Return one row per missing score, with a least-squares ``estimate`` from the student's observed scores.

    Each missingness pattern gets its own model, trained on students with no missing scores. The estimate
    is null if that model has no unique solution.
    """
    gram = gram_matrix(df, scores)
    gram_index = {score: position for position, score in enumerate(scores, start=1)}

    def build_prediction(target: str, predictors: Sequence[str]) -> Column:
        term_indices = [0, *(gram_index[score] for score in predictors)]
        inverse = exact_inverse(gram[np.ix_(term_indices, term_indices)])
        if inverse is None:
            return lit(None).cast("double")
        intercept, *slopes = map(
            float, inverse @ gram[term_indices, gram_index[target]]
        )
        return sum_columns(
            [
                lit(intercept),
                *(slope * col(score) for slope, score in zip(slopes, predictors)),
            ]
        )

    def estimate_score(target: str) -> Column:
        other_scores = [score for score in scores if score != target]
        patterns = [
            observed
            for size in range(len(scores))
            for observed in combinations(other_scores, size)
        ]
        return coalesce(
            *(
                when(matches_pattern(observed), build_prediction(target, observed))
                for observed in patterns
            )
        )

    def matches_pattern(observed: Sequence[str]) -> Column:
        return all_of(col(score).isNotNull() == (score in observed) for score in scores)

    n_predictors = sum_columns(col(score).isNotNull().cast("int") for score in scores)
    subject_structs = [
        struct(
            lit(subject_of(score)).alias("subject"),
            col(score).isNull().alias("missing"),
            estimate_score(score).alias("estimate"),
        )
        for score in scores
    ]
    return (
        df.filter(~has_all_scores(scores))
        .select(
            key, n_predictors.alias("n_predictors"), inline(array(*subject_structs))
        )
        .filter("missing")
        .select(key, "subject", "n_predictors", "estimate")
    )


def principal_components(df: DataFrame, scores: Sequence[str]) -> DataFrame:
    """Return the principal components of the scores' sample covariance matrix, in descending order of variance.

    Each component's sign is chosen so that its largest-magnitude loading is positive. The result is empty
    if the scores have no variance.
    """
    gram = gram_matrix(df, scores)
    n, totals = gram[0, 0], gram[0, 1:]
    scatter = n * gram[1:, 1:] - np.outer(totals, totals)
    rows = []
    if scatter.trace() > 0:
        variances, eigenvectors = np.linalg.eigh(
            (scatter / (n * (n - 1))).astype(float)
        )
        variances = variances.clip(min=0)
        for component_no, (variance, eigenvector) in enumerate(
            zip(variances[::-1], eigenvectors.T[::-1]), start=1
        ):
            loadings = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
            rows.append((component_no, variance, variance / variances.sum(), *loadings))
    columns = [
        "component_variance",
        "variance_share",
        *(f"{subject_of(score)}_loading" for score in scores),
    ]
    return create_local_df(
        df.sparkSession,
        rows,
        "component_no int, " + ", ".join(f"{name} double" for name in columns),
    )
