"""Sparse linear algebra on DataFrames, for models with any number of effects.

A vector has one row per ``key``. A matrix has a ``row``, a ``column`` and a ``weight`` for each nonzero entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from gradeloom.operators.joins import join_lookup
from gradeloom.operators.skew import find_hot_keys
from gradeloom.sources.scratch import Workspace

MAX_STEPS = 10_000

# The solver has converged when the squared preconditioned residual norm falls to this fraction of its initial value.
_TOLERANCE = 1e-26


class SparseMatrix:
    """A sparse matrix that is materialized once and reused across multiplications."""

    def __init__(self, entries: DataFrame, workspace: Workspace) -> None:
        self._entries = workspace.table(entries)
        self._work = workspace
        self._hot = find_hot_keys(self._entries, ["column"])

    def times(self, vector: DataFrame, value: Column) -> DataFrame:
        """Multiply this matrix by the vector's ``value`` and return the vector with a ``product`` column."""
        factors = vector.select(col("key").alias("column"), value.alias("factor"))
        terms = join_lookup(
            self._entries, factors, ["column"], "inner", self._hot, match_nulls=False
        )
        products = terms.groupBy(col("row").alias("key")).agg(
            F.sum(expr("weight * factor")).alias("product")
        )
        return vector.drop("product").join(products, "key")

    def solve(self, rhs: DataFrame) -> DataFrame:
        """Return the ``solution`` per ``key``, given each key's ``target`` and its ``diagonal`` entry in this matrix.

        The matrix must be symmetric and positive semi-definite. Uses the preconditioned conjugate gradient variant
        of Chronopoulos and Gear (1989), which needs one matrix-vector product and one aggregation per iteration.
        """
        residual = col("residual")
        product = col("product")
        scaled_residual = residual / col("diagonal")
        state = rhs.select(
            "key", "diagonal", col("target").cast("double").alias("residual")
        )
        state = state.withColumns(
            dict.fromkeys(["solution", "direction", "image"], lit(0.0))
        )
        state = self._work.table(self.times(state, scaled_residual))
        norm_history, step_size = [], 1.0
        for _ in range(MAX_STEPS):
            norm, curvature = state.agg(
                F.sum(residual * scaled_residual), F.sum(product * scaled_residual)
            ).first()
            if not norm or norm_history and norm <= _TOLERANCE * norm_history[0]:
                return state.select("key", "solution")
            momentum = norm / norm_history[-1] if norm_history else 0.0
            step_size = norm / (curvature - momentum * norm / step_size)
            norm_history.append(norm)
            direction = scaled_residual + momentum * col("direction")
            direction_product = product + momentum * col("image")
            updated_state = state.withColumns(
                {
                    "direction": direction,
                    "image": direction_product,
                    "solution": col("solution") + step_size * direction,
                    "residual": residual - step_size * direction_product,
                }
            )
            previous_state = state
            state = self._work.table(self.times(updated_state, scaled_residual))
            self._work.release(previous_state)
        raise ArithmeticError(f"The fit did not converge in {MAX_STEPS} steps")
