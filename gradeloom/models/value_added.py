"""Value-added model: a cohort's mean score minus the score predicted from its students' attributes.

The prediction is a least-squares fit with one additive effect per label of several attributes.
Labels may be free text, so the number of effects is unbounded. The normal equations are therefore
stored as a sparse label co-occurrence matrix and solved in Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, explode, lit, struct

from gradeloom.models.sparse import SparseMatrix
from gradeloom.operators.joins import join_lookup, join_aggregate
from gradeloom.operators.skew import find_hot_keys
from gradeloom.sources.scratch import Workspace


def value_added(
    df: DataFrame, by: Sequence[str], attributes: Sequence[str], score: str
) -> DataFrame:
    """Return ``mean_score``, the fitted ``expected_score`` and ``value_added`` per cohort, ignoring null scores."""
    fitted = with_additive_fit(df.filter(col(score).isNotNull()), attributes, score)
    return fitted.groupBy(*by).agg(
        count("*").alias("n_students"),
        avg(score).alias("mean_score"),
        avg("fitted").alias("expected_score"),
        (avg(score) - avg("fitted")).alias("value_added"),
    )


def with_additive_fit(
    df: DataFrame, attributes: Sequence[str], score: str
) -> DataFrame:
    """Add ``fitted``, the additive least-squares prediction of a non-null ``score`` from the labels."""
    labels = explode(array(*map(_label_struct, attributes)))
    with Workspace() as workspace:
        cells = workspace.table(
            df.groupBy(*attributes).agg(
                count("*").alias("n"), F.sum(score).alias("points")
            )
        )
        by_label = cells.withColumn("key", labels)
        label_pairs = by_label.select(
            col("key").alias("row"), labels.alias("column"), "n"
        )
        cooccurrence = SparseMatrix(
            label_pairs.groupBy("row", "column").agg(F.sum("n").alias("weight")),
            workspace,
        )
        label_totals = by_label.groupBy("key").agg(
            F.sum("n").alias("diagonal"), F.sum("points").alias("target")
        )
        effects = join_lookup(
            by_label,
            cooccurrence.solve(label_totals),
            ["key"],
            hot=find_hot_keys(by_label, ["key"]),
        )
        fitted = workspace.keep(
            workspace.table(
                effects.groupBy(*attributes).agg(F.sum("solution").alias("fitted"))
            )
        )
    return join_aggregate(df, fitted, attributes)


def _label_struct(attribute: str) -> Column:
    return struct(
        lit(attribute).alias("attribute"), col(attribute).cast("string").alias("label")
    )
