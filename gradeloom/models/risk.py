"""Train, save and apply a model that predicts a student's risk of failing from their attributes alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from gradeloom.operators.joins import join_aggregate
from gradeloom.sources.files import publish
from gradeloom.sources.folders import Folder
from gradeloom.sources.local import create_local_df
from gradeloom.sources.scratch import materialize

# Labels are hashed into this many features, so the model size is fixed and unseen labels can be scored.
_N_FEATURES = 2**15

# Variance of a weak normal prior on each coefficient, which keeps the coefficients of rare labels finite.
_PRIOR_VARIANCE = 100.0

# Weight of the pseudo-observation added for each class so that a model can be fitted on any input.
_PSEUDO_OBSERVATION_WEIGHT = 0.01

_OUTCOME_MARKER = "_PREDICTS_"


def train_risk_model(
    df: DataFrame,
    outcome: Column,
    features: Sequence[Sequence[str]],
    path: str,
    overwrite: bool = False,
    outcome_name: str = "outcome",
) -> None:
    """Fit a logistic regression of a boolean ``outcome``, and save it as an MLlib pipeline.

    Each feature is a list of columns to cross, with one coefficient per label combination. Rows with a
    null outcome are dropped. Identical rows are aggregated into weights first, so the input is scanned once
    regardless of the number of iterations. ``outcome_name`` is saved with the model; see :func:`is_trained_for`.
    """
    spark = df.sparkSession
    columns = sorted({name for feature in features for name in feature})
    observations = (
        df.filter(outcome.isNotNull())
        .groupBy(*columns, outcome.cast("double").alias("_outcome"))
        .agg(count("*").cast("double").alias("_weight"))
    )
    pseudo_observations = create_local_df(
        spark,
        [(0.0, _PSEUDO_OBSERVATION_WEIGHT), (1.0, _PSEUDO_OBSERVATION_WEIGHT)],
        "_outcome double, _weight double",
    )
    training_df = materialize(
        observations.unionByName(
            pseudo_observations.coalesce(1), allowMissingColumns=True
        )
    )
    total_weight = training_df.agg(F.sum("_weight")).first()[0]

    hash_exprs = {
        f"_code_{index}": _label_hash_sql(feature)
        for index, feature in enumerate(features)
    }
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in hash_exprs.items())
    stages = [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        FeatureHasher(
            inputCols=[*hash_exprs],
            categoricalCols=[*hash_exprs],
            outputCol="_features",
            numFeatures=_N_FEATURES,
        ),
        LogisticRegression(
            featuresCol="_features",
            labelCol="_outcome",
            weightCol="_weight",
            probabilityCol="_probability",
            rawPredictionCol="",
            predictionCol="",
            regParam=1 / (_PRIOR_VARIANCE * total_weight),
            standardization=False,
            tol=1e-4,
        ),
    ]
    model = Pipeline(stages=stages).fit(training_df)

    def save(staging_path: str) -> None:
        model.save(staging_path)
        Folder(spark, staging_path).mark_complete(_OUTCOME_MARKER + outcome_name)

    publish(Folder(spark, path), save, overwrite)


def is_trained_for(model_dir: Folder, outcome_name: str) -> bool:
    """Return whether the saved model was trained to predict ``outcome_name``."""
    return model_dir.is_complete(_OUTCOME_MARKER + outcome_name)


def score_risk(df: DataFrame, attributes: Sequence[str], path: str) -> DataFrame:
    """Add ``risk``, the outcome probability predicted by the model saved at ``path``.

    Each distinct combination of ``attributes`` is scored once. They must include all of the model's input columns.
    """
    predictions = PipelineModel.load(path).transform(df.select(*attributes).distinct())
    risks = predictions.select(
        *attributes, vector_to_array(col("_probability"))[1].alias("risk")
    )
    return join_aggregate(df, risks, attributes)


def _label_hash_sql(columns: Sequence[str]) -> str:
    """Build a SQL expression that hashes the columns. ``xxhash64`` skips nulls, so null flags are included."""
    return (
        "xxhash64(" + ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns) + ")"
    )
