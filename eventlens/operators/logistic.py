"""Train, save and apply a logistic regression model on named feature columns."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.storage.files import Location


def train(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label: Column,
    model_dir: str,
    reg_param: float = 0.01,
) -> str:
    """Fit a model, save it as the next version under ``model_dir`` and return its path.

    One all-zero example per class acts as a prior, which keeps the coefficients finite when the
    training set is small or has no variation.
    """
    spark = examples.sparkSession
    labelled_df = examples.select(label.cast("double").alias("label"), *feature_cols)
    prior_df = spark.range(2, numPartitions=1).select(
        F.col("id").alias("label"), *(F.lit(0.0).alias(f) for f in feature_cols)
    )
    training_df = labelled_df.unionByName(prior_df).select(
        "label", _assemble_features(feature_cols)
    )
    model = LogisticRegression(regParam=reg_param, maxIter=50, tol=1e-4).fit(
        training_df
    )
    path = _next_version_path(spark, model_dir)
    model.save(path)
    return path


def score(
    df: DataFrame, feature_cols: Sequence[str], model_path: str, output_col: str
) -> DataFrame:
    """Add the saved model's predicted probability as ``output_col``, clipped to lie strictly between 0 and 1."""
    scored_df = LogisticRegressionModel.load(model_path).transform(
        df.select("*", _assemble_features(feature_cols))
    )
    probability = F.least(
        F.greatest(vector_to_array(F.col("probability"))[1], F.lit(1e-6)),
        F.lit(1 - 1e-6),
    )
    return scored_df.select(*df.columns, probability.alias(output_col))


def _assemble_features(feature_cols: Sequence[str]) -> Column:
    return array_to_vector(F.array(*feature_cols)).alias("features")


def _next_version_path(spark: SparkSession, model_dir: str) -> str:
    versions = [
        int(name[1:])
        for name in Location(spark, model_dir).names()
        if name[1:].isdigit()
    ]
    return f"{model_dir}/v{max(versions, default=0) + 1}"
