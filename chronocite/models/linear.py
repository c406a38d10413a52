"""Assemble feature vectors for MLlib linear models and convert fitted coefficients to SQL."""

from collections.abc import Iterable

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GeneralizedLinearRegressionModel,
    LinearRegressionModel,
)
from pyspark.sql import DataFrame


def assemble_features(rows: DataFrame, feature_cols: Iterable[str]) -> DataFrame:
    """Return the ``(features, label)`` columns that an MLlib estimator expects."""
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return assembler.transform(rows).select("features", "label")


def linear_predictor_sql(
    model: LinearRegressionModel | GeneralizedLinearRegressionModel,
    feature_cols: Iterable[str],
) -> str:
    """Return the fitted linear predictor as SQL, so scoring needs no vectors or model object."""
    coefficients = zip(model.coefficients.toArray().tolist(), feature_cols, strict=True)
    terms = (f"{weight}D * {name}" for weight, name in coefficients)
    return " + ".join([f"{model.intercept}D", *terms])
