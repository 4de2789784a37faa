"""Logistic regression model for the probability that a logo-word pair is correct."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ignore very short texts, which are substrings of almost any class name.
_MATCHES_BRAND = (
    "int(length(trim(text)) > 2 AND contains(lower(class_name), lower(trim(text))))"
)
_IS_MENTION = "int(contains(lower(class_name), 'mention'))"
_BASE_FEATURES = ("conf - 0.75D", "conf_ocr / 100 - 0.75D", "iou - 0.8D", _IS_MENTION)
# Interaction terms let each base feature have a different weight when the word matches the logo's brand.
FEATURES = (
    *_BASE_FEATURES,
    _MATCHES_BRAND,
    *(f"({expr}) * {_MATCHES_BRAND}" for expr in _BASE_FEATURES),
    "ln(1 + length(text))",
)


def _with_features(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(FEATURES)})"))
    )


def fit(pairs: DataFrame) -> GeneralizedLinearRegressionModel:
    """Fit on pairs labelled with ``is_right``. Each Newton iteration is one aggregation over the cached features."""
    examples = (
        _with_features(pairs)
        .selectExpr("features", "double(is_right) AS target")
        .persist()
    )
    try:
        return GeneralizedLinearRegression(
            family="binomial",
            labelCol="target",
            predictionCol="learned_prob",
            regParam=1e-3,
            tol=1e-3,
            maxIter=10,
        ).fit(examples)
    finally:
        examples.unpersist()


def load(path: str) -> GeneralizedLinearRegressionModel:
    return GeneralizedLinearRegressionModel.load(path)


def predict(pairs: DataFrame, model: GeneralizedLinearRegressionModel) -> DataFrame:
    """Add the predicted probability as ``learned_prob``."""
    return model.transform(_with_features(pairs)).drop("features")
