"""Logistic regression shared by the binary classification models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit


def fit_classifier(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    reg_param: float = 0.005,
) -> Column:
    """Fit the boolean ``label_col`` and return the predicted probability as an expression over ``feature_cols``.

    If either class is missing from the training data, return a smoothed constant probability instead.
    """
    positives, total = train_df.agg(count_if(label_col), count("*")).first()
    if positives in (0, total):
        return lit((positives + 1) / (total + 2))
    examples = train_df.select(
        array_to_vector(
            array(*[col(name).cast("double") for name in feature_cols])
        ).alias("features"),
        col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=reg_param, tol=1e-4).fit(examples)
    terms = (
        col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients.toArray())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
