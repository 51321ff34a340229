"""Logistic regression that returns the fitted model as a plain column expression."""

from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import is_finite


def fit_logistic_regression(
    train_df: DataFrame, features: Mapping[str, Column], label_col: str
) -> Column:
    """Fit a boolean label and return its probability expression for any DataFrame with these columns.

    Iteratively reweighted least squares converges in a few passes, each a small distributed
    aggregation. The L2 penalty is a standard normal prior on each weight, which stabilizes tiny or
    separable training sets. Null or non-finite features are imputed as 0, so the result is never null.
    """
    n_rows, n_positives = train_df.agg(F.count("*"), F.count_if(label_col)).first()
    if n_positives in (0, n_rows):
        return F.lit((n_positives + 1) / (n_rows + 2))

    values = [
        F.when(is_finite(value), value).otherwise(0.0) for value in features.values()
    ]
    examples = train_df.select(
        array_to_vector(F.array(*values)).alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )
    model = GeneralizedLinearRegression(family="binomial", regParam=1 / n_rows).fit(
        examples
    )
    # Round away floating-point noise from summation order so the same data gives the same model.
    intercept, *weights = (
        round(float(w), 6) for w in (model.intercept, *model.coefficients)
    )
    log_odds = sum(
        (weight * value for weight, value in zip(weights, values)), F.lit(intercept)
    )
    return 1 / (1 + F.exp(-log_odds))
