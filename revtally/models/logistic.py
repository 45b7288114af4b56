"""Probability estimation with regularized logistic regression."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REGULARISATION = 0.01
# Partial sums are merged in nondeterministic order. Rounding drops the digits that this can affect.
COEFFICIENT_PLACES = 6


def log1p_clipped(amount: Column | str) -> Column:
    """Return log(1 + amount) to dampen mistyped values, treating nulls and negatives as 0."""
    return F.log1p(F.greatest(amount, F.lit(0)))


def fit_probability(training: DataFrame, inputs: list[str]) -> Column:
    """Fit the boolean `label` on non-null numeric features and return its predicted probability.

    The result is a plain column expression over `inputs`, so scoring ships no model to the
    executors. Unless the training data contains both classes, it is the Laplace-smoothed positive
    rate.
    """
    num_rows, num_positives = training.agg(F.count("*"), F.count_if("label")).first()
    if num_positives in (0, num_rows):
        return F.lit((num_positives + 1) / (num_rows + 2))
    assembled = VectorAssembler(inputCols=inputs, outputCol="features").transform(
        training
    )
    model = LogisticRegression(regParam=REGULARISATION, tol=1e-4).fit(
        assembled.select("features", F.col("label").cast("double"))
    )
    log_odds = F.lit(round(model.intercept, COEFFICIENT_PLACES))
    for name, coefficient in zip(inputs, model.coefficients.toArray().tolist()):
        log_odds += F.col(name) * round(coefficient, COEFFICIENT_PLACES)
    return 1 / (1 + F.exp(-log_odds))
