"""Cross-fitting: out-of-fold predictions from models that were not trained on the row's own label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    exp,
    lit,
    log,
    pmod,
    struct,
    when,
    xxhash64,
)

from cohortloom.functions.missing import clamp, get_clean_column
from cohortloom.models.newton import linear_score
from cohortloom.runtime import run_in_parallel, materialize

NUM_FOLDS = 5


def cross_fit(
    df: DataFrame,
    key: str,
    estimator: LinearRegression | LogisticRegression,
    name: str,
    *,
    features: Sequence[Column],
    label: Column,
    weight: Column | None = None,
) -> DataFrame:
    """Add column ``name`` with each row's linear score from a model trained on the labelled rows of the other folds.

    Folds are assigned by hashing the key, so they are deterministic across runs. Features must be finite. The score
    is null only when the other folds contain no labelled rows.
    """
    prepared_df = df.select(
        struct("*").alias("row"),
        array(*features).cast("array<double>").alias("inputs"),
        label.cast("double").alias("label"),
        (lit(1.0) if weight is None else weight).alias("weight"),
        pmod(xxhash64(get_clean_column(df, key)), NUM_FOLDS).alias("fold"),
    )
    folds_df = materialize(prepared_df, "folds")
    labelled_df = folds_df.filter("label IS NOT NULL").withColumn(
        "features", array_to_vector(col("inputs"))
    )
    folds_with_labels = set(labelled_df.agg(collect_set("fold")).first()[0])
    terms = [f"inputs[{index}]" for index in range(len(features))]

    def score_fold(fold: int) -> Column:
        if not folds_with_labels - {fold}:
            return lit(None).cast("double")
        model = estimator.copy().fit(labelled_df.filter(col("fold") != fold))
        return when(
            col("fold") == fold,
            linear_score(terms, model.coefficients.toArray()) + model.intercept,
        )

    return folds_df.select(
        "row.*",
        coalesce(*run_in_parallel(df.sparkSession, score_fold, range(NUM_FOLDS))).alias(
            name
        ),
    )


def cross_fitted_risk(
    df: DataFrame, key: str, outcome: str, features: Sequence[Column]
) -> DataFrame:
    """Add ``risk``, the out-of-fold logistic regression probability that the binary ``outcome`` is 1."""
    estimator = LogisticRegression(family="binomial", regParam=0.01, tol=1e-4)
    scored_df = cross_fit(
        df,
        key,
        estimator,
        "risk",
        features=features,
        label=get_clean_column(df, outcome),
    )
    log_odds = coalesce("risk", lit(0.0))
    return scored_df.withColumn("risk", 1 / (1 + exp(-log_odds)))


def impute_positive(
    df: DataFrame,
    key: str,
    target: str,
    features: Sequence[Column],
    valid_range: tuple[float, float],
) -> DataFrame:
    """Add ``predicted``, an out-of-fold estimate of a positive, right-skewed ``target``.

    Fits a linear regression to the log-transformed target. Values outside ``valid_range``, such as placeholders, get
    a near-zero weight, so they matter only when there is no other training data. Predictions are clamped to the range.
    """
    value = get_clean_column(df, target)
    estimator = LinearRegression(solver="normal", regParam=0.001, weightCol="weight")
    label = log(clamp(value, *valid_range))
    weight = when(value.between(*valid_range), 1.0).otherwise(1e-6)
    scored_df = cross_fit(
        df, key, estimator, "predicted", features=features, label=label, weight=weight
    )
    return scored_df.withColumn("predicted", clamp(exp("predicted"), *valid_range))
