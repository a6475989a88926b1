"""Propensity score weighting to balance covariates between treated and control groups."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    expr,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from cohortloom.functions.missing import clamp, get_clean_column
from cohortloom.models.newton import (
    linear_score,
    minimise,
    outer_product_sums,
    symmetric_from_upper,
)
from cohortloom.models.scaling import standardize_columns
from cohortloom.operators.cleaning import drop_missing
from cohortloom.runtime import materialize

# Keeps propensity scores strictly between 0 and 1 in floating point.
MAX_LOG_ODDS = 20.0

# L2 penalty per row. Keeps coefficients finite under perfect separation, and is too small to affect covariate balance.
RIDGE_PENALTY = 1e-3


def propensity_weights(
    df: DataFrame, treatment: str, features: Sequence[str]
) -> DataFrame:
    """Drop incomplete rows, then add the ``propensity`` that ``treatment`` is 1 and the inverse-probability ``weight``.

    The logistic model is fitted for covariate balance rather than prediction (Imai and Ratkovic, "Covariate
    balancing propensity score", 2014): the gradient of its loss is the difference between the two groups'
    weighted feature sums, so at the optimum their weighted means agree.
    """
    complete_df = materialize(drop_missing(df, [treatment, *features]), "propensity")
    scaled_cols = [f"_x{index}" for index in range(len(features))]
    terms = ["1", *scaled_cols]
    is_treated = get_clean_column(complete_df, treatment) == 1
    scaled_df = complete_df.withColumns(
        dict(zip(scaled_cols, standardize_columns(complete_df, features)))
    )
    scaled_df = scaled_df.withColumn("_sign", when(is_treated, 1.0).otherwise(-1.0))
    imbalance_expr = array(
        *[expr(f"sum(_sign * (1 + _odds_against) * {term})") for term in terms]
    )
    agg_exprs = [
        count("*"),
        expr("sum(_odds_against - _margin)"),
        imbalance_expr,
        outer_product_sums("_odds_against", terms),
    ]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        scored_df = scaled_df.withColumn(
            "_margin", col("_sign") * linear_score(terms, params)
        )
        scored_df = scored_df.withColumn("_odds_against", exp(-col("_margin")))
        n_rows, loss, imbalance, hessian_upper = scored_df.agg(*agg_exprs).first()
        return (
            loss / n_rows + RIDGE_PENALTY * params @ params / 2,
            RIDGE_PENALTY * params - np.array(imbalance) / n_rows,
            symmetric_from_upper(np.array(hessian_upper), len(terms)) / n_rows
            + RIDGE_PENALTY * np.eye(len(terms)),
        )

    initial_params = np.zeros(len(terms))
    coefficients = (
        initial_params
        if complete_df.isEmpty()
        else minimise(objective, initial_params, tolerance=1e-5)
    )
    log_odds = clamp(linear_score(terms, coefficients), -MAX_LOG_ODDS, MAX_LOG_ODDS)
    assignment_prob = when(is_treated, col("propensity")).otherwise(
        1 - col("propensity")
    )
    weighted_df = scaled_df.withColumn(
        "propensity", 1 / (1 + exp(-log_odds))
    ).withColumn("weight", 1 / assignment_prob)
    return weighted_df.drop("_sign", *scaled_cols)


def covariate_balance(
    weighted_df: DataFrame, treatment: str, features: Sequence[str]
) -> DataFrame:
    """Return the standardized mean difference (treated minus control) per ``feature``, before and after weighting."""
    is_treated = get_clean_column(weighted_df, treatment) == 1

    def standardized_mean_difference(value: Column, weight: Column) -> Column:
        treated_mean, control_mean = (
            F.sum(when(in_group, weight * value)) / F.sum(when(in_group, weight))
            for in_group in (is_treated, ~is_treated)
        )
        return try_divide(treated_mean - control_mean, stddev_pop(value))

    balance_structs = [
        struct(
            lit(name).alias("feature"),
            standardized_mean_difference(
                get_clean_column(weighted_df, name), lit(1.0)
            ).alias("raw_difference"),
            standardized_mean_difference(
                get_clean_column(weighted_df, name), col("weight")
            ).alias("weighted_difference"),
        )
        for name in features
    ]
    return weighted_df.agg(array(*balance_structs).alias("lines")).select(
        inline("lines")
    )
