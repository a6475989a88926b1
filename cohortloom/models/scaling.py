"""Feature standardization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, stddev_pop

from cohortloom.functions.missing import get_clean_column


def compute_moments(df: DataFrame, names: Sequence[str]) -> list[tuple[float, float]]:
    """Return the mean and population standard deviation of each column, or zeros if it has no non-missing values."""
    stats_df = df.agg(
        *[
            array(
                avg(get_clean_column(df, name)), stddev_pop(get_clean_column(df, name))
            )
            for name in names
        ]
    )
    return [(mean or 0.0, stddev or 0.0) for mean, stddev in stats_df.first()]


def standardize_columns(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """Return a z-score expression for each column. A constant column becomes 0."""
    return [
        (get_clean_column(df, name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(names, compute_moments(df, names))
    ]
