"""Clustering and nearest-neighbour search using Euclidean distance over standardized features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from cohortloom.functions.names import column
from cohortloom.models.scaling import standardize_columns
from cohortloom.operators.cleaning import drop_missing, select_columns
from cohortloom.operators.neighbours import nearest_neighbours
from cohortloom.runtime import materialize


def _points(df: DataFrame, key: str, features: Sequence[str]) -> DataFrame:
    complete_df = materialize(
        drop_missing(select_columns(df, [key, *features])), "points"
    )
    return complete_df.select(
        column(key), array(*standardize_columns(complete_df, features)).alias("_point")
    )


def cluster(
    df: DataFrame, key: str, features: Sequence[str], k: int, seed: int = 0
) -> DataFrame:
    """Return each row's key and k-means ``cluster`` (0 to ``k - 1``). Rows with missing values are dropped."""
    points = _points(df, key, features).withColumn(
        "features", array_to_vector(col("_point"))
    )
    if points.isEmpty():
        return points.select(column(key), lit(0).alias("cluster"))
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(
        k=k, seed=seed, maxIter=100, tol=5e-3, solver="row", predictionCol="cluster"
    ).fit(points)
    return model.transform(points).select(column(key), "cluster")


def most_similar(df: DataFrame, key: str, features: Sequence[str], k: int) -> DataFrame:
    """Find each row's ``k`` exact nearest neighbours, excluding itself. Rows with missing values are dropped.

    The result has the columns ``key``, ``rank``, ``neighbour_id`` and ``distance``.
    """
    return nearest_neighbours(_points(df, key, features), key, "_point", k)
