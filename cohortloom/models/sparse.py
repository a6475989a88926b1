"""Multiplication of a sparse entity-by-feature matrix by per-feature vectors, without shuffling the matrix."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lit
from pyspark.sql.types import ArrayType, DoubleType

from cohortloom.operators.neighbours import Batches, as_lists, as_matrix, rebatch
from cohortloom.runtime import (
    materialize_and_broadcast,
    materialize,
    pickle_module_by_value,
)

pickle_module_by_value(__name__)

MAX_BROADCAST_FEATURES = 100_000
LEVELS_AT_ONCE = 50_000


class SparseMatrix:
    """A sparse matrix of (``entity``, ``feature``, ``level``) rows; an entity's rows are contiguous in one partition.

    ``features`` lists each ``feature`` with its number of ``entities``. The vectors of the most frequent features are
    broadcast, and entities that have only those features are multiplied map-side. The remaining entities are
    materialized once and fall back to joins, with the same result.
    """

    def __init__(self, entries_df: DataFrame, features: DataFrame):
        top_features_df = features.orderBy(desc("entities"), "feature").limit(
            MAX_BROADCAST_FEATURES
        )
        self._levels = entries_df
        self._common = materialize_and_broadcast(top_features_df.select("feature"))
        self._aside = None
        if features.count() > MAX_BROADCAST_FEATURES:
            common_features = np.sort(self._common.toArrow()["feature"].to_numpy())

            def filter_fallback_entities(batches: Batches) -> Batches:
                return (
                    batch.filter(~_covered(batch, common_features)[0])
                    for batch in _rebatch_by_entity(batches)
                )

            self._aside = materialize(
                entries_df.mapInArrow(filter_fallback_entities, entries_df.schema),
                "rare-levels",
            )

    def scores(self, loadings_df: DataFrame, vector_size: int) -> DataFrame:
        """Compute ``X @ V``: the ``vector`` of each ``entity`` is the level-weighted sum of its features' loadings."""
        broadcast_loadings = self._levels.sparkSession.sparkContext.broadcast(
            self._common_axes(loadings_df)
        )

        def multiply(batches: Batches) -> Batches:
            common_features, loadings = broadcast_loadings.value
            for entities, row_idx, col_idx, values in _iter_coo_slices(
                batches, common_features
            ):
                scores = np.column_stack(
                    [
                        np.bincount(row_idx, values * component[col_idx])
                        for component in loadings
                    ]
                )
                yield pa.record_batch({"entity": entities, "vector": as_lists(scores)})

        schema = self._levels.select("entity").schema.add(
            "vector", ArrayType(DoubleType())
        )
        scores_df = self._levels.mapInArrow(multiply, schema)
        return (
            scores_df
            if self._aside is None
            else scores_df.union(self._joined_scores(loadings_df, vector_size))
        )

    def next_axes(self, loadings_df: DataFrame, vector_size: int) -> DataFrame:
        """Compute ``X.T @ X @ V``: the ``vector`` of each ``feature`` is the level-weighted sum of entity scores."""
        broadcast_loadings = self._levels.sparkSession.sparkContext.broadcast(
            self._common_axes(loadings_df)
        )

        def multiply(batches: Batches) -> Batches:
            common_features, loadings = broadcast_loadings.value
            totals = np.zeros(loadings.shape)
            seen = np.zeros(len(common_features), bool)
            for _, row_idx, col_idx, values in _iter_coo_slices(
                batches, common_features
            ):
                seen[col_idx] = True
                for component, total in zip(loadings, totals):
                    total += np.bincount(
                        col_idx,
                        values
                        * np.bincount(row_idx, values * component[col_idx])[row_idx],
                        len(total),
                    )
            if seen.any():
                yield pa.record_batch(
                    {
                        "feature": common_features[seen],
                        "vector": as_lists(totals.T[seen]),
                    }
                )

        partials_df = self._levels.mapInArrow(
            multiply, "feature long, vector array<double>"
        )
        if self._aside is not None:
            scored_df = self._aside.join(
                self._joined_scores(loadings_df, vector_size), "entity"
            )
            partials_df = partials_df.union(
                _sum_vectors(scored_df, "feature", col("level"), vector_size)
            )
        return _sum_vectors(partials_df, "feature", lit(1.0), vector_size)

    def _common_axes(self, loadings_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Collect the sorted IDs of the most frequent features and their loadings, with one row per component."""
        table = (
            loadings_df.join(self._common, "feature", "left_semi")
            .toArrow()
            .sort_by("feature")
        )
        return (
            table["feature"].to_numpy(),
            as_matrix(table["vector"].combine_chunks()).T.copy(),
        )

    def _joined_scores(self, loadings_df: DataFrame, vector_size: int) -> DataFrame:
        return _sum_vectors(
            self._aside.join(loadings_df, "feature"),
            "entity",
            col("level"),
            vector_size,
        )


def _sum_vectors(
    rows: DataFrame, group_col: str, factor: Column, vector_size: int
) -> DataFrame:
    sum_exprs = [F.sum(factor * col("vector")[axis]) for axis in range(vector_size)]
    return rows.groupBy(group_col).agg(array(*sum_exprs).alias("vector"))


def _rebatch_by_entity(batches: Batches) -> Batches:
    """Rebatch on entity boundaries, so that no entity spans two batches."""
    carryover = []
    for batch in rebatch(batches, LEVELS_AT_ONCE):
        batch = pa.concat_batches([*carryover, batch])
        last_entity_start = np.flatnonzero(_entity_start_mask(batch))[-1]
        carryover = [batch[last_entity_start:]]
        if last_entity_start:
            yield batch[:last_entity_start]
    yield from carryover


def _entity_start_mask(batch: pa.RecordBatch) -> np.ndarray:
    """Return a boolean mask that marks the first row of each entity."""
    entities = batch["entity"]
    return np.append(
        True, pc.not_equal(entities[1:], entities[:-1]).to_numpy(zero_copy_only=False)
    )


def _covered(
    batch: pa.RecordBatch, common_features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of rows whose entity has only common features, and each row's index into ``common_features``."""
    features = batch["feature"].to_numpy()
    entity_idx = _entity_start_mask(batch).cumsum()
    col_idx = np.searchsorted(common_features, features).clip(
        max=len(common_features) - 1
    )
    return (
        np.bincount(entity_idx, common_features[col_idx] != features)[entity_idx] == 0,
        col_idx,
    )


def _iter_coo_slices(
    batches: Batches, common_features: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield COO slices (entities, row indices, column indices, values) for entities that have only common features."""
    for batch in _rebatch_by_entity(batches):
        is_covered, col_idx = _covered(batch, common_features)
        if is_covered.any():
            batch = batch.filter(is_covered)
            start_mask = _entity_start_mask(batch)
            yield batch["entity"].filter(start_mask), start_mask.cumsum() - 1, col_idx[
                is_covered
            ], batch["level"].to_numpy()
