"""Distributed k-nearest-neighbour search that avoids an all-pairs comparison."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, inline, row_number, xxhash64
from pyspark.sql.types import ArrayType, DoubleType, StructType

from cohortloom.errors import SpecError
from cohortloom.functions.missing import get_column_type, get_clean_column
from cohortloom.functions.names import ColumnNames, as_list
from cohortloom.operators.centroids import CentroidCells
from cohortloom.operators.kdtree import PointIndex
from cohortloom.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

# Cell count and cell size both scale with the square root of the row count until cells reach this size.
ROWS_PER_CELL = 100_000
MIN_ROWS_PER_CELL = 256
MAX_CELLS = 1 << 15
SAMPLED_ROWS_PER_CELL = 32
QUERY_BATCH_ROWS = 4096
# Cells are grouped into one region per core, or into more regions if they would exceed this size.
ROWS_PER_REGION = 500_000
PROBE_BATCH_ROWS = 50_000

Batches = Iterator[pa.RecordBatch]


def nearest_neighbours(
    df: DataFrame,
    key: str,
    vector: str,
    k: int,
    *,
    slack: float = 0.0,
    carry: ColumnNames = (),
) -> DataFrame:
    """Return each row's ``k`` nearest Euclidean neighbours as ``key``, ``rank``, ``neighbour_id``, ``distance``.

    ``key`` must be unique and ``vector`` an array of finite doubles. Centroids fitted to a sample partition the space
    into cells. The first pass searches each row's own cell to bound its search radius. The second pass probes only
    the other cells that intersect that radius. A row is shuffled once to each region (a group of adjacent cells),
    regardless of how many cells it probes there. Cells depend only on the data and regions only distribute the work,
    so the result is independent of the cluster and the partitioning.

    The search is exact by default. In high dimensions many cells intersect the radius, so ``slack`` trades accuracy
    for speed: each neighbour is then at most ``1 + slack`` times as far as the true neighbour of the same rank.
    ``df`` is read several times, so pass a materialized table.

    Each neighbour's ``carry`` columns are returned as ``neighbour_<name>``, which avoids a later join against
    ``k`` times as many rows.
    """
    if k < 1 or slack < 0:
        raise SpecError("k must be at least 1 and slack must not be negative")
    salt = xxhash64("id")
    carry_cols = {f"carried_{index}": name for index, name in enumerate(as_list(carry))}
    points_df = df.select(
        get_clean_column(df, key).alias("id"),
        get_clean_column(df, vector).cast("array<double>").alias("vector"),
        *(
            get_clean_column(df, name).alias(alias)
            for alias, name in carry_cols.items()
        ),
    )
    salted_df = points_df.withColumn("salt", salt)
    row_count, min_salt = salted_df.agg(count("*"), F.min("salt")).first()
    cells = _fit_cells(salted_df, row_count, min_salt)
    regions = cells.regions(
        max(
            df.sparkSession.sparkContext.defaultParallelism,
            math.ceil(row_count / ROWS_PER_REGION),
        )
    )
    search = _CellSearch(cells, regions, k, slack)
    assigned_schema = StructType(list(points_df.schema)).add("cell", "long")
    routing_ddl = "region long, visitor boolean, visits array<int>, to_beat double, found array<int>, distances array<double>"
    routed_schema = StructType([*assigned_schema, *StructType.fromDDL(routing_ddl)])
    candidate_schema = StructType().add("id", get_column_type(df, key))
    candidate_schema.add("neighbour_id", ArrayType(get_column_type(df, key))).add(
        "distance", ArrayType(DoubleType())
    )
    for alias, name in carry_cols.items():
        candidate_schema.add(alias, ArrayType(get_column_type(df, name)))
    # These rows are small but compute-intensive, so use one task per cell, then one per region, regardless of size.
    pairs_df = (
        salted_df.mapInArrow(search.assign, assigned_schema)
        .repartitionById(cells.count, col("cell").cast("int"))
        .sortWithinPartitions("cell")
        .withColumn("salt", salt)
        .mapInArrow(search.search_homes, routed_schema)
        .repartitionById(int(regions.max()) + 1, col("region").cast("int"))
        .sortWithinPartitions("region", "visitor", "cell")
        .withColumn("salt", salt)
        .mapInArrow(search.receive_visitors, candidate_schema)
        .repartition("id")
        .select("id", inline(arrays_zip(*candidate_schema.names[1:])))
    )
    rank = row_number().over(
        Window.partitionBy("id").orderBy("distance", "neighbour_id")
    )
    neighbour_cols = [
        col(alias).alias(f"neighbour_{name}") for alias, name in carry_cols.items()
    ]
    ranked_df = pairs_df.select(
        col("id").alias(key),
        rank.alias("rank"),
        "neighbour_id",
        "distance",
        *neighbour_cols,
    )
    return ranked_df.filter(col("rank") <= k)


def _fit_cells(
    points_df: DataFrame, row_count: int, min_salt: int | None
) -> CentroidCells:
    """Fit centroids to the rows in a salt range starting at ``min_salt``. ``MAX_CELLS`` bounds the sample size."""
    if not row_count:
        return CentroidCells(np.zeros((1, 1)), np.zeros(1, np.int64), 1)
    num_cells = min(
        MAX_CELLS,
        max(1, math.isqrt(row_count // MIN_ROWS_PER_CELL), row_count // ROWS_PER_CELL),
    )
    max_salt = min(
        min_salt + (num_cells * SAMPLED_ROWS_PER_CELL << 64) // row_count, 2**63 - 1
    )
    sample = points_df.filter(col("salt") <= max_salt).toArrow()
    vectors = as_matrix(sample["vector"].combine_chunks())
    salts = sample["salt"].to_numpy()
    return CentroidCells(vectors, salts, max(1, len(sample) // num_cells))


@dataclass(frozen=True)
class _CellSearch:
    """Executor-side search. Each task holds one cell or region in memory at a time and streams queries against it."""

    cells: CentroidCells
    regions: np.ndarray
    k: int
    slack: float

    def assign(self, batches: Batches) -> Batches:
        for batch in batches:
            yield batch.append_column(
                "cell", self.cells.locate(*_vectors_and_salts(batch))
            ).drop_columns("salt")

    def search_homes(self, batches: Batches) -> Batches:
        """Yield each row with its same-cell neighbours, plus a copy without them for each other region it probes."""
        for (cell,), cell_batches in _group_sorted_batches(batches, "cell"):
            points, index = self._settle(cell_batches)
            vectors, salts = _vectors_and_salts(points)
            all_rows = np.arange(len(points))
            neighbours, distances = index.search(
                vectors, salts, all_rows, np.full(len(points), np.inf)
            )
            for chunk in np.array_split(all_rows, len(points) // QUERY_BATCH_ROWS + 1):
                chunk_rows, regions, probe_cells = self._routes(
                    vectors[chunk], distances[chunk, -1], cell
                )
                rows, is_local = chunk[chunk_rows], regions == self.regions[cell]
                routing_cols = {
                    "region": regions,
                    "visitor": ~is_local,
                    "visits": probe_cells,
                    "to_beat": distances[rows, -1],
                    "found": _split_into_lists(
                        neighbours[rows[is_local]].ravel().astype(np.int32),
                        is_local * self.k,
                    ),
                    "distances": _split_into_lists(
                        distances[rows[is_local]].ravel(), is_local * self.k
                    ),
                }
                point_cols = {
                    name: points[name].take(rows)
                    for name in points.column_names
                    if name != "salt"
                }
                yield pa.record_batch(point_cols | routing_cols)

    def _routes(
        self, vectors: np.ndarray, radii: np.ndarray, own_cell: int
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return (row index, region) pairs and the cells to probe for each. A row's own region is always included."""
        probe_rows, target_cells = self.cells.reach(
            vectors, radii / (1 + self.slack), own_cell
        )
        probe_routes = probe_rows * self.cells.count + self.regions[target_cells]
        local_routes = (
            np.arange(len(vectors)) * self.cells.count + self.regions[own_cell]
        )
        routes, sizes = np.unique(
            np.concatenate([local_routes, probe_routes]), return_counts=True
        )
        rows, regions = np.divmod(routes, self.cells.count)
        probe_cells = target_cells[np.argsort(probe_routes, kind="stable")].astype(
            np.int32
        )
        return (
            rows,
            regions,
            _split_into_lists(probe_cells, sizes - (regions == self.regions[own_cell])),
        )

    def receive_visitors(self, batches: Batches) -> Batches:
        """Yield the neighbours in each region, first for its own rows and then for queries from other regions."""
        indexed_region, indexed_cells = None, {}
        for (region, is_remote), region_batches in _group_sorted_batches(
            batches, "region", "visitor"
        ):
            if not is_remote:
                indexed_region, indexed_cells = region, {
                    cell: self._settle(rows)
                    for (cell,), rows in _group_sorted_batches(region_batches, "cell")
                }
                region_batches = [points for points, _ in indexed_cells.values()]
            for queries in (
                rebatch(region_batches, PROBE_BATCH_ROWS)
                if region == indexed_region
                else ()
            ):
                yield self._nearest(
                    queries,
                    pa.concat_batches(list(self._candidates(queries, indexed_cells))),
                )

    def _candidates(
        self,
        queries: pa.RecordBatch,
        indexed_cells: dict[int, tuple[pa.RecordBatch, PointIndex]],
    ) -> Batches:
        """Yield candidate pairs from each query's own cell (found in the first pass) and from the cells it probes."""
        (vectors, salts), radii = (
            _vectors_and_salts(queries),
            queries["to_beat"].to_numpy(),
        )
        probe_rows = queries["visits"].value_parent_indices().to_numpy()
        probe_cells = queries["visits"].flatten().to_numpy()
        for cell, (points, index) in indexed_cells.items():
            if len(rows := np.flatnonzero(queries["cell"].to_numpy() == cell)):
                yield _pairs(
                    rows,
                    points,
                    *(
                        as_matrix(queries[name].take(rows))
                        for name in ("found", "distances")
                    ),
                )
            if len(rows := probe_rows[probe_cells == cell]):
                neighbours, distances = index.search(
                    vectors[rows], salts[rows], np.full(len(rows), -1), radii[rows]
                )
                yield _pairs(rows, points, neighbours, distances)

    def _nearest(
        self, queries: pa.RecordBatch, pairs: pa.RecordBatch
    ) -> pa.RecordBatch:
        """Return one row per query that has candidates, with its ``k`` nearest in list columns."""
        pairs = pairs.sort_by(
            [(name, "ascending") for name in ("asker", "distance", "neighbour_id")]
        )
        query_rows, starts, sizes = np.unique(
            pairs["asker"].to_numpy(), return_index=True, return_counts=True
        )
        top_k = pairs.drop_columns("asker").filter(
            np.arange(len(pairs)) - np.repeat(starts, sizes) < self.k
        )
        list_cols = {
            name: _split_into_lists(top_k[name], np.minimum(sizes, self.k))
            for name in top_k.column_names
        }
        return pa.record_batch({"id": queries["id"].take(query_rows), **list_cols})

    def _settle(
        self, batches: Iterable[pa.RecordBatch]
    ) -> tuple[pa.RecordBatch, PointIndex]:
        """Return a cell's rows and an index over them. Rows are sorted by ID so positions match in both passes."""
        points = pa.concat_batches(list(batches)).sort_by("id")
        return points, PointIndex(*_vectors_and_salts(points), self.k, self.slack)


def _group_sorted_batches(
    batches: Batches, *keys: str
) -> Iterator[tuple[list, Batches]]:
    """Group consecutive rows of sorted batches by the ``keys`` columns."""

    def split_at_key_changes() -> Batches:
        for batch in filter(len, batches):
            values = np.stack(
                [batch[key].to_numpy(zero_copy_only=False) for key in keys]
            )
            boundaries = [
                0,
                *(np.flatnonzero(np.diff(values).any(axis=0)) + 1),
                len(batch),
            ]
            yield from (
                batch[start:end] for start, end in zip(boundaries, boundaries[1:])
            )

    return groupby(
        split_at_key_changes(), lambda batch: [batch[key][0].as_py() for key in keys]
    )


def rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Batches:
    """Yield batches of ``size`` rows each. The last batch may be smaller."""
    buffer, remaining = [], size
    for batch in batches:
        while len(batch) >= remaining:
            yield pa.concat_batches([*buffer, batch[:remaining]])
            batch = batch[remaining:]
            buffer = []
            remaining = size
        buffer.append(batch)
        remaining -= len(batch)
    if remaining < size:
        yield pa.concat_batches(buffer)


def _pairs(
    query_rows: np.ndarray,
    points: pa.RecordBatch,
    neighbours: np.ndarray,
    distances: np.ndarray,
) -> pa.RecordBatch:
    rows, ranks = np.nonzero(np.isfinite(distances))
    payload = points.select(
        ["id", *(name for name in points.column_names if name.startswith("carried_"))]
    )
    ids, *carry_cols = payload.take(neighbours[rows, ranks]).columns
    pairs = [query_rows[rows], ids, distances[rows, ranks], *carry_cols]
    return pa.record_batch(
        pairs, ["asker", "neighbour_id", "distance", *payload.column_names[1:]]
    )


def _split_into_lists(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.append(0, sizes.cumsum()), values)


def _vectors_and_salts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return as_matrix(batch["vector"]), batch["salt"].to_numpy()


def as_matrix(lists: pa.Array) -> np.ndarray:
    """Convert equal-length Arrow lists to a NumPy matrix with one row per list."""
    flat = lists.flatten().to_numpy()
    return flat.reshape(len(lists), len(flat) // max(len(lists), 1))


def as_lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
