"""Find near-duplicate embeddings with an exact, tiled cosine similarity search along the principal axes.

Rotating onto the principal axes preserves cosine similarity and concentrates most of a vector's norm in its leading
coordinates, so dot products accumulate those first. The remaining terms are bounded by the product of the residual
norms (Cauchy-Schwarz), which prunes most pairs early. Vectors are range-partitioned into blocks along the first axis,
and two blocks are compared only if they are close enough to contain a match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from cohortloom.errors import SpecError
from cohortloom.functions.missing import get_column_type
from cohortloom.functions.names import column
from cohortloom.llm.batches import (
    Batches,
    Columns,
    to_numpy_arrays,
    map_batches,
    map_groups,
)
from cohortloom.llm.components import connected_components, local_connected_components
from cohortloom.llm.tables import restore_columns, stash_columns, checkpoint_step

BINS_PER_UNIT = 256
TILE_ROWS = 256
# Well above the rotation's rounding error. Pairs this close to the threshold are rechecked on the original vectors.
ROUNDING_TOLERANCE = 1e-9
SPARSE_DENSITY_THRESHOLD = 1 / 32


def find_similar_embeddings(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
    threshold: float = 0.98,
    block_rows: int = 4096,
) -> DataFrame:
    """Match and cluster vectors whose double-precision cosine similarity is at least ``threshold`` (inclusive).

    Adds ``n_links`` (the number of other rows matched directly), ``component_id`` (the minimum integer key in the
    connected component) and ``kept`` (whether that is the row's own key). Vectors are compared only if they have the
    same dimension and, if ``within`` is given, the same value in that column. Each task holds two blocks of about
    ``block_rows`` vectors at a time.

    A row has no matches if its key, group or vector is null, or the vector is empty, zero, or has a null or non-finite
    element or norm. Duplicate rows are counted separately and match each other. Empty input gives empty output.
    Result columns overwrite input columns of the same name, and all other columns pass through.
    """
    if not 0 < threshold < 1:
        raise SpecError("The cosine threshold must lie between 0 and 1")
    is_float32 = get_column_type(vectors, vector).simpleString() == "array<float>"
    values = column(vector) if is_float32 else column(vector).cast("array<double>")
    df = stash_columns(
        vectors,
        id=column(key).cast("long"),
        label=column(within) if within else lit(0),
        vector=values,
    )
    norm = sqrt(_dot(col("vector"), col("vector")))
    is_valid = (
        col("id").isNotNull()
        & col("label").isNotNull()
        & (norm > 0)
        & (norm < math.inf)
    )
    # Deduplicate identical vectors before comparing. A 128-bit hash is the join key, so later joins can omit vectors.
    digest = struct(
        xxhash64("label", "vector").alias("high"),
        xxhash64("vector", "label").alias("low"),
    )
    df = df.withColumn("digest", when(is_valid, digest))
    unique_vectors = checkpoint_step(
        df.filter("digest IS NOT NULL")
        .groupBy("digest", "label", "vector")
        .agg(F.min("id").alias("first"), count("*").alias("copies")),
        "vectors",
    )

    axes = principal_axes(unique_vectors)
    compare = partial(_compare_tiles, axes, threshold)
    schema = "digest struct<high: long, low: long>, first long, linked long, root long"
    matches = checkpoint_step(
        map_groups(
            _assign_tiles(unique_vectors, axes, threshold, block_rows),
            "tile",
            compare,
            schema,
            ["bin"],
        ),
        "links",
    )
    components = connected_components(
        matches.select("first", "root")
    ).withColumnRenamed("id", "first")
    match_summary = (
        unique_vectors.join(
            matches.groupBy("digest").agg(F.sum("linked").alias("linked")),
            "digest",
            "left",
        )
        .join(components, "first", "left")
        .select(
            "digest",
            "first",
            "component",
            (col("copies") - 1 + coalesce("linked", lit(0))).alias("links"),
        )
    )
    component = coalesce("component", "first", "id")
    result_columns = {
        "n_links": coalesce("links", lit(0)),
        "component_id": component,
        "kept": component.eqNullSafe(col("id")),
    }
    return restore_columns(
        df.join(match_summary, "digest", "left"), vectors, result_columns
    )


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the principal axes of the normalized vectors of the most common dimension, by descending eigenvalue."""
    most_common = (
        vectors.groupBy(size("vector").alias("size"))
        .count()
        .orderBy(desc("count"), "size")
        .first()
    )
    dim = most_common["size"] if most_common else 1

    def compute_gramian(batches: Batches) -> Iterator[Columns]:
        gramian = sum(
            normalized.T @ normalized
            for normalized in (
                _l2_normalize(_to_vector_matrix(batch)) for batch in batches
            )
        )
        if np.ndim(gramian):
            yield [np.arange(dim * dim), gramian.ravel()]

    partial_sums = map_batches(
        vectors.filter(size("vector") == dim).select("vector"),
        compute_gramian,
        "cell int, part double",
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("part").alias("sum")).toArrow()
    matrix = np.zeros(dim * dim)
    matrix[sums["cell"].to_numpy()] = sums["sum"].to_numpy()
    return np.linalg.eigh(matrix.reshape(dim, dim))[1][:, ::-1].copy()


def _assign_tiles(
    vectors: DataFrame, axes: np.ndarray, threshold: float, block_rows: int
) -> DataFrame:
    """Assign each vector to a block and replicate it to every tile (block pair) within the search radius.

    A histogram of the first coordinate ranks the vectors without sorting each group. Skewed bins are split by hash.
    """
    vector = col("vector")
    projection = when(
        size(vector) == len(axes), _dot(vector, lit(axes[:, 0].tolist()))
    ).otherwise(vector[0])
    bin_index = floor(projection / sqrt(_dot(vector, vector)) * BINS_PER_UNIT)
    binned = vectors.withColumns(
        {"group": xxhash64("label", size(vector)), "bin": bin_index}
    )

    radius = math.ceil(math.sqrt(2 - 2 * threshold) * BINS_PER_UNIT) + 1
    bin_window = Window.partitionBy("group").orderBy("bin")
    frame_ends = {
        "below": -1,
        "out_of_reach": -radius - 1,
        "in_reach": radius,
        "all": Window.unboundedFollowing,
    }
    cumulative_counts = {
        name: coalesce(
            F.sum("count").over(
                bin_window.rangeBetween(Window.unboundedPreceding, frame_end)
            ),
            lit(0),
        )
        for name, frame_end in frame_ends.items()
    }
    histogram = binned.groupBy("group", "bin").count().withColumns(cumulative_counts)

    def get_block(rank: Column) -> Column:
        return floor(rank / ceil(col("all") / ceil(col("all") / block_rows)))

    return (
        binned.join(histogram, ["group", "bin"])
        .withColumn(
            "own", get_block(col("below") + pmod(col("digest.low"), col("count")))
        )
        .withColumn(
            "other",
            explode(
                sequence(get_block(col("out_of_reach")), get_block(col("in_reach") - 1))
            ),
        )
        .withColumn(
            "tile", xxhash64("group", least("own", "other"), greatest("own", "other"))
        )
        .select("tile", "own", "other", "bin", "digest", "first", "copies", "vector")
    )


def _compare_tiles(
    axes: np.ndarray, threshold: float, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    """For each tile, yield every matched vector's count of matching rows and its local component root."""
    for start, end in pairwise(bounds):
        tile = batch.slice(start, end - start)
        (ids, copies, own_block, other_block), vectors = to_numpy_arrays(
            tile, "first", "copies", "own", "other"
        ), _to_vector_matrix(tile)
        rotated = (
            _l2_normalize(vectors) @ axes
            if vectors.shape[1] == len(axes)
            else _l2_normalize(vectors)
        )
        match_counts = np.zeros(len(ids), np.int64)
        indices = np.arange(len(ids))
        roots = indices
        is_same_block = own_block[0] == other_block[0]
        for left_chunk in _split_into_chunks(np.flatnonzero(own_block <= other_block)):
            for right_chunk in _split_into_chunks(
                indices[left_chunk[0] :]
                if is_same_block
                else np.flatnonzero(own_block > other_block)
            ):
                left, right, cosines = find_similar_pairs(
                    rotated[left_chunk],
                    rotated[right_chunk],
                    threshold - ROUNDING_TOLERANCE,
                )
                left, right = left_chunk[left], right_chunk[right]
                borderline = cosines < threshold + ROUNDING_TOLERANCE
                cosines[borderline] = _cosine_similarities(
                    vectors[left[borderline]], vectors[right[borderline]]
                )
                if (
                    is_match := (cosines >= threshold)
                    & ((left < right) | ~is_same_block)
                ).any():
                    left, right = left[is_match], right[is_match]
                    np.add.at(
                        match_counts,
                        np.concatenate([left, right]),
                        copies[np.concatenate([right, left])],
                    )
                    roots = local_connected_components(
                        len(ids), roots[left], roots[right]
                    )[roots]
        matched = np.flatnonzero(match_counts)
        yield [
            tile["digest"].take(matched),
            ids[matched],
            match_counts[matched],
            ids[roots[matched]],
        ]


def find_similar_pairs(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and dot products of unit vector pairs whose dot product is at least ``threshold``.

    Dot products accumulate a quarter of the coordinates at a time: with dense matrix multiplication while many
    candidates can still reach the threshold, then pair by pair once the candidates are sparse.
    """
    dim_ranges = list(pairwise(np.unique(np.linspace(0, left.shape[1], 5).astype(int))))

    def residual_norms(vectors: np.ndarray, offset: int) -> np.ndarray:
        return np.sqrt(np.einsum("ij,ij->i", vectors[:, offset:], vectors[:, offset:]))

    sums = 0.0
    while dim_ranges:
        start, end = dim_ranges.pop(0)
        sums = sums + left[:, start:end] @ right[:, start:end].T
        is_candidate = (
            sums + np.outer(residual_norms(left, end), residual_norms(right, end))
            >= threshold
        )
        if (
            np.count_nonzero(is_candidate)
            <= SPARSE_DENSITY_THRESHOLD * is_candidate.size
        ):
            break
    left_idx, right_idx = np.divmod(np.flatnonzero(is_candidate), len(right))
    sums = sums[left_idx, right_idx]
    while dim_ranges and len(sums):
        start, end = dim_ranges.pop(0)
        sums = sums + np.einsum(
            "ij,ij->i", left[left_idx, start:end], right[right_idx, start:end]
        )
        is_candidate = (
            sums
            + residual_norms(left, end)[left_idx]
            * residual_norms(right, end)[right_idx]
            >= threshold
        )
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
        sums = sums[is_candidate]
    return left_idx, right_idx, sums


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda x, y: x.cast("double") * y)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def _split_into_chunks(indices: np.ndarray) -> list[np.ndarray]:
    return [
        indices[start : start + TILE_ROWS]
        for start in range(0, len(indices), TILE_ROWS)
    ]


def _to_vector_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return (
        batch["vector"]
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(batch.num_rows, -1)
    )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1) / (
        np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    )
