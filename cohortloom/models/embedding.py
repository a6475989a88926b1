"""Entity embeddings that summarize all of an entity's records in one vector.

The method is multi-block principal component analysis (PCA). Each record type is a block of features, and the blocks
are scaled to equal weight so that hundreds of lab tests do not dominate sex and age. The principal components are
computed by subspace iteration on sparse (entity, feature, level) rows, which are partitioned by entity once and then
reused without reshuffling. Features are kept in a distributed DataFrame, so there is no limit on
their number.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    lit,
    log2,
    posexplode,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DoubleType, StructType

from cohortloom.functions.missing import clamp, finite_or_null, get_clean_column
from cohortloom.models.sparse import MAX_BROADCAST_FEATURES, SparseMatrix
from cohortloom.operators.joins import union_tables
from cohortloom.operators.neighbours import as_lists, as_matrix, rebatch
from cohortloom.runtime import materialize

# Clamp robust z-scores to this magnitude to limit the influence of placeholders and data entry errors.
MAX_DEVIATION = 3.0
IQR_TO_STDDEV_RATIO = 1.349
# Quartiles are estimated from a log-scale histogram with this many bins per factor of e.
BINS_PER_LOG_UNIT = 8192

RECENCY_HALF_LIFE_DAYS = 730
OVERSAMPLING_DIMENSIONS = 8
# The last dimensions are random projections of all features, to capture differences the principal components miss.
RANDOM_PROJECTION_DIMENSIONS = 2
RANDOM_PROJECTION_WEIGHT = 0.1
# Floating-point sums depend on row order. Rounding stops that noise from breaking ties between equal matches.
DECIMALS = 6
FACTS_AT_ONCE = 500_000


def occurrences(
    df: DataFrame, key: str, feature: Column, at: str | None = None
) -> DataFrame:
    """Build a feature block of categorical events, such as words, wards or drugs; ``at`` is the event time column."""
    epoch_day = unix_date((get_clean_column(df, at) if at else lit(None)).cast("date"))
    block_df = df.select(
        get_clean_column(df, key).alias("entity"),
        epoch_day.alias("at"),
        feature.alias("feature"),
    )
    return block_df.withColumn("value", lit(None).cast("double"))


def measurements(
    df: DataFrame, key: str, value: str, code: str | None = None, at: str | None = None
) -> DataFrame:
    """Build a numeric feature block from ``value``, one feature per ``code`` if given; ``at`` is the time column."""
    feature_name = get_clean_column(df, code).cast("string") if code else lit(value)
    block_df = occurrences(
        df,
        key,
        struct(
            feature_name.alias("name"),
            finite_or_null(get_clean_column(df, value)).alias("value"),
        ),
        at,
    )
    measured_df = block_df.filter("feature.value IS NOT NULL")
    return measured_df.withColumns(
        {"feature": col("feature.name"), "value": col("feature.value").cast("double")}
    )


def learn_embedding(
    entities_df: DataFrame,
    key: str,
    blocks: Sequence[DataFrame],
    *,
    dimensions: int = 16,
    iterations: int = 2,
) -> DataFrame:
    """Return each entity's key and ``embedding``, from blocks built by :func:`occurrences` and :func:`measurements`.

    Every feature contributes through its frequency, recency and trimmed mean. The driver collects only the block
    weights, a few component-by-component matrices, and the loadings of a bounded number of features. The
    result does not depend on the partitioning.
    """
    keys_df = entities_df.select(get_clean_column(entities_df, key).alias("entity"))
    cells_df = _materialize_by_entity(_cells(blocks), keys_df, "entity-cells")
    entries_df, features_df = _levels(_with_scales(cells_df, keys_df), keys_df.count())
    matrix = SparseMatrix(entries_df, features_df)
    n_components = dimensions - RANDOM_PROJECTION_DIMENSIONS
    subspace_dim = n_components + OVERSAMPLING_DIMENSIONS

    random_cols = [
        F.hash("feature", lit(axis)) / 2**31
        for axis in range(subspace_dim + RANDOM_PROJECTION_DIMENSIONS)
    ]
    loadings_df = features_df.select(
        "feature", array(*random_cols[:subspace_dim]).alias("vector")
    )
    for _ in range(iterations):
        loadings_df = materialize(
            matrix.next_axes(loadings_df, subspace_dim), "feature-axes"
        )
        loadings_df = _apply_affine_transform(
            loadings_df,
            _orthonormalizer(_compute_gram_matrix(loadings_df, subspace_dim)),
        )
    loadings_df = loadings_df.withColumn(
        "vector", concat("vector", array(*random_cols[subspace_dim:]))
    )
    scores_df = keys_df.join(
        matrix.scores(loadings_df, len(random_cols)), "entity", "left"
    )
    scores_df = materialize(
        scores_df.withColumn(
            "vector", coalesce("vector", lit([0.0] * len(random_cols)))
        ),
        "entity-scores",
    )

    embeddings_df = _apply_affine_transform(
        scores_df,
        _projection_matrix(
            _compute_gram_matrix(scores_df, len(random_cols)), n_components
        ),
        DECIMALS,
    )
    return materialize(embeddings_df.toDF(key, "embedding"), "embedding")


def _cells(blocks: Sequence[DataFrame]) -> DataFrame:
    """Aggregate to one row per entity and feature; a measurement's value is its trimmed mean (without min and max).

    The only shuffle is by entity, so its partitioning is reused when materializing the cells. Facts are
    pre-aggregated map-side, which keeps a skewed entity from overloading a task.
    """
    facts_df = union_tables(
        block_df.withColumn("block", lit(block_id))
        for block_id, block_df in enumerate(blocks)
    )
    valid_df = facts_df.filter("entity IS NOT NULL AND feature IS NOT NULL")
    hashed_df = valid_df.withColumn("feature", xxhash64("block", "feature"))
    group_cols = ["entity", "block", "feature"]
    aggregations = [
        *(("value", agg_name) for agg_name in ("sum", "min", "max", "count")),
        ([], "count_all"),
        ("at", "max"),
    ]
    agg_ddl = "value_sum double, value_min double, value_max double, value_count long, count_all long, at_max int"
    schema = StructType(
        [*hashed_df.select(group_cols).schema, *StructType.fromDDL(agg_ddl)]
    )

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, FACTS_AT_ONCE):
            partial_aggs = (
                pa.table(batch)
                .group_by(group_cols, use_threads=False)
                .aggregate(aggregations)
            )
            # Sort by key to improve shuffle compression.
            yield from partial_aggs.select(schema.names).sort_by("entity").to_batches()

    value_sum = F.sum("value_sum")
    value_count = F.sum("value_count")
    trimmed_mean = try_divide(
        value_sum - F.min("value_min") - F.max("value_max"), value_count - 2
    )
    robust_mean = when(value_count > 2, trimmed_mean).otherwise(
        try_divide(value_sum, value_count)
    )
    grouped = (
        hashed_df.mapInArrow(pre_aggregate, schema)
        .repartition("entity")
        .groupBy(group_cols)
    )
    return grouped.agg(
        robust_mean.alias("value"),
        F.sum("count_all").alias("times"),
        F.max("at_max").alias("latest"),
    )


def _materialize_by_entity(
    cells_df: DataFrame, keys_df: DataFrame, label: str
) -> DataFrame:
    """Materialize the cells of the entities in ``keys_df``, packed into one row per entity to keep them contiguous."""
    packed_df = cells_df.groupBy("entity").agg(
        collect_list(struct(*cells_df.drop("entity").columns)).alias("cells")
    )
    return materialize(packed_df.join(keys_df, "entity", "left_semi"), label).select(
        "entity", inline("cells")
    )


def _with_scales(cells_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Join each feature's ``median`` and ``spread`` onto the cells, keeping each entity's rows contiguous."""
    scales_df = materialize(_compute_robust_scales(cells_df), "feature-scales")
    if scales_df.count() <= MAX_BROADCAST_FEATURES:
        return cells_df.join(broadcast(scales_df), "feature", "left")
    return _materialize_by_entity(
        cells_df.join(scales_df, "feature", "left"), keys_df, "scaled-cells"
    )


def _levels(cells_df: DataFrame, n_entities: int) -> tuple[DataFrame, DataFrame]:
    """Build the sparse matrix entries (``entity``, ``feature``, ``level``) from each cell's intensity and z-score.

    Also returns the matrix's features, each with the number of ``entities`` that have it.
    """
    latest_day = cells_df.agg(F.max("latest")).first()[0] or 0
    recency = F.pow(0.5, (latest_day - col("latest")) / RECENCY_HALF_LIFE_DAYS)
    # An undated measurement, such as a birth year, is a static attribute rather than an event.
    is_event = col("value").isNull() | col("latest").isNotNull()
    intensity = when(is_event, log2(1 + col("times")) * (1 + zeroifnull(recency)))
    z_score = clamp(
        try_divide(col("value") - col("median"), "spread"),
        -MAX_DEVIATION,
        MAX_DEVIATION,
    )
    exploded_df = cells_df.select(
        "entity",
        "block",
        "feature",
        posexplode(array(intensity, z_score)).alias("aspect", "level"),
    )
    id_cols = {
        "part": 2 * col("block") + col("aspect"),
        "feature": xxhash64("feature", "aspect"),
    }
    entries_df = exploded_df.filter("level IS NOT NULL").withColumns(id_cols)
    n_samples = max(n_entities, 1)
    variance = F.sum(col("level") ** 2) / n_samples - (F.sum("level") / n_samples) ** 2
    features_df = entries_df.groupBy("part", "feature").agg(
        variance.alias("variance"), count("*").alias("entities")
    )
    features_df = materialize(features_df, "features")
    weights = lit(_block_weights(features_df).tolist())
    return (
        entries_df.select(
            "entity", "feature", (col("level") * weights[col("part")]).alias("level")
        ),
        features_df,
    )


def _block_weights(features: DataFrame) -> np.ndarray:
    """Compute scale factors that give all blocks equal weight, split evenly between intensities and z-scores."""
    norm_by_part = dict(
        features.groupBy("part").agg(sqrt(F.sum(col("variance") ** 2))).collect()
    )
    norms = np.zeros((max(norm_by_part, default=0) // 2 + 1, 2))
    norms.flat[list(norm_by_part)] = list(norm_by_part.values())
    has_variance = norms > 1e-9
    return (
        has_variance
        / np.sqrt(
            np.where(has_variance, norms * has_variance.sum(axis=1, keepdims=True), 1)
        )
    ).ravel()


def _compute_robust_scales(cells_df: DataFrame) -> DataFrame:
    """Estimate each numeric feature's ``median`` and ``spread`` from a histogram.

    Unlike a quantile sketch, a histogram does not depend on row order.
    """
    bin_number = F.round(asinh(col("value") * 1e9) * BINS_PER_LOG_UNIT).alias("bin")
    measured_df = cells_df.filter("value IS NOT NULL")
    histogram_df = measured_df.groupBy("feature", bin_number).agg(
        F.min("value").alias("value"), count("*").alias("size")
    )
    feature_window = Window.partitionBy("feature")
    cdf_df = histogram_df.withColumn(
        "share",
        F.sum("size").over(feature_window.orderBy("bin"))
        / F.sum("size").over(feature_window),
    )
    q1, median, q3 = (
        F.min(when(col("share") >= quantile, col("value")))
        for quantile in (0.25, 0.5, 0.75)
    )
    iqr_scale = when(q3 > q1, (q3 - q1) / IQR_TO_STDDEV_RATIO)
    return cdf_df.groupBy("feature").agg(
        median.alias("median"),
        iqr_scale.otherwise(F.max("value") - F.min("value")).alias("spread"),
    )


def _compute_gram_matrix(table: DataFrame, vector_size: int) -> np.ndarray:
    """Compute the Gram matrix of the ``vector`` column, with a 1 appended to also get the row count and column sums."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((vector_size + 1, vector_size + 1))
        for batch in filter(len, batches):
            matrix = np.column_stack([as_matrix(batch["vector"]), np.ones(len(batch))])
            partial_gram += matrix.T @ matrix
        yield pa.record_batch(
            {"place": np.arange(partial_gram.size), "product": partial_gram.ravel()}
        )

    partials_df = table.select("vector").mapInArrow(
        compute_partial_gram, "place long, product double"
    )
    entry_sums = partials_df.groupBy("place").sum("product").toArrow()
    gram = np.zeros((vector_size + 1, vector_size + 1))
    gram.flat[entry_sums[0].to_numpy()] = entry_sums[1].to_numpy()
    return gram


def _apply_affine_transform(
    table: DataFrame, matrix: np.ndarray, decimals: int | None = None
) -> DataFrame:
    """Apply an affine transform to each ``vector``; the last row of ``matrix`` is the offset."""

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors = as_matrix(batch["vector"]) @ matrix[:-1] + matrix[-1]
            rounded = vectors.round(decimals) if decimals else vectors
            yield pa.record_batch({"id": batch[0], "vector": as_lists(rounded)})

    schema = (
        table.drop("vector").toDF("id").schema.add("vector", ArrayType(DoubleType()))
    )
    return table.mapInArrow(transform_batches, schema).toDF(*table.columns)


def _orthonormalizer(gram: np.ndarray) -> np.ndarray:
    """Return the affine transform that orthonormalizes the components, dropping directions outside their span."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram[:-1, :-1])
    is_nonzero = eigenvalues > 1e-10 * eigenvalues[-1]
    inverse_sqrt = (
        eigenvectors[:, is_nonzero]
        / np.sqrt(eigenvalues[is_nonzero])
        @ eigenvectors[:, is_nonzero].T
    )
    return np.vstack([inverse_sqrt, np.zeros(len(eigenvalues))])


def _projection_matrix(gram: np.ndarray, n_components: int) -> np.ndarray:
    """Return the transform that centres scores and keeps the top principal components and the random projections."""
    moments = gram / max(gram[-1, -1], 1)
    means = moments[-1, :-1]
    subspace_dim = len(gram) - 1 - RANDOM_PROJECTION_DIMENSIONS
    components = np.linalg.eigh(
        (moments[:-1, :-1] - np.outer(means, means))[:subspace_dim, :subspace_dim]
    )[1][:, ::-1][:, :n_components]
    projection = np.zeros((len(means), n_components + RANDOM_PROJECTION_DIMENSIONS))
    projection[:subspace_dim, :n_components] = components * np.where(
        components.sum(axis=0) < 0, -1, 1
    )
    projection[subspace_dim:, n_components:] = RANDOM_PROJECTION_WEIGHT * np.eye(
        RANDOM_PROJECTION_DIMENSIONS
    )
    return np.vstack([projection, -means @ projection])
