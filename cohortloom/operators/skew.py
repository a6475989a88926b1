"""Equi-joins and key filters that handle data skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from cohortloom.errors import SpecError
from cohortloom.functions.missing import all_not_null, get_clean_column
from cohortloom.functions.names import ColumnNames, as_list, columns
from cohortloom.runtime import materialize_and_broadcast, shuffle_partitions

ROWS_PER_LANE = 5_000
SAMPLED_ROWS_PER_LANE = 20
MAX_HOT_KEYS = 10_000
SIEVE_WORDS = 1 << 22

_FILTERING_JOINS = ("left_semi", "left_anti")
_JOINS = ("inner", "left", *_FILTERING_JOINS)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate for ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: ColumnNames,
    how: str = "left",
    *,
    unique: str | None = None,
) -> DataFrame:
    """Join like ``left.join(right, on, how)``, salting hot keys to spread their rows across tasks.

    A right side within Spark's broadcast threshold is broadcast, so the left side is not shuffled. Otherwise, hot keys
    are detected by sampling. Each side splits a hot key's rows into salt buckets (lanes) and replicates them for every
    bucket of the other side, so each pair of rows joins exactly once. Sampling affects partitioning, never the result.
    ``unique`` names a side, ``"left"`` or ``"right"``, that is known to have unique keys and is not sampled.
    """
    if how not in _JOINS:
        raise SpecError(f"Unknown join type {how!r}; the types are {_JOINS}")
    on = as_list(on)
    if fits_broadcast(right):
        return left.join(right, on, how)
    if how in _FILTERING_JOINS:
        right, unique = right.select(*columns(on)).distinct(), "right"
    max_buckets = 2 * shuffle_partitions(left.sparkSession)
    sides = {
        side: df for side, df in (("left", left), ("right", right)) if side != unique
    }
    hot_keys_df = materialize_and_broadcast(_find_hot_keys(sides, on, max_buckets))

    # Null keys never match, but an outer join still shuffles them, so always salt them.
    left_buckets = when(
        all_not_null(columns(on)), coalesce("_left_lanes", lit(1))
    ).otherwise(max_buckets)
    right_buckets = coalesce("_right_lanes", lit(1))
    salted_left_df = (
        left.withColumn("_draw", _draw(left))
        .join(hot_keys_df, on, "left")
        .withColumn("_left_lane", pmod("_draw", left_buckets))
        .withColumn("_right_lane", _explode_salts(right_buckets))
    )
    salted_right_df = (
        right.filter(all_not_null(columns(on)))
        .withColumn("_draw", _draw(right))
        .join(hot_keys_df, on, "left")
        .withColumn("_right_lane", pmod("_draw", right_buckets))
        .withColumn("_left_lane", _explode_salts(left_buckets))
        .select(
            *columns(right.columns),
            "_left_lane",
            "_right_lane",
            lit(True).alias("_matched"),
        )
    )
    joined_df = salted_left_df.join(
        salted_right_df, [*on, "_left_lane", "_right_lane"], how
    )
    if how == "left":
        # A key with multiple right buckets exists on the right, so an empty bucket must not produce an unmatched row.
        joined_df = joined_df.filter(col("_matched").isNotNull() | (right_buckets == 1))
    return joined_df.drop(
        "_draw", "_left_lanes", "_right_lanes", "_left_lane", "_right_lane", "_matched"
    )


def build_bitmap_filter(
    keys_df: DataFrame, key: str
) -> Callable[[DataFrame, str], DataFrame]:
    """Build a Bloom-style filter, ``apply_filter(df, name)``, that keeps rows whose key column matches ``keys_df``.

    Keys are hashed into a bitmap of at most ``SIEVE_WORDS`` words, which can be broadcast regardless of the key count,
    so ``df`` is not shuffled. There are no false negatives, but the false positive rate grows as the bitmap fills, so
    follow up with an exact join on the reduced result.
    """

    def hash_to_word_and_mask(df: DataFrame, name: str) -> tuple[Column, Column]:
        key_hash = xxhash64(get_clean_column(df, name).cast("string"))
        bit_mask = call_function(
            "shiftleft", lit(1).cast("bigint"), pmod(key_hash, 64).cast("int")
        )
        return pmod(shiftright(key_hash, 6), SIEVE_WORDS), bit_mask

    word_index, bit_mask = hash_to_word_and_mask(keys_df, key)
    bitmap_df = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )

    def apply_filter(df: DataFrame, name: str) -> DataFrame:
        probe_index, probe_mask = hash_to_word_and_mask(df, name)
        return df.join(
            bitmap_df,
            [probe_index == col("_word"), probe_mask.bitwiseAND(col("_bits")) != 0],
            "left_semi",
        )

    return apply_filter


def _find_hot_keys(
    sides: dict[str, DataFrame], on: Sequence[str], max_buckets: int
) -> DataFrame:
    """Return each side's salt bucket count for the hottest keys. All other keys are rare enough for a single bucket."""
    fraction = min(1.0, SAMPLED_ROWS_PER_LANE / ROWS_PER_LANE)
    samples = [
        df.select(*columns(on), lit(side).alias("_side")).sample(fraction, 0)
        for side, df in sides.items()
    ]
    sampled_df = samples[0] if len(samples) == 1 else samples[0].unionByName(samples[1])

    def estimate_bucket_count(side: str) -> Column:
        required_buckets = ceil(count_if(col("_side") == side) / SAMPLED_ROWS_PER_LANE)
        return least(greatest(required_buckets, lit(1)), lit(max_buckets)).alias(
            f"_{side}_lanes"
        )

    return (
        sampled_df.filter(all_not_null(columns(on)))
        .groupBy(*columns(on))
        .agg(
            estimate_bucket_count("left"),
            estimate_bucket_count("right"),
            count("*").alias("_sampled"),
        )
        .filter(col("_left_lanes") * col("_right_lanes") > 1)
        .orderBy(desc("_sampled"))
        .limit(MAX_HOT_KEYS)
        .drop("_sampled")
    )


def _draw(df: DataFrame) -> Column:
    """Return a salt hash that is stable across task retries and differs for identical rows in different partitions."""
    hashable_cols = [
        name
        for name, data_type in df.dtypes
        if "map<" not in data_type and "variant" not in data_type
    ]
    return xxhash64(spark_partition_id(), *columns(hashable_cols))


def _explode_salts(lanes: Column) -> Column:
    return explode(sequence(lit(0), lanes - 1))
