"""Approximate statistics from fixed-size, mergeable sketches, for exploring very large tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from cohortloom.functions.missing import is_finite, get_clean_column
from cohortloom.functions.names import (
    ColumnNames,
    column,
    columns,
    resolve_column,
    resolve_columns,
)
from cohortloom.operators.cleaning import drop_missing


def approx_quantiles(
    df: DataFrame,
    keys: ColumnNames,
    value: str,
    quantiles: Mapping[str, float],
    rank_error: float = 5e-4,
) -> DataFrame:
    """Estimate each ``{column: quantile}`` of the finite values per non-null key, and count them as ``n_values``.

    Each estimate is an observed value whose rank is within ``rank_error * n_values`` of the exact rank.
    """
    keys = resolve_columns(df.columns, keys)
    estimates = percentile_approx(
        get_clean_column(df, value), list(quantiles.values()), int(1 / rank_error)
    )
    quantile_cols = [
        estimates[index].alias(name) for index, name in enumerate(quantiles)
    ]
    valid_df = drop_missing(df, keys).filter(is_finite(get_clean_column(df, value)))
    return valid_df.groupBy(*columns(keys)).agg(
        count("*").alias("n_values"), *quantile_cols
    )


def approx_coverage(
    df: DataFrame, group_cols: ColumnNames, key: str, name: str, precision: int = 14
) -> DataFrame:
    """Return the exact row count (``n_rows``) and approximate distinct key count (``name``) per group.

    Rows with a missing group or key are excluded. The HyperLogLog sketch has ``2 ** precision`` registers; the
    default has a standard error of 0.8%.
    """
    group_cols = resolve_columns(df.columns, group_cols)
    # Hash the keys first, because the sketch ignores empty strings and supports only a few types.
    distinct_count = hll_sketch_estimate(
        hll_sketch_agg(xxhash64(get_clean_column(df, key)), precision)
    )
    valid_df = drop_missing(df, [*group_cols, key])
    return valid_df.groupBy(*columns(group_cols)).agg(
        count("*").alias("n_rows"), distinct_count.alias(name)
    )


def find_heavy_hitters(
    df: DataFrame, key: str, min_support: float, count_col: str = "n_rows"
) -> DataFrame:
    """Return the keys that account for at least ``min_support`` of the rows with a non-null key, with their row counts.

    A frequent-items sketch finds at most ``1 / min_support`` candidates with no false negatives. A second scan counts
    only those candidates, so the long tail of infrequent keys is never shuffled.
    """
    key = resolve_column(df.columns, key)
    keys_df = df.select(column(key).alias("key")).filter("key IS NOT NULL")
    candidates = keys_df.freqItems(["key"], min_support).first()[0]
    counts_df = keys_df.groupBy(
        when(col("key").isin(candidates), col("key")).alias("key")
    ).count()
    totals_df = counts_df.agg(
        F.sum("count").alias("total"),
        collect_list(struct("key", "count")).alias("tallies"),
    )
    return (
        totals_df.select("total", inline("tallies"))
        .filter(col("key").isNotNull() & (col("count") / col("total") >= min_support))
        .select(col("key").alias(key), col("count").alias(count_col))
    )
