"""Exact descriptive statistics for feature tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
)

from cohortloom.functions.missing import finite_or_null, get_clean_column
from cohortloom.functions.names import column
from cohortloom.operators.ordering import RunningAggregate, add_running_aggregates
from cohortloom.runtime import materialize


def profile(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return each numeric column's null count and the count, min, max, mean and sample stddev of its finite values."""

    def describe_column(name: str) -> Column:
        value = get_clean_column(df, name).cast("double")
        finite_value = finite_or_null(value)
        return struct(
            lit(name.lower()).alias("feature"),
            count_if(value.isNull()).alias("n_null"),
            F.count(finite_value).alias("n_finite"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            avg(finite_value).alias("mean"),
            stddev_samp(finite_value).alias("stddev"),
        )

    return df.agg(array(*map(describe_column, names)).alias("features")).select(
        inline("features")
    )


def describe_groups(
    df: DataFrame,
    group_col: str,
    *,
    count: str,
    means: Mapping[str, str],
    medians: Mapping[str, str],
) -> DataFrame:
    """Return each group's row count and the means and exact medians (each ``{output: column}``) of its finite values.

    Spark's built-in exact median collects all of a group's values in one task. This builds a histogram instead and
    locates the median from forward and backward cumulative counts, which distributes the work across the cluster.
    """
    input_cols = {**means, **medians}
    value_structs = [
        struct(
            lit(output).alias("_output"),
            finite_or_null(get_clean_column(df, name)).cast("double").alias("_value"),
        )
        for output, name in input_cols.items()
    ]
    long_df = df.select(
        get_clean_column(df, group_col).alias(group_col), inline(array(*value_structs))
    )
    histogram_df = long_df.groupBy(column(group_col), "_output", "_value").agg(
        F.count("*").alias("_rows")
    )
    value, row_count = col("_value"), col("_rows")
    finite_count = when(value.isNotNull(), row_count)
    cumulative_counts = {
        "_up_to": RunningAggregate("sum", finite_count),
        "_from": RunningAggregate("sum", finite_count, backward=True),
    }
    cumulative_df = add_running_aggregates(
        materialize(histogram_df, "histogram"),
        [group_col, "_output"],
        "_value",
        cumulative_counts,
    )

    def restrict_to_output(output: str, expr: Column) -> Column:
        return when(col("_output") == output, expr)

    total = col("_up_to") + col("_from") - row_count
    middle_value = when(
        (2 * col("_up_to") >= total) & (2 * col("_from") >= total), value
    )
    return cumulative_df.groupBy(column(group_col)).agg(
        F.sum(restrict_to_output(next(iter(input_cols)), row_count)).alias(count),
        *[
            (
                F.sum(restrict_to_output(output, value * row_count))
                / F.sum(restrict_to_output(output, finite_count))
            ).alias(output)
            for output in means
        ],
        *[
            avg(restrict_to_output(output, middle_value)).alias(output)
            for output in medians
        ],
    )
