"""Sorting, row numbering and running aggregates that avoid processing a whole group in one task."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    from_json,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, TimestampNTZType

from cohortloom.functions.dates import timestamp_ntz_literal, seconds_between
from cohortloom.functions.missing import get_column_type, get_clean_column
from cohortloom.functions.names import ColumnNames, as_list, columns
from cohortloom.runtime import (
    materialize_and_broadcast,
    materialize,
    shuffle_partitions,
)

ROWS_PER_SLICE = 5_000_000
MAX_SLICES = 50_000
SAMPLED_ROWS_PER_SLICE = 24

_AGGREGATE_FUNCTIONS = {"sum": F.sum, "min": F.min, "max": F.max}

# monotonically_increasing_id() stores the per-partition row number in this many low bits, below the partition ID.
_ROW_NUMBER_BITS = 33


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` over the current and preceding rows (following if ``backward``), ignoring nulls.

    Set ``exclusive`` to exclude the current row.
    """

    fold: Literal["sum", "min", "max"]
    value: Column
    backward: bool = False
    exclusive: bool = False


def _ascending(df: DataFrame, order_by: ColumnNames) -> list[Column]:
    return [get_clean_column(df, name).asc_nulls_last() for name in as_list(order_by)]


def sort_rows(df: DataFrame, order_by: ColumnNames) -> DataFrame:
    """Sort the whole table ascending, with nulls and NaNs last."""
    return df.orderBy(*_ascending(df, order_by))


def preview(
    df: DataFrame, order_by: ColumnNames, rows: int = 20, position: str = "position"
) -> DataFrame:
    """Return the first ``rows`` rows by ``order_by``, numbered from 1. Each task emits only its local top rows."""
    row_number = F.row_number().over(Window.orderBy(*_ascending(df, order_by)))
    return sort_rows(df, order_by).limit(rows).select(row_number.alias(position), "*")


def number_rows(
    df: DataFrame, order_by: ColumnNames, position: str = "position"
) -> DataFrame:
    """Add a consecutive, 1-based global row number ordered by ``order_by``, with missing values last.

    Rows are numbered within each partition of a distributed sort, then offset by the preceding partitions' sizes.
    """
    # Break ties by input partition and fix the partition count so that even heavily duplicated keys are spread out.
    sort_cols = [*_ascending(df, order_by), col("_origin")]
    tagged_df = df.withColumn("_origin", spark_partition_id())
    sorted_df = tagged_df.repartitionByRange(
        shuffle_partitions(df.sparkSession), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    numbered_df = materialize(
        sorted_df.drop("_origin").withColumn("_id", monotonically_increasing_id()),
        "sorted",
    )
    numbered_df = numbered_df.withColumn("_task", shiftright("_id", _ROW_NUMBER_BITS))
    partitions_df = numbered_df.groupBy("_task").agg(
        count("*").alias("_rows"), F.max("_id").alias("_last_id")
    )
    offsets_df = partitions_df.select(
        "_task",
        (F.sum("_rows").over(Window.orderBy("_task")) - col("_last_id")).alias(
            "_shift"
        ),
    )
    row_number = col("_id") + col("_shift")
    return numbered_df.join(materialize_and_broadcast(offsets_df), "_task").select(
        row_number.alias(position), *columns(df.columns)
    )


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates per ``keys`` group, ordered by a numeric or temporal column with missing values last.

    A plain window would sort each group in one task. Instead, large groups are range-partitioned into slices that are
    scanned independently and then combined with the aggregates of preceding slices. ``order_by`` must be unique
    within each group, so aggregate ties first. ``df`` is read several times, so pass a materialized table.
    """
    order_col = get_clean_column(df, order_by)
    is_date_or_ntz = isinstance(
        get_column_type(df, order_by), (DateType, TimestampNTZType)
    )
    sort_value = (
        seconds_between(timestamp_ntz_literal("1970-01-01"), order_col)
        if is_date_or_ntz
        else order_col
    )
    inputs = {f"_input_{index}": agg for index, agg in enumerate(aggregates.values())}
    values = {name: agg.value for name, agg in inputs.items()}
    input_df = df.withColumns(
        {
            "_group": struct(*columns(keys)),
            "_place": sort_value.cast("double"),
            **values,
        }
    )
    boundaries = _sample_slice_boundaries(input_df)
    if not boundaries:
        running_cols = [
            _window_aggregate(name, agg, ["_group"], order_col)
            for name, agg in inputs.items()
        ]
        return input_df.withColumns(dict(zip(aggregates, running_cols))).drop(
            "_group", "_place", *inputs
        )

    is_large_group = xxhash64("_group").isin(
        sorted({group_hash for group_hash, _ in boundaries})
    )
    input_df = input_df.withColumn(
        "_slice", when(is_large_group, _slice_number(boundaries)).otherwise(0)
    )

    slice_aggs = [
        _AGGREGATE_FUNCTIONS[agg.fold](name).alias(name) for name, agg in inputs.items()
    ]
    prefix_cols = {
        f"_carry{name}": _window_aggregate(
            name, agg._replace(exclusive=True), ["_group"], col("_slice")
        )
        for name, agg in inputs.items()
    }
    prefix_df = (
        input_df.filter(is_large_group)
        .groupBy("_group", "_slice")
        .agg(*slice_aggs)
        .withColumns(prefix_cols)
        .drop(*inputs)
    )
    partial_df = input_df.withColumns(
        {
            name: _window_aggregate(name, agg, ["_group", "_slice"], order_col)
            for name, agg in inputs.items()
        }
    )
    combined_cols = [
        _combine(agg.fold, col(name), col(f"_carry{name}"))
        for name, agg in inputs.items()
    ]
    return (
        partial_df.join(prefix_df, ["_group", "_slice"], "left")
        .withColumns(dict(zip(aggregates, combined_cols)))
        .drop("_group", "_place", "_slice", *inputs, *prefix_cols)
    )


def _sample_slice_boundaries(rows: DataFrame) -> list[tuple[int, float]]:
    """Return up to about ``MAX_SLICES`` sorted (group hash, sort value) boundaries for groups larger than a slice.

    Boundaries are sampled once and then used as constants, so task retries produce the same slices.
    """
    row_count = rows.count()
    num_slices = min(
        MAX_SLICES,
        max(4 * shuffle_partitions(rows.sparkSession), row_count // ROWS_PER_SLICE),
    )
    sample_df = rows.sample(
        min(1.0, num_slices * SAMPLED_ROWS_PER_SLICE / max(row_count, 1)), 0
    )
    ranked_df = sample_df.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_group").orderBy("_place"))
    )
    boundaries_df = ranked_df.filter(
        (col("_rank") % SAMPLED_ROWS_PER_SLICE == 0) & (F.abs("_place") < math.inf)
    )
    return sorted(
        map(tuple, boundaries_df.select(xxhash64("_group"), "_place").collect())
    )


def _slice_number(boundaries: Sequence[tuple[int, float]]) -> Column:
    """Count the boundaries at or before each row by binary search. A group is split only at its own boundaries."""
    boundaries_json = json.dumps(
        [
            {"group": group_hash, "place": sort_value}
            for group_hash, sort_value in boundaries
        ]
    )
    boundary_array = from_json(
        lit(boundaries_json), "array<struct<group: bigint, place: double>>"
    )
    search_key = struct(
        xxhash64("_group").alias("group"),
        coalesce("_place", lit(math.inf)).alias("place"),
    )
    steps = lit([1 << power for power in reversed(range(len(boundaries).bit_length()))])

    def advance(offset: Column, step: Column) -> Column:
        return when(
            get(boundary_array, offset + step - 1) <= search_key, offset + step
        ).otherwise(offset)

    return aggregate(steps, lit(0), advance)


def _window_aggregate(
    name: str, agg: RunningAggregate, partition_cols: list[str], order_col: Column
) -> Column:
    frame_end = -1 if agg.exclusive else Window.currentRow
    window = Window.partitionBy(*partition_cols).orderBy(
        order_col.desc_nulls_first() if agg.backward else order_col.asc_nulls_last()
    )
    return _AGGREGATE_FUNCTIONS[agg.fold](name).over(
        window.rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _combine(agg_name: str, partial: Column, prefix: Column) -> Column:
    if agg_name == "sum":
        return coalesce(partial + prefix, partial, prefix)
    return least(partial, prefix) if agg_name == "min" else greatest(partial, prefix)
