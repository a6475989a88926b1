"""Operators for merging overlapping periods per key and expanding periods into daily timelines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    greatest,
    last,
    max_by,
    sequence,
    size,
    struct,
    when,
)

from cohortloom.functions.missing import is_finite
from cohortloom.functions.names import column, columns
from cohortloom.operators.cleaning import drop_missing, select_columns
from cohortloom.operators.joins import union_tables
from cohortloom.operators.ordering import RunningAggregate, add_running_aggregates
from cohortloom.runtime import materialize


def merge_periods(
    df: DataFrame, key: str, start: str, end: str, count: str = "n_merged"
) -> DataFrame:
    """Merge each key's periods that overlap, directly or transitively. Both endpoints are inclusive.

    A period whose end is null or before its start covers only its start and contributes no end. Returns the earliest
    ``start``, the latest valid ``end`` and the number of rows merged. Rows missing a key or start are dropped.
    """
    max_valid_end = F.max(when(column(end) >= column(start), column(end))).alias(end)
    starts_df = (
        drop_missing(df, [key, start])
        .groupBy(*columns([key, start]))
        .agg(max_valid_end, F.count("*").alias(count))
    )
    previous_max_end = {
        "_covered": RunningAggregate("max", column(end), exclusive=True)
    }
    coverage_df = add_running_aggregates(
        materialize(starts_df, "periods"), [key], start, previous_max_end
    )
    new_period_start = when(column(start) <= col("_covered"), None).otherwise(
        column(start)
    )
    labelled_df = add_running_aggregates(
        materialize(coverage_df, "periods"),
        [key],
        start,
        {"_opened": RunningAggregate("max", new_period_start)},
    )
    grouped = labelled_df.groupBy(column(key), col("_opened").alias(start))
    return grouped.agg(F.max(column(end)).alias(end), F.sum(column(count)).alias(count))


def build_daily_timeline(
    periods: DataFrame,
    key: str,
    start: str,
    end: str,
    *,
    at: str,
    carried: Mapping[str, DataFrame],
    counted: Mapping[str, DataFrame],
) -> DataFrame:
    """Return one row per calendar ``day`` of each period that has an end. A key's periods must not overlap.

    Each feature is a table with ``key``, ``at`` and a column named after the feature. ``carried`` features forward-fill
    the latest finite value within the period, taking the smallest on timestamp ties. ``counted`` features give the
    daily distinct count within the period. Records are assigned to periods in one ordered scan per key and day,
    which spreads a hot key across its days and avoids joining each record to every period.
    """
    dates = sequence(column(start).cast("date"), column(end).cast("date"))
    period = struct(*columns([start, end])).alias("_period")
    date_spine_df = drop_missing(periods, end).select(
        column(key), period, explode(dates).alias(at)
    )
    day_starts_df = date_spine_df.withColumn(
        at, greatest(column(at).cast("timestamp_ntz"), col("_period")[start])
    )
    features = {**carried, **counted}
    feature_dfs = {
        name: drop_missing(select_columns(df, [key, at, name]))
        for name, df in features.items()
    }
    valid_df = union_tables(
        df.filter(is_finite(column(name))) if name in carried else df
        for name, df in feature_dfs.items()
    )

    day_window = Window.partitionBy(column(key), "day").orderBy(column(at))
    assigned_df = (
        union_tables([day_starts_df, valid_df.distinct()])
        .withColumn("day", column(at).cast("date"))
        .withColumn("_period", F.max("_period").over(day_window))
        .filter(column(at) <= col("_period")[end])
    )
    sort_keys = {
        name: when(column(name).isNotNull(), struct(column(at), -column(name)))
        for name in carried
    }
    daily_df = assigned_df.groupBy(
        column(key), col("_period")[start].alias(start), "day"
    ).agg(
        *(
            max_by(column(name), sort_key).alias(name)
            for name, sort_key in sort_keys.items()
        ),
        *(
            size(collect_set(column(name))).cast("bigint").alias(name)
            for name in counted
        ),
    )
    period_window = Window.partitionBy(*columns([key, start])).orderBy("day")
    return daily_df.withColumns(
        {
            name: last(column(name), ignorenulls=True).over(period_window)
            for name in carried
        }
    )
