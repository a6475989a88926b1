"""Time-based features computed from timestamped records."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    explode,
    floor,
    lag,
    least,
    lit,
    pmod,
    struct,
    when,
    year,
)

from cohortloom.errors import SpecError
from cohortloom.functions.dates import (
    timestamp_ntz_literal,
    seconds_between,
    whole_seconds_between,
)
from cohortloom.functions.flags import as_flag
from cohortloom.functions.missing import is_finite
from cohortloom.functions.names import ColumnNames, as_list, column, columns
from cohortloom.operators.cleaning import drop_missing, select_columns
from cohortloom.operators.joins import union_tables
from cohortloom.operators.ordering import RunningAggregate, add_running_aggregates
from cohortloom.operators.skew import skew_join
from cohortloom.runtime import materialize


def _select_complete_rows(df: DataFrame, *names: str) -> DataFrame:
    return drop_missing(select_columns(df, names))


def _select_finite_measurements(df: DataFrame, value: str, *names: str) -> DataFrame:
    return _select_complete_rows(df, *names, value).filter(is_finite(column(value)))


def as_of_join(
    spine_df: DataFrame,
    features: Mapping[str, DataFrame],
    key: str,
    at: str,
    *,
    ahead: bool = False,
) -> DataFrame:
    """Join each distinct ``(key, at)`` in ``spine_df`` to the latest value of every feature at or before that time.

    Each feature is a table with ``key``, ``at`` and a column named after the feature. Missing values and timestamps are
    ignored, and timestamp ties are broken by the smallest value. Spine and feature rows are unioned into one timeline
    and scanned once, which avoids a many-to-many join per key. With ``ahead``, each row gets the earliest value at or
    after its timestamp instead, which is useful for outcomes.
    """
    event_dfs = [
        _select_complete_rows(spine_df, key, at).withColumn("_asked", lit(True))
    ]
    event_dfs += [
        _select_complete_rows(feature_df, key, at, name)
        for name, feature_df in features.items()
    ]
    agg_exprs = [
        F.max("_asked").alias("_asked"),
        *[F.min(column(name)).alias(name) for name in features],
    ]
    timeline_df = materialize(
        union_tables(event_dfs).groupBy(column(key), column(at)).agg(*agg_exprs),
        "timeline",
    )
    timestamped_values = {
        name: when(column(name).isNotNull(), struct(column(at), column(name)))
        for name in features
    }
    fill_aggs = {
        name: RunningAggregate("min" if ahead else "max", value, backward=ahead)
        for name, value in timestamped_values.items()
    }
    filled_df = add_running_aggregates(timeline_df, [key], at, fill_aggs).filter(
        "_asked"
    )
    return filled_df.select(
        column(key), column(at), *[column(name)[name].alias(name) for name in features]
    )


def add_pre_post_values(
    events_df: DataFrame,
    records_df: DataFrame,
    key: str,
    *,
    event_at: str,
    at: str,
    value: str,
    sequence: str,
) -> DataFrame:
    """Add the last finite value at or before each event, the first one after it, and their difference.

    Expects one event per key. Records are ordered by ``at``, then ``sequence``. Adds ``before_at``, ``before_value``,
    ``after_at``, ``after_value`` and ``change``, which are null where the corresponding record is missing.
    """
    events_df = materialize(events_df, "events")
    valid_df = _select_finite_measurements(records_df, value, key, at, sequence)
    joined_df = skew_join(
        valid_df,
        select_columns(events_df, [key, event_at]),
        key,
        "inner",
        unique="right",
    )
    record = struct(*columns([at, sequence, value]))
    is_before = column(at) <= column(event_at)
    before = F.max(when(is_before, record))
    after = F.min(when(~is_before, record))
    pre_post_df = joined_df.groupBy(column(key)).agg(
        before[at].alias("before_at"),
        before[value].alias("before_value"),
        after[at].alias("after_at"),
        after[value].alias("after_value"),
        (after[value] - before[value]).alias("change"),
    )
    return events_df.join(pre_post_df, key, "left")


def trailing_minimum(
    df: DataFrame, key: str, *, at: str, value: str, span: timedelta, name: str
) -> DataFrame:
    """Add the rolling minimum of ``value`` per key over ``[at - span, at)``, or null if that window is empty.

    Time is split into buckets of length ``span``. A row's window covers the start of its own bucket and the end of the
    previous one, so it reduces to two running minima. This spreads a hot key across buckets and runs in linear time,
    whereas a sliding frame would rescan the whole window for every row. ``key`` and ``at`` must not be null.
    """
    span_micros = span // timedelta(microseconds=1)
    epoch_micros = (
        seconds_between(timestamp_ntz_literal("1970-01-01"), column(at)) * 1_000_000
    ).cast("bigint")
    bucketed_df = df.withColumn(
        "_offset", pmod(epoch_micros, lit(span_micros))
    ).withColumn("_ahead", explode(lit([0, 1])))
    bucketed_df = bucketed_df.withColumn(
        "_stretch",
        epoch_micros - col("_offset") + col("_ahead") * lit(span_micros).cast("bigint"),
    )
    bucket_window = Window.partitionBy(column(key), "_stretch")
    current_min, previous_min = (
        F.min(when(col("_ahead") == shift, column(value))) for shift in (0, 1)
    )
    preceding_min = current_min.over(
        bucket_window.orderBy("_offset").rangeBetween(Window.unboundedPreceding, -1)
    )
    rolling_min = least(
        preceding_min, previous_min.over(bucket_window.orderBy(desc("_offset")))
    )
    return (
        bucketed_df.withColumn(name, rolling_min)
        .filter("_ahead = 0")
        .drop("_offset", "_ahead", "_stretch")
    )


def first_last_change(
    df: DataFrame, keys: ColumnNames, *, at: str, value: str, sequence: str
) -> DataFrame:
    """Return each key's finite value count, earliest and latest values, their difference and the seconds between them.

    Duplicate rows with the same ``sequence`` number are counted once.
    """
    keys = as_list(keys)
    record = struct(*columns([at, sequence, value]))
    first, last = F.min(record), F.max(record)
    deduplicated_df = _select_finite_measurements(
        df, value, *keys, at, sequence
    ).distinct()
    return deduplicated_df.groupBy(*columns(keys)).agg(
        F.count("*").alias("n_results"),
        first[value].alias("first_result"),
        last[value].alias("last_result"),
        (last[value] - first[value]).alias("change"),
        whole_seconds_between(first[at], last[at]).alias("span_seconds"),
    )


def yearly_means(features: Mapping[str, DataFrame], key: str, at: str) -> DataFrame:
    """Compute the mean of each feature's finite values per key and calendar ``year``, in a single shuffle.

    Each feature is a table with ``key``, ``at`` and a column named after the feature.
    """
    measurements_df = union_tables(
        _select_finite_measurements(feature_df, name, key, at)
        for name, feature_df in features.items()
    )
    means = [avg(column(name)).alias(name) for name in features]
    return measurements_df.groupBy(column(key), year(column(at)).alias("year")).agg(
        *means
    )


def build_episodes(
    df: DataFrame,
    keys: ColumnNames,
    at: str,
    max_gap: timedelta,
    count: str = "n_events",
) -> DataFrame:
    """Sessionize each key's distinct event times into episodes, splitting at gaps longer than ``max_gap``.

    Returns ``started_at``, ``ended_at`` and the event count. Events in the same time bucket of length ``max_gap``
    always belong to the same episode, so they are pre-aggregated. The per-key window then processes one row per
    bucket, regardless of the number of events.
    """
    if max_gap < timedelta(seconds=1):
        raise SpecError("The gap between episodes must be at least a second")
    keys = as_list(keys)
    time_bucket = floor(
        whole_seconds_between(timestamp_ntz_literal("1970-01-01"), column(at))
        / int(max_gap.total_seconds())
    )
    buckets_df = (
        _select_complete_rows(df, *keys, at)
        .distinct()
        .groupBy(*columns(keys), time_bucket.alias("_stretch"))
        .agg(
            F.min(column(at)).alias("_first"),
            F.max(column(at)).alias("_last"),
            F.count("*").alias("_events"),
        )
    )
    key_window = Window.partitionBy(*columns(keys)).orderBy("_stretch")
    return (
        buckets_df.withColumn(
            "_opens",
            as_flag(col("_first") - lag("_last").over(key_window) > lit(max_gap)),
        )
        .withColumn("_episode", F.sum("_opens").over(key_window))
        .groupBy(*columns(keys), "_episode")
        .agg(
            F.min("_first").alias("started_at"),
            F.max("_last").alias("ended_at"),
            F.sum("_events").alias(count),
        )
        .drop("_episode")
    )
