"""Case-control matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, struct, when

from cohortloom.functions.missing import finite_or_null, get_clean_column
from cohortloom.functions.names import columns, resolve_columns
from cohortloom.operators.cleaning import drop_missing
from cohortloom.operators.ordering import RunningAggregate, add_running_aggregates
from cohortloom.operators.skew import skew_join
from cohortloom.runtime import materialize


def match_nearest(
    df: DataFrame, key: str, *, is_case: Column, strata: Sequence[str], value: str
) -> DataFrame:
    """Match each case to the nearest control by ``value`` in its stratum, returning ``control_id`` and ``gap``.

    Controls are rows where ``is_case`` is false. Rows with a null ``is_case``, a null stratum or a non-finite value
    are excluded. Matching is with replacement, ties go to the smallest key, and unmatched cases get nulls.
    The nearest control is the previous or next one in sort order, so two scans over each stratum's distinct
    values find it without a cross join.
    """
    strata = resolve_columns(df.columns, strata)
    match_cols = [
        get_clean_column(df, key).alias("_key"),
        finite_or_null(get_clean_column(df, value)).alias("_value"),
        is_case.alias("_case"),
    ]
    eligible_df = materialize(
        drop_missing(df.select(*columns(strata), *match_cols)), "people"
    )
    min_control_key = F.min(when(~col("_case"), col("_key"))).alias("_control")
    values_df = materialize(
        eligible_df.groupBy(*columns(strata), "_value").agg(min_control_key), "points"
    )
    control = when(col("_control").isNotNull(), struct("_value", "_control"))
    adjacent_controls = {
        "_below": RunningAggregate("max", control),
        "_above": RunningAggregate("min", control, backward=True),
    }

    def build_candidate(neighbour: Column) -> Column:
        gap = F.abs(neighbour["_value"] - col("_value"))
        return when(
            neighbour.isNotNull(),
            struct(gap.alias("gap"), neighbour["_control"].alias("control_id")),
        )

    best_match = least(
        build_candidate(col("_below")), build_candidate(col("_above"))
    ).alias("_best")
    nearest_df = add_running_aggregates(
        values_df, strata, "_value", adjacent_controls
    ).select(*columns(strata), "_value", best_match)
    matched_df = skew_join(
        eligible_df.filter("_case"), nearest_df, [*strata, "_value"], unique="right"
    )
    return matched_df.select(col("_key").alias(key), "_best.control_id", "_best.gap")
