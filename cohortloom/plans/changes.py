"""Detect changes to a feature table caused by newly arrived records, without building the table twice."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    lit,
    struct,
    when,
)

from cohortloom.errors import SpecError
from cohortloom.functions.names import column, columns
from cohortloom.operators.joins import resolve_joined_names
from cohortloom.operators.quality import IS_OLD, compare_builds
from cohortloom.operators.reductions import Reduction, as_table
from cohortloom.plans.incremental import require_one_row_per_key
from cohortloom.plans.plan import FeaturePlan
from cohortloom.plans.spec import Source


def changes_since(
    plan: FeaturePlan,
    timestamped_sources: Collection[str],
    arrival_col: str,
    cutoff: Column,
) -> DataFrame:
    """Return the keys inserted, deleted or updated by rows that arrived at or after ``cutoff``; see ``compare_tables``.

    Sources whose labels are in ``timestamped_sources`` must have the column ``arrival_col`` and end in a reduction or
    pivot by key. A null arrival time is treated as before the cutoff. Each source is scanned and shuffled once to
    compute both its old and new aggregates.
    """
    require_one_row_per_key(plan)
    key, sources = plan.spec.key, plan.spec.sources
    snapshots = {
        source.label: (
            _old_and_new_snapshots(plan, source, arrival_col, cutoff)
            if source.label in timestamped_sources
            else _static_snapshots(plan, source)
        )
        for source in sources
    }
    *_, joined_df = plan.joins(snapshots).values()
    output_names = resolve_joined_names(
        {
            label: df.schema[-1].dataType.elementType.names
            for label, df in snapshots.items()
        },
        key,
    )
    snapshot_index = when(col(IS_OLD), 0).otherwise(1)
    feature_cols = [
        column(f"_{label}")[snapshot_index][source_col].alias(name)
        for label in output_names
        for source_col, name in output_names[label].items()
    ]
    builds_df = joined_df.withColumn(IS_OLD, explode(lit([True, False]))).select(
        column(key), *feature_cols, IS_OLD
    )
    return compare_builds(plan.finish(builds_df, keep=[IS_OLD]), key)


def _static_snapshots(plan: FeaturePlan, source: Source) -> DataFrame:
    df = as_table(plan.reduce(source, plan.load(source)))
    row = struct(*columns(df.columns))
    return df.select(column(source.key), array(row, row).alias(f"_{source.label}"))


def _old_and_new_snapshots(
    plan: FeaturePlan, source: Source, arrival_col: str, cutoff: Column
) -> DataFrame:
    reduction = plan.reduce(source, plan.load(source))
    if not (isinstance(reduction, Reduction) and reduction.is_keyed_by(source.key)):
        raise SpecError(
            f"The source {source.label} must end in a reduction or pivot by {source.key}"
        )
    # The summaries use only the source's configured columns, so arrival time never acts as a tiebreaker.
    df = plan.reduce(
        source, plan.load(replace(source, columns=[*source.columns, arrival_col]))
    ).rows

    def aggregate_snapshot(condition: Column) -> Column:
        summary_exprs = (
            summary.fold(when(condition, summary.contribution))
            for summary in reduction.summaries
        )
        return when(
            bool_or(condition),
            struct(
                *(
                    expr.alias(name)
                    for agg_exprs in summary_exprs
                    for name, expr in agg_exprs.items()
                )
            ),
        )

    is_old = coalesce(column(arrival_col) < cutoff, lit(True))
    return df.groupBy(column(source.key)).agg(
        array(aggregate_snapshot(is_old), aggregate_snapshot(lit(True))).alias(
            f"_{source.label}"
        )
    )
