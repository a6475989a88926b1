"""Row and column counts for each stage of a job, used to find where rows are dropped."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from cohortloom.operators.cleaning import drop_missing
from cohortloom.operators.joins import union_tables
from cohortloom.operators.reductions import Reduction, Summary, as_table
from cohortloom.plans.plan import FeaturePlan
from cohortloom.plans.spec import Source
from cohortloom.runtime import run_in_parallel, materialize


def stage_counts(plan: FeaturePlan) -> DataFrame:
    """Return exact ``n_rows`` and ``n_columns`` per ``stage``: each load, reduction and join, and the final table.

    Each source is reduced once and materialized to scratch storage; later stages are counted from that copy.
    """
    sources = plan.spec.sources
    tables = {}
    count_dfs = []
    for source, (reduced_df, source_counts) in zip(
        sources,
        run_in_parallel(plan.spark, partial(_reduce_and_count, plan), sources),
        strict=True,
    ):
        tables[source.label] = reduced_df
        count_dfs += source_counts
    (_, joined_df), *join_stages = plan.joins(tables).items()
    for label, joined_df in join_stages:
        count_dfs.append(_count_stage(f"join_{label}", joined_df))
    return union_tables([*count_dfs, _count_stage("final", plan.finish(joined_df))])


def _reduce_and_count(
    plan: FeaturePlan, source: Source
) -> tuple[DataFrame, list[DataFrame]]:
    """Return a source's materialized table and its stage counts.

    A source is scanned twice only if its rows may be filtered after loading, for example by a pivot.
    """
    source_df = plan.load(source)
    load_stage = f"load_{source.label}"
    reduce_stage = f"reduce_{source.label}"
    result = plan.reduce(source, source_df)
    if not isinstance(result, Reduction) or source.long_table or len(source.steps) > 1:
        reduced_df = materialize(as_table(result), source.label)
        return reduced_df, (
            [_count_stage(load_stage, reduced_df)]
            if result is source_df
            else [
                _count_stage(load_stage, source_df),
                _count_stage(reduce_stage, reduced_df),
            ]
        )

    count_summary = Summary(lit(1), lambda col: {"_loaded": count(col)})
    reduction_with_count = replace(
        result, summaries=[*result.summaries, count_summary], keep_null_keys=True
    )
    materialized_df = materialize(reduction_with_count.table(), source.label)
    reduced_df = (
        materialized_df
        if result.keep_null_keys
        else drop_missing(materialized_df, result.keys)
    ).drop("_loaded")
    return reduced_df, [
        _stage_summary_row(
            load_stage,
            materialized_df,
            zeroifnull(F.sum("_loaded")),
            len(source_df.columns),
        ),
        _count_stage(reduce_stage, reduced_df),
    ]


def _count_stage(stage: str, df: DataFrame) -> DataFrame:
    return _stage_summary_row(stage, df, count("*"), len(df.columns))


def _stage_summary_row(
    stage: str, df: DataFrame, row_count: Column, column_count: int
) -> DataFrame:
    return df.agg(
        lit(stage).alias("stage"),
        row_count.alias("n_rows"),
        lit(column_count).alias("n_columns"),
    )
