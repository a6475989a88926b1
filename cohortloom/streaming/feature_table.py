"""Run a feature table spec as a streaming query."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cohortloom.errors import SpecError
from cohortloom.functions.names import column
from cohortloom.operators.cleaning import rename_columns
from cohortloom.operators.joins import resolve_joined_names, union_tables
from cohortloom.operators.quality import require_unique
from cohortloom.operators.reductions import Reduction, as_table
from cohortloom.plans.incremental import require_one_row_per_key
from cohortloom.plans.job import FeatureJob
from cohortloom.sources.keyed_table import KeyedTable
from cohortloom.streaming.feeds import start


def stream_feature_table(
    job: FeatureJob, table: KeyedTable, checkpoint_dir: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``table`` to match the batch output of ``job`` over all records received so far.

    Pass the feeds to the job as streaming ``tables``. The first source must be static, and each feed's transforms
    must end in a single reduction or pivot by key. All feeds share one aggregation, whose state is a fixed-size row per
    key. A micro-batch therefore never rereads earlier records and writes only the affected keys, which are upserted, or
    deleted if they no longer pass the job's filters. Static sources are scanned in every micro-batch, but changes
    to them are applied to a key only when a feed next updates that key.
    """
    require_one_row_per_key(job)
    key = job.spec.key
    static_dfs, feeds = _split_sources(job)
    source_columns = {label: df.columns for label, df in static_dfs.items()}
    source_columns |= {label: feed.names for label, feed in feeds.items()}
    renames = resolve_joined_names(
        {source.label: source_columns[source.label] for source in job.spec.sources}, key
    )
    spine_df, *lookup_dfs = (
        rename_columns(df, renames[label]) for label, df in static_dfs.items()
    )
    for lookup_df in lookup_dfs:
        spine_df = spine_df.join(lookup_df, key, "left")
    require_unique(spine_df, key, "A static source")
    aggregated_df = _aggregate_feeds(feeds, renames, key)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Consuming a micro-batch updates the state store, so read it once and in full regardless of what the joins need.
        updates_df = batch_df.repartition(column(key)).persist()
        try:
            updates_df.count()
            if batch_id == 0:
                # The first micro-batch also inserts keys that have no records yet.
                table.replace(job.finish(spine_df.join(updates_df, key, "left")))
            else:
                table.merge(
                    job.finish(spine_df.join(updates_df, key)), delete=updates_df
                )
        finally:
            updates_df.unpersist()

    empty_df = job.spark.createDataFrame([], aggregated_df.schema)
    table.create(job.finish(spine_df.join(empty_df, key, "left")).schema)
    return start(
        job.spark,
        aggregated_df.writeStream.outputMode("update").foreachBatch(merge_batch),
        checkpoint_dir,
        every,
    )


def _split_sources(
    job: FeatureJob,
) -> tuple[dict[str, DataFrame], dict[str, Reduction]]:
    """Return static sources as reduced DataFrames and streaming feeds as reductions that are not yet aggregated."""
    static_dfs, feeds = {}, {}
    for source in job.spec.sources:
        source_df = job.load(source)
        result = job.reduce(source, source_df)
        if not source_df.isStreaming:
            static_dfs[source.label] = rename_columns(
                as_table(result), {source.key: job.spec.key}
            )
        elif isinstance(result, Reduction) and result.is_keyed_by(source.key):
            feeds[source.label] = result
        else:
            raise SpecError(
                f"The feed {source.label} must end in a reduction or pivot by {source.key}"
            )
    if not feeds or job.spec.sources[0].label in feeds:
        raise SpecError(
            "A streaming job needs a static first source and at least one feed"
        )
    return static_dfs, feeds


def _aggregate_feeds(
    feeds: Mapping[str, Reduction], renames: Mapping[str, Mapping[str, str]], key: str
) -> DataFrame:
    """Union the feeds and aggregate them once by key. Each row contributes null to the other feeds' aggregates."""
    input_dfs, agg_exprs = [], []
    for label, feed in feeds.items():
        summaries_by_alias = {
            f"_{label}_{index}": summary for index, summary in enumerate(feed.summaries)
        }
        input_cols = [
            summary.contribution.alias(alias)
            for alias, summary in summaries_by_alias.items()
        ]
        input_dfs.append(feed.rows.select(column(feed.keys[0]).alias(key), *input_cols))
        for alias, summary in summaries_by_alias.items():
            agg_exprs += [
                expr.alias(renames[label][name])
                for name, expr in summary.fold(column(alias)).items()
            ]
    return union_tables(input_dfs).groupBy(column(key)).agg(*agg_exprs)
