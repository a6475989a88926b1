"""Streaming sinks with exactly-once semantics across restarts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from cohortloom.functions.flags import first_matching_label
from cohortloom.functions.names import ColumnNames
from cohortloom.runtime import read_with_schema
from cohortloom.sources.keyed_table import KeyedTable
from cohortloom.streaming.feeds import start
from cohortloom.streaming.operators import deduplicate_feed


def upsert_stream(
    aggregated_df: DataFrame,
    table: KeyedTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation or pivot into ``table`` after each micro-batch.

    Each row holds the full current result for its key rather than a delta, so replaying a batch is idempotent.
    """
    table.create(aggregated_df.schema)
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.merge(batch_df)
    )
    return start(aggregated_df.sparkSession, writer, checkpoint_dir, trigger_interval)


def append_stream(
    df: DataFrame,
    path: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a Parquet table exactly once. Spark reads only files committed to the sink's metadata log."""
    writer = (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )
    return start(df.sparkSession, writer, checkpoint_dir, trigger_interval)


class LandingZone:
    """A landing table that deduplicates a feed and quarantines invalid records.

    Rows are deduplicated on ``identity`` without a watermark. ``rejection_rules`` maps each rejection reason to the
    condition that quarantines a row. Accepted and quarantined rows are two partitions of the Parquet table at
    ``path``, so both are written in a single commit.
    """

    def __init__(
        self,
        df: DataFrame,
        path: str,
        identity: ColumnNames,
        rejection_rules: Mapping[str, Column],
    ):
        self.spark = df.sparkSession
        self.path = path
        self._rows = (
            deduplicate_feed(df, identity)
            .withColumn("reason", first_matching_label(rejection_rules).cast("string"))
            .withColumn(
                "verdict",
                when(col("reason").isNull(), "accepted").otherwise("quarantined"),
            )
        )

    def start(
        self, checkpoint_dir: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return append_stream(
            self._rows,
            self.path,
            checkpoint_dir,
            trigger_interval,
            partition_by=["verdict"],
        )

    def accepted(self) -> DataFrame:
        return self._stored("accepted").drop("reason")

    def quarantined(self) -> DataFrame:
        """Return the quarantined rows, each with its first matching rejection ``reason``."""
        return self._stored("quarantined")

    def _stored(self, verdict: str) -> DataFrame:
        stored_df = read_with_schema(self.spark, self._rows.schema, self.path)
        return stored_df.filter(col("verdict") == verdict).drop("verdict")
