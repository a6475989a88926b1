"""Stateful streaming operators. The batch aggregations and pivots also work on streams without changes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, explode, lit, pmod

from cohortloom.errors import SpecError
from cohortloom.functions.missing import is_floating, get_column_type, get_clean_column
from cohortloom.functions.names import (
    ColumnNames,
    column,
    columns,
    resolve_column,
    resolve_columns,
)
from cohortloom.operators.cleaning import drop_missing
from cohortloom.streaming.feeds import pin_setting

DEFAULT_SALT_BUCKETS = 3


def deduplicate_feed(df: DataFrame, identity: ColumnNames) -> DataFrame:
    """Deduplicate on the ``identity`` columns without a watermark, keeping the first row for each key.

    Spark shuffles all duplicates of a key to the task that holds its state. Each Arrow batch is deduplicated locally
    first, so that a heavily duplicated record does not cause skew.
    """
    identity = resolve_columns(df.columns, identity)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                batch.select(identity).append_column("_place", np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(
                identity, use_threads=False
            ).aggregate([("_place", "min")])
            yield batch.take(first_indices["_place_min"].combine_chunks())

    # The state store compares keys as bytes, so normalize -0.0 to 0.0 first.
    normalized_keys = {
        name: column(name) + 0
        for name in identity
        if is_floating(get_column_type(df, name))
    }
    normalized_df = df.withColumns(
        {
            name: expr.cast(get_column_type(df, name))
            for name, expr in normalized_keys.items()
        }
    )
    return normalized_df.mapInArrow(
        deduplicate_batches, normalized_df.schema
    ).dropDuplicates(identity)


def join_feeds(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Inner join two feeds on the ``on`` columns without a watermark, dropping rows with missing values.

    Both sides are deduplicated first, so duplicates inflate neither the output nor the join state. Each side is salted
    into ``salt_buckets`` and replicated across the other side's buckets, which spreads a hot key over several tasks.
    Rows already in state keep their salt, so streams require ``checkpoint_dir`` to reject a changed bucket count.
    """
    if left.isStreaming or right.isStreaming:
        if checkpoint_dir is None:
            raise SpecError("Pairing streams needs the progress folder of their query")
        pin_setting(left.sparkSession, checkpoint_dir, "lanes", salt_buckets)

    def deduplicate_and_salt(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        replicated_df = deduplicate_feed(drop_missing(df), df.columns).withColumn(
            other_salt_col, explode(lit(list(range(salt_buckets))))
        )
        return replicated_df.withColumn(
            salt_col, pmod(F.hash(*columns(df.columns)), salt_buckets)
        )

    salt_cols = ["_left_lane", "_right_lane"]
    return (
        deduplicate_and_salt(left, *salt_cols)
        .join(deduplicate_and_salt(right, *reversed(salt_cols)), [*on, *salt_cols])
        .drop(*salt_cols)
    )


def daily_feed_counts(
    df: DataFrame,
    *,
    identity: str,
    code: str,
    value: str,
    at: str,
    arrived_at: str,
    late_after: timedelta,
) -> DataFrame:
    """Count records (``n_results``), missing values (``n_missing``) and late records (``n_late``) per day and code.

    Records are deduplicated on ``identity``. A record is late if it arrived more than ``late_after`` after its event
    time ``at``. Late records still update the counts for their event date.
    """
    records_df = drop_missing(df, [at, code]).select(
        get_clean_column(df, identity).alias("_identity"),
        get_clean_column(df, at).cast("date").alias("day"),
        column(resolve_column(df.columns, code)),
        get_clean_column(df, value).isNull().alias("_missing"),
        (
            get_clean_column(df, arrived_at) - get_clean_column(df, at)
            > lit(late_after)
        ).alias("_late"),
    )
    return (
        deduplicate_feed(records_df, "_identity")
        .groupBy("day", column(resolve_column(df.columns, code)))
        .agg(
            count("*").alias("n_results"),
            count_if("_missing").alias("n_missing"),
            count_if("_late").alias("n_late"),
        )
    )
