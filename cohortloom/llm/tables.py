"""DataFrame helpers shared by the text operators: internal column names, checkpoints and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, make_valid_utf8, size

from cohortloom.functions.names import column, resolve_column
from cohortloom.runtime import materialize

# Composite document key. The version is a hash of the text and distinguishes rows with the same id but different text.
DOCUMENT_KEYS = ["id", "version"]
MAX_BROADCAST_ROWS = 500_000
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stash_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Add working columns and rename the input columns to avoid name collisions."""
    stashed_cols = [
        column(name).alias(f"input_{i}") for i, name in enumerate(df.columns)
    ]
    return df.select(
        *stashed_cols, *(value.alias(name) for name, value in working_cols.items())
    )


def drop_stashed_column(df: DataFrame, input_df: DataFrame, name: str) -> DataFrame:
    """Drop the stashed copy of a column that a result will replace; Spark cannot prune it through Python code."""
    return df.drop(
        f"input_{input_df.columns.index(resolve_column(input_df.columns, name))}"
    )


def restore_columns(
    df: DataFrame, input_df: DataFrame, results: dict[str, Column]
) -> DataFrame:
    """Undo ``stash_columns`` and append ``results``, replacing any ``input_df`` columns of the same name in place."""
    output_cols = {
        name.lower(): col(f"input_{i}").alias(name)
        for i, name in enumerate(input_df.columns)
    }
    output_cols.update(
        {name.lower(): value.alias(name) for name, value in results.items()}
    )
    return df.select(*output_cols.values())


def as_utf8_text(name: str) -> Column:
    """Cast a column to string. Invalid UTF-8 bytes, which occur in web crawls, become replacement characters."""
    return make_valid_utf8(column(name).cast("string"))


def prepare_documents(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Stash the input columns and add the working columns ``id``, ``version`` and ``text``."""
    return stash_columns(
        docs,
        id=column(key).cast("long"),
        version=F.hash(column(text)),
        text=as_utf8_text(text),
    )


def checkpoint_step(df: DataFrame, label: str) -> DataFrame:
    """Materialize a step to shared scratch space and delete its shuffle files to limit disk usage in long jobs."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def prepare_skew_join(aggregates: DataFrame) -> DataFrame:
    """Prepare per-key aggregates for a potentially skewed join back to their source rows.

    Spark splits a skewed join only if both sides are shuffled for it, but would reuse the aggregates' partitioning.
    Coalescing to more partitions than exist moves no data, but makes the planner discard that partitioning.
    """
    return aggregates.coalesce(2**24)


def broadcast_if_small(df: DataFrame, n_values: int) -> DataFrame:
    """Broadcast a join side with few, narrow values to avoid shuffling the texts. Otherwise let Spark choose."""
    return broadcast(df) if n_values <= MAX_BROADCAST_ROWS else df


def filter_texts_by_id(texts: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Semi-join texts to a materialized table on id, so that a later join with it shuffles only matching texts."""
    return texts.join(
        broadcast_if_small(ids_df.select("id"), ids_df.count()), "id", "left_semi"
    )


def join_array_column(df: DataFrame, arrays_df: DataFrame, name: str) -> DataFrame:
    """Left-join a materialized table that holds the array column ``name`` for a subset of the documents."""
    n_values = arrays_df.agg(F.sum(size(name))).first()[0] or 0
    return df.join(broadcast_if_small(arrays_df, n_values), DOCUMENT_KEYS, "left")
