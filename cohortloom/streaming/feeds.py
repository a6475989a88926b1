"""Streaming file sources and helpers for starting streaming queries."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cohortloom.errors import SpecError
from cohortloom.filesystem import HadoopPath, literal
from cohortloom.operators.cleaning import nans_to_nulls
from cohortloom.runtime import SHUFFLE_PARTITIONS_CONF, shuffle_partitions

BATCH_BYTES_PER_CORE = 512 << 20

# State grows with the number of keys and is never evicted, so store it on disk (RocksDB) instead of on the heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_settings_lock = threading.Lock()


def read_feed(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    *,
    max_batch_bytes: int | None = None,
    max_batch_files: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or single file as a stream with an explicit schema, converting NaN to null.

    Micro-batches are limited by ``max_batch_files`` or ``max_batch_bytes``. The default limit scales with cluster size.
    """
    source_path = HadoopPath(spark, path)
    if source_path.is_file():
        # The file source only accepts directories and globs, so build a glob that matches only this file.
        path = f"{literal(path[:-1])}[{path[-1]}]"
    max_batch_bytes = (
        max_batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    rate_limit = (
        {"maxFilesPerTrigger": max_batch_files}
        if max_batch_files
        else {"maxBytesPerTrigger": max_batch_bytes}
    )
    return nans_to_nulls(
        spark.readStream.schema(schema).options(**rate_limit).parquet(path)
    )


def pin_setting(
    spark: SparkSession, checkpoint_dir: str, name: str, value: int
) -> None:
    """Persist a setting that the query's state depends on at first start, and raise ``SpecError`` if it changes."""
    setting_path = HadoopPath(spark, checkpoint_dir) / f"{name}.json"
    if not setting_path.exists():
        setting_path.create_json(value)
    elif (stored_value := setting_path.read_json()) != value:
        raise SpecError(
            f"The state in {checkpoint_dir} was built with {name}={stored_value}; start in a new folder to use {value}"
        )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that checkpoints to ``checkpoint_dir``.

    The query runs every ``trigger_interval`` (e.g. ``"5 minutes"``), or processes available data and stops if omitted.
    ``STATE_DEFAULTS`` apply only to this query and do not override existing session settings.
    """
    defaults = {**STATE_DEFAULTS, SHUFFLE_PARTITIONS_CONF: shuffle_partitions(spark)}
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _settings_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            return writer.option("checkpointLocation", checkpoint_dir).start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
