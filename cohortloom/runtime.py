"""Spark session setup, shared temporary storage and concurrent Spark actions."""

from __future__ import annotations

import sys
import tempfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from cohortloom.errors import SpecError
from cohortloom.filesystem import HadoopPath, literal

Item = TypeVar("Item")
Result = TypeVar("Result")

NANOS_AS_LONG_CONF = "spark.sql.legacy.parquet.nanosAsLong"
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_ACTIONS = 8


def build_session(
    app_name: str = "cohortloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession that can read the nanosecond Parquet timestamps written by pandas."""
    defaults = {NANOS_AS_LONG_CONF: "true", "spark.ui.enabled": "false"}
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that call them, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that Spark will not coalesce. Its default is too high for local mode."""
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_CONF, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_CONF))


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts until the application ends.

    Every executor must see the folder, so only a local session may leave the setting out.
    """
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local(spark):
            raise SpecError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        base_dir = f"file://{tempfile.gettempdir()}"
    return str(HadoopPath(spark, base_dir).make_temporary_folder(f"cohortloom-{label}"))


def read_with_schema(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read Parquet tables with an explicit schema, which skips schema inference and also works for empty tables."""
    return spark.read.schema(schema).parquet(*map(literal, paths))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared temporary storage and read it back, so it can be reused without recomputation.

    Unlike a cache, the written table survives executor loss, and later reads benefit from column pruning.
    """
    scratch_dir = create_scratch_folder(df.sparkSession, label)
    df.write.mode("append").parquet(scratch_dir)
    return read_with_schema(df.sparkSession, df.schema, scratch_dir)


def materialize_and_broadcast(small_df: DataFrame) -> DataFrame:
    """Collect a DataFrame of bounded size once and mark the result for broadcast joins."""
    return broadcast(
        small_df.sparkSession.createDataFrame(small_df.toArrow(), small_df.schema)
    )


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
