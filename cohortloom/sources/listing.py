"""File listing and row position metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, struct, xxhash64

FILE_ORDER = "_file_order"

# Files larger than this are worth splitting across multiple tasks.
SPLIT_BYTES = 128 << 20


def file_position(file: Column, block: Column, row: Column) -> Column:
    """Build the ``FILE_ORDER`` column, which sorts rows by file name and then by position within the file."""
    return struct(
        file.alias("file"), block.cast("bigint").alias("block"), row.alias("row")
    ).alias(FILE_ORDER)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``path``, ``length`` and ``modificationTime`` of each data file without reading its contents."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length", "modificationTime")
    )


def files_signature(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file under ``path`` is added, removed or rewritten."""
    files_df = list_files(spark, path)
    count, digest = files_df.agg(
        F.count("*"), bit_xor(xxhash64(*files_df.columns))
    ).first()
    return f"{count}:{digest}"
